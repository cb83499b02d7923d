"""Descriptive traffic statistics without outlier removal: trips, trajectories, flow and jams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    size,
    sort_array,
    struct,
    try_add,
)

from gapwatch.functions.clock import SECONDS_PER_HOUR
from gapwatch.functions.motion import centre, forward_acceleration, is_critical, speed
from gapwatch.functions.numeric import fraction_where, weighted_mean
from gapwatch.operators.frames import (
    with_track_window_columns,
    frame_block,
    lag_within_frames,
)
from gapwatch.operators.graphs import connected_components
from gapwatch.operators.running import RunningAggregate, with_running_aggregates
from gapwatch.schemas import FRAMES_PER_SECOND, VEHICLE_FRAME_KEY, VEHICLE_KEY
from gapwatch.sources.dataset import load_frames
from gapwatch.sources.scratch import materialise

METRES_PER_KM = 1000
# Maps each array column of a trajectory record to its source track column.
TRAJECTORY_ARRAY_COLUMNS = {
    "frames": "frame",
    "xs": "x",
    "ys": "y",
    "x_velocities": "x_velocity",
    "ttcs": "ttc",
}


def summarise_trips(frames: DataFrame) -> DataFrame:
    """Compute each vehicle's time in view, top and mean speed, and mean forward acceleration."""
    return frames.groupBy(*VEHICLE_KEY).agg(
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
        (count("*") / FRAMES_PER_SECOND).alias("seconds_seen"),
        F.max(speed()).alias("top_speed"),
        avg(speed()).alias("average_speed"),
        avg(forward_acceleration()).alias("average_acceleration"),
    )


def build_trajectory_pages(frames: DataFrame) -> DataFrame:
    """Collect trajectories into frame-ordered arrays, in numbered pages of at most 4,096 points.

    Use this format for storage when a track might be too long for a single row.
    """
    points = sort_array(collect_list(struct(*TRAJECTORY_ARRAY_COLUMNS.values())))
    arrays = [
        col("points")[column].alias(name)
        for name, column in TRAJECTORY_ARRAY_COLUMNS.items()
    ]
    return (
        frames.withColumn("page", frame_block())
        .repartition(*VEHICLE_KEY, "page")
        .groupBy("id", "recording_id", "page")
        .agg(points.alias("points"))
        .select(*VEHICLE_KEY, "page", *arrays)
    )


def concat_trajectory_pages(pages: DataFrame) -> DataFrame:
    """Concatenate pages into one record per vehicle. Points within a page are already sorted."""
    sorted_pages = sort_array(collect_list(struct("page", *TRAJECTORY_ARRAY_COLUMNS)))
    arrays = [
        flatten(col("pages")[name]).alias(name) for name in TRAJECTORY_ARRAY_COLUMNS
    ]
    return (
        pages.groupBy("id", "recording_id")
        .agg(F.sum(size("frames")).alias("points"), sorted_pages.alias("pages"))
        .select(*VEHICLE_KEY, "points", *arrays)
    )


def compute_flow_metrics(
    frames: DataFrame, cell_seconds: int = 10, cell_metres: int = 100
) -> DataFrame:
    """Compute density, flow and speed per lane and time-space cell, using Edie's definitions.

    Density is total time spent in a cell and flow is total distance, each divided by the cell area.
    """
    frame_weight = 1 / (FRAMES_PER_SECOND * cell_seconds * cell_metres)
    return frames.groupBy(
        "recording_id",
        "lane_id",
        floor(col("frame") / (cell_seconds * FRAMES_PER_SECOND)).alias("time_cell"),
        floor(col("x") / cell_metres).alias("road_cell"),
    ).agg(
        (count("*") * (frame_weight * METRES_PER_KM)).alias("density_per_km"),
        (F.sum(speed()) * (frame_weight * SECONDS_PER_HOUR)).alias("flow_per_hour"),
        avg(speed()).alias("mean_speed"),
        fraction_where(is_critical()).alias("critical_share"),
    )


def find_jams(flow: DataFrame, max_speed: float = 15.0) -> DataFrame:
    """Group slow cells from ``compute_flow_metrics`` that are adjacent in time or along the lane.

    Return one row per jam, keyed by its first cell, with extent, density, speed and critical share.
    """
    lane_key = ["recording_id", "lane_id"]
    cell_key = ["time_cell", "road_cell"]

    def offset_cell(*offsets: int) -> Column:
        return struct(
            *(
                try_add(name, lit(offset)).alias(name)
                for name, offset in zip(cell_key, offsets)
            )
        )

    cells = flow.withColumn("node", offset_cell(0, 0))
    slow_cells = materialise(cells.filter(col("mean_speed") < max_speed))
    edges = slow_cells.select(
        *lane_key,
        col("node").alias("a"),
        explode(array(offset_cell(1, 0), offset_cell(0, 1))).alias("b"),
    ).join(slow_cells.withColumnRenamed("node", "b"), [*lane_key, "b"], "left_semi")
    return (
        slow_cells.join(
            connected_components(edges, lane_key), [*lane_key, "node"], "left"
        )
        .withColumn("origin", coalesce("component", "node"))
        .groupBy(
            *lane_key,
            *(col("origin")[name].alias(f"first_{name}") for name in cell_key),
        )
        .agg(
            F.max("time_cell").alias("last_time_cell"),
            F.min("road_cell").alias("lowest_road_cell"),
            F.max("road_cell").alias("highest_road_cell"),
            count("*").alias("cells"),
            F.max("density_per_km").alias("peak_density_per_km"),
            weighted_mean("mean_speed", "density_per_km").alias("mean_speed"),
            weighted_mean("critical_share", "density_per_km").alias("critical_share"),
        )
    )


def find_detector_crossings(
    frames: DataFrame, positions: Sequence[float] = (50, 150, 250)
) -> DataFrame:
    """Find crossings of virtual induction loops at the given x positions, with speed and headway.

    A crossing occurs when a vehicle's centre passes a detector between two consecutive frames. Its
    time is interpolated, in seconds from the start of the recording. Headway is the time since the
    previous crossing of that detector in the same lane.
    """
    detector_x = col("detector_x")
    previous_x = col("was_at")
    current_x = centre()
    frames_since_crossing = (current_x - detector_x) / (current_x - previous_x)
    crossings = materialise(
        with_track_window_columns(
            frames, {"was_at": lag_within_frames(centre())}, before=1
        )
        .withColumn("detector_x", explode(lit([float(x) for x in positions])))
        .filter((previous_x < detector_x) != (current_x < detector_x))
        .select(
            *VEHICLE_FRAME_KEY,
            "lane_id",
            "detector_x",
            ((col("frame") - frames_since_crossing) / FRAMES_PER_SECOND).alias(
                "passed_s"
            ),
            speed().alias("speed"),
        )
    )
    crossing_time = col("passed_s")
    order_by = [crossing_time, col("id"), col("frame")]
    previous_time = RunningAggregate(
        "earlier_s", "max", crossing_time, order_by, inclusive=False
    )
    with_previous = with_running_aggregates(
        crossings, ["recording_id", "lane_id", "detector_x"], previous_time
    )
    return with_previous.select(
        *crossings.columns, (crossing_time - col("earlier_s")).alias("headway_s")
    )


def vehicle_speed_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's time in view, top speed, average speed and average acceleration."""
    return summarise_trips(load_frames(spark, data_dir, "x_velocity", "x_acceleration"))


def assemble_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ordered trajectory record per vehicle, for replay and tools needing full tracks."""
    return concat_trajectory_pages(
        build_trajectory_pages(
            load_frames(spark, data_dir, "x", "y", "x_velocity", "ttc")
        )
    )


def lane_flow_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow, density and mean speed per lane, in cells of 10 seconds by 100 metres."""
    return compute_flow_metrics(
        load_frames(spark, data_dir, "x", "x_velocity", "ttc", "lane_id")
    )


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected time-space regions where a lane's mean speed is below 15 m/s."""
    return find_jams(lane_flow_density(spark, data_dir))


def detector_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute virtual detector crossings and headways, comparable with roadside induction loops."""
    return find_detector_crossings(
        load_frames(spark, data_dir, "x", "width", "x_velocity", "lane_id")
    )
