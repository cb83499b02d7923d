"""Repair tracking errors: dropouts, noise, incorrect leaders and trips split across several ids."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    last,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_add,
    try_divide,
    when,
    zeroifnull,
)

from gapwatch.functions.numeric import quantile_of_sorted
from gapwatch.operators.frames import (
    with_track_window_columns,
    lead_frame_gap,
    track_window,
)
from gapwatch.operators.graphs import find_roots
from gapwatch.operators.joins import salt_join_inputs, lookup_join
from gapwatch.operators.leaders import with_leaders
from gapwatch.schemas import (
    FRAMES_PER_SECOND,
    SCENE_KEY,
    VEHICLE_FRAME_KEY,
    VEHICLE_KEY,
)
from gapwatch.settings import max_group_rows
from gapwatch.sources.dataset import load_frames
from gapwatch.sources.scratch import materialise

INTERPOLATED_COLUMNS = ["x", "y", "x_velocity", "x_acceleration"]


def fill_gaps(frames: DataFrame, max_missing: int = FRAMES_PER_SECOND) -> DataFrame:
    """Linearly interpolate short gaps, forward-filling the lane and marking new rows ``filled``."""
    lead_cols = {
        "next": lead(struct(*INTERPOLATED_COLUMNS)).over(track_window()),
        "span": lead_frame_gap(),
    }
    step, span = col("step"), col("span")
    fill_count = when(span <= max_missing + 1, span - 1).otherwise(0)

    def interpolate(name: str) -> Column:
        start, end = col(name), col("next")[name]
        return (
            when(step == 0, start)
            .otherwise(start + (end - start) * step / span)
            .alias(name)
        )

    return (
        with_track_window_columns(frames, lead_cols, after=max_missing + 1)
        .withColumn("step", explode(sequence(lit(0), fill_count)))
        .select(
            *VEHICLE_KEY,
            (col("frame") + step).alias("frame"),
            *map(interpolate, INTERPOLATED_COLUMNS),
            "lane_id",
            (step > 0).alias("filled"),
        )
    )


def smooth_frames(frames: DataFrame, radius: int = 2) -> DataFrame:
    """Compute rolling median velocity, mean acceleration and position-derived velocity."""
    window = track_window().rangeBetween(-radius, radius)

    def compute_delta(name: str) -> Column:
        return last(name).over(window) - first(name).over(window)

    window_cols = {
        "velocities": sort_array(collect_list("x_velocity").over(window)),
        "smooth_acceleration": avg("x_acceleration").over(window),
        "implied_velocity": try_divide(
            FRAMES_PER_SECOND * compute_delta("x"), compute_delta("frame")
        ),
    }
    return with_track_window_columns(
        frames, window_cols, before=radius, after=radius
    ).select(
        *VEHICLE_FRAME_KEY,
        size("velocities").alias("window_rows"),
        quantile_of_sorted(col("velocities"), 0.5).alias("smooth_velocity"),
        "smooth_acceleration",
        "implied_velocity",
    )


def check_leaders(frames: DataFrame) -> DataFrame:
    """Derive leader, gap and TTC from positions, and flag whether the tracker's leader matches."""
    leader_matches = col("preceding_id") == zeroifnull("leader_id")
    return with_leaders(materialise(frames)).select(
        *VEHICLE_FRAME_KEY,
        "leader_id",
        "gap",
        "rebuilt_ttc",
        leader_matches.alias("leader_agrees"),
    )


def _find_continuations(
    fragments: DataFrame, max_gap: int, tolerance: float
) -> DataFrame:
    """Pair each fragment (``parent``) with those (``node``) starting near its predicted position.

    Each end point is extrapolated over the possible gaps and joined to a spatial grid of start
    points. Identical end or start points are deduplicated, as only the smallest id can be matched.
    """
    cell_size = 4 * tolerance

    def to_grid_cell(name: str, offset: float = 0.0) -> Column:
        return floor((col(name) + offset) / cell_size)

    def explode_nearby_cells(name: str) -> Column:
        return explode(
            sequence(to_grid_cell(name, -tolerance), to_grid_cell(name, tolerance))
        )

    def deduplicate_endpoints(endpoint_col: str, id_alias: str) -> DataFrame:
        return fragments.groupBy("recording_id", endpoint_col).agg(
            F.min("id").alias(id_alias)
        )

    starts = (
        deduplicate_endpoints("first", "node")
        .select("recording_id", "node", "first.*")
        .withColumns({"x_cell": to_grid_cell("x"), "y_cell": to_grid_cell("y")})
    )
    displacement = col("last.x_velocity") * col("gap") / FRAMES_PER_SECOND
    ends = (
        deduplicate_endpoints("last", "parent")
        .withColumn("gap", explode(sequence(lit(1), lit(max_gap))))
        .select(
            "recording_id",
            "parent",
            try_add("last.frame", "gap").alias("frame"),
            (col("last.x") + displacement).alias("expected_x"),
            col("last.y").alias("expected_y"),
        )
        .withColumn("x_cell", explode_nearby_cells("expected_x"))
        .withColumn("y_cell", explode_nearby_cells("expected_y"))
    )
    x_error = F.abs(col("x") - col("expected_x"))
    join_keys = [*SCENE_KEY, "x_cell", "y_cell"]
    row_limit = math.isqrt(max_group_rows(fragments.sparkSession))
    starts, ends = salt_join_inputs(
        materialise(starts), ends, join_keys, "node", row_limit
    )
    return (
        ends.join(starts, [*join_keys, "lane"])
        .filter(
            (x_error < tolerance) & (F.abs(col("y") - col("expected_y")) < tolerance)
        )
        .select("recording_id", "parent", "node", x_error.alias("error"))
    )


def stitch_fragments(
    frames: DataFrame, max_gap: int = 6, tolerance: float = 2.0
) -> DataFrame:
    """Stitch fragments into trips, giving each a ``trip_id``, ``piece`` and total ``pieces``.

    One fragment continues another if it starts at most ``max_gap`` frames later, within
    ``tolerance`` metres of the predicted position, and the two are mutual best matches.
    """
    fragments = materialise(
        frames.groupBy(*VEHICLE_KEY).agg(
            F.min(struct("frame", "x", "y")).alias("first"),
            F.max(struct("frame", "x", "y", "x_velocity")).alias("last"),
        )
    )
    candidates = _find_continuations(fragments, max_gap, tolerance)

    def find_best_matches(key_col: str, match_col: str) -> DataFrame:
        best_match = F.min(struct("error", match_col))[match_col]
        return candidates.groupBy("recording_id", key_col).agg(
            best_match.alias(match_col)
        )

    mutual_matches = find_best_matches("parent", "node").join(
        find_best_matches("node", "parent"), ["recording_id", "parent", "node"]
    )
    continuations = find_roots(mutual_matches, ["recording_id"]).select(
        "recording_id",
        col("node").alias("id"),
        col("root").alias("trip_id"),
        (col("depth") + 1).cast("int").alias("piece"),
    )
    trip_key = ["recording_id", "trip_id"]
    fragment_counts = continuations.groupBy(*trip_key).agg(
        F.max("piece").alias("pieces")
    )
    trip_fragments = fragments.join(continuations, VEHICLE_KEY, "left").withColumn(
        "trip_id", coalesce("trip_id", "id")
    )
    return (
        lookup_join(trip_fragments, materialise(fragment_counts), trip_key, "left")
        .select(*VEHICLE_KEY, "trip_id", "piece", "pieces")
        .fillna(1, ["piece", "pieces"])
    )


def fill_frame_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate trajectory gaps of up to one second."""
    return fill_gaps(load_frames(spark, data_dir, *INTERPOLATED_COLUMNS, "lane_id"))


def smooth_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth noise and spikes in velocity and acceleration, and derive velocity from positions."""
    return smooth_frames(
        load_frames(spark, data_dir, "x", "x_velocity", "x_acceleration")
    )


def rebuild_ttc_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each vehicle's leader, gap and TTC from positions to validate the tracker."""
    columns = ["x", "width", "x_velocity", "preceding_id", "lane_id"]
    return check_leaders(load_frames(spark, data_dir, *columns))


def stitch_broken_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct trips that the tracker split across several ids."""
    return stitch_fragments(load_frames(spark, data_dir, "x", "y", "x_velocity"))
