"""Manoeuvre detection: lane changes, cut-ins and overtakes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, when

from gapwatch.functions.motion import (
    centre,
    direction,
    forward_acceleration,
    is_gap_below,
    is_other_vehicle,
    positive_ttc,
    speed,
)
from gapwatch.operators.frames import (
    with_track_window_columns,
    explode_frame_range,
    lag_within_frames,
)
from gapwatch.operators.joins import split_by_size
from gapwatch.operators.proximity import Axis, find_overlapping_pairs
from gapwatch.schemas import FRAMES_PER_SECOND, SCENE_KEY, VEHICLE_FRAME_KEY
from gapwatch.sources.dataset import load, load_frames
from gapwatch.sources.scratch import materialise

# Across a longer tracking gap, the timing and number of lane changes cannot be determined.
MAX_LANE_CHANGE_GAP = FRAMES_PER_SECOND


def _first_rows_in_new_lane(frames: DataFrame) -> DataFrame:
    lag_columns = {
        "from_lane": lag_within_frames("lane_id", within=MAX_LANE_CHANGE_GAP),
        "ttc_before": lag_within_frames("ttc", within=MAX_LANE_CHANGE_GAP),
    }
    lagged_frames = with_track_window_columns(
        frames, lag_columns, before=MAX_LANE_CHANGE_GAP
    )
    return lagged_frames.filter(col("from_lane") != col("lane_id"))


def find_lane_changes(frames: DataFrame) -> DataFrame:
    """Return one row per lane change, at the first frame in the new lane."""
    return _first_rows_in_new_lane(frames).select(
        *VEHICLE_FRAME_KEY,
        "from_lane",
        col("lane_id").alias("to_lane"),
        speed().alias("speed"),
        "ttc_before",
        col("ttc").alias("ttc_after"),
    )


def find_cut_ins(
    frames: DataFrame,
    max_thw: float = 2.0,
    lookahead_frames: int = 3 * FRAMES_PER_SECOND,
) -> DataFrame:
    """Find lane changes close ahead of a follower, with its subsequent min TTC and max braking."""
    candidates = (
        _first_rows_in_new_lane(frames)
        .filter(is_other_vehicle("following_id"))
        .select(
            *VEHICLE_FRAME_KEY,
            col("following_id").alias("follower_id"),
            explode_frame_range("frame", 0, lookahead_frames).alias("seen_at"),
        )
    )
    followers = frames.withColumnsRenamed({"id": "follower_id", "frame": "seen_at"})
    is_cut_in = (
        (col("seen_at") == col("frame"))
        & (col("preceding_id") == col("id"))
        & is_gap_below("thw", max_thw)
    )
    return (
        candidates.join(followers, ["recording_id", "follower_id", "seen_at"])
        .groupBy(*VEHICLE_FRAME_KEY, "follower_id")
        .agg(
            F.max(when(is_cut_in, col("thw"))).alias("follower_thw"),
            F.min(positive_ttc()).alias("follower_min_ttc"),
            greatest(lit(0.0), F.max(-forward_acceleration())).alias(
                "follower_max_braking"
            ),
        )
        .filter(col("follower_thw").isNotNull())
    )


def _compute_movements(frames: DataFrame) -> DataFrame:
    """Return each moving vehicle's previous-frame (``before``) and current (``now``) position.

    Positions increase in the direction of travel.
    """
    positions = frames.select(
        *VEHICLE_FRAME_KEY, "lane_id", "x_velocity", centre().alias("is_at")
    )
    return (
        with_track_window_columns(
            positions, {"was_at": lag_within_frames("is_at")}, before=1
        )
        .filter(col("was_at").isNotNull() & (col("x_velocity") != 0))
        .select(
            *VEHICLE_FRAME_KEY,
            "lane_id",
            direction().alias("direction"),
            speed().alias("speed"),
            (direction() * col("was_at")).alias("before"),
            (direction() * col("is_at")).alias("now"),
        )
    )


def _filter_overtake_candidates(movements: DataFrame) -> DataFrame:
    """Keep vehicles that pass, or are passed by, another in the same scene and direction."""
    scene_window = Window.partitionBy(*SCENE_KEY, "direction")
    is_passing = F.min("now").over(scene_window.orderBy(desc("before"))) < col("now")
    is_passed = F.max("now").over(scene_window.orderBy("before")) > col("now")
    return (
        movements.withColumn("swaps", is_passing | is_passed)
        .filter("swaps")
        .drop("swaps")
    )


def find_overtakes(frames: DataFrame, tracks: DataFrame | None = None) -> DataFrame:
    """Find each frame where a vehicle passes one travelling in the same direction in another lane.

    Few vehicles change order between consecutive frames, so only those are materialised for
    pairing, along with all rows of scenes too large to sort in one task. Two candidates are
    compared only if the intervals they travelled overlap. If ``frames`` is not materialised,
    pass the source ``tracks``, where oversized scenes are cheaper to detect.
    """
    regular_scenes, oversized_scenes = split_by_size(
        _compute_movements(frames), SCENE_KEY, counted=tracks or frames
    )
    candidates = _filter_overtake_candidates(regular_scenes)
    if oversized_scenes is not None:
        candidates = candidates.unionByName(oversized_scenes)
    movements = materialise(candidates).withColumns(
        {"low": least("before", "now"), "high": greatest("before", "now")}
    )

    def select_vehicle(condition: Column) -> Column:
        return when(condition, col("a")).otherwise(col("b"))

    a_leads = col("a.now") > col("b.now")
    ahead = select_vehicle(a_leads)
    behind = select_vehicle(~a_leads)
    return (
        find_overlapping_pairs(
            movements, [*SCENE_KEY, "direction"], [Axis("low", "high", cell_size=16.0)]
        )
        .filter((ahead["now"] > behind["now"]) & (ahead["before"] <= behind["before"]))
        .filter(ahead["lane_id"] != behind["lane_id"])
        .select(
            "recording_id",
            ahead["id"].alias("id"),
            behind["id"].alias("passed_id"),
            "frame",
            ahead["lane_id"].alias("lane_id"),
            behind["lane_id"].alias("passed_lane_id"),
            (ahead["speed"] - behind["speed"]).alias("speed_difference"),
        )
    )


def lane_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane change with the speed and the time to collision before and after it."""
    return find_lane_changes(
        load_frames(spark, data_dir, "x_velocity", "ttc", "lane_id")
    )


def cut_in_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lane changes close in front of another vehicle, with their effect on that vehicle."""
    motion_columns = ["x_velocity", "x_acceleration", "thw", "ttc"]
    id_columns = ["preceding_id", "following_id", "lane_id"]
    return find_cut_ins(load_frames(spark, data_dir, *motion_columns, *id_columns))


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overtake with the speed difference between the two vehicles."""
    frames = load_frames(spark, data_dir, "x", "width", "x_velocity", "lane_id")
    return find_overtakes(frames, tracks=load(spark, data_dir, "tracks"))
