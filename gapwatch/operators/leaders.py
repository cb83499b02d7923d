"""Identify the vehicle directly ahead of each vehicle, using positions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, struct, try_divide, when

from gapwatch.functions.motion import centre, direction
from gapwatch.operators.joins import lookup_join, split_by_size
from gapwatch.operators.running import rank_distinct_values
from gapwatch.schemas import SCENE_KEY
from gapwatch.sources.scratch import materialise

LANE_KEY = ["frame", "recording_id", "lane_id"]
_POSITION_KEY = [*LANE_KEY, "centre"]


def _min_id_vehicle() -> Column:
    return F.min(struct("id", "centre", "width", "x_velocity"))


def _adjacent_by_window(df: DataFrame) -> DataFrame:
    position_window = Window.partitionBy(*LANE_KEY).orderBy("spot")
    return (
        df.withColumn(
            "spot", dense_rank().over(Window.partitionBy(*LANE_KEY).orderBy("centre"))
        )
        .withColumn("above", _min_id_vehicle().over(position_window.rangeBetween(1, 1)))
        .withColumn(
            "below", _min_id_vehicle().over(position_window.rangeBetween(-1, -1))
        )
        .drop("spot")
    )


def _adjacent_by_rank(df: DataFrame) -> DataFrame:
    vehicles = df.groupBy(*_POSITION_KEY).agg(_min_id_vehicle().alias("occupant"))
    ranked = materialise(
        rank_distinct_values(df, LANE_KEY, "centre").join(vehicles, _POSITION_KEY)
    )
    vehicle = col("occupant")
    above = ranked.select(
        *LANE_KEY, (ranked.first_rank - 1).alias("last_rank"), vehicle.alias("above")
    )
    below = ranked.select(
        *LANE_KEY, (ranked.last_rank + 1).alias("first_rank"), vehicle.alias("below")
    )
    adjacent = (
        ranked.join(above, [*LANE_KEY, "last_rank"], "left")
        .join(below, [*LANE_KEY, "first_rank"], "left")
        .select(*_POSITION_KEY, "above", "below")
    )
    return lookup_join(df, materialise(adjacent), _POSITION_KEY)


def with_leaders(frames: DataFrame, fits: bool = False) -> DataFrame:
    """Add ``leader_id``, the bounding box ``gap`` and ``rebuilt_ttc``; all null without a leader.

    The leader has the nearest centre strictly ahead in the same frame and lane, with ties broken
    by smallest id. The gap is negative if the boxes overlap. TTC is null for equal velocities.
    Set ``fits`` to read the input only once when every frame is known to fit in a task.
    """
    with_centre = frames.withColumn("centre", centre())
    small_df, large_df = (
        (with_centre, None) if fits else split_by_size(with_centre, SCENE_KEY)
    )
    adjacent = _adjacent_by_window(small_df)
    if large_df is not None:
        adjacent = adjacent.unionByName(_adjacent_by_rank(materialise(large_df)))
    leader = when(direction() > 0, col("above")).otherwise(col("below"))
    gap = F.abs(leader["centre"] - col("centre")) - (leader["width"] + col("width")) / 2
    closing_speed = direction() * (col("x_velocity") - leader["x_velocity"])
    return adjacent.select(
        *frames.columns,
        leader["id"].alias("leader_id"),
        gap.alias("gap"),
        try_divide(gap, closing_speed).alias("rebuilt_ttc"),
    )
