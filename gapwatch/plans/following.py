"""Car-following analysis: follower-leader pairs, platoons and propagation of hard braking."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    log2,
    nullifzero,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from gapwatch.functions.motion import (
    is_braking_hard,
    is_gap_below,
    is_other_vehicle,
    speed,
)
from gapwatch.operators.frames import (
    with_track_window_columns,
    explode_frame_range,
    lag_within_frames,
)
from gapwatch.operators.graphs import find_roots
from gapwatch.operators.joins import lookup_join, split_by_size
from gapwatch.schemas import FRAMES_PER_SECOND, SCENE_KEY, VEHICLE_KEY
from gapwatch.settings import max_group_rows
from gapwatch.sources.dataset import load, load_frames
from gapwatch.sources.scratch import materialise

# Largest scene that is collected into a single array. Larger scenes are resolved with joins.
MAX_SCENE_ARRAY_SIZE = 128


def summarise_following_pairs(frames: DataFrame) -> DataFrame:
    """Aggregate duration, headway and maximum required braking per follower-leader pair.

    Required braking is the minimum deceleration that matches the leader's speed within the gap.
    """
    leaders = frames.select(
        *SCENE_KEY, col("id").alias("leader_id"), speed().alias("leader_speed")
    )
    closing_speed = speed() - col("leader_speed")
    gap = col("dhw")
    required_braking = when(
        (closing_speed > 0) & (gap > 0),
        try_divide(closing_speed * closing_speed, 2 * gap),
    )
    return (
        frames.filter(is_other_vehicle("preceding_id"))
        .withColumnRenamed("preceding_id", "leader_id")
        .join(leaders, [*SCENE_KEY, "leader_id"])
        .groupBy(*VEHICLE_KEY, "leader_id")
        .agg(
            count("*").alias("paired_frames"),
            F.min("frame").alias("first_frame"),
            F.max("frame").alias("last_frame"),
            avg(gap).alias("mean_dhw"),
            F.min(gap).alias("min_dhw"),
            zeroifnull(F.max(required_braking)).alias("max_needed_braking"),
        )
    )


def find_braking_onsets(
    frames: DataFrame, max_delay: int = 3 * FRAMES_PER_SECOND
) -> DataFrame:
    """Return each hard-braking onset, with the leader's latest onset as its ``trigger_frame``.

    The trigger must be 1 to ``max_delay`` frames earlier; without one the response time is null.
    """
    braking = frames.filter(is_braking_hard()).drop("x_velocity", "x_acceleration")
    onsets = materialise(
        with_track_window_columns(
            braking, {"is_onset": lag_within_frames("frame").isNull()}, before=1
        )
        .filter("is_onset")
        .drop("is_onset")
    )
    frame = col("frame")
    triggers = (
        onsets.select(
            "recording_id",
            col("id").alias("leader_id"),
            frame.alias("trigger_frame"),
            explode_frame_range("frame", 1, max_delay).alias("frame"),
        )
        .groupBy(*SCENE_KEY, "leader_id")
        .agg(F.max("trigger_frame").alias("trigger_frame"))
        .withColumnRenamed("leader_id", "preceding_id")
    )
    trigger_frame = when(is_other_vehicle("preceding_id"), col("trigger_frame"))
    return onsets.join(triggers, [*SCENE_KEY, "preceding_id"], "left").select(
        *onsets.columns,
        trigger_frame.alias("trigger_frame"),
        ((frame - trigger_frame) / FRAMES_PER_SECOND).alias("response_s"),
    )


def find_braking_waves(onsets: DataFrame) -> DataFrame:
    """Return one row per root (untriggered) onset, with the size and extent of its braking wave."""
    trigger = struct(
        col("preceding_id").alias("id"), col("trigger_frame").alias("frame")
    )
    nodes = onsets.withColumns({"node": struct("id", "frame"), "parent": trigger})
    roots = find_roots(nodes.filter(col("trigger_frame").isNotNull()), ["recording_id"])
    return (
        nodes.join(roots, ["recording_id", "node"], "left")
        .groupBy("recording_id", coalesce("root", "node").alias("root"))
        .agg(
            count("*").alias("onsets"),
            count_distinct("id").alias("vehicles"),
            zeroifnull(F.max("depth")).cast("int").alias("depth"),
            F.max("frame").alias("last_frame"),
        )
        .select("recording_id", "root.*", "onsets", "vehicles", "depth", "last_frame")
    )


def _resolve_platoons_with_arrays(vehicles: DataFrame) -> DataFrame:
    """Collect each scene into an array and resolve its platoons by pointer doubling.

    A pointer holds the array index of a vehicle's ancestor and the number of hops to it. Each
    iteration doubles the distance, so a pointer that has not reached a platoon head after the
    last iteration indicates a cycle.
    """

    def make_pointer(index: Column, depth: Column) -> Column:
        return struct(index.alias("place"), depth.alias("depth"))

    def init_pointer(edge: Column, index: Column) -> Column:
        leader_index = (array_position("ids", edge["parent"]) - 1).cast("int")
        return when(leader_index >= 0, make_pointer(leader_index, lit(1))).otherwise(
            make_pointer(index, lit(0))
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        def advance_pointer(pointer: Column) -> Column:
            next_pointer = pointers[pointer["place"]]
            return make_pointer(
                next_pointer["place"], pointer["depth"] + next_pointer["depth"]
            )

        return transform(pointers, advance_pointer)

    def build_members(pointers: Column) -> Column:
        def build_member(vehicle_id: Column, pointer: Column) -> Column:
            has_head = pointers[pointer["place"]]["depth"] == 0
            return struct(
                vehicle_id.alias("id"),
                when(has_head, col("ids")[pointer["place"]]).alias("head_id"),
                when(has_head, pointer["depth"]).alias("depth"),
            )

        return zip_with("ids", pointers, build_member)

    iterations = array_repeat(lit(0), ceil(log2(array_size("ids"))).cast("int"))
    members = aggregate(
        iterations, transform("links", init_pointer), double_pointers, build_members
    )
    platoon_window = Window.partitionBy("frame", "recording_id", "head_id")
    return (
        vehicles.repartition(*SCENE_KEY)
        .groupBy("frame", "recording_id")
        .agg(collect_list(struct("node", "parent")).alias("links"))
        .withColumn("ids", col("links.node"))
        .select(*SCENE_KEY, inline(members))
        .withColumn("platoon_size", nullifzero(count("head_id").over(platoon_window)))
    )


def _resolve_platoons_with_joins(vehicles: DataFrame) -> DataFrame:
    valid_parents = vehicles.select(*SCENE_KEY, col("node").alias("parent"))
    edges = lookup_join(
        vehicles.dropna(), valid_parents, [*SCENE_KEY, "parent"], "left_semi"
    )
    followers = find_roots(edges, SCENE_KEY)
    heads = vehicles.join(followers, [*SCENE_KEY, "node"], "left_anti")
    members = followers.union(heads.select(*SCENE_KEY, "node", "node", lit(0)))
    has_head = col("root").isNotNull()
    platoon_key = [*SCENE_KEY, "root"]
    sizes = (
        members.filter(has_head)
        .groupBy(*platoon_key)
        .agg(count("*").alias("platoon_size"))
    )
    return (
        lookup_join(members.filter(has_head), materialise(sizes), platoon_key)
        .unionByName(members.filter(~has_head), allowMissingColumns=True)
        .select(
            *SCENE_KEY,
            col("node").alias("id"),
            col("root").alias("head_id"),
            col("depth").cast("int"),
            "platoon_size",
        )
    )


def find_platoons(
    frames: DataFrame, max_thw: float = 3.0, tracks: DataFrame | None = None
) -> DataFrame:
    """Return each row's platoon head, depth (hops to the head) and platoon size.

    All three are null if the tracker's leader references lead into a cycle. If ``frames`` is not
    materialised, pass the source ``tracks``, where oversized scenes are cheaper to detect.
    """
    is_following = (col("preceding_id") != 0) & is_gap_below("thw", max_thw)
    leader_id = when(is_following, col("preceding_id"))
    vehicles = frames.select(
        *SCENE_KEY, col("id").alias("node"), leader_id.alias("parent")
    )
    max_scene_rows = min(MAX_SCENE_ARRAY_SIZE, max_group_rows(frames.sparkSession))
    regular_scenes, oversized_scenes = split_by_size(
        vehicles, SCENE_KEY, max_scene_rows, counted=tracks
    )
    platoons = _resolve_platoons_with_arrays(regular_scenes)
    if oversized_scenes is None:
        return platoons
    return platoons.unionByName(
        _resolve_platoons_with_joins(materialise(oversized_scenes))
    )


def car_following_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duration, headway and maximum required braking per follower-leader pair."""
    return summarise_following_pairs(
        load_frames(spark, data_dir, "x_velocity", "dhw", "preceding_id")
    )


def braking_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hard-braking onset with the response time since the leader began braking."""
    columns = ["x_velocity", "x_acceleration", "ttc", "preceding_id"]
    return find_braking_onsets(load_frames(spark, data_dir, *columns))


def braking_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicle that started each hard-braking wave and how far the wave propagated."""
    return find_braking_waves(braking_response_times(spark, data_dir))


def platoon_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's platoon per frame, with the platoon head and the vehicle's position."""
    frames = load_frames(spark, data_dir, "thw", "preceding_id")
    return find_platoons(frames, tracks=load(spark, data_dir, "tracks"))
