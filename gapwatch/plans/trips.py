"""Surrogate trip ids to replace vehicle ids, which fleets share and recordings reuse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from gapwatch.operators.frames import (
    with_track_window_columns,
    lead_frame_gap,
    deduplicate_frames,
    lag_within_frames,
)
from gapwatch.operators.joins import lookup_join
from gapwatch.operators.running import (
    RunningAggregate,
    with_distributed_running_aggregates,
    with_running_aggregates,
)
from gapwatch.schemas import (
    FRAMES_PER_SECOND,
    LOADED_TRACK_SCHEMA,
    LONG,
    NEIGHBOUR_COLUMNS,
    VEHICLE_FRAME_KEY,
    VEHICLE_KEY,
    schema,
)
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import materialise, scratch_path, scratch_scope
from gapwatch.sources.tables import Table

TRIP_SCHEMA = schema(
    trip_id=LONG, recording_id=LONG, id=LONG, first_frame=LONG, last_frame=LONG
)
MAX_MISSING_FRAMES = FRAMES_PER_SECOND
# Look up trips in 64-frame buckets to bound the number of rows and trips per join key.
_FRAME_BUCKET_BITS = 6


def sessionise_trips(frames: DataFrame) -> DataFrame:
    """Split each vehicle's frames into trips wherever more than one second of frames is missing.

    Return ``TRIP_SCHEMA`` rows, numbered from 1 in order of recording, first frame and id.
    """
    max_gap = MAX_MISSING_FRAMES + 1
    boundary_flags = {
        "starts": lag_within_frames("frame", within=max_gap).isNull(),
        "ends": coalesce(lead_frame_gap() > max_gap, lit(True)),
    }
    flagged = with_track_window_columns(
        frames.select(*VEHICLE_FRAME_KEY), boundary_flags, before=max_gap, after=max_gap
    )
    first_frame = RunningAggregate(
        "first_frame", "max", when(col("starts"), col("frame")), [col("frame")]
    )
    trips = (
        with_running_aggregates(
            materialise(flagged.filter("starts OR ends")), VEHICLE_KEY, first_frame
        )
        .filter("ends")
        .withColumnRenamed("frame", "last_frame")
    )
    order_by = [col(name) for name in ("recording_id", "first_frame", "id")]
    return with_distributed_running_aggregates(
        trips, [], RunningAggregate("trip_id", "sum", lit(1), order_by)
    ).select(*TRIP_SCHEMA.names)


def _frame_bucket(frame_column: str) -> Column:
    return shiftright(frame_column, _FRAME_BUCKET_BITS)


def with_trip_ids(frames: DataFrame, trips: DataFrame) -> DataFrame:
    """Replace the vehicle and neighbour ids in materialised frames with their trip ids.

    A neighbour id becomes 0 if none of its trips covers the frame. Referenced trips are collected
    per vehicle and bucket from a narrow projection, so the frames need one join instead of nine.
    """
    bucketed = frames.withColumn("page", _frame_bucket("frame"))
    join_key = [*VEHICLE_KEY, "page"]
    trip_buckets = trips.select(
        "recording_id",
        col("id").alias("named"),
        explode(
            sequence(_frame_bucket("first_frame"), _frame_bucket("last_frame"))
        ).alias("page"),
        struct("id", "first_frame", "last_frame", "trip_id").alias("trip"),
    )
    trip_lookup = (
        bucketed.select(
            *join_key,
            explode(array_distinct(array("id", *NEIGHBOUR_COLUMNS))).alias("named")
        )
        .distinct()
        .join(trip_buckets, ["recording_id", "named", "page"])
        .groupBy(*join_key)
        .agg(collect_list("trip").alias("trips"))
    )

    def find_trip_id(vehicle_id: Column) -> Column:
        def is_match(trip: Column) -> Column:
            return (trip.id == vehicle_id) & col("frame").between(
                trip.first_frame, trip.last_frame
            )

        return zeroifnull(get(F.filter("trips", is_match), 0).trip_id)

    neighbour_trip_ids = {
        name: find_trip_id(when(col(name) != 0, col(name)))
        for name in NEIGHBOUR_COLUMNS
    }
    remapped = bucketed.join(trip_lookup, join_key).withColumns(
        {"id": find_trip_id(col("id")), **neighbour_trip_ids}
    )
    return remapped.select(*frames.columns)


def store_trips(
    tracks: DataFrame, target_name: str, trips_name: str
) -> tuple[Table, Table]:
    """Write deduplicated tracks with trip ids, and a table mapping those to the original ids."""
    spark = tracks.sparkSession
    target = Table(spark, target_name, LOADED_TRACK_SCHEMA)
    trips = Table(spark, trips_name, TRIP_SCHEMA)
    with scratch_scope(spark):
        frames = materialise(deduplicate_frames(tracks))
        trips.replace(sessionise_trips(frames))
        target.replace(with_trip_ids(frames, trips.read()))
    return target, trips


def assign_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trip ids, unique across recordings, to each frame's vehicle and its neighbours."""
    table_paths = scratch_path(spark), scratch_path(spark)
    target, trips = store_trips(load(spark, data_dir, "tracks"), *table_paths)
    remapped = target.read().withColumnRenamed("id", "trip_id")
    with_original_ids = lookup_join(
        remapped, trips.read().select("trip_id", "id"), ["trip_id"]
    )
    return with_original_ids.select(*VEHICLE_FRAME_KEY, "trip_id", *NEIGHBOUR_COLUMNS)
