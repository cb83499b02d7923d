"""Table maintenance: compaction, incremental loads and archiving."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
)

from gapwatch.functions.clock import utc_date
from gapwatch.functions.csv_lines import parse_valid_tracks
from gapwatch.operators.frames import deduplicate_frames
from gapwatch.operators.joins import lookup_join
from gapwatch.plans.summary import summarise, summary_table
from gapwatch.schemas import (
    DATE,
    LOADED_TRACK_SCHEMA,
    LONG,
    VEHICLE_FRAME_KEY,
    VEHICLE_KEY,
    schema,
    column_types,
)
from gapwatch.settings import max_group_rows
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import (
    materialise,
    materialise_with_metrics,
    scratch_path,
    scratch_scope,
)
from gapwatch.sources.tables import MergeTable, Table, recording_bucket

ARCHIVE_PARTITION_COLUMNS = ["site_id", "start_day"]
ARCHIVED_TRACK_SCHEMA = schema(
    **column_types(LOADED_TRACK_SCHEMA), site_id=LONG, start_day=DATE
)


def loaded_tracks_table(spark: SparkSession, name: str) -> MergeTable:
    """Return a tracks table bucketed by recording, so a merge rewrites only affected buckets."""
    return MergeTable(spark, name, LOADED_TRACK_SCHEMA, recording_bucket())


def store_tracks(tracks: DataFrame, target_name: str) -> MergeTable:
    """Copy loaded tracks into a table that later deliveries can be merged into."""
    table = loaded_tracks_table(tracks.sparkSession, target_name)
    table.replace(tracks)
    return table


def store_summaries(summaries: DataFrame, target_name: str) -> MergeTable:
    """Copy summaries into a table that supports incremental refresh, like the batch job's table."""
    table = summary_table(summaries.sparkSession, target_name)
    table.replace(summaries)
    return table


def compact(tracks: DataFrame, compacted_name: str) -> Table:
    """Overwrite a separate table with the latest valid row per vehicle and frame."""
    table = Table(tracks.sparkSession, compacted_name, LOADED_TRACK_SCHEMA)
    table.replace(deduplicate_frames(tracks))
    return table


def _get_latest_deliveries(lines: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy(*VEHICLE_FRAME_KEY).orderBy(
        desc("delivered_at"), desc("file_name"), desc("line_no")
    )
    return (
        parse_valid_tracks(lines)
        .withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .withColumnRenamed("delivered_at", "loaded_at")
        .select(*LOADED_TRACK_SCHEMA.names)
    )


def _merge_deliveries(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Resolve merge conflicts using only keys and timestamps, to avoid shuffling wide rows.

    The same pass counts conflicts and skewed keys to choose the join strategy for the wide rows.
    """
    timestamps = stored.select(
        *VEHICLE_FRAME_KEY, col("loaded_at").alias("stored_at")
    ).unionByName(
        delivered.select(*VEHICLE_FRAME_KEY, "loaded_at"), allowMissingColumns=True
    )
    key_flags = timestamps.groupBy(*VEHICLE_FRAME_KEY).agg(
        (F.max("loaded_at") > F.max("stored_at")).alias("is_newer"),
        (count("*") > max_group_rows(stored.sparkSession)).alias("is_oversized"),
    )
    is_newer = col("is_newer")
    is_oversized = col("is_oversized")
    conflicts, counts = materialise_with_metrics(
        key_flags.filter(is_newer.isNotNull() | is_oversized),
        corrected=count_if(is_newer),
        outdated=count_if(~is_newer),
        oversized=count_if(is_oversized),
    )

    def drop_stale_rows(df: DataFrame, is_stale: Column, key_count: int) -> DataFrame:
        stale_keys = conflicts.filter(is_stale).select(*VEHICLE_FRAME_KEY)
        return lookup_join(
            df,
            stale_keys,
            VEHICLE_FRAME_KEY,
            "left_anti",
            key_count,
            fits=counts["oversized"] == 0,
        )

    return drop_stale_rows(stored, is_newer, counts["corrected"]).unionByName(
        drop_stale_rows(delivered, ~is_newer, counts["outdated"])
    )


def merge_deliveries(lines: DataFrame, tracks_name: str) -> None:
    """Idempotently upsert delivered CSV lines into a stored tracks table.

    The latest valid line per vehicle and frame is used. It is inserted if the frame is new,
    and replaces the existing rows if it was delivered after all of them were loaded.
    """
    table = loaded_tracks_table(lines.sparkSession, tracks_name)
    with scratch_scope(lines.sparkSession):
        table.merge(_get_latest_deliveries(lines), _merge_deliveries, costly=True)


def refresh_summaries(
    lines: DataFrame, tracks: DataFrame, summary_name: str
) -> DataFrame:
    """Recompute summaries for the ids in the delivered lines, from their existing and new rows.

    Other summaries are unchanged. Returns the affected ids, each with its ``change_kind``:
    ``updated`` or ``inserted``.
    """
    table = summary_table(lines.sparkSession, summary_name)
    table.recover()
    input_columns = ["id", "ttc", "x_velocity", "x_acceleration"]
    delivered = materialise(parse_valid_tracks(lines).select(*input_columns))
    delivered_ids = delivered.select("id").distinct()
    existing_ids = table.read_near(delivered).select(
        "id", lit("updated").alias("change_kind")
    )
    changes = materialise(
        delivered_ids.join(existing_ids.distinct(), "id", "left").fillna("inserted")
    )
    affected_ids = changes.select("id")
    history = lookup_join(
        tracks.select(*input_columns), affected_ids, ["id"], "left_semi"
    )
    table.upsert(affected_ids, summarise(history.unionByName(delivered)))
    return changes


def archive(tracks: DataFrame, recordings: DataFrame, archive_name: str) -> Table:
    """Write tracks partitioned by site and UTC start day, overwriting only those partitions.

    Rows of recordings with an unknown site or start time go into the null partitions.
    """
    partition_lookup = recordings.select(
        "recording_id", "site_id", utc_date("started_at").alias("start_day")
    )
    table = Table(
        tracks.sparkSession,
        archive_name,
        ARCHIVED_TRACK_SCHEMA,
        ARCHIVE_PARTITION_COLUMNS,
    )
    table.replace_partitions(
        lookup_join(tracks, partition_lookup, ["recording_id"], "left")
    )
    return table


def summarise_archive_partitions(archived_tracks: DataFrame) -> DataFrame:
    """Return row, recording and vehicle counts and the latest load time per archive partition."""
    aggregations = [
        F.sum("total_rows").alias("total_rows"),
        F.max("loaded_at").alias("loaded_at"),
    ]
    return (
        archived_tracks.withColumn("total_rows", lit(1))
        .groupBy(*ARCHIVE_PARTITION_COLUMNS, *VEHICLE_KEY)
        .agg(*aggregations)
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(
            F.sum("total_rows").alias("total_rows"),
            count_distinct("recording_id").alias("recordings"),
            count("*").alias("vehicles"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def compact_track_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tracks into a new table with one valid row per vehicle and frame."""
    return compact(load(spark, data_dir, "tracks"), scratch_path(spark)).read()


def merge_track_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending files, including corrections, into a copy of the tracks table."""
    table_path = scratch_path(spark)
    table = store_tracks(load(spark, data_dir, "tracks"), table_path)
    merge_deliveries(load(spark, data_dir, "track_lines"), table_path)
    return table.read()


def upsert_vehicle_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert summaries for the vehicles in the pending files into a copy of the summary table."""
    table_path = scratch_path(spark)
    table = store_summaries(load(spark, data_dir, "stored_summaries"), table_path)
    lines = load(spark, data_dir, "track_lines")
    tracks = load(spark, data_dir, "tracks")
    changes = refresh_summaries(lines, tracks, table_path)
    return lookup_join(table.read(), changes, ["id"], "left").fillna(
        "untouched", "change_kind"
    )


def archive_tracks_by_site_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the tracks partitioned by site and day, and summarise each partition."""
    tracks = load(spark, data_dir, "tracks")
    recordings = load(spark, data_dir, "recordings")
    return summarise_archive_partitions(
        archive(tracks, recordings, scratch_path(spark)).read()
    )
