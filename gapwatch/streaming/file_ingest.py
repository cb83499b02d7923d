"""Continuous ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when
from pyspark.sql.streaming import StreamingQuery

from gapwatch.functions.csv_lines import with_track_fields
from gapwatch.schemas import LONG, STRING, TRACK_SCHEMA, schema
from gapwatch.sources.replay import replay_files
from gapwatch.sources.scratch import scratch_path
from gapwatch.sources.tables import Table, read_table
from gapwatch.sources.text_files import stream_lines
from gapwatch.streaming.runner import start_foreach_batch

FILE_STATS = schema(
    file_name=STRING, total_lines=LONG, accepted=LONG, rejected=LONG, vehicles=LONG
)


def aggregate_file_stats(parsed_lines: DataFrame) -> DataFrame:
    """Return one row of ingestion stats per file, including files with no valid lines."""
    is_valid = col("valid")
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        count_if(is_valid).alias("accepted"),
        count_if(~is_valid).alias("rejected"),
        count_distinct(when(is_valid, col("id"))).alias("vehicles"),
    )


def start_file_ingest(
    spark: SparkSession,
    landing_path: str,
    tracks_name: str,
    ledger_name: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each new file's valid lines to the tracks table exactly once, and record its stats."""
    tracks = Table(spark, tracks_name, TRACK_SCHEMA)
    file_stats = Table(spark, ledger_name, FILE_STATS)
    tracks.create()
    file_stats.create()

    def ingest_batch(batch: DataFrame, change_id: str) -> None:
        tracks.append(batch.filter("valid"), change_id)
        file_stats.append(aggregate_file_stats(batch), change_id)

    parsed = with_track_fields(stream_lines(spark, landing_path)).drop("line")
    return start_foreach_batch(parsed, ingest_batch, checkpoint, interval)


def stream_ingest_track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CSV files through the ingest job, with a restart, and return per-file stats."""
    tracks_path = scratch_path(spark)
    file_stats_path = scratch_path(spark)
    replay_files(spark, data_dir, start_file_ingest, tracks_path, file_stats_path)
    return read_table(spark, file_stats_path, FILE_STATS)
