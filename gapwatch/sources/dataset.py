"""Loaders for a dataset directory, which has one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from gapwatch import schemas
from gapwatch.operators.frames import deduplicate_frames

TABLE_SCHEMAS = {
    "tracks": schemas.LOADED_TRACK_SCHEMA,
    "track_lines": schemas.TRACK_LINE_SCHEMA,
    "stored_summaries": schemas.SUMMARY_SCHEMA,
    "summary_messages": schemas.MESSAGE_SCHEMA,
    "risk_messages": schemas.MESSAGE_SCHEMA,
    "recordings": schemas.RECORDING_SCHEMA,
    "sites": schemas.SITE_SCHEMA,
    "vehicle_reviews": schemas.VERDICT_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_frames(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load tracks with the given columns, deduplicated to one valid row per vehicle and frame."""
    return deduplicate_frames(load(spark, data_dir, "tracks"), *columns)
