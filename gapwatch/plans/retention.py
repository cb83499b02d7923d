"""Retention: reduce old recordings to one summary per vehicle, keeping raw rows only for alerts."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gapwatch.functions.risk import DEFAULT_TOLERANCE, is_alert
from gapwatch.operators.joins import lookup_join
from gapwatch.plans.maintenance import loaded_tracks_table, store_tracks
from gapwatch.plans.scoring import compute_vehicle_risks
from gapwatch.schemas import (
    DOUBLE,
    LONG,
    SUMMARY_SCHEMA,
    VEHICLE_KEY,
    schema,
    column_types,
)
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import materialise, scratch_path, scratch_scope
from gapwatch.sources.tables import MergeTable, read_table, recording_bucket

HISTORY_SCHEMA = schema(recording_id=LONG, **column_types(SUMMARY_SCHEMA), risk=DOUBLE)
DEFAULT_RETENTION_CUTOFF = datetime(2024, 3, 8, tzinfo=timezone.utc)


def expire(
    spark: SparkSession,
    tracks_name: str,
    history_name: str,
    cut_off: datetime,
    tolerance: float,
) -> None:
    """Summarise recordings fully loaded before ``cut_off`` and delete non-alerting vehicles' rows.

    A vehicle's history row is written before its raw rows are deleted and is never recomputed, so
    the job is safe to rerun after any interruption. Only partitions with deletions are rewritten.
    """
    tracks = loaded_tracks_table(spark, tracks_name)
    history = MergeTable(spark, history_name, HISTORY_SCHEMA, recording_bucket())
    tracks.recover()
    history.recover()
    with scratch_scope(spark):
        last_loads = (
            tracks.read().groupBy("recording_id").agg(F.max("loaded_at").alias("last"))
        )
        expired = materialise(last_loads.filter(col("last") < cut_off).drop("last"))
        expired_rows = lookup_join(
            tracks.read_near(expired), expired, ["recording_id"], "left_semi"
        )
        risks = materialise(compute_vehicle_risks(expired_rows))
        new_history = risks.join(history.read_near(expired), VEHICLE_KEY, "left_anti")
        history.merge(
            materialise(new_history), lambda stored, new: stored.unionByName(new)
        )
        non_alerting = history.read_near(expired).filter(~is_alert(tolerance))
        keys_to_delete = materialise(
            risks.select(*VEHICLE_KEY).join(non_alerting, VEHICLE_KEY, "left_semi")
        )
        tracks.merge(
            keys_to_delete,
            lambda stored, keys: lookup_join(stored, keys, VEHICLE_KEY, "left_anti"),
        )


def expire_old_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a copy of the tracks and return each vehicle's history and row count."""
    tracks_name = scratch_path(spark)
    history_name = scratch_path(spark)
    tracks = store_tracks(load(spark, data_dir, "tracks"), tracks_name)
    expire(
        spark, tracks_name, history_name, DEFAULT_RETENTION_CUTOFF, DEFAULT_TOLERANCE
    )
    remaining_counts = (
        tracks.read().groupBy(*VEHICLE_KEY).agg(count("*").alias("rows_left"))
    )
    return (
        read_table(spark, history_name, HISTORY_SCHEMA)
        .select(
            *VEHICLE_KEY,
            lit(True).alias("expired"),
            *HISTORY_SCHEMA.names[len(VEHICLE_KEY) :]
        )
        .join(remaining_counts, VEHICLE_KEY, "full")
        .fillna({"expired": False, "rows_left": 0})
    )
