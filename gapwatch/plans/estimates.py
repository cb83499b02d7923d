"""Approximate metrics from bounded, mergeable aggregates, for when an exact sort is too costly."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)
from pyspark.sql.types import BinaryType

from gapwatch.functions.clock import utc_date
from gapwatch.functions.fences import QUARTILES, fence_columns
from gapwatch.functions.numeric import is_finite
from gapwatch.functions.risk import DEFAULT_TOLERANCE, is_alert
from gapwatch.operators.totals import aggregate_to_rows
from gapwatch.plans.messages import decode_valid_risks
from gapwatch.schemas import DATE, LONG, schema
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import materialise, scratch_path
from gapwatch.sources.tables import Table

DAILY_SKETCH_SCHEMA = schema(
    deliveries=LONG, vehicle_sketch=BinaryType(), arrival_day=DATE
)
# 2**14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_fences(tracks: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate the quartiles and outlier fences of each id's finite TTC values in a single pass."""
    quartiles = percentile_approx(
        "ttc", list(QUARTILES.values()), round(1 / relative_error)
    )
    quartile_columns = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        tracks.filter(is_finite("ttc"))
        .groupBy("id")
        .agg(count("*").alias("readings"), quartiles.alias("quartiles"))
        .select("id", "readings", *quartile_columns)
        .withColumns(fence_columns())
    )


def store_daily_sketches(
    risk_messages: DataFrame, sketch_name: str, tolerance: float
) -> Table:
    """Write one HLL sketch of alerted ids per arrival day, overwriting those days' partitions.

    The messages must cover whole days. Other partitions are preserved, so this can run
    incrementally each day.
    """
    table = Table(
        risk_messages.sparkSession, sketch_name, DAILY_SKETCH_SCHEMA, ["arrival_day"]
    )
    table.replace_partitions(
        decode_valid_risks(risk_messages)
        .filter(is_alert(tolerance))
        .groupBy(utc_date("arrived_at").alias("arrival_day"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg("id", SKETCH_BITS).alias("vehicle_sketch"),
        )
    )
    return table


def count_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct alerted vehicles.

    The unpartitioned window holds only one row per calendar day.
    """
    cumulative_sketch = hll_union_agg("vehicle_sketch").over(
        Window.orderBy("arrival_day")
    )
    return sketches.select(
        "arrival_day",
        "deliveries",
        hll_sketch_estimate("vehicle_sketch").alias("vehicles"),
        hll_sketch_estimate(cumulative_sketch).alias("vehicles_to_date"),
    )


def find_heavy_hitters(tracks: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the ids that account for at least ``min_share`` of all rows.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    total_rows = tracks.count()
    return (
        tracks.groupBy("id")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") / max(total_rows, 1) >= min_share)
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )


def suggest_tolerances(
    risk_messages: DataFrame,
    alert_shares: Sequence[float] = (0.001, 0.01, 0.05, 0.1, 0.25),
    relative_error: float = 0.0001,
) -> DataFrame:
    """Estimate the risk tolerance for each target alert share, with its exact alert count."""
    risks = materialise(
        decode_valid_risks(risk_messages).filter(is_finite("risk")).select("risk")
    )
    tolerances = risks.approxQuantile(
        "risk", [1 - share for share in alert_shares], relative_error
    )
    aggregations = (
        {
            "alert_share": lit(share),
            "risk_tolerance": lit(tolerance).cast("double"),
            "messages": count("*"),
            "alerts": count_if(col("risk") > lit(tolerance)),
        }
        for share, tolerance in zip_longest(alert_shares, tolerances)
    )
    return aggregate_to_rows(risks, aggregations).filter(col("messages") > 0)


def approx_ttc_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each id's TTC quartiles and outlier fences in bounded memory."""
    return estimate_fences(load(spark, data_dir, "tracks"))


def approx_alerted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct alerted vehicles from stored daily sketches."""
    messages = load(spark, data_dir, "risk_messages")
    sketch_table = store_daily_sketches(
        messages, scratch_path(spark), DEFAULT_TOLERANCE
    )
    return count_from_sketches(sketch_table.read())


def heavy_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or stuck ids that account for at least 0.5% of all track rows."""
    return find_heavy_hitters(load(spark, data_dir, "tracks"))


def calibrate_risk_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk tolerances at which target shares of risk messages raise alerts."""
    return suggest_tolerances(load(spark, data_dir, "risk_messages"))
