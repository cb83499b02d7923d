"""Risk scores and alerts from summaries. Batch and streaming jobs share the row-wise transforms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gapwatch.functions.risk import (
    DEFAULT_TOLERANCE,
    has_no_ttc,
    is_alert,
    is_scorable,
    risk_ratio_or_null,
    risk_ratio,
)
from gapwatch.operators.joins import lookup_join
from gapwatch.operators.running import rank_distinct_values
from gapwatch.plans.summary import summarise
from gapwatch.schemas import VEHICLE_KEY
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import materialise


def score(summaries: DataFrame) -> DataFrame:
    """Return one risk row per scorable summary, with absolute velocity and signed ``min_ttc``."""
    return summaries.filter(is_scorable()).select(
        "id",
        risk_ratio().alias("risk"),
        F.abs("average_velocity").alias("average_velocity"),
        "min_ttc",
    )


def select_alerts(
    risks: DataFrame, tolerance: float, *passthrough_cols: str
) -> DataFrame:
    """Return rows with risk strictly above ``tolerance``, using the alerts table schema."""
    return risks.filter(is_alert(tolerance)).select(
        col("id").cast("string"),
        "risk",
        col("average_velocity").alias("avg_vel"),
        "min_ttc",
        *passthrough_cols,
    )


def compute_vehicle_risks(
    tracks: DataFrame, *extra_aggs: Column, fits: bool = False
) -> DataFrame:
    """Compute the summary and ``risk`` per recording and id. Undefined risks are null."""
    return summarise(tracks, VEHICLE_KEY, *extra_aggs, fits=fits).withColumn(
        "risk", risk_ratio_or_null()
    )


def classify_outcomes(summaries: DataFrame, tolerance: float) -> DataFrame:
    """Label each summary with its streaming outcome: rejected, filtered, scored or alert."""
    outcome = (
        when(is_alert(tolerance), "alert")
        .when(is_scorable(), "scored")
        .when(col("average_velocity").isNotNull() & has_no_ttc(), "filtered")
        .otherwise("rejected")
    )
    return summaries.withColumn("risk", risk_ratio()).select(
        "id",
        outcome.alias("outcome"),
        "risk",
        F.abs("average_velocity").alias("speed"),
        "min_ttc",
    )


def rank_risks(summaries: DataFrame) -> DataFrame:
    """Return each id's maximum risk, descending rank and the percentage of ids at or below it."""
    risks = materialise(
        summaries.select("id", risk_ratio_or_null().alias("risk"))
        .filter(col("risk").isNotNull())
        .groupBy("id")
        .agg(F.max("risk").alias("risk"))
    )
    ranks = rank_distinct_values(risks, [], "risk").select(
        "risk",
        (col("size") - col("last_rank")).alias("risk_rank"),
        (100.0 * (col("last_rank") + 1) / col("size")).alias("risk_percent"),
    )
    ranked = lookup_join(risks, materialise(ranks), ["risk"])
    return ranked.select("id", "risk", "risk_rank", "risk_percent")


def tracks_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch alerts for ids whose speed is too high for their minimum time to collision."""
    return select_alerts(
        score(summarise(load(spark, data_dir, "tracks"))), DEFAULT_TOLERANCE
    )


def recording_vehicle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's summary and risk per recording, since recordings can reuse ids."""
    risks = compute_vehicle_risks(load(spark, data_dir, "tracks"))
    return risks.withColumn("alerted", is_alert(DEFAULT_TOLERANCE))


def backfill_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored summary's risk and the outcome the streaming jobs would produce."""
    return classify_outcomes(
        load(spark, data_dir, "stored_summaries"), DEFAULT_TOLERANCE
    )


def risk_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the unbounded risk ratio to a rank and percentile across all summarised vehicles."""
    return rank_risks(load(spark, data_dir, "stored_summaries"))
