"""Day-over-day distribution drift detection for the measures on the risk topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sqrt, try_divide

from gapwatch.functions.clock import utc_date
from gapwatch.functions.numeric import is_finite
from gapwatch.operators.joins import lookup_join
from gapwatch.operators.running import (
    RunningAggregate,
    with_distributed_running_aggregates,
)
from gapwatch.plans.messages import decode_valid_risks
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import materialise

MEASURES = ["risk", "average_velocity", "min_ttc"]
# The two-sample Kolmogorov-Smirnov coefficient for the 1% significance level.
CRITICAL_COEFFICIENT = 1.63
_MEASURE_DAY_KEY = ["measure", "arrival_day"]


def compute_daily_drift(risk_messages: DataFrame) -> DataFrame:
    """Compute each measure's exact Kolmogorov-Smirnov ``distance`` between consecutive days.

    Values are pre-aggregated into counts before the shuffle and range-partitioned for sorting, so
    neither a high-volume day nor a frequent value causes skew.
    """
    day_offset = col("days_later")
    size = col("readings")
    previous_size = col("previous_readings")
    value_counts = materialise(
        decode_valid_risks(risk_messages)
        .select("message_id", utc_date("arrived_at").alias("day"), *MEASURES)
        .dropDuplicates(["message_id"])
        .unpivot("day", MEASURES, "measure", "value")
        .filter(is_finite("value"))
        .withColumn("days_later", explode(lit([0, 1])))
        .groupBy("measure", date_add("day", day_offset).alias("arrival_day"), "value")
        .agg(F.sum(1 - day_offset).alias("own"), F.sum(day_offset).alias("earlier"))
    )
    totals = F.sum("own").alias("readings"), F.sum("earlier").alias("previous_readings")
    sample_sizes = materialise(
        value_counts.groupBy(*_MEASURE_DAY_KEY).agg(*totals).filter(size > 0)
    )
    running_sums = (
        RunningAggregate(f"{name}_so_far", "sum", col(name), [col("value")])
        for name in ("own", "earlier")
    )
    cdf_difference = F.abs(
        col("own_so_far") / size - try_divide("earlier_so_far", previous_size)
    )
    critical_value = CRITICAL_COEFFICIENT * sqrt(
        1 / size + try_divide(lit(1), previous_size)
    )
    return (
        lookup_join(
            with_distributed_running_aggregates(
                value_counts, _MEASURE_DAY_KEY, *running_sums
            ),
            sample_sizes,
            _MEASURE_DAY_KEY,
        )
        .groupBy(*sample_sizes.columns)
        .agg(F.max(cdf_difference).alias("distance"))
        .withColumn("drifted", col("distance") > critical_value)
    )


def risk_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift on the risk topic, which may mean that a tolerance needs recalibrating."""
    return compute_daily_drift(load(spark, data_dir, "risk_messages"))
