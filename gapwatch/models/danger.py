"""A danger classifier trained on human reviews, as an alternative to the fixed risk ratio."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from gapwatch.functions.motion import (
    forward_acceleration,
    is_critical,
    is_tailgating,
    has_finite_measurements,
    speed,
)
from gapwatch.functions.numeric import clamp, fraction_where
from gapwatch.functions.risk import is_alert
from gapwatch.models.cross_fit import fold, predict_probability
from gapwatch.operators.totals import aggregate_to_rows
from gapwatch.plans.scoring import compute_vehicle_risks
from gapwatch.schemas import VEHICLE_KEY
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import materialise

# Labels are scarce and noisy, so use strong regularisation.
REG_PARAM = 0.05


def _driving_features() -> dict[str, Column]:
    """Return feature aggregates over a vehicle's valid rows, clipped so outliers cannot dominate."""

    def mask_invalid(value: Column) -> Column:
        return when(col("usable"), value)

    def gap_closeness(gap_col: str, max_gap: float) -> Column:
        min_gap = F.min(when(col(gap_col) > 0, mask_invalid(col(gap_col))))
        return log(
            max_gap / clamp(coalesce(min_gap, lit(max_gap)), max_gap / 50, max_gap)
        )

    acceleration = mask_invalid(clamp(forward_acceleration(), -9.0, 9.0))
    vehicle_speed = mask_invalid(clamp(speed(), 0.0, 70.0))
    return {
        "ttc_closeness": gap_closeness("ttc", max_gap=30.0),
        "thw_closeness": gap_closeness("thw", max_gap=5.0),
        "critical_share": fraction_where(mask_invalid(is_critical())),
        "tailgating_share": fraction_where(mask_invalid(is_tailgating())),
        "ever_tailgating": F.max(mask_invalid(is_tailgating())).cast("double"),
        "hardest_braking": -F.min(acceleration),
        "mean_abs_acceleration": avg(F.abs(acceleration)),
        "mean_speed": avg(vehicle_speed),
        "speed_std": stddev_pop(vehicle_speed),
        "top_lateral_speed": F.max(mask_invalid(clamp(F.abs("y_velocity"), 0.0, 3.0))),
    }


def compute_majority_labels(reviews: DataFrame) -> DataFrame:
    """Label each vehicle ``dangerous`` by strict majority of its non-null reviews; null if none."""
    return reviews.groupBy(*VEHICLE_KEY).agg(
        (fraction_where(col("dangerous")) > 0.5).alias("dangerous")
    )


def score_danger(tracks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each vehicle's majority label, if any, and its out-of-fold danger probability."""
    features = _driving_features()
    examples = materialise(
        tracks.withColumn("usable", has_finite_measurements())
        .groupBy(*VEHICLE_KEY)
        .agg(
            fold(), *(zeroifnull(value).alias(name) for name, value in features.items())
        )
        .join(compute_majority_labels(reviews), VEHICLE_KEY, "left")
    )
    score = predict_probability(examples, list(features), "dangerous", REG_PARAM)
    return examples.select(*VEHICLE_KEY, "fold", "dangerous", score.alias("score"))


def evaluate_tolerances(
    risks: DataFrame,
    reviews: DataFrame,
    tolerances: Sequence[float] = (0.5, 1.0, 2.0, 3.0, 5.0, 10.0),
) -> DataFrame:
    """Compute alert precision and recall at each tolerance over the labelled vehicles."""
    is_dangerous = col("dangerous")

    def build_metrics(tolerance: float) -> dict[str, Column]:
        alert_count = count_if(is_alert(tolerance))
        true_positives = count_if(is_alert(tolerance) & is_dangerous)
        return {
            "risk_tolerance": lit(float(tolerance)),
            "judged": count("*"),
            "judged_dangerous": count_if(is_dangerous),
            "alerts": alert_count,
            "confirmed": true_positives,
            "precision": try_divide(true_positives, alert_count),
            "recall": try_divide(true_positives, count_if(is_dangerous)),
        }

    labelled_risks = risks.join(compute_majority_labels(reviews).dropna(), VEHICLE_KEY)
    return aggregate_to_rows(labelled_risks, map(build_metrics, tolerances))


def danger_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's probability of dangerous driving, training on human reviews."""
    return score_danger(
        load(spark, data_dir, "tracks"), load(spark, data_dir, "vehicle_reviews")
    )


def alert_accuracy_by_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alerts against human reviews at each risk tolerance."""
    risks = compute_vehicle_risks(load(spark, data_dir, "tracks"))
    return evaluate_tolerances(risks, load(spark, data_dir, "vehicle_reviews"))
