"""Closed-form statistical fits based on moments, which Spark pre-aggregates before the shuffle."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from gapwatch.functions.motion import (
    closing_speed,
    forward_acceleration,
    is_gap_below,
    positive_ttc,
    speed,
)
from gapwatch.functions.numeric import all_of, exceeds, is_finite, sum_of, weighted_mean
from gapwatch.operators.joins import lookup_join
from gapwatch.plans.sites import with_site_id
from gapwatch.schemas import SUMMARY_SCHEMA, VEHICLE_KEY
from gapwatch.sources.dataset import load, load_frames
from gapwatch.sources.scratch import materialise

MIN_FOLLOWING_SAMPLES = 30
MIN_EXCEEDANCES = 10
# The 0.999 quantile of the chi-squared distribution with four degrees of freedom.
OUTLIER_SQUARED_DISTANCE = 18.47
# Variance is treated as rounding error below these ratios: residual variance to total variance,
# and variance to squared mean, respectively.
COLLINEARITY_TOLERANCE = 1e-11
ZERO_VARIANCE_TOLERANCE = 1e-26


def _moment_aggregates(columns: list[str]) -> list[Column]:
    """Return aggregates for means, named after their columns, and ``<a>_by_<b>`` covariances."""
    pairs = combinations_with_replacement(columns, 2)
    means = [avg(name).alias(name) for name in columns]
    return means + [covar_pop(a, b).alias(f"{a}_by_{b}") for a, b in pairs]


def _covariance(a: str, b: str) -> Column:
    return col(f"{a}_by_{b}")


def compute_moments_by_key(
    samples: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Compute the row count (``samples``) and the means and covariances of ``columns`` per key."""
    return samples.groupBy(key).agg(
        F.count("*").alias("samples"), *_moment_aggregates(columns)
    )


def pool_moments(partial_moments: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Roll up materialised ``compute_moments_by_key`` results to a coarser grouping key.

    Pooled means are computed first to avoid catastrophic cancellation.
    """
    means = [
        weighted_mean(name, "samples").alias(f"{name}_overall") for name in columns
    ]
    with_means = lookup_join(
        partial_moments, materialise(partial_moments.groupBy(key).agg(*means)), [key]
    )
    deviations = {name: col(name) - col(f"{name}_overall") for name in columns}
    second_moments = {
        f"{a}_by_{b}": _covariance(a, b) + deviations[a] * deviations[b]
        for a, b in combinations_with_replacement(columns, 2)
    }
    pooled = [
        weighted_mean(name, "samples").alias(name)
        for name in [*columns, *second_moments]
    ]
    grouped = with_means.withColumns(second_moments).groupBy(key)
    return grouped.agg(F.sum("samples").alias("samples"), *pooled)


def fit_least_squares(
    moments: DataFrame, key: str, regressors: list[str], target: str, min_samples: int
) -> DataFrame:
    """Fit OLS per key, returning ``intercept``, a ``<regressor>_coef`` per regressor and ``rmse``.

    ``moments`` must be computed over the regressors followed by the target. The normal equations
    are solved for all keys at once by Gaussian elimination in column expressions. Results are null
    if there are too few samples or the solution is not unique.
    """
    columns = [*regressors, target]
    moments = moments.withColumns(
        {
            f"{n}_noise": COLLINEARITY_TOLERANCE * _covariance(n, n)
            + ZERO_VARIANCE_TOLERANCE * col(n) ** 2
            for n in regressors
        }
    )
    for index, pivot in enumerate(regressors):
        residual_covariances = {
            f"{a}_by_{b}": _covariance(a, b)
            - try_divide(
                _covariance(pivot, a) * _covariance(pivot, b), _covariance(pivot, pivot)
            )
            for a, b in combinations_with_replacement(columns[index + 1 :], 2)
        }
        moments = moments.withColumns(residual_covariances)
    for index, name in reversed(list(enumerate(regressors))):
        residual = _covariance(name, target)
        for solved in regressors[index + 1 :]:
            residual -= _covariance(name, solved) * col(f"{solved}_coef")
        moments = moments.withColumn(
            f"{name}_coef", try_divide(residual, _covariance(name, name))
        )

    results = {
        "intercept": col(target)
        - sum_of(col(n) * col(f"{n}_coef") for n in regressors),
        **{f"{name}_coef": col(f"{name}_coef") for name in regressors},
        "rmse": sqrt(greatest(_covariance(target, target), lit(0.0))),
    }
    is_full_rank = all_of(
        exceeds(_covariance(n, n), col(f"{n}_noise")) for n in regressors
    )
    is_valid = is_full_rank & (col("samples") >= min_samples)
    return moments.select(
        key,
        "samples",
        *(when(is_valid, value).alias(name) for name, value in results.items()),
    )


def fit_car_following(
    frames: DataFrame, recordings: DataFrame, max_thw: float = 3.0
) -> DataFrame:
    """Fit a linear regression of acceleration on gap, speed and closing speed for each site."""
    samples = frames.filter(
        (col("preceding_id") != 0) & is_gap_below("thw", max_thw)
    ).select(
        "recording_id",
        col("dhw").alias("gap"),
        speed().alias("speed"),
        closing_speed().alias("closing"),
        forward_acceleration().alias("response"),
    )
    regressors = ["gap", "speed", "closing"]
    columns = [*regressors, "response"]
    recording_moments = materialise(
        compute_moments_by_key(samples, "recording_id", columns)
    )
    site_moments = pool_moments(
        with_site_id(recording_moments, recordings), "site_id", columns
    )
    return fit_least_squares(
        site_moments, "site_id", regressors, "response", MIN_FOLLOWING_SAMPLES
    )


def _squared_mahalanobis(df: DataFrame, columns: list[str]) -> Column:
    """Return each row's squared Mahalanobis distance; null if the covariance is singular."""
    moments = df.agg(*_moment_aggregates(columns)).first()
    mean = np.array([moments[name] for name in columns], dtype=float)
    covariance = np.empty((len(columns), len(columns)))
    for (i, a), (j, b) in combinations_with_replacement(enumerate(columns), 2):
        covariance[i, j] = covariance[j, i] = moments[f"{a}_by_{b}"] or 0.0
    stddev = np.sqrt(covariance.diagonal())
    has_variance = (
        np.isfinite(covariance).all()
        and (stddev > math.sqrt(ZERO_VARIANCE_TOLERANCE) * abs(mean)).all()
    )
    if (
        not has_variance
        or np.linalg.eigvalsh(covariance / np.outer(stddev, stddev))[0]
        < COLLINEARITY_TOLERANCE
    ):
        return lit(None).cast("double")
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred = [
        col(name) - column_mean for name, column_mean in zip(columns, mean.tolist())
    ]
    return sum_of(
        sum_of(value * weight for value, weight in zip(centred, weights)) ** 2
        for weights in whitening.tolist()
    )


def flag_outliers(summaries: DataFrame) -> DataFrame:
    """Flag outliers among distinct, complete summaries by squared Mahalanobis distance."""
    is_complete = all_of(is_finite(name) for name in SUMMARY_SCHEMA.names[1:])
    features = {
        "speed": F.abs("average_velocity"),
        "acceleration": col("average_acceleration"),
        "log_min_ttc": log("min_ttc"),
        "log_max_ttc": log("max_ttc"),
    }
    features_df = materialise(
        summaries.filter(is_complete & (col("min_ttc") > 0) & (col("max_ttc") > 0))
        .distinct()
        .select("id", *(feature.alias(name) for name, feature in features.items()))
    )
    squared_distance = _squared_mahalanobis(features_df, list(features))
    return features_df.select(
        "id", squared_distance.alias("squared_distance")
    ).withColumn("unusual", col("squared_distance") > OUTLIER_SQUARED_DISTANCE)


def fit_tails(
    frames: DataFrame,
    recordings: DataFrame,
    threshold: float = 5.0,
    near_crash_ttc: float = 1.0,
) -> DataFrame:
    """Fit a generalised Pareto distribution per site to minimum-TTC shortfalls below ``threshold``.

    Uses the method of moments. Estimates the probability that a vehicle's TTC drops below
    ``near_crash_ttc``, even at sites with no observed near-crashes.
    """
    min_ttc = F.min(positive_ttc())
    vehicles = frames.groupBy(*VEHICLE_KEY).agg(
        when(min_ttc < threshold, threshold - min_ttc).alias("excess")
    )
    mean, count = avg("excess"), F.count("excess")
    can_fit = (count >= MIN_EXCEEDANCES) & (F.min("excess") < F.max("excess"))
    ratio = when(can_fit, try_divide(mean * mean, var_samp("excess")))
    shape = col("tail_shape")
    scaled_excess = (threshold - near_crash_ttc) / col("tail_scale")
    survival = (
        when(shape == 0, exp(-scaled_excess))
        .when(shape * scaled_excess <= -1, 0.0)
        .otherwise(exp(-log1p(shape * scaled_excess) / shape))
    )
    return (
        with_site_id(vehicles, recordings)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("vehicles"),
            count.alias("exceedances"),
            ((1 - ratio) / 2).alias("tail_shape"),
            (mean * (1 + ratio) / 2).alias("tail_scale"),
        )
        .withColumn(
            "near_crash_chance", col("exceedances") / col("vehicles") * survival
        )
    )


def car_following_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each site's car-following model of acceleration from gap, speed and closing speed."""
    columns = [
        "x_velocity",
        "x_acceleration",
        "dhw",
        "thw",
        "preceding_x_velocity",
        "preceding_id",
    ]
    frames = load_frames(spark, data_dir, *columns)
    return fit_car_following(frames, load(spark, data_dir, "recordings"))


def unusual_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag multivariate outliers in the summaries that a risk threshold alone would miss."""
    return flag_outliers(load(spark, data_dir, "stored_summaries"))


def ttc_tail_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's per-vehicle probability of a time to collision below one second."""
    return fit_tails(
        load_frames(spark, data_dir, "ttc"), load(spark, data_dir, "recordings")
    )
