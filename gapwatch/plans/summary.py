"""Per-vehicle summaries, after removing each vehicle's time-to-collision (TTC) outliers.

TTC becomes very large when two speeds are nearly equal, so a summary only uses rows whose TTC is
non-negative and within that vehicle's IQR fences. Rows are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from gapwatch.functions.fences import (
    IQR_MULTIPLIER,
    QUARTILES,
    fence_columns,
    outlier_status,
)
from gapwatch.operators.quantiles import group_quantiles, with_quantiles
from gapwatch.schemas import SUMMARY_SCHEMA
from gapwatch.sources.dataset import load
from gapwatch.sources.tables import MergeTable, id_bucket


def summary_table(spark: SparkSession, name: str) -> MergeTable:
    """Return the summary table, partitioned to support full overwrite or incremental refresh."""
    return MergeTable(spark, name, SUMMARY_SCHEMA, id_bucket())


def with_quartiles(
    tracks: DataFrame, keys: Sequence[str] = ("id",), fits: bool = False
) -> DataFrame:
    """Add ``q1`` and ``q3`` over all of a vehicle's TTC values, including zeros and negatives."""
    return with_quantiles(tracks, list(keys), "ttc", QUARTILES, fits)


def with_outlier_status(
    tracks: DataFrame, keys: Sequence[str] = ("id",), fits: bool = False
) -> DataFrame:
    """Add the outlier status column ``fate``: ``kept``, or the reason the row is excluded."""
    return with_quartiles(tracks, keys, fits).withColumn(
        "fate", outlier_status(IQR_MULTIPLIER)
    )


def is_kept() -> Column:
    """Return a predicate on ``fate`` that matches rows included in the summary."""
    return col("fate") == "kept"


def kept_ttc() -> Column:
    """Return the non-zero TTC of kept rows, otherwise null. A TTC of 0 means no vehicle ahead."""
    return when(is_kept() & (col("ttc") != 0), col("ttc"))


def summary_aggregates() -> list[Column]:
    """Build the four summary aggregates. Each defaults to 0 when it has no input values."""
    aggregates = {
        "average_velocity": avg(when(is_kept(), col("x_velocity"))),
        "average_acceleration": avg(when(is_kept(), col("x_acceleration"))),
        "min_ttc": F.min(kept_ttc()),
        "max_ttc": F.max(kept_ttc()),
    }
    return [coalesce(expr, lit(0.0)).alias(name) for name, expr in aggregates.items()]


def summarise(
    tracks: DataFrame,
    keys: Sequence[str] = ("id",),
    *extra_aggs: Column,
    fits: bool = False
) -> DataFrame:
    """Compute a summary and any extra aggregates per vehicle, even if all its rows are excluded.

    Set ``fits`` when each vehicle's rows are known to fit in one task, to scan the tracks once.
    """
    return (
        with_outlier_status(tracks, keys, fits)
        .groupBy(*keys)
        .agg(*summary_aggregates(), *extra_aggs)
    )


def compute_quartile_fences(
    tracks: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Compute each vehicle's row count, exact TTC quartiles and fences (NaN if any TTC is NaN)."""
    return (
        group_quantiles(tracks, list(keys), "ttc", QUARTILES)
        .withColumnRenamed("size", "readings")
        .withColumns({"iqr": col("q3") - col("q1"), **fence_columns()})
    )


def remove_outliers(tracks: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Filter tracks to the rows used in the summaries, preserving the input columns."""
    return with_outlier_status(tracks, keys).filter(is_kept()).select(*tracks.columns)


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean velocity, mean acceleration and min/max TTC per id, excluding outliers."""
    return summarise(load(spark, data_dir, "tracks"))


def ttc_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact TTC quartiles and outlier fences per id."""
    return compute_quartile_fences(load(spark, data_dir, "tracks"))


def filter_ttc_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track rows that remain after outlier removal."""
    columns = ["recording_id", "frame", "id", "x_velocity", "x_acceleration", "ttc"]
    return remove_outliers(load(spark, data_dir, "tracks").select(*columns))
