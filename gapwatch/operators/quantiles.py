"""Exact interpolated quantiles per group, for groups of any size.

The quantile ``p`` of ``n`` sorted values lies at zero-based position ``(n - 1) * p``. If any value
of a group is NaN, so are its quantiles. Values must not be null.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnan, row_number, when

from gapwatch.functions.evaluation import evaluate_once_per_row
from gapwatch.functions.numeric import interpolate
from gapwatch.operators.joins import lookup_join, split_by_size
from gapwatch.operators.running import rank_distinct_values
from gapwatch.sources.scratch import materialise


def _rank_with_window(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Add the rank columns of ``rank_distinct_values`` to every row, using a window."""
    rank_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = {
        "first_rank": row_number().over(rank_window) - 1,
        "size": count("*").over(group_window),
    }
    return df.withColumns(ranks).withColumn("last_rank", col("first_rank"))


def _quantile(
    value_col: str, p: float, size: Column, group_max: Callable[[Column], Column]
) -> Column:
    """Compute quantile ``p`` of ranked rows, using ``group_max`` to take a maximum per group."""

    def value_at(offset: int) -> Column:
        rank = floor((col("size") - 1) * p) + offset
        return group_max(when(col("first_rank") <= rank, col(value_col)))

    position = (size - 1) * p
    quantile = interpolate(value_at(0), value_at(1), position - floor(position))
    return when(isnan(group_max(col(value_col))), math.nan).otherwise(quantile)


def quantiles_from_ranks(
    ranked: DataFrame, keys: list[str], value_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """Compute ``group_quantiles`` for rows that have the columns of ``rank_distinct_values``."""
    size = F.max("size")
    return ranked.groupBy(*keys).agg(
        size.alias("size"),
        *(
            _quantile(value_col, p, size, F.max).alias(name)
            for name, p in quantiles.items()
        ),
    )


def group_quantiles(
    df: DataFrame, keys: list[str], value_col: str, quantiles: dict[str, float]
) -> DataFrame:
    """Return one row per group, with its ``size`` and a column for each named quantile."""
    small_df, large_df = split_by_size(df.select(*keys, value_col), keys)
    ranked = _rank_with_window(small_df, keys, value_col)
    if large_df is not None:
        ranked = ranked.unionByName(rank_distinct_values(large_df, keys, value_col))
    return quantiles_from_ranks(ranked, keys, value_col, quantiles)


def with_quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    quantiles: dict[str, float],
    fits: bool = False,
) -> DataFrame:
    """Add the group's quantiles to every row.

    Rows of small groups are shuffled once and stay partitioned by the keys. For oversized groups,
    only the distinct values are shuffled; the rows stay in their input partitions. Set ``fits``
    to read the input only once when every group is known to fit in a task.
    """
    small_df, large_df = (df, None) if fits else split_by_size(df, keys)

    def group_max(column: Column) -> Column:
        return F.max(column).over(Window.partitionBy(*keys))

    columns = {
        name: _quantile(value_col, p, col("size"), group_max)
        for name, p in quantiles.items()
    }
    result = (
        _rank_with_window(small_df, keys, value_col)
        .withColumns(columns)
        .select(
            *df.columns,
            evaluate_once_per_row(**{name: col(name) for name in quantiles}),
        )
    )
    if large_df is None:
        return result
    large_quantiles = quantiles_from_ranks(
        rank_distinct_values(large_df, keys, value_col), keys, value_col, quantiles
    )
    return result.unionByName(
        lookup_join(large_df, materialise(large_quantiles.drop("size")), keys)
    )
