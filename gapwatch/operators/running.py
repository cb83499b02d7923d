"""Running aggregates over groups too large for one task.

A plain window sorts each group in a single task. Here the rows are range-partitioned instead.
Each partition gets its own window, and starts from the aggregate of the preceding partitions.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    spark_partition_id,
)

from gapwatch.operators.joins import lookup_join, split_by_size
from gapwatch.settings import shuffle_partitions
from gapwatch.sources.scratch import materialise

_RANGE_ID_COLUMN = "_slice"
# (aggregate, combine) pairs. The latter merges the prefix from earlier partitions with a local result.
_AGGREGATE_FUNCTIONS = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, lambda prefix, local: coalesce(prefix + local, prefix, local)),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An output column ``name`` holding the cumulative ``function`` of ``value`` within a group.

    ``order`` must have no ties. The current row is included unless ``inclusive`` is false.
    """

    name: str
    function: Literal["min", "max", "sum"]
    value: Column
    order: list[Column]
    inclusive: bool = True

    def within(self, keys: list[str]) -> Column:
        """Return the aggregate as a window expression partitioned by ``keys``."""
        agg_func, _ = _AGGREGATE_FUNCTIONS[self.function]
        return agg_func(self.value).over(
            _cumulative_window(keys, self.order, 0 if self.inclusive else -1)
        )


def _range_partition(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Add each row's range partition id. Bounds are sampled, so the result must be materialised."""
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *keys, *order
    )
    return materialise(partitioned.withColumn(_RANGE_ID_COLUMN, spark_partition_id()))


def _cumulative_window(
    keys: list[str], order: list[Column], offset: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, offset)
    )


def rank_distinct_values(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Rank each group's values across many tasks; with no keys, the whole table is one group.

    Returns one row per distinct value of a group. Its occurrences span the zero-based ranks from
    ``first_rank`` to ``last_rank`` among the group's ``size`` rows.
    """
    order = [col(value_col)]
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    partitioned = _range_partition(value_counts, keys, order)
    running_count = F.sum("copies").over(
        _cumulative_window(keys, [col(_RANGE_ID_COLUMN)])
    )
    offsets = (
        partitioned.groupBy(*keys, _RANGE_ID_COLUMN)
        .agg(F.sum("copies").alias("copies"))
        .select(
            *keys,
            _RANGE_ID_COLUMN,
            (running_count - col("copies")).alias("offset"),
            F.sum("copies").over(Window.partitionBy(*keys)).alias("size"),
        )
    )
    next_rank = col("offset") + F.sum("copies").over(
        _cumulative_window([*keys, _RANGE_ID_COLUMN], order)
    )
    return lookup_join(
        partitioned, materialise(offsets), [*keys, _RANGE_ID_COLUMN]
    ).select(
        *keys,
        value_col,
        (next_rank - col("copies")).alias("first_rank"),
        (next_rank - 1).alias("last_rank"),
        "size",
    )


def with_distributed_running_aggregates(
    df: DataFrame, keys: list[str], *aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates that share one order; with no keys, the whole table is one group.

    The keys must not be null.
    """
    partitioned = _range_partition(df, keys, aggregates[0].order)
    partition_aggs = []
    prefix_cols = {}
    result_cols = {}
    for aggregate in aggregates:
        agg_func, combine = _AGGREGATE_FUNCTIONS[aggregate.function]
        name = f"_carried_{aggregate.name}"
        partition_aggs.append(agg_func(aggregate.value).alias(name))
        prefix_cols[name] = agg_func(name).over(
            _cumulative_window(keys, [col(_RANGE_ID_COLUMN)], -1)
        )
        result_cols[aggregate.name] = combine(
            col(name), aggregate.within([*keys, _RANGE_ID_COLUMN])
        )
    prefixes = materialise(
        partitioned.groupBy(*keys, _RANGE_ID_COLUMN)
        .agg(*partition_aggs)
        .withColumns(prefix_cols)
    )
    return (
        lookup_join(partitioned, prefixes, [*keys, _RANGE_ID_COLUMN])
        .withColumns(result_cols)
        .drop(_RANGE_ID_COLUMN, *prefix_cols)
    )


def with_running_aggregates(
    df: DataFrame, keys: list[str], *aggregates: RunningAggregate, fits: bool = False
) -> DataFrame:
    """Add running aggregates per group, one after the other. Only oversized groups are sliced.

    If the caller knows that every group ``fits`` in a task, the rows are read just once.
    """
    small_df, large_df = (df, None) if fits else split_by_size(df, keys)
    for aggregate in aggregates:
        small_df = small_df.withColumn(aggregate.name, aggregate.within(keys))
        if large_df is not None:
            large_df = with_distributed_running_aggregates(large_df, keys, aggregate)
    return small_df if large_df is None else small_df.unionByName(large_df)
