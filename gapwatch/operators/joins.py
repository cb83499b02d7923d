"""Skew-aware joins and splits for tables in which one key may hold a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gapwatch.settings import max_broadcast_rows, max_group_rows
from gapwatch.sources.scratch import materialise, materialise_with_metrics


def _oversized(rows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Return the keys with more than ``limit`` rows, in one pre-aggregated scan of the keys."""
    return rows.groupBy(*keys).count().filter(col("count") > limit)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    fits: bool = False,
) -> DataFrame:
    """Join rows to a lookup table of any size that has at most one row per key.

    Both sides are shuffled, except for hot keys, which use a broadcast join against only their
    lookup entries. ``how`` must be an inner, left, left semi or left anti join.
    ``rows`` is read more than once, so it should be cheap to scan. Set ``fits`` to skip skew
    detection and the extra scans when every key is known to fit in a task.
    """
    if fits:
        return rows.join(lookup, keys, how)
    spark = rows.sparkSession
    oversized_keys = _oversized(rows, keys, max_group_rows(spark))
    largest_keys = oversized_keys.orderBy(desc("count")).limit(
        max_broadcast_rows(spark)
    )
    hot_keys = materialise(largest_keys.select(*keys))
    if hot_keys.isEmpty():
        return rows.join(lookup, keys, how)
    broadcast_keys = broadcast(hot_keys)
    hot_lookup = broadcast(lookup.join(broadcast_keys, keys, "left_semi"))
    broadcast_joined = rows.join(broadcast_keys, keys, "left_semi").join(
        hot_lookup, keys, how
    )
    shuffle_joined = rows.join(broadcast_keys, keys, "left_anti").join(
        lookup, keys, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    size: int | None = None,
    costly: bool = False,
    fits: bool = False,
) -> DataFrame:
    """Join rows to a narrow lookup table that has at most one row per key.

    The lookup is counted, and broadcast if it is small. Otherwise this falls back to ``skew_join``,
    materialising ``rows`` first if they are ``costly`` to compute. Pass ``size`` to override the
    count when an upper bound is already known or to give wide entries more weight. Set ``fits``
    to skip skew detection when every key is known to fit in a task.
    """
    if (lookup.count() if size is None else size) <= max_broadcast_rows(
        rows.sparkSession
    ):
        return rows.join(broadcast(lookup), keys, how)
    return skew_join(materialise(rows) if costly else rows, lookup, keys, how, fits)


def salt_join_inputs(
    rows: DataFrame, other: DataFrame, keys: list[str], name: str, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``lane`` to both sides of a many-to-many join, as an extra join key.

    Each key's ``rows`` are hashed on the column ``name`` into buckets of at most about ``limit``
    rows. Matching rows of ``other`` are replicated to every bucket. ``rows`` is read twice.
    """
    required_buckets = ceil(col("count") / limit).alias("lanes")
    hot_keys = materialise(
        _oversized(rows, keys, limit).select(*keys, required_buckets)
    )
    hot_key_count = hot_keys.count()
    num_buckets = coalesce("lanes", lit(1))
    rows, other = (
        lookup_join(df, hot_keys, keys, "left", hot_key_count) for df in (rows, other)
    )
    return (
        rows.withColumn("lane", pmod(xxhash64(name), num_buckets)).drop("lanes"),
        other.withColumn("lane", explode(sequence(lit(0), num_buckets - 1))).drop(
            "lanes"
        ),
    )


def split_by_size(
    rows: DataFrame,
    keys: list[str],
    limit: int | None = None,
    counted: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in a task and oversized groups (``None`` if there are none).

    Small groups then need a single shuffle, and only oversized ones incur the cost of being
    distributed over many tasks. ``rows`` is read more than once. If it is expensive to compute,
    pass as ``counted`` a cheaper table with at least as many rows in every group.
    """
    limit = limit or max_group_rows(rows.sparkSession)
    oversized_keys, metrics = materialise_with_metrics(
        _oversized(counted or rows, keys, limit).select(*keys), count=count("*")
    )
    oversized_count = metrics["count"]
    if oversized_count == 0:
        return rows, None
    return (
        lookup_join(rows, oversized_keys, keys, "left_anti", oversized_count),
        lookup_join(rows, oversized_keys, keys, "left_semi", oversized_count),
    )
