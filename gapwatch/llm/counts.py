"""Counting words or grams over a whole corpus, and summing their weights per document.

A table of counts grows with the corpus, so it is never collected. Its most frequent keys, a bounded
number, travel with the tasks and are looked up in place. That leaves few lookups, and no hot keys,
for the join that answers all the others.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, floor, log2, zeroifnull

from gapwatch.llm.batches import Batches, map_batches
from gapwatch.llm.corpus import text_or_empty
from gapwatch.llm.words import split_words

_MAX_BUFFERED_COUNTS = 1 << 19
_LEVELS_PER_DOUBLING = 8


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"key": sums["key"], "count": sums["count_sum"]})


def count_keys(
    docs: DataFrame, keys_of: Callable[[pa.Array], Iterable[pa.Array]], key_type: str
) -> DataFrame:
    """The ``count`` of each ``key`` that a function finds in batches of the documents' texts.

    Each task adds up its own keys first, and passes them on whenever it holds too many.
    """

    def count(batches: Batches) -> Batches:
        held = []
        for keys in (keys for batch in batches for keys in keys_of(batch["text"])):
            held.append(pa.table(pc.value_counts(keys).flatten(), ["key", "count"]))
            if sum(map(len, held[1:])) > _MAX_BUFFERED_COUNTS:
                held = [_merge_counts(held)]
                if len(held[0]) > _MAX_BUFFERED_COUNTS:
                    yield from held.pop().to_batches()
        if held:
            yield from _merge_counts(held).to_batches()

    texts = docs.select(text_or_empty().alias("text"))
    by_task = map_batches(texts, count, f"key {key_type}, count long")
    return by_task.groupBy("key").agg(F.sum("count").alias("count"))


def count_words(docs: DataFrame) -> DataFrame:
    """The ``count`` of each word, as ``key``, with A to Z lower-cased."""
    return count_keys(docs, lambda texts: [split_words(texts)[0]], "string")


def collect_most_frequent(counted: DataFrame, limit: int) -> pa.Table:
    """At most ``limit`` rows of a stored table, most frequent first: all above some ``count``."""
    counted = counted.filter(col("count") > 0)
    level = floor(log2("count") * _LEVELS_PER_DOUBLING)
    taken, too_low = 0, -1
    for value, rows in sorted(counted.groupBy(level).count().collect(), reverse=True):
        taken += rows
        if taken > limit:
            too_low = value
            break
    frequent = counted.filter(level > too_low).toArrow()
    return frequent.sort_by(
        [("count", "descending"), ("key", "ascending")]
    ).combine_chunks()


def partial_sums_type(key_type: str) -> str:
    """The SQL type of ``partial_sums``."""
    return f"struct<size: long, weight: double, rest: array<{key_type}>>"


def partial_sums(
    sizes: np.ndarray, weights: np.ndarray, rest: pa.Array, owners: np.ndarray
) -> pa.StructArray:
    """Each text's ``size``, the ``weight`` found in place, and the ``rest`` of its keys.

    ``owners`` has the index of the text of each key in ``rest``, in ascending order.
    """
    offsets = np.searchsorted(owners, np.arange(len(sizes) + 1)).astype(np.int32)
    columns = [pa.array(sizes, pa.int64()), pa.array(weights, pa.float64())]
    return pa.StructArray.from_arrays(
        [*columns, pa.ListArray.from_arrays(offsets, rest)], ["size", "weight", "rest"]
    )


def complete_partial_sums(
    rows: DataFrame, column: str, weights: DataFrame
) -> DataFrame:
    """Finish the ``partial_sums`` in a column of numbered rows by a join on ``key``.

    Returns each ``serial`` with its ``size``, its whole ``weight``, and how many of its keys are
    ``missing`` from the table.
    """
    partial = rows.select("serial", f"{column}.*")
    joined = (
        partial.select("serial", explode("rest").alias("key"))
        .join(weights, "key")
        .groupBy("serial")
        .agg(F.sum("weight").alias("more"), F.count("*").alias("found"))
    )
    return (
        partial.withColumn("rest", array_size("rest"))
        .join(joined, "serial", "left")
        .select(
            "serial",
            "size",
            (col("weight") + zeroifnull("more")).alias("weight"),
            (col("rest") - zeroifnull("found")).alias("missing"),
        )
    )
