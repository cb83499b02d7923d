"""Prediction by partial matching (PPM) with a byte-context trie trained on a whole corpus.

A byte is coded in the longest context in which it was observed, after an escape from every longer
one. Escape probabilities use method D: a symbol seen ``c`` times has frequency ``2c - 1``, and the
escape frequency is the number of distinct symbols. After an escape, the symbols of the escaped
context are excluded. Below order 0, the distribution is uniform over all bytes and end-of-text.

The trie is a table with one row per node, keyed by the node's path. Fixed counts determine the
cost of each escape, including its exclusions, so a text's code length is a sum over the nodes that
it visits. Each node's weight includes the cost of escaping from it as a context, and cancels the
escape and lower-order prediction that a match on the node makes unnecessary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    log10,
    shiftright,
    struct,
    when,
)

from gapwatch.llm.batches import make_arrow_udf
from gapwatch.llm.corpus import text_or_empty
from gapwatch.llm.counts import (
    count_keys,
    collect_most_frequent,
    partial_sums,
    partial_sums_type,
)
from gapwatch.llm.ngrams import (
    FIRST_SYMBOL,
    START,
    NgramHashTable,
    iter_packed_ngrams,
    suffix_mask,
)
from gapwatch.sources.scratch import materialise

ALPHABET_SIZE = 257
_SYMBOL_BITS = 9
_ROOT = 0


def _iter_context_paths(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of keys (each symbol packed with its longest context) and text indices."""
    data = b"".join(texts.cast(pa.large_binary()).to_pylist()).lower()
    symbols = np.frombuffer(data, np.uint8).astype(np.uint16) + FIRST_SYMBOL
    return iter_packed_ngrams(
        symbols, pc.binary_length(texts).to_numpy(), order + 1, _SYMBOL_BITS
    )


def _context_masks(order: int) -> list[int]:
    """Return the bit mask of a context plus its symbol for each context length up to ``order``."""
    return [suffix_mask(length + 1, _SYMBOL_BITS) for length in range(order + 1)]


def _count_nodes(docs: DataFrame, order: int) -> DataFrame:
    """Return each node's ``key`` and ``count``, with its lower-order node's key as ``shorter``."""
    leaves = count_keys(
        docs,
        lambda texts: (keys for keys, _ in _iter_context_paths(texts, order)),
        "long",
    )
    key, masks = col("key"), _context_masks(order)
    suffixes = [
        struct(
            key.bitwiseAND(mask).alias("key"),
            key.bitwiseAND(lower_mask).alias("shorter"),
        )
        for lower_mask, mask in zip([_ROOT, *masks], masks)
    ]
    nodes = leaves.select(inline(array(*suffixes)), "count")
    return nodes.groupBy("key", "shorter").agg(F.sum("count").alias("count"))


def _compute_node_weights(nodes: DataFrame, order: int) -> DataFrame:
    """Return each node's ``key``, ``count`` and ``weight``. No group exceeds the alphabet size."""
    context = shiftright("key", _SYMBOL_BITS)
    nodes = nodes.withColumn("context", context)
    context_window = Window.partitionBy("context")
    freq = 2 * col("count") - 1
    total = 2 * F.sum("count").over(context_window)
    lower_order_nodes = nodes.filter(
        col("key") <= suffix_mask(order, _SYMBOL_BITS)
    ).select(
        col("key").alias("shorter"),
        freq.alias("lower_shares"),
        total.alias("lower_total"),
    )
    lower_freq = coalesce("lower_shares", lit(1))
    lower_total = coalesce("lower_total", lit(ALPHABET_SIZE))
    remaining_total = greatest(
        lower_total - F.sum(lower_freq).over(context_window), lit(1)
    )
    escape = log10(
        count("*").over(context_window) / total * lower_total / remaining_total
    )
    gain = log10(freq / total) - log10(lower_freq / lower_total)
    scored_nodes = nodes.join(lower_order_nodes, "shorter", "left").select(
        "key",
        "count",
        gain.alias("gain"),
        escape.alias("escape"),
        (col("key") == F.min("key").over(context_window)).alias("is_first"),
    )
    symbol_term = struct("key", "count", (col("gain") - col("escape")).alias("weight"))
    context_term = struct(
        context.alias("key"),
        lit(0).cast("long").alias("count"),
        col("escape").alias("weight"),
    )
    terms = array_compact(array(symbol_term, when(col("is_first"), context_term)))
    sums = [F.sum(name).alias(name) for name in ("count", "weight")]
    return scored_nodes.select(inline(terms)).groupBy("key").agg(*sums)


@dataclass(frozen=True)
class _HotNodeCache:
    """Cache of the most frequent nodes, each with its own and all lower-order weights summed."""

    order: int
    totals: NgramHashTable
    per_symbol: float
    per_text: float

    def walk(self, texts: pa.Array) -> pa.StructArray:
        sizes = pc.binary_length(texts).to_numpy() + 1
        weights = self.per_text + self.per_symbol * sizes
        cache_misses = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for keys, text_indices in _iter_context_paths(texts, self.order):
            for mask in reversed(_context_masks(self.order)):
                keys = keys & mask
                cached_weights = self.totals[keys]
                miss_indices = np.flatnonzero(np.isnan(cached_weights))
                cached_weights[miss_indices] = 0
                weights += np.bincount(text_indices, cached_weights, len(texts))
                keys = keys[miss_indices]
                text_indices = text_indices[miss_indices]
                cache_misses.append((keys, text_indices))
        keys, text_indices = map(np.concatenate, zip(*cache_misses))
        sort_order = np.argsort(text_indices, kind="stable")
        return partial_sums(
            sizes, weights, pa.array(keys[sort_order]), text_indices[sort_order]
        )


def _build_hot_node_cache(trie: DataFrame, order: int, size: int) -> _HotNodeCache:
    # A node is never more frequent than its lower-order nodes, so the cache includes those too.
    hot_nodes = collect_most_frequent(trie, size)
    keys = hot_nodes["key"].to_numpy()
    weights = NgramHashTable(keys, hot_nodes["weight"].to_numpy(), 0.0)
    masks = _context_masks(order)
    totals = sum(
        weights[keys & mask] * (keys > lower_mask)
        for lower_mask, mask in zip([0, *masks], masks)
    )
    padding_keys = [START * mask // suffix_mask(1, _SYMBOL_BITS) for mask in masks[:-1]]
    base_weights = dict(
        trie.filter(col("key").isin(_ROOT, *padding_keys))
        .select("key", "weight")
        .collect()
    )
    per_symbol = base_weights.pop(_ROOT, 0.0) - np.log10(ALPHABET_SIZE)
    return _HotNodeCache(
        order,
        NgramHashTable(keys, totals, np.nan),
        per_symbol,
        sum(base_weights.values()),
    )


class PpmModel:
    """PPM trie of all contexts of up to ``order`` bytes in ASCII-lowercased documents."""

    def __init__(self, docs: DataFrame, order: int, max_cached_keys: int):
        if not 0 <= order <= 6:
            raise ValueError("contexts can be 0 to 6 bytes long")
        self.weights = materialise(
            _compute_node_weights(materialise(_count_nodes(docs, order)), order)
        )
        self._crown = _build_hot_node_cache(self.weights, order, max_cached_keys)

    def partial_sums(self, text: Column | str = "text") -> Column:
        """Return a partial log10 probability; uncached nodes require a join with ``weights``."""
        return make_arrow_udf(self._crown.walk, partial_sums_type("long"))(
            text_or_empty(text)
        )
