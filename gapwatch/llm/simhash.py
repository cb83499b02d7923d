"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``d`` if and only if some value is within
``ceil(d / 2)`` bits of one and ``floor(d / 2)`` bits of the other. Each fingerprint therefore emits
all such variants, and equal variants are shuffled to the same cell. The cell id is the XOR fold of
a variant's bits. Because this is linear, all variants of a fingerprint that share a cell are
shuffled as one row and expanded afterwards: at distance 3, about 50 rows represent over 2,000
variants.

Fingerprints are deduplicated first, and every bit flip changes the cell, so even a very large
cluster of near duplicates is distributed over many cells.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
)

from gapwatch.llm.batches import make_scalar_udf
from gapwatch.llm.corpus import (
    ROW_KEY,
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    utf8,
)
from gapwatch.llm.words import shingle_hashes
from gapwatch.operators.graphs import connected_components
from gapwatch.operators.joins import skew_join
from gapwatch.settings import shuffle_partitions
from gapwatch.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_FINGERPRINT_BITS = 64
_FINGERPRINTS_PER_CELL = 1024
_MIN_CELL_BITS = 9
_VARIANT_BATCH_SIZE = 1 << 17


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingle hashes."""
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _compute_cell_ids(values: np.ndarray, cell_bits: int) -> np.ndarray:
    folded = reduce(
        np.bitwise_xor,
        (values >> shift for shift in range(0, _FINGERPRINT_BITS, cell_bits)),
    )
    return folded & ((1 << cell_bits) - 1)


def _cell_id_column(column: str, cell_bits: int) -> Column:
    parts = (
        shiftrightunsigned(column, shift)
        for shift in range(0, _FINGERPRINT_BITS, cell_bits)
    )
    return reduce(lambda a, b: a.bitwiseXOR(b), parts).bitwiseAND((1 << cell_bits) - 1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class _HammingBall:
    """All XOR masks that flip up to ``radius`` bits, sorted by the cell id delta they produce."""

    def __init__(self, radius: int, cell_bits: int):
        bit_masks = [1 << bit for bit in range(_FINGERPRINT_BITS)]
        masks = [
            sum(bits)
            for count in range(radius + 1)
            for bits in combinations(bit_masks, count)
        ]
        masks = np.array(masks, np.uint64)
        cell_deltas = _compute_cell_ids(masks, cell_bits)
        order = np.argsort(cell_deltas)
        self._cell_bits = cell_bits
        self._flips = masks[order]
        self.moves = cell_deltas[order]

    def variants(
        self, values: np.ndarray, cell: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the variants in ``cell``, with the indices of their source values."""
        cell_deltas = _compute_cell_ids(values, self._cell_bits) ^ cell
        starts = np.searchsorted(self.moves, cell_deltas)
        sizes = np.searchsorted(self.moves, cell_deltas, "right") - starts
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // _VARIANT_BATCH_SIZE)) + 1
        )
        for batch in np.split(np.arange(len(values)), boundaries):
            indices = np.repeat(batch, sizes[batch])
            yield values[indices] ^ self._flips[
                _ranges(starts[batch], sizes[batch])
            ], indices


def _find_collisions(
    values: np.ndarray, cell: int, build_ball: _HammingBall, probe_ball: _HammingBall
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct index pairs for values that share a variant."""
    variants, build_idx = map(np.concatenate, zip(*build_ball.variants(values, cell)))
    order = np.argsort(variants)
    distinct, starts, sizes = np.unique(
        variants[order], return_index=True, return_counts=True
    )
    variant_index = pd.Index(distinct)
    build_idx = build_idx[order]
    for variants, probe_idx in probe_ball.variants(values, cell):
        matches = variant_index.get_indexer(variants)
        probe_idx = probe_idx[matches >= 0]
        matches = matches[matches >= 0]
        left = np.repeat(probe_idx, sizes[matches])
        right = build_idx[_ranges(starts[matches], sizes[matches])]
        yield np.divmod(
            np.unique((left * len(values) + right)[left < right]), len(values)
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each index pair, updating ``roots`` in place."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` is a materialised table with one row per ``fingerprint``. Each cell emits a
    spanning forest of its verified pairs, which avoids quadratic edge growth in dense clusters.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("ball hashing suits distances from 0 to 6 bits")
    n_cells = fingerprints.count() / _FINGERPRINTS_PER_CELL
    cell_bits = max(_MIN_CELL_BITS, math.ceil(n_cells).bit_length())
    build_ball = _HammingBall(max_distance // 2, cell_bits)
    probe_ball = _HammingBall((max_distance + 1) // 2, cell_bits)

    def build_spanning_forest(cell_rows: pa.Table) -> pa.Table:
        signed = np.sort(cell_rows["fingerprint"].to_numpy())
        values = signed.view(np.uint64)
        roots = np.arange(len(signed))
        for left, right in _find_collisions(
            values, cell_rows["cell"][0].as_py(), build_ball, probe_ball
        ):
            within_distance = (
                np.bitwise_count(values[left] ^ values[right]) <= max_distance
            )
            _union_components(roots, left[within_distance], right[within_distance])
        has_parent = roots != np.arange(len(signed))
        return pa.table({"a": signed[has_parent], "b": signed[roots[has_parent]]})

    cell_deltas = explode(lit(np.unique(probe_ball.moves).tolist())).alias("move")
    return (
        fingerprints.withColumn("home", _cell_id_column("fingerprint", cell_bits))
        .select("fingerprint", "home", cell_deltas)
        .select("fingerprint", col("home").bitwiseXOR(col("move")).alias("cell"))
        # Cells are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
        .repartition(shuffle_partitions(fingerprints.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(build_spanning_forest, "a long, b long")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_scalar_udf(lambda text: simhash(text, shingle_words), "long")
    return materialise(
        docs.select("doc_id", *row_key(), simhash_udf(utf8()).alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprinted: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group representative's id and key (``leader``)."""
    candidate = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY, "fingerprint"
    )
    fingerprint_reps = materialise(
        fingerprinted.groupBy("fingerprint").agg(F.min(candidate).alias("leader"))
    )
    components = connected_components(
        link_fingerprints(fingerprint_reps, max_distance), []
    )
    members = materialise(
        fingerprint_reps.join(
            components.toDF("fingerprint", "component"), "fingerprint"
        )
    )
    component_reps = members.groupBy("component").agg(F.min("leader").alias("best"))
    assignments = skew_join(members.drop("leader"), component_reps, ["component"])
    return fingerprint_reps.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("best", "leader").alias("leader")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints differ by at most ``max_distance`` bits.

    Returns each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, which is the
    smallest id in its group. Other columns are ignored.

    Every shingle contributes regardless of text length, and tied bits are 0. Texts that are null
    or have no words get fingerprint 0, which matches like any other. Duplicate rows and rows that
    share an id are each grouped by their own text. A null id represents a group only if all its
    ids are null. Empty input produces empty output.
    """
    fingerprinted = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprinted, max_distance).select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    grouped = skew_join(fingerprinted, representatives, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id in each group, preserving all columns."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys = representatives.where(
        col("leader.fingerprint") == col("fingerprint")
    ).select("leader.*")
    return (
        deduplicate_by_key(to_keyed_rows(docs))
        .join(retained_keys, ROW_KEY, "left_semi")
        .select("row.*")
    )
