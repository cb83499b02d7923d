"""A quality classifier using Kneser-Ney perplexity, with a separate threshold for each language.

The model is trained on all trusted text. Its counts stay sharded, and the number of shards grows
with the training data. Each batch of documents sends one compressed row of n-grams to each shard.
That row is joined with the shard's counts and yields one partial sum per document. Each shard is
replicated in proportion to its load (the ``lane`` column), so frequent words do not cause skew.

A model underestimates the perplexity of its own training data. To avoid this leakage, the trusted
texts are split by hash into two halves with one model each, and every text is scored by the model
of the opposite half.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    log10,
    octet_length,
    percentile,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gapwatch.functions.numeric import clamp
from gapwatch.llm.batches import Batches, make_arrow_udf, map_batches
from gapwatch.llm.corpus import get_distinct_texts, text_or_empty
from gapwatch.llm.counts import count_words, collect_most_frequent
from gapwatch.llm.kneser_ney import WORD_BITS, KneserNeyShard, SmoothingParams, tally
from gapwatch.llm.ngrams import FIRST_SYMBOL, iter_packed_ngrams, suffix_mask
from gapwatch.llm.words import split_words
from gapwatch.operators.joins import lookup_join
from gapwatch.settings import shuffle_partitions
from gapwatch.sources.scratch import materialise, scratch_scope

_UNKNOWN_SYMBOL = FIRST_SYMBOL
_NUM_HALVES = 2
# Frequent words are split into parts that each fill at most this fraction of a shard.
_PART_SHARE = 1 / 4
_TEXT_BYTES_PER_LANE = 16 << 20
_BINS_PER_DECADE = 1000

# Distinct keys in ascending order, and the count of each.
Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for a ``PerplexityModel``.

    A model has one shard per ``shard_words`` training words, with a minimum of ``shards``. These
    two settings only affect how the work is partitioned.
    """

    vocabulary: int = 32_000
    order: int = 3
    shards: int = 16
    shard_words: int = 2_000_000

    def __post_init__(self) -> None:
        if not (
            2 <= self.order <= 4 and self.vocabulary <= 32_000 and self.shards >= 1
        ):
            raise ValueError(
                "use an order of 2 to 4, at most 32000 words, and at least one shard"
            )
        if self.shard_words < 1:
            raise ValueError("a shard must hold at least one word")


def _pack_ints(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, since each plane has its own distribution."""
    encoder = zstandard.ZstdCompressor(1).compressobj(8 * len(values))
    blocks = [
        encoder.compress(plane.tobytes())
        + encoder.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    ]
    return b"".join(blocks) + encoder.flush()


def _unpack_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.flatten().view("<i8")


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [_pack_ints(np.diff(keys, prepend=0)), _pack_ints(counts)]


def _count_and_pack(values: np.ndarray) -> list[bytes]:
    return _pack_counts(*np.unique(values, return_counts=True))


def _unpack_keys(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack_ints(packed.as_py()))


def _unpack_counts(packed: pa.ListScalar) -> Counts:
    return _unpack_keys(packed[0]), _unpack_ints(packed[1].as_py())


def _merge_counts(partial_counts: list[Counts]) -> Counts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(np.empty((2, 0), np.int64), *partial_counts))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


@dataclass(frozen=True)
class _Router:
    """Encodes texts as n-grams of word ids and assigns each n-gram to a shard.

    ``parts`` holds the number of parts for each word id. Parts are assigned to shards round-robin.
    """

    words: pa.ChunkedArray
    parts: np.ndarray
    order: int
    shards: int

    @classmethod
    def sized_for(
        cls, vocabulary: pa.Table, num_words: int, config: TrainingConfig
    ) -> "_Router":
        """Build a router for a corpus of ``num_words`` words from its vocabulary counts."""
        vocab_counts = vocabulary["count"].to_numpy()
        capacity = _NUM_HALVES * config.shard_words
        counts = np.concatenate(
            [np.zeros(_UNKNOWN_SYMBOL), [num_words - vocab_counts.sum()], vocab_counts]
        )
        num_shards = max(config.shards, math.ceil(num_words / capacity))
        parts = (
            np.ceil(counts / (_PART_SHARE * capacity))
            .clip(1, num_shards)
            .astype(np.int64)
        )
        return cls(vocabulary["key"], parts, config.order, num_shards)

    @property
    def symbols(self) -> int:
        return len(self.parts)

    def homes(self) -> pa.Table:
        """Map each split ``word`` to every shard (``home``) within a half that has a part of it."""
        split_ids = np.flatnonzero(self.parts > 1)
        word_ids = np.repeat(split_ids, self.parts[split_ids])
        return pa.table(
            {"word": word_ids, "home": self._shard(np.arange(len(word_ids)), word_ids)}
        )

    def count(
        self, batch: pa.RecordBatch, half: int, batch_index: int
    ) -> pa.RecordBatch:
        """Count the n-grams in a batch from one half, returning one row per shard."""
        grams, _ = self._grams(batch["text"])
        shard_ids, indices_by_shard = self._deal(grams, half)
        return pa.record_batch(
            {
                "shard": shard_ids,
                "counts": [_count_and_pack(grams[idx]) for idx in indices_by_shard],
            }
        )

    def split(
        self, batch: pa.RecordBatch, half: int, batch_index: int
    ) -> pa.RecordBatch:
        """Partition the n-grams in a batch from one half into one row per shard.

        Only the first row carries the document metadata.
        """
        grams, doc_indices = self._grams(batch["text"])
        shard_ids, indices_by_shard = self._deal(grams, half)
        is_unknown = grams & suffix_mask(1, WORD_BITS) == _UNKNOWN_SYMBOL
        token_counts = [
            np.bincount(idx, minlength=len(batch))
            for idx in (doc_indices, doc_indices[is_unknown])
        ]
        documents = pa.StructArray.from_arrays(
            [batch["row"], *map(pa.array, token_counts)],
            ["row", "n_tokens", "n_unknown"],
        )
        return pa.record_batch(
            {
                "batch": [batch_index * _NUM_HALVES + half] * len(shard_ids),
                "shard": shard_ids,
                "grams": [_pack_ints(grams[idx]) for idx in indices_by_shard],
                "sizes": [
                    _count_and_pack(doc_indices[idx]) for idx in indices_by_shard
                ],
                "documents": pa.ListArray.from_arrays(
                    [0, *[len(batch)] * len(shard_ids)], documents
                ),
            }
        )

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, doc_indices = split_words(texts)
        word_ids = (
            pc.index_in(words, self.words).fill_null(-1).to_numpy()
            + _UNKNOWN_SYMBOL
            + 1
        )
        sizes = np.bincount(doc_indices, minlength=len(texts))
        blocks = iter_packed_ngrams(
            word_ids.astype(np.uint16), sizes, self.order, WORD_BITS
        )
        return tuple(map(np.concatenate, zip(*blocks)))

    def _shard(self, salts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        part_offsets = np.cumsum(self.parts) - self.parts
        return (part_offsets[word_ids] + salts % self.parts[word_ids]) % self.shards

    def _deal(
        self, grams: np.ndarray, half: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the ids of the shards that receive n-grams, and the n-gram indices for each."""
        context = ((grams >> WORD_BITS * lag).astype(np.uint16) for lag in (2, 1))
        shard_ids = self._shard(*context).astype(np.min_scalar_type(self.shards))
        sizes = np.bincount(shard_ids)
        non_empty = np.flatnonzero(sizes)
        indices = np.split(
            np.argsort(shard_ids, kind="stable"), np.cumsum(sizes[non_empty])[:-1]
        )
        return non_empty + half * self.shards, indices


def _assign_half() -> Column:
    return pmod(xxhash64(text_or_empty()), lit(_NUM_HALVES))


def _map_halves(
    texts: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply a ``_Router`` method to the rows of each ``half`` in every batch."""

    def map_partition(batches: Batches) -> Batches:
        for batch_index, batch in enumerate(batches):
            for half in pc.unique(batch["half"]).to_pylist():
                yield func(
                    batch.filter(pc.equal(batch["half"], half)), half, batch_index
                )

    return map_batches(texts, map_partition, schema)


def _shard_ngrams(
    docs: DataFrame, router: _Router, half: Column, row: Column
) -> DataFrame:
    """Apply ``_Router.split`` to all documents and tag each row with its partition id, ``task``."""
    texts = docs.select(
        text_or_empty().alias("text"), half.alias("half"), row.alias("row")
    )
    schema = (
        "batch long, shard long, grams binary, sizes array<binary>, documents array<struct<"
        f"row: {texts.schema['row'].dataType.simpleString()}, n_tokens: long, n_unknown: long>>"
    )
    # Sort deterministically so that a retried task produces the same batches.
    sorted_df = texts.sortWithinPartitions(xxhash64("row"), "text")
    return _map_halves(sorted_df, router.split, schema).withColumn(
        "task", spark_partition_id()
    )


def _count_ngrams(texts: DataFrame, router: _Router) -> DataFrame:
    """Return each ``shard`` with its number of ``tokens``, its ``counts`` and ``tally`` results."""

    def merge_shard_counts(batches: Batches) -> Batches:
        buffer, num_pending = [], 0
        for batch in batches:
            shard_id = batch["shard"][0].as_py()
            for packed in batch["counts"]:
                buffer.append(_unpack_counts(packed))
                num_pending += len(buffer[-1][0])
                if num_pending > len(buffer[0][0]):
                    buffer, num_pending = [_merge_counts(buffer)], 0
        grams, counts = _merge_counts(buffer)
        stats = tally(grams, counts, router.order, router.parts > 1)
        values = shard_id, int(counts.sum()), _pack_counts(grams, counts), *stats
        names = ["shard", "tokens", "counts", "tally", "pairs", "pair_counts"]
        yield pa.record_batch([[value] for value in values], names)

    texts_with_half = texts.withColumn("half", _assign_half())
    batch_counts = _map_halves(
        texts_with_half, router.count, "shard long, counts array<binary>"
    )
    by_shard = batch_counts.repartition(_NUM_HALVES * router.shards, "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        merge_shard_counts,
        "shard long, tokens long, counts array<binary>,"
        " tally array<long>, pairs array<long>, pair_counts array<long>",
    ).withColumn("half", expr(f"shard div {router.shards}"))


def _count_split_bigrams(shards: DataFrame) -> DataFrame:
    """Sum the ``count`` of each bigram (``pair``) that starts with a split word, per ``half``."""
    partial_counts = shards.select("half", inline(arrays_zip("pairs", "pair_counts")))
    by_bigram = partial_counts.groupBy("half", col("pairs").alias("pair"))
    return by_bigram.agg(F.sum("pair_counts").alias("count"))


def _group_bigrams_by_shard(bigrams: DataFrame, router: _Router) -> DataFrame:
    """Return each ``shard`` that has split words, with all their ``pairs`` and ``pair_counts``."""
    word_shards = bigrams.sparkSession.createDataFrame(router.homes())
    return (
        bigrams.join(
            broadcast(word_shards), shiftright("pair", WORD_BITS) == col("word")
        )
        .groupBy((col("half") * router.shards + col("home")).alias("shard"))
        .agg(sort_array(collect_list(struct("pair", "count"))).alias("found"))
        .selectExpr("shard", "found.pair AS pairs", "found.count AS pair_counts")
    )


def _smoothings(
    shards: DataFrame, bigrams: DataFrame, router: _Router
) -> list[SmoothingParams]:
    """Compute the ``SmoothingParams`` of each half.

    Shard statistics are aggregated first, so the collected data is bounded by the vocabulary size.
    """
    last_word = col("pair").bitwiseAND(suffix_mask(1, WORD_BITS))
    count_bin = when(col("count") <= 4, router.symbols + col("count") - 1)
    entries = shards.select("half", posexplode("tally").alias("place", "count")).union(
        bigrams.select(
            "half", explode(array_compact(array(last_word, count_bin))), lit(1)
        )
    )
    sums = (
        entries.filter(col("count") > 0).groupBy("half", "place").sum("count").toArrow()
    )
    halves, indices, counts = (column.to_numpy() for column in sums.columns)
    totals = np.zeros((_NUM_HALVES, router.symbols + 4 * (router.order - 1)), np.int64)
    totals[halves, indices] = counts
    return [SmoothingParams.from_tally(total, router.symbols) for total in totals]


def _sum_by_document(owners: pa.ListArray, sums: pa.ListArray) -> pa.ListArray:
    """Aggregate each batch's per-shard ``sums`` by the packed document indices in ``owners``."""
    totals = [
        np.bincount(
            np.concatenate(list(map(_unpack_keys, packed.values))), values.values
        )
        for packed, values in zip(owners, sums)
    ]
    return pa.array(totals, pa.list_(pa.float64()))


class PerplexityModel:
    """A sharded n-gram model trained on all trusted documents, with no limit on number or length.

    A document is trusted if all its ``quality`` values in ``labels`` are 1. Null labels and ids are
    ignored, and rows and texts are deduplicated. ASCII letters are lowercased. Words that occur
    only once or are out of vocabulary map to one unknown token and share its probability equally.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ):
        quality = labels.groupBy("doc_id").agg(
            F.min(col("quality").cast("int")).alias("least")
        )
        texts = get_distinct_texts(docs, quality.filter("least = 1").select("doc_id"))
        with scratch_scope(docs.sparkSession):
            counts = materialise(count_words(texts))
            vocabulary = collect_most_frequent(
                counts.filter(col("count") > 1), config.vocabulary
            )
            num_words, num_distinct = counts.agg(
                zeroifnull(F.sum("count")), F.count("*")
            ).first()
        self._unknown_words = max(num_distinct - len(vocabulary), 1)
        self._router = router = _Router.sized_for(vocabulary, num_words, config)
        shards = materialise(_count_ngrams(texts, router))
        split_bigrams = materialise(_count_split_bigrams(shards))
        self._smoothings = _smoothings(shards, split_bigrams, router)
        self._counts = shards.select("shard", "counts").unionByName(
            _group_bigrams_by_shard(split_bigrams, router), allowMissingColumns=True
        )
        self._tokens = np.ones(_NUM_HALVES * router.shards)
        for shard_id, num_tokens in shards.select("shard", "tokens").collect():
            self._tokens[shard_id] += num_tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity``.

        ``n_tokens`` is the word count plus one end token.
        """
        requests = _shard_ngrams(
            docs, self._router, 1 - _assign_half(), struct("doc_id", "lang")
        )
        text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        shard_scores = self._join_counts(requests, text_bytes)
        batches = shard_scores.groupBy("task", "batch").agg(
            flatten(collect_list("documents")).alias("documents"),
            sort_array(collect_list(struct("shard", "owners", "sums"))).alias(
                "answers"
            ),
        )
        sum_udf = make_arrow_udf(_sum_by_document, "array<double>")
        batches = batches.withColumn(
            "totals", sum_udf("answers.owners", flatten("answers.sums"))
        )
        unknown_penalty = col("n_unknown") * math.log10(self._unknown_words)
        perplexity = F.pow(10.0, (unknown_penalty - col("total")) / col("n_tokens"))
        scored = batches.select(inline(arrays_zip("documents", "totals")))
        scored = scored.select("documents.*", col("totals").alias("total"))
        return scored.select("row.*", "n_tokens", perplexity.alias("perplexity"))

    def _join_counts(self, requests: DataFrame, text_bytes: int) -> DataFrame:
        """Replace each request's n-grams with per-document ``sums`` of log10 probabilities.

        The ``owners`` column holds the corresponding document indices.
        """
        smoothing_params = self._smoothings
        num_shards = self._router.shards
        passthrough_cols = ["task", "batch", "shard", "documents"]

        def score_shard(
            key: tuple, shard_requests: pa.Table, shard_data: pa.Table
        ) -> pa.Table:
            counts = _merge_counts(
                list(map(_unpack_counts, shard_data["counts"].drop_null()))
            )
            bigrams = (
                pc.list_flatten(shard_data[name]).to_numpy()
                for name in ("pairs", "pair_counts")
            )
            shard = KneserNeyShard(
                *counts, *bigrams, smoothing_params[key[0].as_py() // num_shards]
            )
            sums = []
            for grams, packed in zip(shard_requests["grams"], shard_requests["sizes"]):
                _, sizes = _unpack_counts(packed)
                probs = shard.probabilities(_unpack_ints(grams.as_py()))
                sums.append(
                    np.bincount(
                        np.repeat(np.arange(len(sizes)), sizes), np.log10(probs)
                    )
                )
            return (
                shard_requests.select(passthrough_cols)
                .append_column("owners", pc.list_element(shard_requests["sizes"], 0))
                .append_column("sums", pa.array(sums, pa.list_(pa.float64())))
            )

        parallelism = max(
            text_bytes / _TEXT_BYTES_PER_LANE, shuffle_partitions(requests.sparkSession)
        )
        replica_counts = (
            np.maximum(parallelism * self._tokens // self._tokens.sum(), 1)
            .astype(int)
            .tolist()
        )
        num_replicas = get(lit(replica_counts), col("shard").cast("int"))
        replicas = self._counts.withColumn(
            "lane", explode(sequence(lit(0), num_replicas - 1))
        )
        grouped = requests.withColumn("lane", col("task") % num_replicas).groupBy(
            "shard", "lane"
        )
        schema = f"{requests.select(*passthrough_cols).schema.toDDL()}, owners binary, sums array<double>"
        return grouped.cogroup(replicas.groupBy("shard", "lane")).applyInArrow(
            score_shard, schema
        )


def classify_by_perplexity(
    docs: DataFrame,
    model: PerplexityModel,
    quantile: float = 0.75,
    margin: float = 3.0,
    quartile_ratios: tuple[float, float] = (1.5, 2.0),
) -> DataFrame:
    """Mark documents as kept unless their perplexity is a high outlier for their language.

    Returns the columns of ``PerplexityModel.score``, the threshold (``limit``) for the row's
    ``lang``, and a ``kept`` flag. On a log scale, the threshold is ``margin`` interquartile ranges
    (IQR) above the given quantile of the language's texts, so a clean corpus loses almost nothing.
    With a margin of 0, only the ``quantile`` fraction is kept. Quantiles are exact and computed
    over log10 perplexities rounded up to three decimal places.

    Exact duplicates count once in the quantiles. Many near-duplicates could still shrink or inflate
    the IQR arbitrarily, so the ratio of the quartiles is clamped to ``quartile_ratios``.

    Texts are never truncated. Null texts and texts without words are not kept and do not affect the
    threshold. Null is treated as a separate language. The threshold is inclusive. Duplicate rows
    and rows with null ids are each classified. Other columns are ignored, and empty input gives
    empty output.
    """
    scored = materialise(model.score(docs)).withColumn("language", array("lang"))
    bucket = ceil(log10("perplexity") * _BINS_PER_DECADE)
    has_words = col("n_tokens") > 1
    quantiles = percentile(when(has_words, bucket), [0.25, 0.75, quantile])
    min_iqr, max_iqr = (
        math.log10(ratio) * _BINS_PER_DECADE for ratio in quartile_ratios
    )
    threshold = quantiles[2] + margin * clamp(
        quantiles[1] - quantiles[0], min_iqr, max_iqr
    )
    distinct_scores = scored.select("language", "n_tokens", "perplexity").distinct()
    thresholds = materialise(
        distinct_scores.groupBy("language").agg(threshold.alias("top_level"))
    )
    return lookup_join(scored, thresholds, ["language"]).select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        F.pow(10.0, col("top_level") / _BINS_PER_DECADE).alias("limit"),
        (has_words & (bucket <= col("top_level"))).alias("kept"),
    )
