"""Exact substring deduplication using a distributed merge sort of suffixes.

This follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020):

1. Each text is split into anchored suffixes. Suffixes with a unique prefix hash cannot match and
   are pruned before the shuffle.
2. Each task sorts the rest, range-partitions them at sampled splitters, and emits a front-coded
   run for each range.
3. Each range merges its runs in a loser tree, producing a slice of the sparse suffix array and its
   longest common prefix (LCP) lengths, from which the repeated spans are derived.

Suffixes are deduplicated before the shuffle, and skewed groups of nearly equal suffixes are split.
The sample used to detect skew and choose splitters affects only load balancing.

Passages with a minimum length in words rather than bytes use the same sort over word hashes.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    inline,
    rand,
    struct,
    when,
)

from gapwatch.llm.batches import Batches, map_batches, make_scalar_udf
from gapwatch.llm.corpus import ROW_KEY, to_keyed_rows, row_key, utf8
from gapwatch.llm.suffix_anchors import Anchors, WordAnchors, core_hash
from gapwatch.llm.suffix_runs import (
    Span,
    Suffix,
    decode_run,
    encode_run,
    merge_spans,
    merge_runs,
    iter_repeated_spans,
)
from gapwatch.operators.joins import skew_join
from gapwatch.settings import max_broadcast_rows, max_group_rows, shuffle_partitions
from gapwatch.sources.scratch import materialise

MIN_REPEAT_BYTES = 400
# Just over 50 words, which in typical prose is well below MIN_REPEAT_BYTES.
MIN_REPEAT_WORDS = 51
_SUFFIXES_AT_ONCE, _SAMPLED_AT_ONCE = 50_000, 1000
# The fraction of a range at which a core counts as hot, and its expected count in the sample.
_CROWDED_SHARE, _CROWDED_SIGHTINGS = 1 / 32, 6
_MAX_RANGES, _SAMPLES_PER_RANGE = 2048, 16

_SPAN_FIELDS = [*ROW_KEY, "start", "end"]
_SPAN_ARROW_TYPE = pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])
_SPAN_SQL_TYPE = f"struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>"
_SPAN_ARRAY_SQL_TYPE = "array<struct<start: long, end: long>>"
_SHUFFLE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "run": pa.binary(), "known": pa.list_(_SPAN_ARROW_TYPE)}
)


@dataclass(frozen=True)
class _RangePartitioner:
    """Range-partitions cores. With too few splitters, each range gets ``lanes`` hash buckets."""

    splitters: list[bytes]
    lanes: int

    @property
    def count(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def bucket(self, core: bytes) -> int:
        return bisect(self.splitters, core) * self.lanes + core_hash(core) % self.lanes


def _flatten_spans(spans: list[Span]) -> list[tuple[int, ...]]:
    return [(*doc_key, start, end) for doc_key, start, end in spans]


def _find_shared_ngrams(docs: DataFrame, anchors: Anchors) -> DataFrame:
    """Return the repeated anchor n-gram hashes (``grams``) of each document that has any."""
    hashes = make_scalar_udf(anchors.gram_hashes, "array<long>")(utf8())
    doc_ngrams = materialise(docs.select(*row_key(), hashes.alias("grams")))
    ngrams = doc_ngrams.select(*ROW_KEY, explode("grams").alias("gram"))
    repeated_hashes = (
        ngrams.groupBy("gram").count().filter(col("count") > 1).select("gram")
    )
    shared_ngrams = skew_join(
        ngrams, materialise(repeated_hashes), ["gram"], "left_semi"
    )
    return materialise(
        shared_ngrams.groupBy(*ROW_KEY).agg(collect_set("gram").alias("grams"))
    )


def _suffixes_by_document(
    batches: Batches, anchors: Anchors
) -> Iterator[Iterator[Suffix]]:
    for batch in batches:
        doc_keys = zip(*(batch[name].to_pylist() for name in ROW_KEY))
        texts = batch["row"].field("text").cast(pa.large_binary())
        for doc_key, text, ngrams in zip(doc_keys, texts, batch["grams"]):
            yield anchors.suffixes(
                doc_key, text.as_py(), set(ngrams.values.to_numpy().tolist())
            )


def _batch_suffixes(batches: Batches, anchors: Anchors) -> Iterator[list[Suffix]]:
    suffixes = chain.from_iterable(_suffixes_by_document(batches, anchors))
    while suffix_batch := list(islice(suffixes, _SUFFIXES_AT_ONCE)):
        yield suffix_batch


def _find_hot_cores(sample: DataFrame, anchors: Anchors) -> frozenset[int]:
    """Return the hashes of the cores in the most sampled documents, up to the broadcast limit."""

    def extract_core_hashes(batches: Batches) -> Batches:
        for suffixes in _suffixes_by_document(batches, anchors):
            while distinct := {
                suffix[:2]: suffix for suffix in islice(suffixes, _SAMPLED_AT_ONCE)
            }:
                cores = chain.from_iterable(
                    map(anchors.possible_cores, distinct.values())
                )
                yield pa.record_batch(
                    {"core": pa.array(set(map(core_hash, cores)), pa.int64())}
                )

    counts = (
        map_batches(sample, extract_core_hashes, "core long").groupBy("core").count()
    )
    hot_cores = counts.filter(col("count") >= _CROWDED_SIGHTINGS).orderBy(desc("count"))
    top_cores = hot_cores.limit(max_broadcast_rows(sample.sparkSession)).toArrow()
    return frozenset(top_cores["core"].to_pylist())


def _ranges(
    sample: DataFrame, anchors: Anchors, hot_cores: frozenset[int], n_buckets: int
) -> _RangePartitioner:
    """Build a partitioner that spreads suffixes about evenly over at least ``n_buckets`` buckets."""

    def extract_cores(batches: Batches) -> Batches:
        for suffix_batch in _batch_suffixes(batches, anchors):
            keyed_suffixes, _ = anchors.reduce(suffix_batch, hot_cores)
            yield pa.record_batch(
                {"core": pa.array([core for core, _ in keyed_suffixes], pa.binary())}
            )

    shuffled = map_batches(sample, extract_cores, "core binary").orderBy(rand(0))
    sampled_cores = shuffled.limit(
        min(n_buckets, _MAX_RANGES) * _SAMPLES_PER_RANGE
    ).toArrow()["core"]
    splitters = sorted(
        set(sorted(sampled_cores.to_pylist())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
    )
    return _RangePartitioner(splitters, math.ceil(n_buckets / (len(splitters) + 1)))


def _build_sorted_runs(
    candidates: DataFrame,
    anchors: Anchors,
    hot_cores: frozenset[int],
    partitioner: _RangePartitioner,
) -> DataFrame:
    """Return rows with a ``bucket``, a sorted ``run`` and spans already ``known`` to repeat."""

    def partition_suffixes(batches: Batches) -> Batches:
        for suffix_batch in _batch_suffixes(batches, anchors):
            keyed_suffixes, repeated_spans = anchors.reduce(suffix_batch, hot_cores)
            runs, known_spans = defaultdict(list), defaultdict(list)
            for core, suffix in keyed_suffixes:
                runs[partitioner.bucket(core)].append(suffix)
            for span in _flatten_spans(merge_spans(repeated_spans)):
                known_spans[sum(span) % partitioner.count].append(span)
            rows = [
                {
                    "bucket": bucket,
                    "run": encode_run(runs[bucket]),
                    "known": known_spans[bucket],
                }
                for bucket in {*runs, *known_spans}
            ]
            yield pa.RecordBatch.from_pylist(rows, _SHUFFLE_SCHEMA)

    # Use a deterministic order so that a retried task deduplicates the same suffixes.
    ordered = candidates.sortWithinPartitions(*ROW_KEY)
    return map_batches(
        ordered,
        partition_suffixes,
        f"bucket long, run binary, known array<{_SPAN_SQL_TYPE}>",
    )


def _find_spans(docs: DataFrame, anchors: Anchors) -> DataFrame:
    """Return possibly overlapping spans that cover exactly each document's repeated windows."""

    def merge_bucket(bucket_rows: pa.Table) -> pa.Table:
        merged = merge_runs([decode_run(run) for run in bucket_rows["run"].to_pylist()])
        found = _flatten_spans(
            merge_spans(set(iter_repeated_spans(merged, anchors.length, anchors.gram)))
        )
        known_spans = bucket_rows["known"].combine_chunks().flatten()
        return pa.Table.from_struct_array(
            pa.concat_arrays([pa.array(found, _SPAN_ARROW_TYPE), known_spans])
        )

    spark = docs.sparkSession
    shared_ngrams = _find_shared_ngrams(docs, anchors)
    n_suffixes = shared_ngrams.agg(F.sum(array_size("grams"))).first()[0] or 0
    n_buckets = max(shuffle_partitions(spark), n_suffixes // max_group_rows(spark))
    sample_fraction = min(
        1.0, _CROWDED_SIGHTINGS / (_CROWDED_SHARE * max_group_rows(spark))
    )
    sampled_docs = to_keyed_rows(
        docs.select("doc_id", "text").sample(sample_fraction, 0)
    )
    sample = materialise(sampled_docs.join(shared_ngrams, ROW_KEY))
    hot_cores = _find_hot_cores(sample, anchors)
    partitioner = _ranges(sample, anchors, hot_cores, n_buckets)
    # Join full rows here so that span removal can reuse the same shuffle.
    runs = _build_sorted_runs(
        to_keyed_rows(docs).join(shared_ngrams, ROW_KEY),
        anchors,
        hot_cores,
        partitioner,
    )
    return runs.groupBy("bucket").applyInArrow(merge_bucket, _SPAN_SQL_TYPE)


def _remove_spans(
    text: bytes, found: list[dict] | None, whole_characters: bool
) -> tuple[list, bytes]:
    """Remove spans from a text, returning the merged spans and the remaining bytes."""

    def align_to_char(position: int, step: int) -> int:
        while (
            whole_characters
            and 0 < position < len(text)
            and text[position] & 0xC0 == 0x80
        ):
            position += step
        return position

    spans = merge_spans(
        ((), align_to_char(s["start"], -1), align_to_char(s["end"], 1))
        for s in found or []
    )
    boundaries = [
        0,
        *(offset for _, *offsets in spans for offset in offsets),
        len(text),
    ]
    remaining = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return [span[1:] for span in spans], remaining


def _word_spans_to_byte_spans(
    text: bytes | None, found: list[dict] | None
) -> list[tuple[int, int]]:
    return (
        list(WordAnchors.in_text(text, ((s["start"], s["end"]) for s in found)))
        if found
        else []
    )


def _with_spans(docs: DataFrame, length: int, words: int | None) -> DataFrame:
    """Join each ``row`` to its byte-level spans (``found``), plus ``word_spans`` if ``words`` is set."""

    def collect_spans(anchors: Anchors, output_col: str) -> DataFrame:
        found = collect_set(struct("start", "end")).alias(output_col)
        return _find_spans(docs, anchors).groupBy(*ROW_KEY).agg(found)

    joined = to_keyed_rows(docs).join(
        collect_spans(Anchors(length), "found"), ROW_KEY, "left"
    )
    if words is None:
        return joined
    joined = joined.join(collect_spans(WordAnchors(words), "spelled"), ROW_KEY, "left")
    text = when(col("spelled").isNotNull(), utf8("row.text"))
    return joined.withColumn(
        "word_spans",
        make_scalar_udf(_word_spans_to_byte_spans, _SPAN_ARRAY_SQL_TYPE)(
            text, "spelled"
        ),
    )


def _remove_spans_column(found: Column, whole_characters: bool) -> Column:
    remove_spans_udf = make_scalar_udf(
        lambda text, spans: _remove_spans(text, spans, whole_characters),
        f"spans {_SPAN_ARRAY_SQL_TYPE}, kept binary",
    )
    return remove_spans_udf(utf8("row.text"), found)


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, words: int | None = None
) -> DataFrame:
    """Find all bytes covered by a ``length``-byte window that occurs more than once in the corpus.

    Returns each row's ``doc_id``, the maximal repeated ``spans`` as UTF-8 byte offsets
    ``[start, end)``, and the remaining bytes as ``kept``. Matches never cross document boundaries,
    but may occur within one document and overlap. All occurrences are removed, including the first.

    If ``words`` is set, a ``word_spans`` column is appended with the maximal spans covered by
    repeated sequences of that many words. It does not affect ``spans`` or ``kept``.

    Null text is treated as empty, and texts shorter than ``length`` are kept intact. Long texts are
    processed in chunks. Duplicate rows count as repeats of each other, while rows that only share
    an id, including a null id, are separate documents. Other columns are ignored. Empty input
    produces empty output.
    """
    found = _with_spans(docs.select("doc_id", "text"), length, words)
    deduplicated = found.withColumn(
        "cut", _remove_spans_column(col("found"), whole_characters=False)
    )
    return deduplicated.select(
        "row.doc_id", "cut.*", *([] if words is None else ["word_spans"])
    )


def remove_repeated_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, words: int | None = None
) -> DataFrame:
    """Remove the byte-level and word-level spans found by ``find_repeated_spans`` from each text.

    Partially covered characters are removed entirely, and documents with no remaining text are
    dropped. Texts that were already null or empty are kept. If an ``n_chars`` column exists, it is
    updated where the text changed; all other columns are unchanged.
    """
    is_changed = array_size("cut.spans") > 0
    text = col("cut.kept").cast("string")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(~is_changed, col("row")).when(text != "", updated_row)
    found = col("found")
    if words is not None:
        found = coalesce(concat(found, "word_spans"), "word_spans")
    removal_result = _remove_spans_column(found, whole_characters=True)
    deduplicated = _with_spans(docs, length, words).select(
        "row", removal_result.alias("cut")
    )
    # Filtering on the UDF result would make Spark evaluate it twice.
    return deduplicated.select(inline(array_compact(array(row))))
