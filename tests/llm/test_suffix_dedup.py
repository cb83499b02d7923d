"""Test repeated spans found by suffix sorting against brute-force sliding-window counts."""

import hashlib
import os
import random
import re
from collections import Counter
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapwatch.llm import suffix_runs
from gapwatch.llm.queries import repeated_passages
from gapwatch.llm.suffix_anchors import Anchors, core_hash
from gapwatch.llm.suffix_dedup import find_repeated_spans, remove_repeated_spans
from gapwatch.llm.suffix_runs import (
    Suffix,
    decode_run,
    encode_run,
    merge_spans,
    merge_runs,
    iter_repeated_spans,
)
from tests.helpers import assert_same_rows, configured
from tests.llm.corpora import (
    document,
    make_documents_df,
    get_executed_plan,
    make_documents,
    generate_text,
    collect_records,
    stored,
)

SMALL_ALPHABET_BYTES = st.text("ab\0", max_size=60).map(str.encode)


def brute_force_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    def iter_windows(text: bytes):
        return (text[i : i + length] for i in range(len(text) - length + 1))

    counts = Counter(window for text in texts for window in iter_windows(text))
    spans_per_text = []
    for text in texts:
        mask = bytearray(len(text))
        for i, window in enumerate(iter_windows(text)):
            if counts[window] > 1:
                mask[i : i + length] = b"x" * length
        spans_per_text.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans_per_text


def brute_force_passage_bytes(texts: list[bytes], length: int) -> list[int]:
    def iter_windows(text: bytes):
        words = text.split()
        return (
            b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)
        )

    counts = Counter(window for text in texts for window in iter_windows(text))
    bytes_per_text = []
    for text in texts:
        words = list(re.finditer(rb"\S+", text))
        mask = bytearray(len(words))
        for i, window in enumerate(iter_windows(text)):
            if counts[window] > 1:
                mask[i : i + length] = b"x" * length
        spans = (match.span() for match in re.finditer(b"x+", mask))
        bytes_per_text.append(
            sum(words[end - 1].end() - words[start].start() for start, end in spans)
        )
    return bytes_per_text


def round_trip_and_merge(runs: list[list[Suffix]]):
    return merge_runs([decode_run(encode_run(run)) for run in runs])


def make_suffix_runs(runs: list[list[bytes]]) -> list[list[Suffix]]:
    return [[Suffix(text, b"before", (-1, 2), 3) for text in run] for run in runs]


def test_report_matches_brute_force(spark, corpus):
    docs, expected = stored(corpus), []
    texts = [(row["text"] or "").encode() for row in docs]
    passage_byte_counts = brute_force_passage_bytes(texts, 51)
    for row, text, spans, passage_bytes in zip(
        docs, texts, brute_force_spans(texts, 400), passage_byte_counts
    ):
        cleaned_text = bytearray(text)
        for start, end in reversed(spans):
            del cleaned_text[start:end]
        digest = hashlib.sha256(cleaned_text).hexdigest()
        removed_bytes = len(text) - len(cleaned_text)
        expected.append(
            (row["doc_id"], len(text), removed_bytes, len(spans), digest, passage_bytes)
        )
    assert_same_rows(repeated_passages(spark, corpus), expected)


@given(st.lists(st.lists(SMALL_ALPHABET_BYTES, max_size=8), min_size=1, max_size=7))
@settings(deadline=None)
def test_merge_returns_sorted_suffixes_with_common_prefix_lengths(runs):
    texts = sorted(text for run in runs for text in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]
    assert list(round_trip_and_merge(make_suffix_runs(runs))) == list(
        zip(lcp_lengths, *make_suffix_runs([texts]))
    )


def test_merge_scans_long_common_prefix_once_per_run():
    runs = [[b"p" * 1000 + bytes([row, run]) for row in range(50)] for run in range(8)]
    merged = round_trip_and_merge(make_suffix_runs(runs))
    original_common_prefix = suffix_runs.common_prefix
    scan_lengths = []

    def spy_common_prefix(left, right, known_length):
        scan_lengths.append(min(len(left), len(right)) - known_length)
        return original_common_prefix(left, right, known_length)

    with mock.patch.object(suffix_runs, "common_prefix", spy_common_prefix):
        assert len(list(merged)) == 400
    assert sum(length > 2 for length in scan_lengths) == len(runs) - 1


@given(
    st.lists(SMALL_ALPHABET_BYTES, max_size=6),
    st.integers(1, 14),
    st.randoms(use_true_random=True),
)
@settings(max_examples=500, deadline=None)
def test_anchored_suffixes_find_all_repeats_for_any_set_of_hot_cores(
    texts, length, rng
):
    anchors = Anchors(length)
    suffixes_per_text = [
        list(anchors.suffixes((doc_id, 0), text, set(anchors.gram_hashes(text))))
        for doc_id, text in enumerate(texts)
    ]
    cores = {
        core
        for suffixes in suffixes_per_text
        for suffix in suffixes
        for core in anchors.possible_cores(suffix)
    }
    hot_fraction = rng.random()
    hot_cores = {
        core_hash(core) for core in sorted(cores) if rng.random() < hot_fraction
    }
    runs, spans = [[]], []
    for suffixes in suffixes_per_text:
        remaining_suffixes, known_spans = anchors.reduce(suffixes, hot_cores)
        runs.append([suffix for _, suffix in remaining_suffixes])
        spans += known_spans
    spans += iter_repeated_spans(round_trip_and_merge(runs), length, anchors.gram)
    expected = enumerate(brute_force_spans(texts, length))
    assert merge_spans(spans) == [
        ((doc_id, 0), *span) for doc_id, doc_spans in expected for span in doc_spans
    ]


def test_splitting_hot_cores_removes_skew_from_shared_line():
    anchors = Anchors(400)
    line = generate_text(60, "line")
    texts = [
        f"{generate_text(80, n)} {line} {generate_text(80, -n)}".encode()
        for n in range(1, 201)
    ]
    suffixes = [
        suffix
        for doc_id, text in enumerate(texts)
        for suffix in anchors.suffixes(
            (doc_id, 0), text, set(anchors.gram_hashes(text))
        )
    ]
    core_counts = Counter(
        core_hash(core)
        for suffix in suffixes
        for core in anchors.possible_cores(suffix)
    )

    def get_max_group_size(hot_cores) -> int:
        return max(
            Counter(core for core, _ in anchors.reduce(suffixes, hot_cores)[0]).values()
        )

    assert get_max_group_size(()) > 150
    assert (
        get_max_group_size({core for core, count in core_counts.items() if count > 5})
        <= 5
    )


@pytest.mark.parametrize("length", [9, 400])
def test_spans_are_exact_when_skewed_groups_are_split_across_ranges(
    spark, limits, length
):
    limits(group_rows=16)
    rng = random.Random(length)
    base_text = generate_text(length, "base")
    texts = []
    for seed in range(60):
        start = rng.randrange(length // 2)
        substring = base_text[start : start + length + rng.randint(-3, length // 3)]
        texts.append(
            f"{generate_text(length // 8, seed)}{substring}{generate_text(length // 9, -seed)}"
        )
    span_rows = collect_records(
        find_repeated_spans(make_documents_df(spark, make_documents(texts)), length)
    )
    actual = {
        row["doc_id"]: [(s["start"], s["end"]) for s in row["spans"]]
        for row in span_rows
    }
    assert actual == dict(
        enumerate(brute_force_spans([text.encode() for text in texts], length))
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    # In UTF-8, é and è share their first byte; é and © share their last byte.
    texts = [
        "1é-shared-é2",
        "3©-shared-è4",
        "exactly8",
        "exactly8",
        "7 bytes",
        "7 bytes",
        "",
        None,
    ]
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, make_documents(texts)), length=8
    )
    expected = [document(0, "12"), document(1, "34"), *make_documents(texts)[4:]]
    assert_same_rows(cleaned_df, make_documents_df(spark, expected))


def test_texts_are_shuffled_once(spark, sample_corpus):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(repeated_passages(spark, sample_corpus))
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#", plan)) == 1
    assert "ReusedExchange" in plan
