"""Test word metrics against reference counts, and compression bands on synthetic prose and noise."""

import base64
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapwatch.llm.corpus import load
from gapwatch.llm.quality_rules import (
    CompressionBands,
    apply_quality_rules,
    word_figures,
)
from gapwatch.llm.queries import quality_rule_verdicts
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    get_executed_plan,
    make_documents,
    generate_text,
    stored,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXT_FRAGMENTS = ["a ", "a a a a ", "é\n", "A\r\n", "\n", "#\x1c\u00a0"]
NOISE = base64.b64encode(random.Random(0).randbytes(3072)).decode()


def compute_expected_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark, corpus):
    result_df = quality_rule_verdicts(spark, corpus)
    expected = [
        (row["doc_id"], *compute_expected_metrics(row["text"] or ""))
        for row in stored(corpus)
    ]
    assert_same_rows(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed"),
        [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected],
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert "Exchange" not in get_executed_plan(result_df)


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40))
@settings(deadline=None)
def test_metrics_match_reference_for_repetitive_texts(fragments):
    assert word_figures("".join(fragments).encode()) == compute_expected_metrics(
        "".join(fragments)
    )


@pytest.mark.parametrize(
    "text, fault",
    [
        *(
            (generate_text(num_words, num_words), None)
            for num_words in (1, 20, 200, 2000, 50_000)
        ),
        (" ".join(f"item-number-{n:020}" for n in range(300)), "repetitive"),
        (NOISE, "incompressible"),
        (NOISE + "-" * 4096, "odd chunks"),
        (generate_text(2000, "mostly prose") + NOISE, None),
    ],
    ids=lambda value: str(value)[:15],
)
def test_compression_bands_report_failure_reason(text, fault):
    assert CompressionBands().judge(text.encode())[-1] == fault


def test_thresholds_are_inclusive_and_compression_bands_are_enforced(spark):
    words = split_words(generate_text(50, "limits"))
    phrase = split_words(generate_text(9, "run"))
    texts = [
        words[:20],
        words[:19],
        [*phrase, *words[:42], *phrase],
        [*phrase, *words[:41], *phrase],
    ]
    texts.append([NOISE[i : i + 64] for i in range(0, len(NOISE), 64)])
    docs_df = make_documents_df(spark, make_documents(map(" ".join, texts)))
    assert_same_rows(
        apply_quality_rules(docs_df).select("doc_id", "base_failed", "kept"),
        [
            (0, False, True),
            (1, True, False),
            (2, False, True),
            (3, True, False),
            (4, False, False),
        ],
    )


def test_compression_bands_accept_all_high_quality_sample_documents(spark, data_dir):
    high_quality_df = load(spark, data_dir, "labels").filter("quality = 1")
    classified_df = quality_rule_verdicts(spark, data_dir).join(
        high_quality_df, "doc_id"
    )
    assert classified_df.filter("fault IS NOT NULL").isEmpty()
