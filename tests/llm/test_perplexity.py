"""Test that sharded Kneser-Ney matches the textbook model and its thresholds keep clean documents."""

import math
from collections import Counter, defaultdict
from functools import cache
from unittest import mock

import pytest
from pyspark.sql.functions import avg, col, lit

from gapwatch.llm.corpus import sample_labelled_texts, load
from gapwatch.llm.perplexity import (
    PerplexityModel,
    TrainingConfig,
    classify_by_perplexity,
)
from gapwatch.llm.queries import perplexity_verdicts
from gapwatch.schemas import DOUBLE, LONG, STRING, schema
from tests.helpers import assert_same_rows, configured, make_dataframe
from tests.llm.corpora import (
    LABEL,
    make_documents_df,
    lowercase_ascii,
    make_documents,
    generate_text,
    collect_records,
    stored,
    split_words,
)

START, END, UNKNOWN = " start", " end", " unknown"


def compute_discounts(counts) -> list[float]:
    n = Counter(counts)
    if all(n[count] for count in (1, 2, 3, 4)):
        discounts = [
            c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c] for c in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return [0, *discounts]
    return [0, 0.5, 1, 1.5]


class ReferenceKneserNey:
    def __init__(self, texts: list[str], vocabulary: set[str], order: int):
        self.vocabulary, self.order = vocabulary, order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length], lower_order_counts = (
                compute_discounts(counts.values()),
                Counter(),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == (START,) else 1
            counts = lower_order_counts

    def grams(self, text: str | None) -> list[tuple]:
        words = [
            word if word in self.vocabulary else UNKNOWN
            for word in split_words(lowercase_ascii(text))
        ]
        tokens = (START,) * (self.order - 1) + (*words, END)
        return [tokens[i : i + self.order] for i in range(len(words) + 1)]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.vocabulary) + 2)
        counts = self.followers.get(ngram[:-1])
        lower_order_prob = self.chance(ngram[1:])
        if not counts:
            return lower_order_prob
        discounts = {
            word: self.discounts[len(ngram)][min(count, 3)]
            for word, count in counts.items()
        }
        discounted_count = counts[ngram[-1]] - discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(discounts.values()) * lower_order_prob
        ) / counts.total()


def test_reference_probabilities_sum_to_one():
    texts = [generate_text(300, seed) for seed in range(5)]
    vocabulary = set(split_words(texts[0]))
    model = ReferenceKneserNey(texts, vocabulary, 3)
    for context in [(START, START), ("ka", "ro"), (UNKNOWN, "mi")]:
        probs = [model.chance((*context, word)) for word in [*vocabulary, END, UNKNOWN]]
        assert sum(probs) == pytest.approx(1)


@pytest.mark.parametrize("order, shards", [(2, 1), (3, 16), (4, 3)])
def test_perplexity_is_computed_out_of_fold(spark, order, shards):
    trusted_texts = [generate_text(150, seed) for seed in range(24)]
    texts = [*trusted_texts, generate_text(80, "unlabelled"), "NEVER seen", "", None]
    docs_df = make_documents_df(spark, make_documents(texts))
    labels_df = make_dataframe(
        spark, [*((doc_id, 1, 0) for doc_id in range(24)), (25, 0, 0)], LABEL
    )
    fold_by_text = dict(
        docs_df.selectExpr("text", "pmod(xxhash64(coalesce(text, '')), 2)").collect()
    )
    counts = Counter(word for text in trusted_texts for word in split_words(text))
    vocabulary = {word for word, count in counts.items() if count > 1}
    models = [
        ReferenceKneserNey(
            [text for text in trusted_texts if fold_by_text[text] != fold],
            vocabulary,
            order,
        )
        for fold in (0, 1)
    ]

    def compute_perplexity(text: str | None) -> float:
        model = models[fold_by_text[text]]
        num_oov_words = len(counts) - len(vocabulary)
        ngrams = model.grams(text)
        probs = [
            model.chance(g) / (num_oov_words if g[-1] == UNKNOWN else 1) for g in ngrams
        ]
        return math.exp(-math.fsum(map(math.log, probs)) / len(ngrams))

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        scored_df = PerplexityModel(
            docs_df, labels_df, TrainingConfig(order=order, shards=shards)
        ).score(docs_df)
        assert_same_rows(
            scored_df.select("doc_id", "perplexity"),
            enumerate(map(compute_perplexity, texts)),
        )


def assert_perplexities_match_reference(
    spark, trusted_texts: list[str], rows: list, config: TrainingConfig
) -> None:
    docs_df = make_documents_df(spark, rows)
    labels_df = docs_df.select("doc_id", lit(1).alias("quality"))
    fold_rows = docs_df.selectExpr(
        "doc_id", "text", "pmod(xxhash64(text), 2)"
    ).collect()
    fold_by_text = {text: fold for _, text, fold in fold_rows}
    counts = Counter(
        word for text in trusted_texts for word in split_words(lowercase_ascii(text))
    )
    vocabulary = {word for word, count in counts.items() if count > 1}
    models = [
        ReferenceKneserNey(
            [text for text in trusted_texts if fold_by_text[text] != fold],
            vocabulary,
            config.order,
        )
        for fold in (0, 1)
    ]
    prob_fns = [cache(model.chance) for model in models]
    num_oov_words = len(counts) - len(vocabulary)

    def compute_perplexity(text: str) -> float:
        ngrams = models[fold_by_text[text]].grams(text)
        probs = [
            prob_fns[fold_by_text[text]](g) / (num_oov_words if g[-1] == UNKNOWN else 1)
            for g in ngrams
        ]
        return math.exp(-math.fsum(map(math.log, probs)) / len(ngrams))

    scored_df = (
        PerplexityModel(docs_df, labels_df, config)
        .score(docs_df)
        .select("doc_id", "perplexity")
    )
    assert_same_rows(
        scored_df, [(doc_id, compute_perplexity(text)) for doc_id, text, _ in fold_rows]
    )


def test_trains_on_all_trusted_texts_regardless_of_count_or_length(spark):
    short_texts = [f"a{i % 7} b{i % 11} only{i}" for i in range(10_500)]
    trusted_texts = [*short_texts, f"a1 {'x' * (3 << 20)} b2 closing closing"]
    assert_perplexities_match_reference(
        spark, trusted_texts, make_documents(trusted_texts), TrainingConfig()
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_perplexity_is_unaffected_by_hot_word_splitting_and_duplicates(spark, order):
    trusted_texts = [
        f"{generate_text(60, n).replace(' ', ' the ', 30)} only{n}" for n in range(24)
    ]
    rows = make_documents(trusted_texts + trusted_texts[:5])
    config = TrainingConfig(order=order, shards=1, shard_words=150)
    assert_perplexities_match_reference(spark, trusted_texts, rows + rows[3:8], config)


def test_classifies_every_row(spark, corpus):
    classified_rows = collect_records(perplexity_verdicts(spark, corpus))
    assert_same_rows(
        [(row["doc_id"], row["lang"], row["n_tokens"]) for row in classified_rows],
        [
            (row["doc_id"], row["lang"], len(split_words(row["text"])) + 1)
            for row in stored(corpus)
        ],
    )
    assert all(
        1 <= row["perplexity"] < math.inf and row["kept"] is not None
        for row in classified_rows
    )
    assert not any(row["kept"] for row in classified_rows if row["n_tokens"] == 1)


def test_keeps_all_non_blank_texts_without_training_data(spark):
    docs_df = make_documents_df(spark, make_documents(["a", "b c", None]))
    classified_df = classify_by_perplexity(
        docs_df, PerplexityModel(docs_df, make_dataframe(spark, [], LABEL))
    )
    assert_same_rows(
        classified_df.select("doc_id", "kept"), [(0, True), (1, True), (2, False)]
    )


def make_mock_model(spark, perplexities_by_lang: dict) -> mock.Mock:
    rows = [
        (0, lang, 9, float(value))
        for lang, values in perplexities_by_lang.items()
        for value in values
    ]
    score_schema = schema(doc_id=LONG, lang=STRING, n_tokens=LONG, perplexity=DOUBLE)
    return mock.Mock(
        **{"score.return_value": make_dataframe(spark, rows, score_schema)}
    )


@pytest.mark.parametrize(
    "crowd",
    [
        [2] * 900,
        [50_000] * 900,
        [2 + i / 100 for i in range(50)],
        [1200 + i / 100 for i in range(300)],
    ],
    ids=[
        "copies of boilerplate",
        "copies of junk",
        "stretching the range",
        "squeezing the range",
    ],
)
def test_threshold_is_robust_to_duplicate_clusters(spark, crowd):
    model = make_mock_model(
        spark, {"xx": [*range(1000, 3000, 20), 40_000, 60_000, *crowd]}
    )
    assert (
        classify_by_perplexity(None, model)
        .filter("kept != (perplexity < 3000)")
        .isEmpty()
    )


def test_threshold_is_per_language_and_inclusive(spark):
    perplexities_by_lang = {
        "xx": [10, 100, 100, 100, 1000],
        None: [1000, 10_000, 100_000],
    }
    model = make_mock_model(spark, perplexities_by_lang)
    classified_df = classify_by_perplexity(None, model, quantile=0.5, margin=0)
    assert_same_rows(
        classified_df.filter("NOT kept").select("lang", "perplexity", "limit"),
        [("xx", 1000.0, 100.0), (None, 100_000.0, 10_000.0)],
    )


def test_keeps_clean_sample_documents_and_drops_most_low_quality_ones(spark, data_dir):
    classified_df = perplexity_verdicts(spark, data_dir).join(
        load(spark, data_dir, "labels"), "doc_id"
    )
    retention_by_quality = dict(
        classified_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_by_quality[1] > 0.98
    assert retention_by_quality[0] < 0.5


@pytest.mark.parametrize(
    "max_documents, max_bytes, drawn", [(7, 10_000, 7), (100, 205, 20)]
)
def test_sample_is_bounded_and_deduplicated(spark, max_documents, max_bytes, drawn):
    ten_byte_texts = [f"text {i:05}" for i in range(50)]
    rows = make_documents([*ten_byte_texts * 3, "too long " * 100, "", None])
    docs_df = make_documents_df(spark, rows * 2)
    labels_df = spark.range(160).toDF("doc_id")
    sample = collect_records(
        sample_labelled_texts(docs_df, labels_df, max_documents, max_bytes)
    )
    assert len({row["doc_id"] for row in sample}) == len(sample) == drawn
    assert {(row["doc_id"], row["text"]) for row in sample} <= set(
        enumerate(ten_byte_texts)
    )
