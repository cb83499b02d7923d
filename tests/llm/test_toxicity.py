"""Tests for the toxicity model on held-out labels and unseen spellings. The insults are made up."""

import random
import zlib

import numpy as np
import pytest

from gapwatch.llm.corpus import load
from gapwatch.llm.queries import toxicity_scores
from gapwatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit,
    score_toxicity,
    subword_buckets,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_documents,
    generate_text,
    collect_records,
    stored,
    split_words,
    write_corpus,
)

INSULTS = ["blorgface", "snizzwit", "crudgeling"]


def generate_toxic_text(seed: object, insults: list[str]) -> str:
    rng = random.Random(str(seed))
    words = split_words(generate_text(100, seed))
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_labeled_examples() -> tuple[list[bytes], np.ndarray]:
    labels = np.arange(300) % 6 == 0
    texts = [
        generate_toxic_text(n, INSULTS) if is_toxic else generate_text(100, n)
        for n, is_toxic in enumerate(labels)
    ]
    return [text.encode() for text in texts], labels


@pytest.fixture(scope="module")
def model():
    return fit(*make_labeled_examples())


def test_subwords_include_words_and_character_ngrams():
    def get_buckets(text: str) -> list[int]:
        return sorted(np.concatenate(list(subword_buckets(text.encode()))))

    assert [len(get_buckets(word)) for word in ("!", "a", "añb", "abcdefg")] == [
        0,
        2,
        7,
        23,
    ]
    assert get_buckets("AÑB,\n  cd!") == sorted(get_buckets("añb") + get_buckets("cd"))


def test_detects_unseen_misspellings(model):
    misspelled = ["blorgfaace", "SNIZZWITT!", "krudgeling"]
    for seed in range(1000, 1020):
        assert model.probability(generate_toxic_text(seed, misspelled).encode()) > 0.5
        assert model.probability(generate_text(100, seed).encode()) < 0.5


def test_toxic_near_duplicates_do_not_cause_false_positives_on_shared_words():
    (texts, labels), benign_text = make_labeled_examples(), " ".join(
        f"weather{i}" for i in range(100)
    )
    near_duplicates = [
        f"{benign_text} {' '.join(INSULTS)} {i}".encode() for i in range(150)
    ]
    model = fit(
        texts + near_duplicates, np.append(labels, [True] * len(near_duplicates))
    )
    assert (
        model.probability(benign_text.encode())
        < 0.5
        < model.probability(near_duplicates[-1])
    )


def test_detects_toxicity_at_end_of_long_text(model):
    benign_text = generate_text(60_000, "calm")
    assert model.probability(benign_text.encode()) < 0.5
    assert model.probability(f"{benign_text}{' blorgface' * 2000}".encode()) > 0.5


def test_drop_toxic_preserves_columns_and_threshold_is_inclusive(spark, model):
    rows = make_documents(
        [generate_toxic_text("x", INSULTS), generate_text(100, "y"), "", None]
    )
    docs_df = make_documents_df(spark, rows)
    assert_same_rows(drop_toxic(docs_df, model), make_documents_df(spark, rows[1:]))
    at_threshold_df = score_toxicity(
        docs_df.filter("doc_id > 1"), model, threshold=model.probability(b"")
    )
    assert_same_rows(at_threshold_df.select("doc_id", "predicted"), [(2, 1), (3, 1)])


def test_model_round_trip_preserves_scores(spark, model, tmp_path):
    text = generate_toxic_text("stored", INSULTS).encode()
    for name, original in {"trained": model, "untrained": fit([], np.zeros(0))}.items():
        original.to_table(spark).write.parquet(str(tmp_path / name))
        restored = ToxicityModel.from_table(spark.read.parquet(str(tmp_path / name)))
        assert restored.probability(text) == original.probability(text)


@pytest.mark.parametrize("texts", [[], [b"only harmless words"] * 3])
def test_predicts_non_toxic_without_toxic_training_examples(texts):
    assert fit(texts, np.zeros(len(texts))).probability(b"blorgface") < 0.5


def test_every_row_is_scored_from_text_only(spark, corpus):
    docs = stored(corpus)
    scored_rows = collect_records(toxicity_scores(spark, corpus))
    assert [row["doc_id"] for row in scored_rows] == [row["doc_id"] for row in docs]
    score_by_text = {}
    for row, result in zip(docs, scored_rows):
        is_held_out = (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
        )
        assert result["held_out"] is is_held_out
        assert 0 <= result["score"] <= 1 and result["predicted"] == (
            result["score"] >= 0.5
        )
        assert (
            score_by_text.setdefault(row["text"] or "", result["score"])
            == result["score"]
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_corpus, tmp_path):
    flipped_labels = [
        row
        | {"toxic": row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)}
        for row in stored(sample_corpus, "labels")
    ]
    flipped_corpus = write_corpus(tmp_path, stored(sample_corpus)[::-1], flipped_labels)
    assert_same_rows(
        toxicity_scores(spark, flipped_corpus), toxicity_scores(spark, sample_corpus)
    )


def test_held_out_accuracy(spark, samples):
    corpus_dir = str(samples / "sf0.1")
    scored_df = toxicity_scores(spark, corpus_dir).join(
        load(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01
