"""Test language model scores against a symbol-by-symbol reference PPM implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from gapwatch.llm.lm_scoring import score_with_language_model
from gapwatch.llm.queries import language_model_scores
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    lowercase_ascii,
    make_documents,
    generate_text,
    stored,
    split_words,
)

END_SYMBOL = 256


class ReferencePpm:
    """Textbook PPM model using escape method D with exclusions."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.chance = cache(self._chance)
        for (context, symbol), count in Counter(
            s for t in texts for s in self.steps(t)
        ).items():
            for backoff in range(order + 1):
                self.followers[context[backoff:]][symbol] += count

    def steps(self, text: str | None):
        symbols = ("start",) * self.order + (
            *lowercase_ascii(text).encode(),
            END_SYMBOL,
        )
        for i in range(self.order, len(symbols)):
            yield symbols[i - self.order : i], symbols[i]

    def _chance(self, context: tuple, symbol: int) -> float:
        prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.followers.get(context[backoff:]):
                total = len(counts) + sum(
                    2 * c - 1 for s, c in counts.items() if s not in excluded
                )
                if symbol in counts:
                    return prob * (2 * counts[symbol] - 1) / total
                prob *= len(counts) / total
                excluded |= set(counts)
        return prob / (END_SYMBOL + 1 - len(excluded))

    def score(self, text: str | None) -> float:
        return math.fsum(math.log10(self.chance(*step)) for step in self.steps(text))


def test_reference_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cab"], 2)
    for context in [tuple(b"ab"), tuple(b"za"), tuple(b"zz"), ("start", "start")]:
        assert sum(
            model.chance(context, symbol) for symbol in range(END_SYMBOL + 1)
        ) == pytest.approx(1)


def test_unigram_and_ppm_scores_match_reference(spark, corpus):
    def is_held_out(row: dict) -> bool:
        return (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1
        )

    def tokenize(text: str | None) -> list:
        return [*split_words(lowercase_ascii(text)), END_SYMBOL]

    docs, expected = stored(corpus), []
    train_texts = [row["text"] for row in docs if not is_held_out(row)]
    model = ReferencePpm(train_texts, 4)
    counts = Counter(t for text in train_texts for t in tokenize(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for row in docs:
        token_counts = [counts[token] for token in tokenize(row["text"])]
        unigram_score = math.fsum(
            math.log10((count + 0.5) / total) for count in token_counts
        )
        metrics = (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            unigram_score,
            model.score(row["text"]),
        )
        expected.append((row["doc_id"], is_held_out(row), *metrics))
    assert_same_rows(
        language_model_scores(spark, corpus).drop("bits_per_byte"), expected
    )


@pytest.mark.parametrize("order, shipped_keys", [(0, 0), (3, 0), (6, 60)])
def test_joined_and_broadcast_nodes_score_identically(spark, order, shipped_keys):
    train_texts = [*(generate_text(60, seed) for seed in range(8)), "", "Same", "Same"]
    texts = [
        *train_texts,
        generate_text(60, "unseen"),
        "QUITE other bytes 😀",
        None,
        generate_text(110_000, "long"),
    ]
    dfs = (
        make_documents_df(spark, make_documents(dataset))
        for dataset in (texts, train_texts)
    )
    scored_df = score_with_language_model(*dfs, order, shipped_keys)
    model = ReferencePpm(train_texts, order)
    vocabulary = set(split_words(lowercase_ascii(" ".join(train_texts))))
    assert_same_rows(
        scored_df.select("doc_id", "n_known", "score"),
        [
            (
                doc_id,
                1
                + sum(
                    word in vocabulary for word in split_words(lowercase_ascii(text))
                ),
                model.score(text),
            )
            for doc_id, text in enumerate(texts)
        ],
    )
