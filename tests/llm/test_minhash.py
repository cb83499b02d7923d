"""Test that MinHash gives unbiased estimates of shingle Jaccard similarity at any text length."""

from statistics import mean

import pytest
from pyspark.sql.functions import lit

from gapwatch.llm.corpus import load
from gapwatch.llm.minhash import MinHasher, fingerprint_documents
from tests.helpers import assert_same_rows
from tests.llm.corpora import stored


def estimate_similarities(hasher: MinHasher, shared: int, own: int) -> list[float]:
    """Estimate similarity for text pairs with `shared` common shingles and `own` unique to each."""
    estimates = []
    for pair_id in range(300):
        words = [
            f"{pair_id}w{n}" for n in range(shared + 2 * own + hasher.shingle_words - 1)
        ]
        texts = words[own:], words[: len(words) - own]
        estimates.append(
            hasher.compare(*(hasher.pack(" ".join(text).encode()) for text in texts))
        )
    return estimates


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize("shared, own", [(2, 1), (24, 3), (60, 70), (800, 100)])
def test_similarity_is_unbiased_across_shingle_counts(bits, shared, own):
    estimates = estimate_similarities(MinHasher(bits=bits), shared, own)
    jaccard = shared / (shared + 2 * own)
    assert mean(estimates) == pytest.approx(jaccard, abs=0.012)
    assert mean(abs(estimate - jaccard) for estimate in estimates) < 0.06


def test_unrelated_short_texts_have_low_similarity():
    assert max(estimate_similarities(MinHasher(), shared=0, own=1)) < 0.1


def test_fingerprint_stores_only_low_bits():
    assert len(MinHasher().pack(b"a")) == 128
    assert len(MinHasher(bins=100, bits=3).pack(b"a")) == 38


def test_long_texts_are_not_truncated():
    hasher = MinHasher()
    words = [f"w{i}".encode() for i in range(200_000)]
    full_fingerprint = hasher.pack(b" ".join(words))
    half_fingerprint = hasher.pack(b"\n".join(words[:100_000]).upper())
    assert hasher.compare(full_fingerprint, half_fingerprint) == pytest.approx(
        0.5, abs=0.1
    )


def test_blank_texts_match_only_other_blank_texts():
    hasher = MinHasher()
    assert hasher.compare(hasher.pack(b""), hasher.pack(b" \n")) == 1
    assert hasher.compare(hasher.pack(b""), hasher.pack(b"word")) < 0.1


def test_spark_fingerprints_match_local_hasher(spark, corpus):
    hasher = MinHasher()
    result_df = fingerprint_documents(load(spark, corpus, "documents")).select(
        "doc_id",
        "fingerprint",
        hasher.likeness("fingerprint", "fingerprint").alias("itself"),
        hasher.likeness("fingerprint", lit(None).cast("binary")).alias("nothing"),
    )
    fingerprints = [
        (row["doc_id"], hasher.pack((row["text"] or "").encode()))
        for row in stored(corpus)
    ]
    assert_same_rows(result_df, [(*row, 1.0, None) for row in fingerprints])
