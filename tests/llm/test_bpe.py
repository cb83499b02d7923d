"""Test that the SentencePiece model encodes identically to tiktoken given the same ranks."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken

from gapwatch.llm.bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    BytePairTokenizer,
    encode_documents,
)
from gapwatch.llm.queries import token_round_trip
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    get_executed_plan,
    make_documents,
    stored,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def assert_encodes_like_tiktoken(
    spark, ranks: dict[bytes, int], texts: list[str]
) -> None:
    docs_df = make_documents_df(spark, make_documents(texts))
    encoded_df = encode_documents(docs_df, BytePairTokenizer(ranks)).select(
        "doc_id", "ids"
    )
    assert_same_rows(
        encoded_df,
        list(enumerate(make_tiktoken_encoding(ranks).encode_ordinary_batch(texts))),
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, ranks):
    encoding = make_tiktoken_encoding(ranks)
    expected = []
    for row in stored(corpus):
        ids = encoding.encode_ordinary(row["text"] or "")
        contents = ",".join(map(str, ids)), row["text"] or ""
        digests = [hashlib.sha256(content.encode()).hexdigest() for content in contents]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(token_round_trip(spark, corpus), expected)


def test_random_unicode_and_whitespace_match_tiktoken(spark, ranks):
    # Synthetic fuzz input.
    fragments = [*" \t\n\r\v\0\x1c\x85\xa0\u2028\u3000\ufeff▁aaeéß中ж٣7²😀\u0301.-|"]
    fragments += ["'s", "'LL", "<unk>", " the"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    assert_encodes_like_tiktoken(spark, ranks, texts)


def test_unicode_letter_and_digit_classes_match_tiktoken(spark):
    # These merges apply if and only if a character continues the preceding word or number.
    merges = [
        prefix + bytes([byte]) for prefix in (b"a", b"1") for byte in range(0xC2, 0xF5)
    ]
    ranks = SINGLE_BYTE_RANKS | {token: 256 + i for i, token in enumerate(merges)}
    blocks = (
        range(start, start + 0x800)
        for start in range(0, 0x40000, 0x800)
        if start != 0xD800
    )
    texts = [
        "".join(f"a{chr(code)} 1{chr(code)} " for code in block) for block in blocks
    ]
    assert_encodes_like_tiktoken(spark, ranks, texts)


def test_all_decodable_tokens_match_tiktoken(spark, ranks):
    tokens = [token.decode(errors="ignore") for token in ranks]
    assert_encodes_like_tiktoken(spark, ranks, ["\n".join(tokens), "".join(tokens)])


def test_ties_merge_leftmost_and_unmergeable_tokens_match_whole(spark):
    ranks = SINGLE_BYTE_RANKS | {b"aa": 300, b"xyz": 1000}
    assert_encodes_like_tiktoken(spark, ranks, ["aaa", "aaaaa", "xyz", "xyzz"])


def test_unknown_and_null_ids_decode_to_null(spark):
    ids_df = spark.sql(
        "VALUES (1, array(104, 255)), (2, array()), (3, NULL), (4, array(1, 256))"
    )
    decoded_df = ids_df.select(
        "col1", BytePairTokenizer(SINGLE_BYTE_RANKS).decode("col2")
    )
    assert_same_rows(decoded_df, [(1, b"h\xff"), (2, b""), (3, None), (4, None)])


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        BytePairTokenizer({b"a": 0})


def test_encodes_each_text_once_without_shuffle(spark, sample_corpus):
    plan = get_executed_plan(token_round_trip(spark, sample_corpus))
    assert plan.count("coalesce(text#") == 1
    assert "Exchange" not in plan
