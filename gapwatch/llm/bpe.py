"""Byte-level BPE tokenization using a SentencePiece model built from a rank file.

Each byte maps to a distinct character, so every token is a valid piece. A piece's score is its
negated rank and normalisation is disabled, so SentencePiece applies exactly the merges the ranks
define. The model scales with the vocabulary and is serialised with the tasks. No shuffle is needed.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame

from gapwatch.llm.batches import make_arrow_udf, make_scalar_udf
from gapwatch.llm.corpus import utf8

# Pre-tokenization pattern used by the rank files. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Letters and digits added after Unicode 16. The regex module recognises them, but tiktoken
# does not and splits them as symbols.
_NEW_UNICODE_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd"
    r"\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    r"\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
_NEW_UNICODE_DIGITS = (
    r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ff4-\U00016ff6"
)
# The first character class is a cheap prefilter, so most characters skip the large second class.
_NEW_UNICODE_PATTERN = re.compile(
    rf"[^\0-\u0557](?<=[{_NEW_UNICODE_LETTERS}{_NEW_UNICODE_DIGITS}])"
)
_REPLACEMENT_CHAR = "\ufffd"

_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
# No byte maps to this character, so it encodes as the unknown piece and acts as a merge boundary.
_SEPARATOR, _SEPARATOR_ID = "|", -1
_TOKEN_ID_FORMAT = "<i"
_PRE_TOKEN_BATCH_SIZE = 1 << 17
_CACHE_BYTES, _CACHE_ENTRY_BYTES = 64 << 20, 140

# Field numbers and enum values from SentencePiece's protobuf model format.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def _chars_to_bytes(chars: str) -> bytes:
    return chars.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 0x80)
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model: one piece per token in order, then the unknown piece."""
    pieces = [
        _encode_protobuf_field(_PIECE, _bytes_to_chars(token).encode())
        + _encode_protobuf_field(_SCORE, -float(rank))
        for token, rank in ranks.items()
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_protobuf_field(_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
        )
        + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer_spec)
    )


class _CachingTokenizer:
    """Task-local tokenizer that caches the token ids of each pre-token."""

    def __init__(self, model: bytes, ranks: list[int], pattern: str):
        self._model = model
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._ids = np.array([*ranks, _SEPARATOR_ID], _TOKEN_ID_FORMAT)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, text: bytes) -> np.ndarray:
        parts = []
        for pre_tokens in self._split(text.decode(errors="replace")):
            self._learn(pre_tokens)
            parts.append(b"".join(map(self._known.__getitem__, pre_tokens)))
        return np.frombuffer(b"".join(parts), _TOKEN_ID_FORMAT)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        ranks, tokens = self._tokens
        flat_tokens = tokens.take(pc.index_in(ids.values, ranks))
        token_lists = pa.ListArray.from_arrays(ids.offsets, flat_tokens)
        return pc.if_else(ids.is_valid(), pc.binary_join(token_lists, b""), None)

    def _split(self, text: str) -> Iterator[list[str]]:
        masked_text, num_masked = _NEW_UNICODE_PATTERN.subn(_REPLACEMENT_CHAR, text)
        if not num_masked and len(text) <= _PRE_TOKEN_BATCH_SIZE:
            yield self._pattern.findall(text, concurrent=False)
            return
        spans = (match.span() for match in self._pattern.finditer(masked_text))
        while batch := [
            text[start:end] for start, end in islice(spans, _PRE_TOKEN_BATCH_SIZE)
        ]:
            yield batch

    def _learn(self, pre_tokens: list[str]) -> None:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_misses = list(set(pre_tokens).difference(self._known))
        mapped_pre_tokens = [
            _bytes_to_chars(pre_token.encode()) for pre_token in cache_misses
        ]
        packed_ids = self._ids[
            self._processor.encode(_SEPARATOR.join(mapped_pre_tokens))
        ].tobytes()
        ids_per_pre_token = packed_ids.split(
            struct.pack(_TOKEN_ID_FORMAT, _SEPARATOR_ID)
        )
        for pre_token, chars, ids in zip(
            cache_misses, mapped_pre_tokens, ids_per_pre_token
        ):
            # A pre-token in the vocabulary encodes as one token, even if no merges produce it.
            rank = self._rank_of_piece.get(chars)
            self._known[pre_token] = (
                ids if rank is None else struct.pack(_TOKEN_ID_FORMAT, rank)
            )
            self._known_bytes += _CACHE_ENTRY_BYTES + len(chars) + len(ids)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _rank_of_piece(self) -> dict[str, int]:
        return dict(
            zip(self._processor.id_to_piece(list(range(len(self._ranks)))), self._ranks)
        )

    @cached_property
    def _tokens(self) -> tuple[pa.Array, pa.Array]:
        tokens = [_chars_to_bytes(piece) for piece in self._rank_of_piece]
        return pa.array(self._ranks, pa.int32()), pa.array(tokens)


class BytePairTokenizer:
    """Byte-level BPE tokenizer for Spark columns. Each token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        if regex.compile(pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._parts = serialise_model(ranks), list(ranks.values()), pattern

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a file with a base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        ranks_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        fields = ranks_path.read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null yields an empty array."""
        encode_udf = make_scalar_udf(
            _CachingTokenizer(*self._parts).encode, "array<int>"
        )
        # Mark the UDF nondeterministic so Spark does not rerun it for each downstream expression.
        return encode_udf.asNondeterministic()(utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; null if the array is null or any id is null or unknown."""
        return make_arrow_udf(_CachingTokenizer(*self._parts).decode, "binary")(ids)


def encode_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Add each document's token ``ids``, overwriting any existing column of that name.

    Texts are never truncated; null and empty texts produce no ids. Ties between equally ranked
    merges are resolved leftmost first. Rows are encoded independently, so duplicate rows and null
    document ids need no special handling. Empty input returns no rows.
    """
    return docs.withColumn("ids", tokenizer.encode("text"))
