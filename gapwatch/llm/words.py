"""Executor-side tokenisation and shingling. Words are delimited by ASCII whitespace."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_SEED = 42
CHUNK_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: bytes) -> Iterator[bytes]:
    """Split a text into chunks at word boundaries to limit memory use on long texts."""
    start = 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + CHUNK_BYTES)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Yield arrays of XXH64 hashes of ``size``-word shingles, space-joined and ASCII lower-cased.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """

    def hash_shingles(words: list[bytes], length: int) -> np.ndarray:
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(length))))
        return np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )

    words, too_short = [], True
    for chunk in pieces(text):
        words += chunk.lower().split()
        if len(words) >= size:
            yield hash_shingles(words, size)
            words, too_short = words[len(words) - size + 1 :], False
    if too_short and words:
        yield hash_shingles(words, len(words))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in order, ASCII lower-cased, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values so each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
