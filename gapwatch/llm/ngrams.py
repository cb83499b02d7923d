"""N-grams of integer symbols, each packed into one integer with its last symbol in the low bits.

Symbols are positive, so an n-gram's length can be derived from its value. Shifting out the last
symbol gives its context, and masking off the first gives the n-gram of the next lower order.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

START, END, FIRST_SYMBOL = 1, 2, 3
_NGRAM_BATCH_SIZE = 1 << 19


def suffix_mask(length: int, bits: int) -> int:
    """Return the bit mask for an n-gram's last ``length`` symbols. The sign bit is never used."""
    return (1 << min(bits * length, 63)) - 1


def iter_packed_ngrams(
    symbols: np.ndarray, sizes: np.ndarray, length: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (n-grams, text indices), with one n-gram ending at each symbol and ``END``.

    ``symbols`` holds concatenated texts of the given sizes. Each is left-padded with ``START``.
    """
    padding = np.full(length - 1, START, symbols.dtype)
    separators = np.tile([END, *padding], len(sizes))
    stream = np.append(
        padding, np.insert(symbols, np.repeat(np.cumsum(sizes), length), separators)
    )
    doc_offset = 0
    for start in range(0, len(stream) - len(padding), _NGRAM_BATCH_SIZE):
        block = stream[start : start + _NGRAM_BATCH_SIZE + len(padding)]
        last_symbols = block[len(padding) :]
        grams = np.zeros(len(last_symbols), np.int64)
        for position in range(length):
            grams <<= bits
            grams |= block[position : position + len(last_symbols)]
        is_valid = last_symbols != START
        doc_ends = np.flatnonzero(last_symbols[is_valid] == END) + 1
        spans = np.diff(doc_ends, prepend=0, append=np.count_nonzero(is_valid))
        yield grams[is_valid], np.repeat(
            np.arange(doc_offset, doc_offset + len(spans)), spans
        )
        doc_offset += len(doc_ends)


class NgramHashTable:
    """A vectorised hash table from distinct n-grams to numbers. Missing keys return ``default``."""

    def __init__(self, grams: np.ndarray, values: np.ndarray, default: float):
        self._index = pd.Index(grams)
        self._values = np.append(values, default)

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(grams)]
