"""Heuristic quality filters based on word statistics and compression ratios; no training needed.

The zstandard compression ratio of prose depends mainly on its length. Text that compresses much
better is repetitive, and text that compresses much worse is noise, such as encoded data.
Fixed-size chunks are also checked, since a mix of both kinds can average out to the ratio of
prose. No shuffle is required.
"""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from gapwatch.llm.batches import make_scalar_udf
from gapwatch.llm.corpus import utf8
from gapwatch.llm.words import pieces

# (length in bytes, min ratio, max ratio) for prose. The limits allow for multi-byte scripts and are
# interpolated between entries on the logarithm of the length.
PROSE_COMPRESSION_RATIOS = (
    (32, 0.0, 16.0),
    (64, 0.42, 1.20),
    (128, 0.38, 1.10),
    (256, 0.33, 1.00),
    (512, 0.28, 0.86),
    (1024, 0.22, 0.76),
    (4096, 0.17, 0.72),
    (65536, 0.10, 0.68),
)
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 8
_WORD_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_COMPRESSION_STATS_SCHEMA = (
    "ratio double, n_chunks long, n_odd_chunks long, fault string"
)


def _first_occurrence_indices(text: bytes) -> np.ndarray:
    """Map each word in a text to the index of its first occurrence."""
    words = (word for chunk in pieces(text) for word in chunk.split())
    return np.fromiter(map({}.setdefault, words, count()), np.int64)


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a repeated window. Window ids are assigned by prefix doubling."""
    if len(word_ids) <= _WINDOW_WORDS:
        return 0
    window_ids, width = word_ids, 1
    while width < _WINDOW_WORDS:
        window_ids, distinct = pd.factorize(
            window_ids[:-width] * len(word_ids) + window_ids[width:]
        )
        if len(distinct) == len(window_ids):
            return 0
        width *= 2
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, bool)))


def word_figures(text: bytes) -> tuple[int, int, int, int, int]:
    """Count a text's words, word characters, symbols, duplicate lines and repeated words."""
    word_ids = _first_occurrence_indices(text)
    line_counts = Counter(text.split(b"\n"))
    return (
        len(word_ids),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        sum(
            occurrences - 1 for line, occurrences in line_counts.items() if line.strip()
        ),
        _count_repeated_words(word_ids),
    )


@dataclass(frozen=True)
class CompressionBands:
    """Accepted compression ratios by text length, and the maximum fraction of outlier chunks."""

    limits: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_RATIOS
    chunk_bytes: int = 1024
    max_odd_share: float = 0.5
    level: int = 3

    def band(self, length: int) -> tuple[float, float]:
        """Return the min and max accepted ratio for a length, clamped to the outermost limits."""
        lengths, *limits = zip(*self.limits)
        low, high = (
            np.interp(math.log(length), np.log(lengths), limit) for limit in limits
        )
        return low, high

    def judge(self, text: bytes) -> tuple[float | None, int, int, str | None]:
        """Return the compression ratio, chunk count, outlier chunk count and any failure reason."""
        if not text:
            return None, 0, 0, None
        compress = zstandard.ZstdCompressor(self.level).compress
        size = self.chunk_bytes
        # Align the last chunk with the end of the text so that equal-sized chunks cover every byte.
        starts = (
            [*range(0, len(text) - size, size), len(text) - size]
            if len(text) >= size
            else []
        )
        low, high = self.band(size)
        n_outliers = sum(
            not low <= len(compress(text[i : i + size])) / size <= high for i in starts
        )
        ratio, (low, high) = len(compress(text)) / len(text), self.band(len(text))
        failures = {
            "repetitive": ratio < low,
            "incompressible": ratio > high,
            "odd chunks": n_outliers > self.max_odd_share * len(starts),
        }
        return (
            ratio,
            len(starts),
            n_outliers,
            next(filter(failures.get, failures), None),
        )


def apply_quality_rules(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Evaluate the word and compression rules on the full text of each document.

    Returns each row's ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in an 8-gram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept``: whether it passes those rules and has no compression ``fault``;
    - the compression statistics ``ratio``, ``n_chunks`` and ``n_odd_chunks``.

    A value equal to its threshold passes. Null and empty texts have zero counts and a null ratio,
    and fail the minimum word count. Rows are evaluated independently, so duplicate rows and null
    ids have no effect. Other columns are ignored. Empty input produces empty output.
    """
    stats = docs.select(
        "doc_id",
        make_scalar_udf(word_figures, _WORD_STATS_SCHEMA)(utf8()).alias("words"),
        make_scalar_udf(bands.judge, _COMPRESSION_STATS_SCHEMA)(utf8()).alias("bands"),
    )
    n_words = col("words.n_words")
    n_repeated = col("words.n_repeat_words")
    fails_word_rules = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    passes_rules = ~fails_word_rules & isnull("bands.fault")
    return stats.select(
        "doc_id",
        "words.*",
        fails_word_rules.alias("base_failed"),
        passes_rules.alias("kept"),
        "bands.*",
    )
