"""Select the sparse set of suffixes that must be sorted to find every repeated window.

A window is any ``length`` consecutive bytes of a text. Its anchor is the start of its minimizer,
the short n-gram with the smallest hash, which depends only on the window's bytes. Equal windows
therefore have their anchors at the same offset, and the suffixes starting there sort adjacently.
Consecutive windows usually share an anchor, so one suffix represents all of them.

The core of a suffix is the prefix contained in every window with that anchor. Suffixes can only
match if they have the same core, so the core is used as the partition key.
"""

import re
from collections.abc import Container, Iterable, Iterator
from itertools import islice

import numpy as np
import xxhash

from gapwatch.llm.suffix_runs import DocumentKey, Span, Suffix, merge_spans
from gapwatch.llm.words import pieces, mix64

_MAX_NGRAM_LENGTH = 64
_POSITION_BITS = 24
_WINDOW_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIERS = mix64(np.arange(1, _MAX_NGRAM_LENGTH + 1, dtype=np.uint64)) | 1
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_WORD_BYTES = 8


def core_hash(core: bytes) -> int:
    """Hash a core to a value that fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(core) >> 1


class Anchors:
    """Splits texts into anchored suffixes that together cover each ``length``-byte window once."""

    def __init__(self, length: int):
        if not 1 <= length <= 1 << 20:
            raise ValueError("windows must be between 1 byte and 1 MiB long")
        self.length = length
        self.gram = min(_MAX_NGRAM_LENGTH, 1 << (length // 4).bit_length())
        # Maximum number of windows that can share an anchor at each split level.
        self._reaches = [length - self.gram + 1]
        while self._reaches[-1] > 1:
            self._reaches.append((self._reaches[-1] + 1) // 2)

    def gram_hashes(self, text: bytes) -> np.ndarray:
        """Return a text's anchor n-gram hashes, capped at two occurrences each."""
        batches = [
            np.empty(0, np.int64),
            *(hashes for hashes, *_ in self._stretches(text)),
        ]
        distinct, counts = np.unique(np.concatenate(batches), return_counts=True)
        return np.repeat(distinct, np.minimum(counts, 2))

    def suffixes(
        self, doc_key: DocumentKey, text: bytes, target_hashes: Container[int]
    ) -> Iterator[Suffix]:
        """Yield the suffixes whose anchor n-gram hash is in ``target_hashes``."""
        for batch in self._stretches(text):
            for ngram_hash, anchor, start, end in zip(
                *(column.tolist() for column in batch)
            ):
                if ngram_hash in target_hashes:
                    yield Suffix(text[anchor:end], text[start:anchor], doc_key, anchor)

    def reduce(
        self, suffixes: Iterable[Suffix], hot_cores: Container[int]
    ) -> tuple[list[tuple[bytes, Suffix]], set[Span]]:
        """Return the (core, suffix) pairs to sort and the spans already known to repeat.

        Equal suffixes are deduplicated. A suffix is halved until its core hash is no longer in
        ``hot_cores``: fewer windows have more bytes in common, giving a longer, more selective core.
        """
        keyed_suffixes, repeated_spans = [], set()
        for level, max_windows in enumerate(self._reaches):
            distinct: dict[tuple[bytes, bytes], Suffix] = {}
            for suffix in suffixes:
                first = distinct.setdefault(suffix[:2], suffix)
                if first is not suffix:
                    repeated_spans.update((first.span(), suffix.span()))
            suffixes = []
            for suffix in distinct.values():
                core = self._core(suffix, level)
                if max_windows > 1 and core_hash(core) in hot_cores:
                    suffixes += self._halves(suffix, level)
                else:
                    keyed_suffixes.append((core, suffix))
        return keyed_suffixes, repeated_spans

    def possible_cores(self, suffix: Suffix, level: int = 0) -> Iterator[bytes]:
        """Recursively yield the cores of a suffix and its halves while they can still be split."""
        if self._reaches[level] > 1:
            yield self._core(suffix, level)
            for half in self._halves(suffix, level):
                yield from self.possible_cores(half, level + 1)

    def _core(self, suffix: Suffix, level: int) -> bytes:
        return suffix.text[: self.length - self._reaches[level] + 1]

    def _halves(self, suffix: Suffix, level: int) -> Iterator[Suffix]:
        """Split a suffix into windows starting near its anchor and the rest, re-anchored earlier."""
        text, left_context, doc_key, anchor = suffix
        max_windows = self._reaches[level + 1]
        if self.length - len(text) < max_windows:
            yield Suffix(
                text,
                left_context[max(len(left_context) - max_windows + 1, 0) :],
                doc_key,
                anchor,
            )
        if len(left_context) >= max_windows:
            shifted_text = (left_context[-max_windows:] + text)[: self.length]
            yield Suffix(
                shifted_text, left_context[:-max_windows], doc_key, anchor - max_windows
            )

    def _stretches(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of anchor n-gram hashes, anchor offsets, and their windows' start and end."""
        for offset in range(0, len(text) - self.length + 1, _WINDOW_BATCH_SIZE):
            hashes = self._hash_grams(
                text[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1]
            )
            minimizers = self._least_in_windows(hashes)
            boundaries = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            starts = np.append(0, boundaries)
            ends = np.append(boundaries, len(minimizers)) + self.length - 1
            anchors = (minimizers[starts] & ((1 << _POSITION_BITS) - 1)).astype(
                np.int64
            )
            yield hashes[anchors].view(
                np.int64
            ), anchors + offset, starts + offset, ends + offset

    def _hash_grams(self, text: bytes) -> np.ndarray:
        hashes = np.frombuffer(text, np.uint8) * _HASH_MULTIPLIERS[0]
        width = 1
        while width < self.gram:
            hashes = hashes[:-width] * _HASH_MULTIPLIERS[width] + hashes[width:]
            width *= 2
        return hashes

    def _least_in_windows(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with its leftmost position packed in the low bits."""
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self._reaches[0] - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        return minimizers


def _encode_word_hashes(text: bytes) -> bytes:
    return b"".join(
        b"".join(map(xxhash.xxh3_64_digest, chunk.split())) for chunk in pieces(text)
    )


class WordAnchors(Anchors):
    """Anchors for windows of a fixed number of words, ignoring whitespace differences.

    Each word is encoded as its 64-bit hash, so all windows have the same byte length.
    """

    def __init__(self, words: int):
        super().__init__(words * _WORD_BYTES)

    def gram_hashes(self, text: bytes) -> np.ndarray:
        return super().gram_hashes(_encode_word_hashes(text))

    def suffixes(
        self, doc_key: DocumentKey, text: bytes, target_hashes: Container[int]
    ) -> Iterator[Suffix]:
        return super().suffixes(doc_key, _encode_word_hashes(text), target_hashes)

    @staticmethod
    def in_text(
        text: bytes, spans: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Map spans of the word-hash encoding to byte spans of maximal whole-word runs in ``text``."""
        word_spans = (
            ((), -(-start // _WORD_BYTES), end // _WORD_BYTES) for start, end in spans
        )
        words, n_consumed = _WORD.finditer(text), 0
        for _, start, end in merge_spans(word_spans):
            first = next(islice(words, start - n_consumed, None))
            last = (
                next(islice(words, end - start - 2, None)) if end - start > 1 else first
            )
            n_consumed = end
            yield first.start(), last.end()
