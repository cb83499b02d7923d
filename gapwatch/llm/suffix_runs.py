"""Sorted suffix runs: front coding, k-way merging, and repeated substring detection.

The merge uses the LCP loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String
Sorting" (2017), which tracks longest common prefix (LCP) lengths to avoid recomparing prefixes.
"""

from bisect import bisect
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import zstandard

DocumentKey = tuple[int, int]
Span = tuple[DocumentKey, int, int]

_HEADER_FIELDS = 6


class Suffix(NamedTuple):
    """A truncated suffix at offset ``anchor`` of a document, with left context in ``before``."""

    text: bytes
    before: bytes
    document: DocumentKey
    anchor: int

    def span(self) -> Span:
        """Return the document span covered by ``before`` and ``text``."""
        return (
            self.document,
            self.anchor - len(self.before),
            self.anchor + len(self.text),
        )


# Sorted suffixes, each paired with the length of its LCP with the previous suffix.
SortedRun = Iterator[tuple[int, Suffix]]


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming the first ``known`` bytes match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known:end], "big") ^ int.from_bytes(
        right[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def encode_run(suffixes: Iterable[Suffix]) -> bytes:
    """Sort suffixes and serialise them with front coding and Zstandard compression."""
    headers, bodies, previous = [], [], b""
    for text, before, document, anchor in sorted(suffixes):
        lcp = common_prefix(previous, text)
        headers.append((lcp, len(text) - lcp, len(before), *document, anchor))
        bodies += before, text[lcp:]
        previous = text
    columns = np.array(headers, "<i8").T.tobytes()
    return zstandard.compress(
        b"".join([len(headers).to_bytes(8, "little"), columns, *bodies]), 1
    )


def decode_run(encoded: bytes) -> SortedRun:
    """Decode a run serialised by ``encode_run``."""
    data = zstandard.decompress(encoded)
    count = int.from_bytes(data[:8], "little")
    headers = np.frombuffer(data, "<i8", _HEADER_FIELDS * count, 8).reshape(
        _HEADER_FIELDS, count
    )
    offset, text = 8 + headers.nbytes, b""
    for lcp, tail_length, before_length, *document, anchor in headers.T.tolist():
        tail_start = offset + before_length
        text = text[:lcp] + data[tail_start : tail_start + tail_length]
        yield lcp, Suffix(text, data[offset:tail_start], tuple(document), anchor)
        offset = tail_start + tail_length


def merge_runs(runs: list[SortedRun]) -> SortedRun:
    """Merge one or more sorted runs using an LCP loser tree.

    Each pending suffix stores its LCP with the suffix it lost to. In every comparison, both LCPs
    are relative to the same suffix, so the longer LCP wins without reading any bytes. Bytes are
    compared only on a tie, starting after the common prefix.
    """
    exhausted = (-1, None)
    lcps, heads = map(list, zip(*(next(run, exhausted) for run in runs)))

    def compare_heads(first: int, second: int) -> tuple[int, int]:
        if lcps[first] < lcps[second]:
            return second, first
        if lcps[first] == lcps[second] >= 0:
            left = heads[first].text
            right = heads[second].text
            length = common_prefix(left, right, lcps[first])
            if right[length : length + 1] < left[length : length + 1]:
                first, second = second, first
            lcps[second] = length
        return first, second

    num_runs = len(runs)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], exhausted)
        node = winner + num_runs
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])


def _merge_suffix_groups(
    target: list, source: list, depth: int, length: int
) -> Iterator[Span]:
    """Merge two suffix groups that share ``depth`` bytes in place, yielding their repeated spans.

    Groups are sorted by reversed left context, so the longest leftward match is always with an
    adjacent entry.
    """
    for entry in source:
        index = bisect(target, entry)
        for neighbour in target[max(index - 1, 0) : index + 1]:
            left_lcp = common_prefix(entry[0], neighbour[0])
            if left_lcp + depth >= length:
                for _, document, anchor in (entry, neighbour):
                    yield document, anchor - left_lcp, anchor + depth
        target.insert(index, entry)


def iter_repeated_spans(
    merged_run: SortedRun, length: int, min_lcp: int
) -> Iterator[Span]:
    """Yield spans covering all matches of at least ``length`` bytes around a run's anchors.

    Only suffixes with an LCP of at least ``min_lcp`` are matched. LCP intervals are traversed
    bottom-up, always merging the smaller group into the larger.
    """
    stack: list[tuple[int, list]] = []
    for lcp, suffix in chain(merged_run, [(0, None)]):
        while len(stack) > 1 and stack[-1][0] >= lcp:
            (depth, upper), (lower_depth, lower) = stack.pop(), stack.pop()
            smaller, larger = sorted((upper, lower), key=len)
            yield from _merge_suffix_groups(larger, smaller, depth, length)
            stack.append((lower_depth, larger))
        if lcp < min_lcp:
            stack.clear()
        if suffix is not None:
            stack.append((lcp, [(suffix.before[::-1], suffix.document, suffix.anchor)]))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for document, start, end in sorted(spans):
        if merged and merged[-1][0] == document and start <= merged[-1][2]:
            merged[-1] = document, merged[-1][1], max(end, merged[-1][2])
        else:
            merged.append((document, start, end))
    return merged
