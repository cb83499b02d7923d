"""Interpolated modified Kneser-Ney smoothing over sharded n-gram counts.

This follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). N-grams are sharded by their second-to-last word. This co-locates everything needed to
predict the next word, except for the discounts and the unigram probabilities, which are bounded by
the vocabulary size.

A frequent word is split across several shards, using the preceding word as a salt. Each of those
shards also gets the global counts of the bigrams that start with the split word, which are again
bounded by the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gapwatch.llm.ngrams import END, START, NgramHashTable, suffix_mask

WORD_BITS = 16
# Fallback discounts for counts of 0, 1, 2 and 3+, when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def _iter_adjusted_counts(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> Iterator[tuple]:
    """Yield (length, sorted n-grams, adjusted counts) from the highest order down to bigrams.

    Lower orders use continuation counts: the number of distinct preceding words. An n-gram at the
    start of a text has no preceding word, so it keeps its raw count.
    """
    yield order, grams, counts
    for length in range(order - 1, 1, -1):
        suffixes = grams & suffix_mask(length, WORD_BITS)
        is_text_start = suffixes >> WORD_BITS * (length - 1) == START
        grams, inverse = np.unique(suffixes, return_inverse=True)
        counts = np.bincount(inverse, np.where(is_text_start, counts, 1)).astype(
            np.int64
        )
        yield length, grams, counts


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with a count of exactly 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def estimate_discounts(rare: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts in ``rare``."""
    if rare.min() > 0:
        count = np.arange(1, 4)
        discounts = (
            count
            - (count + 1) * rare[0] / (rare[0] + 2 * rare[1]) * rare[1:] / rare[:-1]
        )
        if discounts.min() > 0:
            return np.append(0.0, discounts)
    return np.array(_DEFAULT_DISCOUNTS)


def tally(
    grams: np.ndarray, counts: np.ndarray, order: int, is_split: np.ndarray
) -> tuple:
    """Compute one shard's contribution to ``SmoothingParams``.

    The first result holds the unigram continuation counts, followed by the counts of counts for
    each higher order. It excludes bigrams whose first word is flagged in ``is_split``. Those
    bigrams and their partial counts in this shard are the second and third results.
    """
    *higher_orders, (_, bigrams, adjusted) = _iter_adjusted_counts(grams, counts, order)
    is_partial = is_split[bigrams >> WORD_BITS]
    stats = [
        np.bincount(
            bigrams[~is_partial] & suffix_mask(1, WORD_BITS), minlength=len(is_split)
        ),
        _counts_of_counts(adjusted[~is_partial]),
        *(
            _counts_of_counts(order_counts)
            for *_, order_counts in reversed(higher_orders)
        ),
    ]
    return np.concatenate(stats), bigrams[is_partial], adjusted[is_partial]


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters shared by all shards of a model: unigram probabilities and discounts per order."""

    unigrams: np.ndarray
    discounts: dict[int, np.ndarray]

    @classmethod
    def from_tally(cls, totals: np.ndarray, num_symbols: int) -> SmoothingParams:
        """Build the parameters from the ``tally`` statistics summed over all shards.

        Unigram probabilities are interpolated with a uniform distribution.
        """
        counts = totals[:num_symbols]
        counts_of_counts = totals[num_symbols:].reshape(-1, 4)
        discounts = estimate_discounts(_counts_of_counts(counts))[np.minimum(counts, 3)]
        unigrams = (np.arange(num_symbols) >= END) / (num_symbols - END)
        if counts.any():
            unigrams = (counts - discounts + discounts.sum() * unigrams) / counts.sum()
        return cls(
            unigrams,
            dict(enumerate(map(estimate_discounts, counts_of_counts), start=2)),
        )


class KneserNeyShard:
    """Computes conditional probabilities for the n-grams of one shard from that shard's counts.

    ``split_bigrams`` are the bigrams that start with one of the shard's split words, and
    ``split_bigram_counts`` are their counts summed over all shards.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        split_bigrams: np.ndarray,
        split_bigram_counts: np.ndarray,
        smoothing: SmoothingParams,
    ):
        self._unigrams = smoothing.unigrams
        self._orders = []
        counts_by_order = list(
            _iter_adjusted_counts(grams, counts, max(smoothing.discounts))
        )
        for length, order_grams, adjusted in reversed(counts_by_order):
            if length == 2:
                is_unsplit = ~np.isin(
                    order_grams >> WORD_BITS, split_bigrams >> WORD_BITS
                )
                order_grams = np.append(order_grams[is_unsplit], split_bigrams)
                adjusted = np.append(adjusted[is_unsplit], split_bigram_counts)
            discounts = smoothing.discounts[length][np.minimum(adjusted, 3)]
            contexts, inverse = np.unique(order_grams >> WORD_BITS, return_inverse=True)
            totals = np.bincount(inverse, adjusted)
            discounted = NgramHashTable(
                order_grams, (adjusted - discounts) / totals[inverse], 0.0
            )
            backoff = NgramHashTable(
                contexts, np.bincount(inverse, discounts) / totals, 1.0
            )
            self._orders.append((suffix_mask(length, WORD_BITS), discounted, backoff))

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context."""
        probs = self._unigrams[grams & suffix_mask(1, WORD_BITS)]
        for mask, discounted, backoff in self._orders:
            suffixes = grams & mask
            probs = discounted[suffixes] + backoff[suffixes >> WORD_BITS] * probs
        return probs
