"""One-permutation MinHash fingerprints for estimating the Jaccard similarity of documents.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash. An empty bin
copies the first non-empty bin in its own pseudo-random probe sequence (Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing", 2017). Only a few low bits per bin are
stored (Li and König, "b-Bit Minwise Hashing", 2010). No shuffle is required.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame

from gapwatch.llm.batches import make_scalar_udf
from gapwatch.llm.corpus import utf8
from gapwatch.llm.words import mix64, shingle_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints of ``bins * bits`` bits over word shingles."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.bins <= 2048 and 1 <= self.bits <= 8 and self.shingle_words >= 1
        ):
            raise ValueError(
                "use 1 to 2048 bins, 1 to 8 bits and shingles of at least one word"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the packed binary fingerprint of the full text. Null is treated as empty."""
        return make_scalar_udf(self.pack, "binary")(utf8(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles from their fingerprints."""
        return make_scalar_udf(self.compare, "double")(left, right)

    def pack(self, text: bytes) -> bytes:
        """Compute the fingerprint of one text.

        All texts without words share one fingerprint, which is dissimilar to that of any other text.
        """
        min_hashes = np.full(self.bins, _EMPTY_BIN, np.uint64)
        for hashes in shingle_hashes(text, self.shingle_words):
            np.minimum.at(
                min_hashes, ((hashes >> 32) * self.bins >> 32).astype(np.intp), hashes
            )
        is_filled = min_hashes != _EMPTY_BIN
        empty_bins = np.flatnonzero(~is_filled)
        first_hits = is_filled[self._probes[empty_bins]].argmax(axis=1)
        min_hashes[empty_bins] = min_hashes[self._probes[empty_bins, first_hits]]
        # Rehash with the bin index so that chance collisions are independent across copied bins.
        low_bytes = mix64(min_hashes + np.arange(self.bins, dtype=np.uint64)).astype(
            np.uint8
        )
        return np.packbits(
            np.unpackbits(low_bytes).reshape(-1, 8)[:, -self.bits :]
        ).tobytes()

    def compare(self, left: bytes | None, right: bytes | None) -> float | None:
        """Return the fraction of matching bins, corrected for chance collisions.

        The result is between 0 and 1, or null if either fingerprint is null.
        """
        if left is None or right is None:
            return None
        difference = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
        bin_diffs = np.unpackbits(difference, count=self.bins * self.bits).reshape(
            self.bins, -1
        )
        mismatch_rate = np.count_nonzero(bin_diffs.any(axis=1)) / self.bins
        return max(0.0, 1 - mismatch_rate / (1 - 0.5**self.bits))

    @cached_property
    def _probes(self) -> np.ndarray:
        """The probe sequence that each bin follows to find a non-empty bin."""
        sort_keys = mix64(np.arange(1, self.bins**2 + 1, dtype=np.uint64))
        return np.argsort(sort_keys.reshape(self.bins, self.bins))


def fingerprint_documents(
    docs: DataFrame, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Add a binary ``fingerprint`` column, replacing any existing column of that name.

    The fingerprint depends only on the words of the full text, with ASCII letters lowercased, so
    identical texts and duplicate rows get the same fingerprint regardless of id. Null is treated as
    empty text. Empty input gives empty output.
    """
    return docs.withColumn("fingerprint", hasher.fingerprint("text"))
