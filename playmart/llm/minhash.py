"""b-bit MinHash (Li and Koenig, 2010) over sets of word shingles."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from playmart.llm.bit_packing import pack
from playmart.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    sorted_distinct,
)
from playmart.llm.words import CHUNK_BYTES, RollingHashes, Words, mix64

_SHINGLES_PER_BATCH = 256


def shingle_sets(texts: Ragged, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, lowercasing A-Z.

    A text shorter than ``width`` words yields one shingle, and a text without words yields none.
    """
    sets = []
    for chunk in texts.chunks(CHUNK_BYTES):
        lowercased = Ragged(
            np.frombuffer(chunk.values.tobytes().lower(), np.uint8), chunk.bounds
        )
        rolling = RollingHashes(Words.of(lowercased))
        word_counts = np.diff(rolling.bounds)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        widths = np.repeat(np.minimum(word_counts, width), shingle_counts)
        shingles = rolling.at(
            concat_ranges(rolling.bounds[:-1], shingle_counts), widths
        )
        sets += map(
            sorted_distinct, Ragged(shingles, lengths_to_bounds(shingle_counts))
        )
    return sets


@dataclass(frozen=True)
class MinHashScheme:
    """Signatures that keep the low ``bits`` of each min-hash, in LSH bands of ``rows`` hashes.

    The band count and the minimum accepted similarity estimate are derived from ``miss_rate``. It
    bounds the false negative rate of each of these two filters for a pair exactly at ``threshold``.
    More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bits: int = 8
    rows: int = 7
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")
        if self.bits not in (1, 2, 4, 8, 16) or self.rows * self.bits % 8:
            raise ValueError(
                "Keep 1, 2, 4, 8 or 16 bits, and make a band a whole number of bytes"
            )

    @property
    def band_bytes(self) -> int:
        """The size in bytes of one band in a packed signature."""
        return self.rows * self.bits // 8

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(math.log(self.miss_rate, 1 - self._match_rate**self.rows))

    @cached_property
    def signature_bytes(self) -> int:
        """The size in bytes of a packed signature: all bands, padded to whole 64-bit words."""
        return -(-self.bands * self.band_bytes // 16) * 16

    @property
    def minima(self) -> int:
        """The number of permutations."""
        return self.signature_bytes * 8 // self.bits

    @property
    def _match_rate(self) -> float:
        return self.threshold + (1 - self.threshold) / 2**self.bits

    def _corrected(self, matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a similarity, correcting for random low-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (matches / self.minima - collision_prob) / (1 - collision_prob)

    @cached_property
    def lowest_estimate(self) -> float:
        """The similarity estimate below which a pair is rejected, based on a binomial quantile."""
        n, p = self.minima, self._match_rate
        log_binom = np.append(
            0, np.cumsum(np.log(np.arange(n, 0, -1) / np.arange(1, n + 1)))
        )
        matches = np.arange(n + 1)
        pmf = np.exp(
            log_binom + matches * math.log(p) + (n - matches) * math.log(1 - p)
        )
        return self._corrected(int(np.searchsorted(np.cumsum(pmf), self.miss_rate)))

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute packed signatures, one row of ``signature_bytes`` bytes per shingle set."""
        seeds = np.arange(self.minima, dtype=np.uint64) + np.uint64(self.seed << 32)
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = mix64(seeds).astype(np.uint32) | 1
        min_hashes = np.full((len(sets), self.minima), 2**32 - 1, np.uint32)
        for signature, shingles in zip(min_hashes, sets):
            values = np.maximum(shingles.astype(np.uint32), 1)[:, None]
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = values[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        packed = pack(min_hashes.ravel() & (2**self.bits - 1), self.bits)
        return np.frombuffer(packed, np.uint8).reshape(len(sets), self.signature_bytes)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate each signature pair's Jaccard similarity by counting mismatched hashes."""
        mismatches = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> 2**step
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.minima - np.bitwise_count(mismatches).sum(axis=1, dtype=int)
        )

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each signature pair's first matching band, assuming one exists."""
        equal = (left == right)[:, : self.bands * self.band_bytes]
        return equal.reshape(-1, self.bands, self.band_bytes).all(axis=2).argmax(axis=1)
