"""Vectorised word tokenisation and 64-bit hashing for batches of UTF-8 text.

Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from playmart.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

WHITESPACE = " \t\n\v\f\r"
CHUNK_BYTES = 2**19

# Constants from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + np.uint64(_GOLDEN)
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def read_bytes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[counts]
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


@dataclass(frozen=True)
class Words:
    """Byte offsets of the words in a batch. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> Words:
        """Split each text on ASCII whitespace."""
        data = texts.values
        is_word_byte = np.zeros(len(data) + 2, bool)
        is_word_byte[1:-1] = (data != ord(" ")) & (
            (data < ord("\t")) | (data > ord("\r"))
        )
        before = is_word_byte[:-1]
        after = is_word_byte[1:]
        is_boundary = before != after
        is_boundary[texts.bounds] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return cls(data, starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> Ragged:
        """Return the word hashes for each text. Long words are not truncated."""
        counts = (self.ends - self.starts + 7) >> 3
        offsets = concat_ranges(self.starts, counts, 8)
        remaining_bytes = np.repeat(self.ends, counts) - offsets
        blocks = read_bytes(self.data, offsets, np.minimum(remaining_bytes, 8))
        blocks += remaining_bytes.view(np.uint64) * np.uint64(_MIX_2)
        return Ragged(
            np.diff(_prefix_sums(mix64(blocks))[lengths_to_bounds(counts)]), self.bounds
        )


class RollingHashes:
    """Rabin-Karp rolling hashes over words, for hashing any n-gram in constant time.

    Word indices span the whole batch. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, words: Words):
        self.bounds = words.bounds
        hashes = words.hashes().values
        self._sums = _prefix_sums(hashes * self._powers(_MIX_1, len(hashes)))
        self._undo = self._powers(pow(_MIX_1, -1, 2**64), len(hashes))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))

    def starts(self, width: int, step: int = 1) -> Ragged:
        """Return each text's start indices for full ``width``-word windows, ``step`` apart."""
        counts = np.maximum((np.diff(self.bounds) - width) // step + 1, 0)
        return Ragged(
            concat_ranges(self.bounds[:-1], counts, step), lengths_to_bounds(counts)
        )

    def at(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        """Hash the window of ``width`` words at each start index."""
        return mix64(
            (self._sums[starts + width] - self._sums[starts]) * self._undo[starts]
        )
