"""Counting quotient filter (Pandey et al., 2017), built and read in bulk.

A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or, if that is in
use, right after the previous run. A count above one is stored after its remainder in a variable
number of slots.

The filter therefore preserves complete fingerprints in sorted order. Filters of any size can be
merged losslessly by reading them as sorted streams and moving bits between remainder and quotient.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from playmart.llm.bit_packing import MAX_BIT_WIDTH, bits_needed, pack, unpack
from playmart.llm.ragged import lengths_to_bounds, concat_ranges, run_bounds

MAX_LOAD_FACTOR = 0.9

# Slot flags: home slot of some run, last slot of a run, and counter digit.
_OCCUPIED = np.uint64(1)
_RUN_END = np.uint64(2)
_COUNTER = np.uint64(4)
_FLAG_BITS = 3
_HEADER = struct.Struct("<BBI")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints, each ``bits`` bits wide."""

    bits: int
    remainder_bits: int
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> CountingQuotientFilter:
        """Build a filter from unsigned fingerprints, counting the occurrences of each."""
        if not 2 <= bits <= MAX_BIT_WIDTH - _FLAG_BITS:
            raise ValueError(
                f"Fingerprints have 2 to {MAX_BIT_WIDTH - _FLAG_BITS} bits, not {bits}"
            )
        return cls._of_sorted(
            np.sort(fingerprints), np.ones(len(fingerprints), np.uint64), bits
        )

    @classmethod
    def merge(cls, filters: Sequence[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge one or more filters, summing the counts of matching fingerprints."""
        if len({cqf.bits for cqf in filters}) != 1:
            raise ValueError(
                "Only filters with fingerprints of one length can be merged"
            )
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # A stable sort detects the presorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        return cls._of_sorted(fingerprints[order], counts[order], filters[0].bits)

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        starts = run_bounds(fingerprints)[:-1]
        fingerprints = fingerprints[starts]
        extra_counts = np.add.reduceat(counts, starts) - np.uint64(1)
        target_slots = (
            int((len(fingerprints) + np.count_nonzero(extra_counts)) / MAX_LOAD_FACTOR)
            + 1
        )
        remainder_bits = max(bits - bits_needed(target_slots), 1)

        slot_counts = 1 + -(-np.frexp(extra_counts.astype(float))[1] // remainder_bits)
        digit_index = concat_ranges(-1, slot_counts)
        shifted = np.repeat(extra_counts, slot_counts) >> (
            np.maximum(digit_index, 0) * remainder_bits
        ).astype(np.uint64)
        payload = np.where(
            digit_index < 0, np.repeat(fingerprints, slot_counts), shifted
        ) & np.uint64(2**remainder_bits - 1)
        home_slots = np.repeat(fingerprints >> remainder_bits, slot_counts).astype(
            np.int64
        )
        rank = np.arange(len(home_slots))
        positions = np.maximum.accumulate(home_slots - rank) + rank

        slots = np.zeros(
            max(2 ** (bits - remainder_bits), positions.max(initial=0) + 1), np.uint64
        )
        slots[positions] = payload << _FLAG_BITS | _COUNTER * (digit_index >= 0)
        slots[home_slots] |= _OCCUPIED
        slots[positions[run_bounds(home_slots)[1:] - 1]] |= _RUN_END
        return cls(bits, remainder_bits, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        # The n-th run end corresponds to the n-th occupied home slot.
        home_slots = np.flatnonzero(self.slots & _OCCUPIED)
        stops = np.flatnonzero(self.slots & _RUN_END) + 1
        starts = np.maximum(home_slots, np.append(0, stops)[:-1])
        used_slots = self.slots[concat_ranges(starts, stops - starts)]
        payload = used_slots >> _FLAG_BITS
        entry_starts = np.flatnonzero(used_slots & _COUNTER == 0)

        quotients = np.repeat(home_slots, stops - starts)[entry_starts].astype(
            np.uint64
        )
        digit_counts = np.diff(np.append(entry_starts, len(used_slots))) - 1
        shifts = (concat_ranges(0, digit_counts) * self.remainder_bits).astype(
            np.uint64
        )
        extra_counts = np.diff(
            lengths_to_bounds(
                payload[concat_ranges(entry_starts + 1, digit_counts)] << shifts
            )[lengths_to_bounds(digit_counts)]
        )
        return quotients << self.remainder_bits | payload[entry_starts], (
            1 + extra_counts
        ).astype(np.uint64)

    def to_bytes(self) -> bytes:
        """Serialise the filter, packing each slot into ``remainder_bits`` plus three flag bits."""
        header = _HEADER.pack(self.bits, self.remainder_bits, len(self.slots))
        return header + pack(self.slots, self.remainder_bits + _FLAG_BITS)

    @classmethod
    def from_bytes(cls, data: bytes | np.ndarray) -> CountingQuotientFilter:
        """Deserialise a filter written by :meth:`to_bytes`."""
        bits, remainder_bits, num_slots = _HEADER.unpack_from(data)
        return cls(
            bits,
            remainder_bits,
            unpack(data[_HEADER.size :], remainder_bits + _FLAG_BITS, num_slots),
        )
