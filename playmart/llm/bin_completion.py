"""Bin packing by bin completion (Korf, 2002 and 2003), a branch-and-bound search over whole bins.

Each step opens a bin with the largest remaining item and branches over its undominated completions.
Best-fit decreasing provides the initial incumbent. Improving on the incumbent limits the total
space a packing may waste, and branches that exceed this waste budget are pruned.

Sets of sizes are represented as bitsets: Python integers with one bit per size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

MAX_SEARCH_STEPS = 200_000

Bins = list[list[int]]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    Each item larger than half the capacity needs its own bin. Free space in those bins that the
    smaller items cannot fill is counted as waste.
    """
    sorted_sizes = sorted(sizes)
    waste = carryover = small_index = 0
    for free_space in (
        capacity - size for size in reversed(sorted_sizes) if 2 * size > capacity
    ):
        while sorted_sizes[small_index] <= free_space:
            carryover += sorted_sizes[small_index]
            small_index += 1
        waste += max(free_space - carryover, 0)
        carryover = max(carryover - free_space, 0)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def _expand_size_set(size_mask: int, max_offset: int) -> int:
    """Return the bitset of each size in ``size_mask`` plus each offset from 1 to ``max_offset``."""
    expanded_mask = size_mask << 1 if max_offset else 0
    covered_offset = 1
    while covered_offset < max_offset:
        shift = min(covered_offset, max_offset - covered_offset)
        expanded_mask |= expanded_mask << shift
        covered_offset += shift
    return expanded_mask


class _SearchState:
    """The unassigned items and the remaining step budget of the search."""

    def __init__(self, sizes: Iterable[int], capacity: int, max_steps: int):
        self.capacity, self.steps = capacity, max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.total = 0
        for size in sizes:
            self._add(size, 1)

    def _add(self, size: int, delta: int) -> None:
        self.counts[size] += delta
        self.total += size * delta
        if self.counts[size] in (0, delta):
            self.present ^= 1 << size

    def _next_sizes(self, min_sum: int, max_sum: int, max_size: int) -> Iterator[int]:
        """Yield sizes that fit and reach ``min_sum`` or leave space for more, largest first."""
        smallest = (self.present & -self.present).bit_length() - 1
        feasible_mask = -1 << max(min_sum, 0) | (2 << max(max_sum - smallest, 0)) - 1
        candidate_mask = (
            self.present & feasible_mask & (2 << min(max_size, max_sum)) - 1
        )
        while candidate_mask and self.steps > 0:
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            yield size

    def _choose(self, min_sum: int, max_sum: int, max_size: int) -> Iterator[list[int]]:
        """Yield subsets of items no larger than ``max_size`` with a sum in ``[min_sum, max_sum]``.

        The yielded items are removed from the unassigned set while the generator is suspended.
        """
        for size in self._next_sizes(min_sum, max_sum, max_size):
            for count in range(min(self.counts[size], max_sum // size), 0, -1):
                self.steps -= 1
                self._add(size, -count)
                for rest in self._choose(
                    min_sum - count * size, max_sum - count * size, size - 1
                ):
                    yield [size] * count + rest
                self._add(size, count)
        if min_sum <= 0:
            yield []

    def _is_dominated(self, completion: list[int], waste: int) -> bool:
        """Return whether an unassigned item can be added, or replace a subset no larger than it."""
        item_mask = subset_sum_mask = 0
        for size in completion:
            subset_sum_mask |= (item_mask | subset_sum_mask) << size
            item_mask |= 1 << size
        return bool(
            self.present
            & (
                subset_sum_mask
                | _expand_size_set(1 | item_mask | subset_sum_mask, waste)
            )
        )

    def completions(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins containing the largest item, in bands of increasing waste."""
        largest = self.present.bit_length() - 1
        self._add(largest, -1)
        free_space = self.capacity - largest
        waste_low = max(free_space - self.total, 0)
        while waste_low <= min(max_waste, free_space) and self.steps > 0:
            waste_high = min(2 * waste_low, max_waste)
            for completion in self._choose(
                free_space - waste_high, free_space - waste_low, largest
            ):
                if not self._is_dominated(completion, free_space - sum(completion)):
                    yield [largest, *completion]
            waste_low = waste_high + 1
        self._add(largest, 1)


def _search(state: _SearchState, best: Bins, min_bins: int) -> Bins:
    """Search depth-first for a packing with fewer bins than the incumbent ``best``.

    The deepest partial packing is completed with best-fit decreasing and used if it is better.
    """
    path: Bins = []
    deepest_path: Bins = []

    def get_waste_budget() -> int:
        return (len(best) - 1 - len(path)) * state.capacity - state.total

    stack = [state.completions(get_waste_budget())]
    while stack and len(best) > min_bins:
        completed_bin = next(stack[-1], None)
        if completed_bin is None:
            deepest_path = list(path) if len(path) > len(deepest_path) else deepest_path
            stack.pop()
            continue
        path[len(stack) - 1 :] = [completed_bin]
        if get_waste_budget() < 0:
            continue
        if state.total:
            stack.append(state.completions(get_waste_budget()))
        else:
            best = list(path)
    remaining = Counter(chain(*best)) - Counter(chain(*deepest_path))
    return min(
        best,
        deepest_path + best_fit_decreasing(remaining.elements(), state.capacity),
        key=len,
    )


def pack_bins(
    sizes: Sequence[int], capacity: int, max_steps: int = MAX_SEARCH_STEPS
) -> Bins:
    """Pack items with sizes from 1 to ``capacity`` into as few bins as the search can find.

    The result is optimal if the search finishes within ``max_steps``. It always contains every
    item and never uses more bins than best-fit decreasing.
    """
    if not all(1 <= size <= capacity for size in sizes):
        raise ValueError(f"Sizes must be from 1 to {capacity}")
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    return (
        best
        if len(best) == min_bins
        else _search(_SearchState(sizes, capacity, max_steps), best, min_bins)
    )
