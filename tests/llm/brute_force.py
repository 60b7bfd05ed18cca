"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import combinations

Texts = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def near_duplicate_components(texts: Texts, threshold: str) -> dict[int, int]:
    """Map each document to the smallest ID in its connected component, using all-pairs Jaccard."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text))) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    for left, right in combinations(
        [doc_id for doc_id in texts if shingle_sets[doc_id]], 2
    ):
        min_size, max_size = sorted([len(shingle_sets[left]), len(shingle_sets[right])])
        if (
            denominator * min_size < numerator * max_size
            or components[left] == components[right]
        ):
            continue
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if denominator * overlap >= numerator * (min_size + max_size - overlap):
            min_id, max_id = sorted([components[left], components[right]])
            components = {
                key: min_id if label == max_id else label
                for key, label in components.items()
            }
    return components


def words_not_repeated(texts: Texts, window_size: int) -> dict[int, list[str]]:
    """Return each document's words, excluding those in any window seen in an earlier document."""
    seen_windows, retained_words = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        windows = [
            " ".join(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]
        duplicate_starts = [
            start for start, text in enumerate(windows) if text in seen_windows
        ]
        duplicate_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in duplicate_positions
        ]
        seen_windows.update(windows)
    return retained_words


def fewest_bins(sizes: list[int], capacity: int) -> int:
    """Return the minimum number of bins needed, using exhaustive search."""

    def search(remaining: list[int], loads: tuple[int, ...]) -> int:
        if not remaining:
            return len(loads)
        candidates = {tuple(sorted((*loads, remaining[0])))}
        for i, load in enumerate(loads):
            if load + remaining[0] <= capacity:
                candidates.add(
                    tuple(sorted((*loads[:i], load + remaining[0], *loads[i + 1 :])))
                )
        return min(search(remaining[1:], candidate) for candidate in candidates)

    return search(sorted(sizes, reverse=True), ())
