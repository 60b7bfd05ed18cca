"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight values of ``width`` bits fills exactly ``width`` bytes. Lane ``i`` consists of the
``i``-th value of every group, and each lane is processed in a single strided NumPy operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_BIT_WIDTH = 57


def bits_needed(count: int) -> int:
    """Return the minimum bit width needed to represent the values 0 to ``count - 1``."""
    return max((count - 1).bit_length(), 1)


def packed_size(count: int, width: int) -> int:
    """Return the packed size of ``count`` values in bytes, zero-padding the last group of eight."""
    return (count + 7) // 8 * width


def _iter_lanes(
    groups: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield each lane's index, a view of the 64-bit words containing it, and its bit offset."""
    if not 1 <= width <= MAX_BIT_WIDTH:
        raise ValueError(
            f"The width must be from 1 to {MAX_BIT_WIDTH} bits, not {width}"
        )
    for lane in range(8):
        byte_offset, bit_offset = divmod(lane * width, 8)
        yield lane, groups[:, byte_offset : byte_offset + 8].view("<u8")[
            :, 0
        ], bit_offset


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack values into ``width`` bits each. Raise ``ValueError`` if a value does not fit."""
    if int(values.max(initial=0)) >> width:
        raise ValueError(f"{values.max()} does not fit in {width} bits")
    groups = np.zeros(((len(values) + 7) // 8, width + 8), np.uint8)
    for lane, words, bit_offset in _iter_lanes(groups, width):
        shifted = values[lane::8].astype(np.uint64) << bit_offset
        words[: len(shifted)] |= shifted
    return np.ascontiguousarray(groups[:, :width]).tobytes()


def unpack(data: bytes | np.ndarray, width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values as unsigned 64-bit integers."""
    packed = np.frombuffer(data, np.uint8, packed_size(count, width)).reshape(-1, width)
    groups = np.zeros((len(packed), width + 8), np.uint8)
    groups[:, :width] = packed
    values = np.empty((len(groups), 8), np.uint64)
    for lane, words, bit_offset in _iter_lanes(groups, width):
        values[:, lane] = words >> bit_offset
    values &= np.uint64(2**width - 1)
    return values.ravel()[:count]
