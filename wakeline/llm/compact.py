"""Whole numbers in few bytes."""

from __future__ import annotations

import numpy as np


def planes(values: np.ndarray) -> bytes:
    """Numbers from 0 on: how many bytes each takes, then the lowest bytes of all, the next ones, and so on."""
    size = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([size]) + np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    stored = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((stored.shape[1], 8), np.uint8)
    values[:, : data[0]] = stored.T
    return values.view("<u8").ravel().astype(np.int64)


def ascending(values: np.ndarray) -> bytes:
    """Ascending 64-bit numbers, about two bits more than the logarithm of the mean gap for each.

    The lower bits are stored as they are. The upper ones are marks in a row of
    bits, each as far from the last one as the numbers' upper bits differ, and one more.
    """
    count = len(values)
    width = max(0, int(values[-1]).bit_length() - count.bit_length()) if count else 0
    low = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width]
    marks = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.zeros(int(marks[-1]) + 1 if count else 0, np.uint8)
    high[marks] = 1
    return np.array([count, width], "<u4").tobytes() + np.packbits(low).tobytes() + np.packbits(high).tobytes()


def from_ascending(data: bytes) -> np.ndarray:
    count, width = map(int, np.frombuffer(data, "<u4", 2))
    stored = np.frombuffer(data, np.uint8, offset=8)
    size = -(-count * width // 8)
    low = np.zeros((count, 64), np.uint8)
    low[:, :width] = np.unpackbits(stored[:size], count=count * width).reshape(count, width)
    high = np.flatnonzero(np.unpackbits(stored[size:])) - np.arange(count)
    return np.packbits(low, axis=1, bitorder="little").view("<u8").ravel() | high.astype(np.uint64) << np.uint64(width)
