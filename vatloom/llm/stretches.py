"""Partition text suffixes so that suffixes with the same prefix land in the same partition.

A *window* is the first `length` bytes of a suffix. Its *anchor* (minimizer) is the shorter,
fixed-size substring with the lowest hash. That hash is the partition key and depends only on the
window's bytes. Consecutive windows usually share an anchor, so they are shuffled as one *chunk*.
"""

import numpy as np
from xxhash import xxh3_128_digest

from vatloom.llm.arrays import Ragged, find_run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
# Number of windows hashed per block, sized to keep the working arrays in the CPU cache.
_HASH_BLOCK_SIZE = 1 << 15
# In periodic text the minimum hash never changes, so cap chunks at about this many windows.
_CHUNK_WINDOWS = 1 << 10


class TextChunker:
    """Splits texts into chunks so that each window belongs to exactly one chunk."""

    def __init__(self, length: int, anchor_size: int):
        self._length = length
        self._anchor_size = anchor_size
        size = _HASH_BLOCK_SIZE + length
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64)) * np.uint64(
            _HASH_BASE
        )
        self._inverse_powers = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64((1 << size.bit_length()) - 1)

    def cut(self, texts: Ragged) -> dict[str, np.ndarray | list[bytes]]:
        """Return each chunk's source row, start, size, partition key, anchor count and digest.

        Every text must contain at least one window.
        """
        anchor_changes, partition_keys = self._anchors(texts.values)
        window_limits = texts.offsets[1:] - self._length + 1
        bounds = np.sort(
            np.concatenate([anchor_changes, texts.offsets[:-1], window_limits])
        )
        bounds = bounds[find_run_starts(bounds)]
        rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
        is_valid = bounds[:-1] < window_limits[rows]
        rows = rows[is_valid]
        starts = bounds[:-1][is_valid]
        n_windows = np.diff(bounds)[is_valid]
        partition_keys = partition_keys[
            np.searchsorted(anchor_changes, starts, "right") - 1
        ]

        relative_starts = starts - texts.offsets[rows]
        run_starts = find_run_starts(
            rows, partition_keys, relative_starts // _CHUNK_WINDOWS
        )
        sizes = np.add.reduceat(n_windows, run_starts) + self._length - 1
        data = memoryview(texts.values)
        return {
            "row": rows[run_starts],
            "start": relative_starts[run_starts],
            "size": sizes,
            "part": partition_keys[run_starts].view(np.int64),
            "anchors": np.diff(run_starts, append=len(rows)),
            "digest": [
                xxh3_128_digest(data[start : start + size])
                for start, size in zip(starts[run_starts].tolist(), sizes.tolist())
            ],
        }

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets where the anchor changes, and the new anchors' hashes."""
        blocks = []
        for start in range(0, len(data) - self._length + 1, _HASH_BLOCK_SIZE):
            hashes = self._rolling_hashes(
                data[start : start + _HASH_BLOCK_SIZE + self._length - 1]
            )
            # Pack the position into the low bits so the minimum also gives its first occurrence.
            packed = hashes & ~self._place_mask | self._places[: len(hashes)]
            minima = _sliding_minimum(packed, self._length - self._anchor_size + 1)
            windows = find_run_starts(minima)
            positions = (minima[windows] & self._place_mask).view(np.int64)
            blocks.append((start + windows, start + positions, hashes[positions]))
        windows, positions, hashes = map(np.concatenate, zip(*blocks))
        change_indices = find_run_starts(positions)
        return windows[change_indices], hashes[change_indices]

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        shifted = prefix_sums[self._anchor_size :] - prefix_sums[: -self._anchor_size]
        return shifted * self._inverse_powers[: len(shifted)]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
