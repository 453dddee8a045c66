"""Shingle sets and their one-permutation MinHash signatures.

Every shingle is hashed once. The hash range is split into bins, and a signature holds the minimum
hash of each bin (Li, Owen and Zhang, 2012). Empty bins are filled from other bins by optimal
densification (Shrivastava, 2017), so the probability that two signatures match in a bin equals the
Jaccard similarity of their sets.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from vatloom.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from vatloom.llm.words import Words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    `miss_rate` is the probability that a pair exactly at the threshold shares no LSH bucket.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"sizes must be positive and percent at most 100: {self}")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return ceil(log(self.miss_rate) / log(band_miss_rate)) if band_miss_rate else 1

    def holds(self, intersection_size, size_a, size_b):
        """Check whether Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size_a + size_b - intersection_size
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_size`-word shingles.

    ASCII letters are lowercased first. A text with fewer than `shingle_size` words has one shingle,
    and a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad between texts so that short texts still produce a full shingle.
    lengths = words.ids.lengths
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.ids.values]
    hashes = _combine_hashes(
        padded[shift : shift + starts[-1]] for shift in range(shingle_size)
    )

    n_shingles = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = Ragged(
        hashes[concat_ranges(starts[:-1], n_shingles)], lengths_to_offsets(n_shingles)
    )
    for row in shingles:
        row.sort()
    run_starts = find_run_starts(shingles.values, shingles.owners())
    return Ragged(
        shingles.values[run_starts], np.searchsorted(run_starts, shingles.offsets)
    )


def signatures(sets: Ragged, n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of `n_bins` hashes per sorted set. Empty sets get all zeros."""
    flat_indices = sets.owners() * n_bins + ((sets.values >> 32) * n_bins >> 32).view(
        np.int64
    )
    min_positions = find_run_starts(flat_indices)
    signature = np.zeros((len(sets), n_bins), np.uint64)
    is_filled = np.zeros(signature.shape, bool)
    signature.ravel()[flat_indices[min_positions]] = sets.values[min_positions]
    is_filled.ravel()[flat_indices[min_positions]] = True

    # Each empty bin copies the first filled bin in its probe sequence, which is the same for all sets.
    rows, empty_bins = np.nonzero(~is_filled & (sets.lengths > 0)[:, None])
    probe_seeds = np.arange(n_bins, dtype=np.uint64)
    while len(rows):
        probe_seeds += np.uint64(n_bins)
        source_bins = (splitmix64(probe_seeds) % n_bins).view(np.int64)[empty_bins]
        found = is_filled[rows, source_bins]
        signature[rows[found], empty_bins[found]] = signature[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signature


def band_buckets(sets: Ragged, similarity: SimilarityConfig) -> Ragged:
    """Hash each band of each set's signature to an LSH bucket."""
    n_bands = similarity.bands
    rows_per_band = similarity.band_rows
    banded = signatures(sets, n_bands * rows_per_band).reshape(
        len(sets), rows_per_band, n_bands
    )
    buckets = _combine_hashes(
        [np.arange(n_bands, dtype=np.uint64), *banded.swapaxes(0, 1)]
    )
    return Ragged(buckets.ravel().view(np.int64), np.arange(len(sets) + 1) * n_bands)


def _combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    combined = np.zeros(1, np.uint64)
    for part in parts:
        combined = combined * _MULTIPLIER + part
    return splitmix64(combined)
