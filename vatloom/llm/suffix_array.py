"""Suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vatloom.llm.arrays import Ragged, concat_ranges

_COMPARED_BYTES = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the offsets of all suffixes in lexicographic order. Symbols must be positive."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    base = max(int(text.max()), size) + 1
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    sample = _sort_sample_suffixes(pairs[:-1] * base + text[2:], size)
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Advancing by one or two symbols puts both a non-sample and a sample suffix in the sample.
    mod1_keys = text[:size] * base + rank[1:-1]
    mod2_keys = pairs[:size] * base + rank[2:]
    non_sample = np.argsort(mod1_keys[::3]) * 3
    is_mod1 = sample - sample // 3 * 3 == 1
    positions = (
        np.arange(len(non_sample))
        + np.searchsorted(mod1_keys[sample.compress(is_mod1)], mod1_keys[non_sample])
        + np.searchsorted(mod2_keys[sample.compress(~is_mod1)], mod2_keys[non_sample])
    )
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def _sort_sample_suffixes(triples: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at offsets 1 and 2 modulo 3 by triple, recursing on ranks to break ties."""
    # The mod-1 class must end in padding, so it may include the empty suffix, which sorts first.
    has_empty = size % 3 == 1
    sample = np.concatenate([np.arange(1, size + has_empty, 3), np.arange(2, size, 3)])
    sample_triples = triples[sample]
    order = np.argsort(sample_triples)
    sorted_ranks = np.cumsum(np.diff(sample_triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks
        order = suffix_array(ranks)
    return sample[order[has_empty:]]


def classify_windows(texts: Ragged, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the start offsets of all `length`-byte windows within a single text.

    The first marks duplicated windows. The second marks one occurrence of each distinct window.
    """
    data = texts.values
    distinct = np.zeros(len(data), bool)
    distinct[
        concat_ranges(texts.offsets[:-1], np.maximum(texts.lengths - length + 1, 0))
    ] = True
    suffixes = suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes.compress(distinct[suffixes])

    repeated = np.zeros(len(data), bool)
    batch_size = _COMPARED_BYTES // length + 1
    for start in range(0, len(suffixes), batch_size):
        neighbours = suffixes[start : start + batch_size + 1]
        prefixes = sliding_window_view(data, length)[neighbours]
        is_equal = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        repeated[neighbours[1:][is_equal]] = repeated[neighbours[:-1][is_equal]] = True
        distinct[neighbours[1:][is_equal]] = False
    return repeated, distinct
