"""Suffix arrays and longest common prefix (LCP) arrays in NumPy, exact to a given depth.

Finding fixed-length duplicates only requires sorting suffixes by that many bytes. Limiting the
depth keeps the number of passes constant regardless of how long the duplicates are.
"""

from __future__ import annotations

import numpy as np

from wreckoner.llm.arrays import is_run_start

_WORD_BYTES = 8
_POSITIONS_PER_LANE = 64


def _pack_words(content: np.ndarray, depth: int, dtype: str) -> np.ndarray:
    """Pack the 8 bytes at each offset into a uint64, zero-padded for ``depth`` past the end."""
    padded = np.concatenate(
        [content, np.zeros(depth + 2 * _WORD_BYTES, dtype=np.uint8)]
    )
    return np.ndarray(len(padded) - _WORD_BYTES, dtype, padded, strides=1).astype(
        np.uint64
    )


def build_suffix_array(content: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of ``content``, sorted by at least the first ``depth`` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with equal prefixes form a group,
    ranked by its position in the array. Each pass sorts only the unsorted groups, keyed on the
    rank of the suffix ``prefix_len`` bytes ahead, which doubles ``prefix_len``.
    """
    size = len(content)
    keys = _pack_words(content, 0, ">u8")[:size]
    suffix_array = np.arange(size)
    # Ranks decrease past the end so that a suffix sorts before any suffix it is a prefix of.
    rank = np.concatenate(
        [np.empty(size, dtype=np.int64), -1 - np.arange(depth + _WORD_BYTES)]
    )
    unsorted = np.arange(size)
    prefix_len = _WORD_BYTES
    while True:
        sort_order = np.argsort(keys)
        suffixes = suffix_array[unsorted] = suffix_array[unsorted][sort_order]
        # Sort one word past the depth, as the last word can't distinguish zero bytes from padding.
        if prefix_len >= depth + _WORD_BYTES:
            return suffix_array
        is_group_start = is_run_start(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, unsorted, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted = unsorted[is_tied]
        suffixes = suffixes[is_tied]
        keys = (rank[suffixes] << 32) + rank[suffixes + prefix_len]
        prefix_len *= 2


def build_lcp_array(
    content: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, up to ``depth``.

    Uses the algorithm of Kasai et al. (2001): scan the text, starting each comparison at the
    previous match length minus one. The scan is vectorised across text segments (lanes).
    """
    size = len(content)
    words = _pack_words(content, depth, "<u8")
    rank = np.full(size + 2, -1)
    rank[suffix_array] = np.arange(size)
    predecessor = np.append(size, suffix_array)[rank[:size]]
    max_lcp = np.minimum(depth, size - np.maximum(np.arange(size), predecessor))
    # Suffixes tied at full depth are in arbitrary order, so the previous LCP can't always be reused.
    can_reuse_lcp = rank[predecessor + 1] < rank[1 : size + 1]

    lcp = np.zeros(size + 1, dtype=np.int64)
    for step in range(min(_POSITIONS_PER_LANE, size)):
        lanes = slice(step, size, _POSITIONS_PER_LANE)
        starts = np.arange(step, size, lanes.step)
        prev_starts = predecessor[lanes]
        limit = max_lcp[lanes]
        match_len = lcp[lanes].copy()
        active = np.flatnonzero(match_len < limit)
        while len(active):
            offset = match_len[active]
            diff_bits = (
                words[starts[active] + offset] ^ words[prev_starts[active] + offset]
            )
            offset += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            match_len[active] = offset
            active = active[(diff_bits == 0) & (offset < limit[active])]
        lcp[lanes] = match_len = np.minimum(match_len, limit)
        if step + 1 < _POSITIONS_PER_LANE:
            lcp[starts + 1] = np.maximum(match_len - 1, 0) * can_reuse_lcp[lanes]
    return lcp[suffix_array]
