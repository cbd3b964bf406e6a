"""Convert texts word by word, caching results so each distinct word is converted once per task."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wreckoner.llm.arrays import to_binary_column, flatten_bytes, enumerate_counts

_CACHE_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 130


def find_word_boundaries(
    content: np.ndarray, text_bounds: np.ndarray, special_tokens: Collection[str] = ()
) -> np.ndarray:
    """Return the byte offsets of unambiguous word boundaries in UTF-8 texts.

    Boundaries occur at the start and end of each text, after an ASCII letter followed by an ASCII
    non-letter, and at the start of a whitespace run that begins with a space or a line feed.
    Each of the ``special_tokens`` is treated as a separate word wherever it appears.
    """
    is_letter = (content | 0x20) - ord("a") < 26
    is_blank = (content == ord(" ")) | (content == ord("\n"))
    # Non-ASCII whitespace is encoded as C2 xx or as E1..E3 xx xx.
    may_end_space = content <= ord(" ")
    may_end_space[1:] |= content[:-1] == 0xC2
    may_end_space[2:] |= content[:-2] - 0xE1 < 3

    is_boundary = np.zeros(len(content) + 1, dtype=bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
        | is_blank[1:] & ~may_end_space[:-1]
    )
    is_boundary[text_bounds] = True
    if special_tokens:
        starts, ends = _find_marker_spans(content, text_bounds, special_tokens).T
        span_indices, byte_offsets = enumerate_counts(ends - starts)
        is_boundary[starts[span_indices] + byte_offsets] = False
        is_boundary[starts] = is_boundary[ends] = True
    return np.flatnonzero(is_boundary)


def _find_marker_spans(
    content: np.ndarray, text_bounds: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return a (start, end) row per special token match. Overlaps resolve leftmost-longest."""
    longest_first = sorted(map(str.encode, special_tokens), key=len, reverse=True)
    finditer = re.compile(b"|".join(map(re.escape, longest_first))).finditer
    text_spans = pairwise(text_bounds.tolist())
    spans = [
        match.span()
        for start, end in text_spans
        for match in finditer(content.data, start, end)
    ]
    return np.array(spans, dtype=np.int64).reshape(-1, 2)


class WordCache:
    """Applies ``convert`` to words split by ``find_word_boundaries``, concatenating per text.

    ``convert`` takes UTF-8 encoded words and returns any number of packed ``dtype`` values for
    each. The cache is cleared when full, which affects performance but not results.
    """

    def __init__(
        self,
        convert: Callable[[list[bytes]], Iterable[bytes]],
        dtype: np.dtype,
        special_tokens: Collection[str] = (),
    ) -> None:
        self._convert = convert
        self._markers = special_tokens
        self._dtype = np.dtype(dtype)
        self._known: dict[bytes, bytes] = {}
        self._bytes_held = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of ``texts`` and the n + 1 bounds delimiting each text."""
        content, text_bounds = flatten_bytes(texts)
        word_bounds = find_word_boundaries(content, text_bounds, self._markers)
        words = to_binary_column(content, word_bounds).dictionary_encode()
        converted = pa.array(
            self._look_up(words.dictionary.to_pylist()), pa.large_binary()
        )
        values, value_bounds = flatten_bytes(converted.take(words.indices))
        first_word_indices = np.searchsorted(word_bounds, text_bounds)
        return (
            values.view(self._dtype),
            value_bounds[first_word_indices] // self._dtype.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._bytes_held > _CACHE_BYTES:
            self._known, self._bytes_held = {}, 0
        values = list(map(self._known.get, words))
        cache_misses = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            cache_misses, self._convert([words[i] for i in cache_misses])
        ):
            values[i] = self._known[words[i]] = value
            self._bytes_held += _BYTES_PER_ENTRY + len(words[i]) + len(value)
        return values
