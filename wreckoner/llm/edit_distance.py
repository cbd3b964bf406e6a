"""Vectorized segment signatures and bounded edit distances over the code points of lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wreckoner.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    enumerate_counts,
    search_sorted,
    splitmix64,
    slice_by_size,
)

# The band of edits + 1 diagonals must fit in one of these integer types.
_BAND_DTYPES = (np.uint16, np.uint32, np.uint64)
_BANDS_PER_BATCH = 8_192
# Enumerating segment shifts takes about edits squared probes. Above this, sampling takes fewer.
_FEW_EDITS_THRESHOLD = 8
_MIN_SAMPLED_WIDTH = 8
_DIAGONALS_PER_BATCH = 200_000
# Masks of the context bits that lie within the segment, indexed by the sample's offset in it.
SEGMENT_BITS = np.array([0xFF00, 0x3F07, 0x073F, 0x00FF], dtype=np.uint16)
# A signature's marks store that offset, plus this flag bit if its line is indexed by the segment.
OWN = 4
# Relative positions within a line are quantized into this many bins.
NUM_POSITIONS = 256
TRIGRAM_BINS = 512
# All possible values of ``length_step``.
ALL_LENGTH_STEPS = range(64)
# Expected fraction of positions that ``_find_minimizers`` samples in random text.
SAMPLES_PER_CHAR = 5 / 17

_PADDING = 128
_STRIDE = 32
_LETTER_BINS = 32


class LineBuffer:
    """Contiguous buffer of the characters of many lines, padded so reads past the ends are safe.

    ``codes`` holds only the last UTF-8 byte of each character. This can overestimate similarity but
    never underestimate it, so it is safe for all filters. ``symbols`` distinguishes all characters.
    """

    def __init__(self, lines: pa.Array) -> None:
        self._bytes = np.pad(flatten_bytes(lines)[0], (_PADDING, _PADDING + 1))
        self.codes = self._bytes[:-1][self._bytes[1:] & 0xC0 != 0x80]
        self.lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        self.starts = _PADDING + np.cumsum(self.lengths) - self.lengths

    @cached_property
    def symbols(self) -> np.ndarray:
        """Code points, with non-ASCII ones renumbered to fit a narrow dtype for fast comparison."""
        non_ascii = self._bytes[self._bytes >= 128].tobytes().decode()
        code_points = np.frombuffer(non_ascii.encode("utf-32-le"), dtype="<u4")
        is_present = np.zeros(code_points.max(initial=0) + 1, dtype=bool)
        is_present[code_points] = True
        symbol_ids = 127 + np.cumsum(is_present)
        symbols = self.codes.astype(np.min_scalar_type(symbol_ids[-1]))
        symbols[self.codes >= 128] = symbol_ids[code_points]
        return symbols

    @property
    def words(self) -> np.ndarray:
        """A view of the eight codes starting at each position as one 64-bit word."""
        return np.ndarray(len(self.codes) - 7, "<u8", self.codes, strides=1)

    def letter_counts(self) -> np.ndarray:
        """Return each line's character histogram, modulo 256. An edit changes up to two bins."""
        return self._counts(np.s_[:], self.codes & (_LETTER_BINS - 1), _LETTER_BINS, 1)

    def trigram_counts(self, line_idx: np.ndarray) -> np.ndarray:
        """Return the given lines' trigram histograms, mod 256. An edit changes up to six bins."""
        return self._counts(line_idx, self._trigram_bins, TRIGRAM_BINS, 3)

    @cached_property
    def _trigram_bins(self) -> np.ndarray:
        return _hash_trigrams(self.codes) // (2**16 // TRIGRAM_BINS)

    def _counts(
        self, line_idx: np.ndarray | slice, bins: np.ndarray, bin_count: int, size: int
    ) -> np.ndarray:
        starts = self.starts[line_idx].tolist()
        lengths = self.lengths[line_idx].tolist()
        counts = np.empty((len(starts), bin_count), dtype=np.int8)
        for row, (start, length) in enumerate(zip(starts, lengths)):
            counts[row] = np.bincount(
                bins[start : start + length - size + 1], minlength=bin_count
            )
        return counts


def _hash_trigrams(codes: np.ndarray) -> np.ndarray:
    """Return a 16-bit hash of the trigram starting at each position."""
    multiplier = np.uint16(HASH_MULTIPLIER >> 48)
    hashes = codes[:-2] * multiplier
    for next_codes in (codes[1:-1], codes[2:]):
        hashes += next_codes
        hashes *= multiplier
    return hashes


@dataclass(frozen=True)
class EditTolerance:
    """Allow one edit per ``chars_per_edit`` of the shorter line, capped at ``max_edits`` if set."""

    max_edits: int | None
    chars_per_edit: int

    def __post_init__(self) -> None:
        if (self.max_edits or 0) < 0 or self.chars_per_edit < 2:
            raise ValueError(
                "allow 0 or more edits, and at most one per two characters"
            )

    def edits(self, shorter_length: np.ndarray) -> np.ndarray:
        """Return the number of edits allowed, given the length of the shorter line."""
        edits = shorter_length // self.chars_per_edit
        return edits if self.max_edits is None else np.minimum(self.max_edits, edits)

    @property
    def segment_width(self) -> int:
        """The segment width for lines that allow more than ``_FEW_EDITS_THRESHOLD`` edits."""
        return (
            (_FEW_EDITS_THRESHOLD + 1)
            * self.chars_per_edit
            // (_FEW_EDITS_THRESHOLD + 2)
        )

    def drift(self) -> np.ndarray:
        """Return a sample's maximum shift in a matching line, per position bin of the indexed line.

        Some intact segment has no more edits than segments before it, and likewise after it (Li et
        al., 2011). At relative position p, its relative shift is thus at most 2p(1 - p) / width.
        """
        fractions = np.linspace(0, 1, NUM_POSITIONS + 1)
        max_shifts = (
            NUM_POSITIONS * 2 * fractions * (1 - fractions) / self.segment_width
        )
        return np.maximum(max_shifts[:-1], max_shifts[1:]).astype(np.int64) + 1


class Signatures(NamedTuple):
    """Substring signatures for index probes, in line order. ``counts`` is the number per line."""

    counts: np.ndarray
    buckets: np.ndarray
    marks: np.ndarray
    places: np.ndarray | int = 0
    around: np.ndarray | int = 0


def generate_signatures(
    lines: LineBuffer,
    tolerance: EditTolerance,
    hasher: SubstringHashes,
    steps: range = ALL_LENGTH_STEPS,
) -> list[Signatures]:
    """Generate batches of signatures that probe for lines in the given length ``steps``.

    If two lines match, the longer probes a bucket in which the shorter is indexed. There, their
    positions differ by at most the indexed signature's drift, and their context bits agree under
    the ``SEGMENT_BITS`` mask for its offset.
    """
    shifted = _shifted_segment_signatures(lines, tolerance, hasher, steps)
    return [*shifted, *_sampled_segment_signatures(lines, tolerance, steps)]


def estimate_signatures_per_step(
    lengths: np.ndarray, counts: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Estimate the number of signatures per length step, given ``counts`` lines of each length."""
    length_idx, index_id, *_ = substrings_to_probe(lengths, tolerance).T
    shifted_counts = np.bincount(
        _step_of_index(index_id), counts[length_idx], len(ALL_LENGTH_STEPS)
    )
    edits = tolerance.edits(lengths)
    steps = np.array(ALL_LENGTH_STEPS)[:, None]
    is_probed = (length_step(lengths - edits) <= steps) & (
        steps <= length_step(lengths)
    )
    density = 1 if tolerance.segment_width < _MIN_SAMPLED_WIDTH else SAMPLES_PER_CHAR
    num_windows = (lengths - tolerance.segment_width + 1) * (
        edits > _FEW_EDITS_THRESHOLD
    )
    return shifted_counts + is_probed @ (density * num_windows * counts)


def length_step(lengths: np.ndarray) -> np.ndarray:
    """Map lengths to steps on a logarithmic scale, with two steps per power of two.

    Lines in different steps are never indexed together.
    """
    fraction, exponent = np.frexp(lengths)
    return 2 * exponent.astype(np.int64) + (fraction >= 0.75)


def min_length_for_step(step: int) -> int:
    """Return the minimum length for the given ``length_step``."""
    return (2 + step % 2) * 2 ** (step // 2) // 4


def _length_class(lengths: np.ndarray) -> np.ndarray:
    """Round lengths down to their four most significant bits."""
    dropped_bits = np.maximum(np.frexp(lengths)[1] - 4, 0)
    return lengths >> dropped_bits << dropped_bits


def substrings_to_probe(lengths: np.ndarray, tolerance: EditTolerance) -> np.ndarray:
    """Return sorted, distinct (position in ``lengths``, index id, start, end, is own segment) rows.

    A line that allows k edits is indexed under k + 1 segments, so k edits leave at least one intact
    (Li et al., 2011). Each line probes the indexes for its own length and the k lengths below it.
    Some intact segment i has at most i edits before it and k - i after it, which bounds its shift.
    Similar lengths share segment boundaries and indexes, so most of these probes are duplicates.
    Only the indexes of lines that allow at most ``_FEW_EDITS_THRESHOLD`` edits are covered.
    """
    grid = np.mgrid[
        : _FEW_EDITS_THRESHOLD + 1,
        : _FEW_EDITS_THRESHOLD + 1,
        -_FEW_EDITS_THRESHOLD : _FEW_EDITS_THRESHOLD + 1,
    ]
    length_diff, segment, shift = grid = grid[:, abs(grid[2]) <= grid[1]]
    edits = tolerance.edits(
        np.maximum(lengths[:, None] - np.arange(_FEW_EDITS_THRESHOLD + 1), 0)
    )
    eligible = np.flatnonzero(edits[:, -1] <= _FEW_EDITS_THRESHOLD)
    edits = edits[eligible][:, length_diff]
    row_idx, grid_idx = np.nonzero(
        (segment + abs(length_diff - shift) <= edits) & (edits <= _FEW_EDITS_THRESHOLD)
    )

    length_idx, edits, (length_diff, segment, shift) = (
        eligible[row_idx],
        edits[row_idx, grid_idx],
        grid[:, grid_idx],
    )
    indexed_length = lengths[length_idx] - length_diff
    length_class = _length_class(indexed_length)
    index_id = (length_class * (_FEW_EDITS_THRESHOLD + 1) + edits) * (
        _FEW_EDITS_THRESHOLD + 1
    ) + segment
    start = shift + length_class * segment // (edits + 1)
    end = shift + np.where(
        segment < edits, length_class * (segment + 1) // (edits + 1), indexed_length
    )
    probes = np.column_stack(
        [length_idx, index_id, start, end, (length_diff == 0) & (shift == 0)]
    )
    probes = probes[(start >= 0) & (end <= lengths[length_idx])]
    order = np.lexsort(probes[:, 3::-1].T)
    is_first = np.diff(probes[order, :4], axis=0, prepend=-1).any(axis=1)
    return probes[order[is_first]]


def _step_of_index(index_id: np.ndarray) -> np.ndarray:
    return length_step(index_id // (_FEW_EDITS_THRESHOLD + 1) ** 2)


def _shifted_segment_signatures(
    lines: LineBuffer, tolerance: EditTolerance, hasher: SubstringHashes, steps: range
) -> Iterator[Signatures]:
    """Yield signatures for each line's ``substrings_to_probe``."""
    lengths, inverse_idx = np.unique(lines.lengths, return_inverse=True)
    probes = substrings_to_probe(lengths, tolerance)
    length_idx, index_id, start, end, is_own = probes[
        np.isin(_step_of_index(probes[:, 1]), steps)
    ].T
    if not len(length_idx):
        return
    bounds = np.searchsorted(length_idx, np.arange(len(lengths) + 1))
    counts = np.diff(bounds)[inverse_idx]
    probe_idx = _concat_ranges(bounds[inverse_idx], counts)
    line_starts = np.repeat(lines.starts, counts)
    buckets = hasher(
        lines.codes,
        line_starts + start.take(probe_idx),
        line_starts + end.take(probe_idx),
    )
    buckets ^= splitmix64(index_id).take(probe_idx)
    yield Signatures(counts, buckets, (is_own * OWN).astype(np.uint8).take(probe_idx))


def _sampled_segment_signatures(
    lines: LineBuffer, tolerance: EditTolerance, steps: range
) -> Iterator[Signatures]:
    """Yield signatures for lines that allow more than ``_FEW_EDITS_THRESHOLD`` edits.

    A line that allows k edits has k + 1 disjoint fixed-width segments, so any matching line
    contains at least one of them. Each window of that width is represented by a sample (minimizer)
    that depends only on its content. A line is indexed under the samples of its segments and probes
    with the samples of all its windows. Adjacent windows usually share a sample.
    """
    edits = tolerance.edits(lines.lengths)
    is_sampled = edits > _FEW_EDITS_THRESHOLD
    if not is_sampled.any():
        return
    offsets, size = _find_minimizers(lines.codes, tolerance.segment_width)
    is_probed = np.zeros(len(lines.codes), dtype=bool)
    marks = np.zeros_like(lines.codes)
    for offset in range(tolerance.segment_width - size + 1):
        is_probed[offset : offset + len(offsets)] |= offsets == offset
    line_idx, segment_idx = enumerate_counts((edits + 1) * is_sampled)
    segment_starts = lines.starts[line_idx] + lines.lengths[line_idx] * segment_idx // (
        edits[line_idx] + 1
    )
    marks[segment_starts + offsets[segment_starts]] = OWN | offsets[segment_starts]
    context = _context_bits(lines.codes, size) * (size < tolerance.segment_width)
    words = lines.words.copy()

    samples = np.flatnonzero(is_probed)
    first_sample = np.searchsorted(samples, lines.starts)
    num_samples = (
        np.searchsorted(samples, lines.starts + lines.lengths - size, "right")
        - first_sample
    )
    line_step = length_step(lines.lengths)
    min_step = length_step(lines.lengths - edits)
    for step_offset in range((line_step - min_step).max() + 1):
        step = line_step - step_offset
        counts = num_samples * (is_sampled & (step >= min_step) & np.isin(step, steps))
        sample_starts = samples.take(_concat_ranges(first_sample, counts))
        # Use negative index ids to avoid collisions with those of shifted segments.
        buckets = np.repeat(splitmix64(~step), counts)
        for word_offset in range(0, size, 8):
            buckets += words[word_offset:].take(sample_starts) << 8 * max(
                word_offset + 8 - size, 0
            )
            buckets *= HASH_MULTIPLIER
            buckets ^= buckets >> 32
        bins_per_char = np.repeat(NUM_POSITIONS / np.maximum(lines.lengths, 1), counts)
        positions = (
            (sample_starts - np.repeat(lines.starts, counts)) * bins_per_char
        ).astype(np.uint8)
        yield Signatures(
            counts,
            buckets,
            marks.take(sample_starts) * (step_offset == 0),
            positions,
            context.take(sample_starts),
        )


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    indices = np.repeat(starts + counts - np.cumsum(counts), counts)
    indices += np.arange(len(indices))
    return indices


def _find_minimizers(codes: np.ndarray, width: int) -> tuple[np.ndarray, int]:
    """Return the sample offset within each window of ``width`` codes, and the sample size.

    The offset is the position of the smallest hash among the window's leading trigrams, modulo 4
    (mod-sampling; Groot Koerkamp and Pibiri, 2024). Narrow windows are used in full.
    """
    if width < _MIN_SAMPLED_WIDTH:
        return np.zeros(len(codes), dtype=np.uint8), width
    min_hashes = _hash_trigrams(codes) >> 4 << 4
    for step in (1, 2, 4, 8):
        if 2 * step + 2 <= width:
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + step)
    return min_hashes[:-1].astype(np.uint8) & 3, width - 3


def _context_bits(codes: np.ndarray, size: int) -> np.ndarray:
    """Pack the low bits of the three codes on either side of a sample at each position."""
    bits = codes & 7
    before = np.roll(bits, 1) | np.roll(bits, 2) * 8 | np.roll(bits, 3) * 64
    after = (
        np.roll(bits, -size)
        | np.roll(bits, -size - 1) * 8
        | np.roll(bits, -size - 2) * 64
    )
    return after.astype(np.uint16) << 8 | before


class SubstringHashes:
    """Compute polynomial hashes of arbitrary substrings of an array from a single prefix sum."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, dtype=np.uint64)

    def __call__(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of each ``codes[start:end]``. Starts must be greater than zero."""
        if len(self._powers) < len(codes):
            inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
            self._powers = np.full(len(codes) * 5 // 4, HASH_MULTIPLIER).cumprod()
            self._inverse_powers = np.full(len(self._powers), inverse).cumprod()
        sums = codes * self._powers[: len(codes)]
        np.cumsum(sums, out=sums)
        return splitmix64(
            (sums[ends - 1] - sums[starts - 1]) * self._inverse_powers[starts]
        )


def within_edits(
    lines: LineBuffer, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """For each pair of line indices, check if the Levenshtein distance is at most ``max_edits``."""
    swap = lines.lengths[left] < lines.lengths[right]
    longer = np.where(swap, right, left)
    shorter = np.where(swap, left, right)
    long_starts = lines.starts[longer]
    short_starts = lines.starts[shorter]
    length = lines.lengths[shorter]
    length_diff = lines.lengths[longer] - length

    codes = lines.symbols
    prefix_len = _common_prefix_length(codes, long_starts, short_starts, length)
    reverse_offset = len(codes) - length
    suffix_len = _common_prefix_length(
        codes[::-1],
        reverse_offset - long_starts - length_diff,
        reverse_offset - short_starts,
        length - prefix_len,
    )
    num_cols = length - prefix_len - suffix_len
    pairs = np.stack(
        [
            long_starts + prefix_len,
            short_starts + prefix_len,
            num_cols,
            length_diff,
            max_edits,
        ]
    )

    matched = num_cols + length_diff <= max_edits
    pending = np.flatnonzero(~matched & (length_diff <= max_edits))
    pending = pending[np.argsort(max_edits[pending])]
    for dtype in _BAND_DTYPES:
        banded_idx, pending = np.split(
            pending, [np.searchsorted(max_edits[pending], np.iinfo(dtype).bits)]
        )
        for batch in slice_by_size(np.ones_like(banded_idx), _BANDS_PER_BATCH):
            matched[banded_idx[batch]] = _banded_edit_distance(
                codes, *pairs[:, banded_idx[batch]], dtype
            )
    # Prefilter, since the diagonal algorithm takes edits squared steps to reject unrelated lines.
    pending = pending[
        _count_missing_words(lines.words, *pairs[:4, pending]) <= max_edits[pending]
    ]
    for batch in slice_by_size(2 * max_edits[pending] + 1, _DIAGONALS_PER_BATCH):
        matched[pending[batch]] = _along_diagonals(codes, *pairs[:, pending[batch]])
    return matched


def _count_missing_words(
    words: np.ndarray,
    long_starts: np.ndarray,
    short_starts: np.ndarray,
    num_cols: np.ndarray,
    length_diff: np.ndarray,
) -> np.ndarray:
    """Count the shorter line's disjoint ``words`` missing from the longer. Each costs an edit."""
    missing = np.empty(len(num_cols), dtype=np.int64)
    for i, (long_start, short_start, length, diff) in enumerate(
        zip(long_starts, short_starts, num_cols, length_diff)
    ):
        long_words = np.sort(words[long_start : long_start + length + diff - 7])
        missing[i] = (
            ~search_sorted(
                long_words, words[short_start : short_start + length - 7 : 8]
            )[1]
        ).sum()
    return missing


def _common_prefix_length(
    codes: np.ndarray, starts: np.ndarray, other: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return common prefix lengths at offsets ``starts`` and ``other``, up to ``max_lengths``."""
    strides = sliding_window_view(codes, _STRIDE)
    lengths = np.zeros(len(starts), dtype=np.int64)
    active = np.arange(len(starts))
    while len(active):
        mismatches = (
            strides[starts[active] + lengths[active]]
            != strides[other[active] + lengths[active]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _banded_edit_distance(
    codes: np.ndarray,
    long_starts: np.ndarray,
    short_starts: np.ndarray,
    num_cols: np.ndarray,
    length_diff: np.ndarray,
    max_edits: np.ndarray,
    dtype: type,
) -> np.ndarray:
    """Check ``max_edits`` using bit-parallel banded edit distance (Myers, 1999; Hyyrö, 2003).

    Each pair uses one machine word, in which bit k is the cell k - radius rows below the main
    diagonal. ``vp`` and ``vn`` hold the positive and negative vertical deltas of the current
    column. A path that goes beyond the radius has too few edits left to return. The distance never
    decreases along the diagonal that ends in the last cell, so a pair is rejected early once it
    exceeds ``max_edits`` there.
    """
    radius = (max_edits - length_diff) // 2
    one = dtype(1)
    bands = sliding_window_view(codes, np.iinfo(dtype).bits + _STRIDE - 1)
    strides = sliding_window_view(codes, _STRIDE)
    last_diagonal = one << (radius + length_diff).astype(dtype)
    distance = length_diff.copy()
    active = np.arange(len(max_edits))
    vn = (one << radius.astype(dtype)) - one
    vp, column = ~vn, 0
    while len(active):
        long_pos = long_starts[active] + column - radius[active]
        short_pos = short_starts[active] + column
        bitmasks = _match_bitmasks(
            bands[long_pos].T.copy(), strides[short_pos].T.copy(), dtype
        )
        for d0 in bitmasks:
            d0 |= (((d0 & vp) + vp) ^ vp) | vn
            hp, hn = vn | ~(d0 | vp), d0 & vp
            d0_shifted = d0 >> one
            vn, vp = d0_shifted & hp, hn | ~(d0_shifted | hp)
        in_bounds = np.arange(column, column + _STRIDE)[:, None] < num_cols[active]
        distance[active] += (in_bounds & (bitmasks & last_diagonal[active] == 0)).sum(
            0, dtype=np.uint8
        )
        column += _STRIDE
        still_active = (distance[active] <= max_edits[active]) & (
            column < num_cols[active]
        )
        active = active[still_active]
        vp = vp[still_active]
        vn = vn[still_active]
    return distance <= max_edits


def _match_bitmasks(bands: np.ndarray, chars: np.ndarray, dtype: type) -> np.ndarray:
    """Return a bitmask per character, with bit k set if it occurs k rows below in ``bands``."""
    bitmasks = np.zeros(chars.shape, dtype=dtype)
    for bit_offset in range(0, np.iinfo(dtype).bits, 8):
        byte = np.zeros(chars.shape, dtype=np.uint8)
        for bit in reversed(range(bit_offset, bit_offset + 8)):
            byte += byte
            byte += (bands[bit : bit + len(chars)] == chars).view(np.uint8)
        bitmasks |= byte.astype(dtype) << bit_offset
    return bitmasks


def _along_diagonals(
    codes: np.ndarray,
    long_starts: np.ndarray,
    short_starts: np.ndarray,
    num_cols: np.ndarray,
    length_diff: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Check any ``max_edits`` bound using the diagonal transition algorithm (Ukkonen, 1985).

    The first characters of each pair must differ. ``furthest`` holds, per pair and diagonal, the
    furthest column reachable with ``num_edits`` edits. Only diagonals that can still reach the last
    cell with the remaining edits are extended.
    """
    matched = (length_diff <= max_edits) & (num_cols == 0)
    active = np.flatnonzero(
        (length_diff <= max_edits) & (num_cols > 0) & (max_edits > 0)
    )
    furthest = np.zeros((len(active), 1), dtype=np.int64)
    num_edits = 0
    while len(active):
        num_edits += 1
        previous = np.full((len(active), 2 * num_edits + 3), -1)
        previous[:, 2:-2] = furthest
        furthest = np.maximum(
            previous[:, :-2], np.maximum(previous[:, 1:-1], previous[:, 2:]) + 1
        )
        diagonal_offset = (
            np.arange(-num_edits, num_edits + 1) - length_diff[active, None]
        )
        ends = num_cols[active, None] - np.maximum(diagonal_offset, 0)
        np.minimum(furthest, ends, out=furthest)
        long_pos = (
            long_starts[active, None] + furthest + np.arange(-num_edits, num_edits + 1)
        )
        short_pos = short_starts[active, None] + furthest
        can_extend = codes.take(long_pos, mode="clip") == codes.take(
            short_pos, mode="clip"
        )
        can_extend &= (
            np.abs(diagonal_offset) <= max_edits[active, None] - num_edits
        ) & (furthest < ends)
        idx = np.divmod(np.flatnonzero(can_extend), 2 * num_edits + 1)
        furthest[idx] += _common_prefix_length(
            codes, long_pos[idx], short_pos[idx], ends[idx] - furthest[idx]
        )
        matched[active] = ((diagonal_offset == 0) & (furthest == ends)).any(axis=1)
        still_active = ~matched[active] & (num_edits < max_edits[active])
        active = active[still_active]
        furthest = furthest[still_active]
    return matched
