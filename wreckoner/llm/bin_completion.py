"""Bin packing by bin completion (Korf, 2002): branch and bound over whole bins.

Items are represented only by their lengths, so equal-length items don't create duplicate branches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = Sequence[int]


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bit_range_mask(low: int, high: int) -> int:
    return (2 << high) - (1 << low) if low <= high else 0


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, into the fullest bin that has space for it."""
    bins = []
    bins_by_space = defaultdict(list)
    space_mask = 0
    for length in sorted(lengths, reverse=True):
        if space_mask >> length:
            free_space = length + _lowest_set_bit(space_mask >> length)
            target_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_space[free_space - length].append(target_bin)
        space_mask |= 1 << (free_space - length)
    return bins


class UnpackedItems:
    """Multiset of unpacked items, stored as counts per length and bitsets of remaining lengths."""

    def __init__(self, lengths: Iterable[int], capacity: int, steps: int) -> None:
        self.capacity = capacity
        self.steps_left = steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self._mirrored = 0
        self.change(lengths, +1)

    def change(self, lengths: Iterable[int], delta: int) -> None:
        """Add items (``delta=1``) or remove them (``delta=-1``)."""
        for length in lengths:
            previous_count = self.counts[length]
            self.counts[length] += delta
            if not previous_count or not self.counts[length]:
                self.present ^= 1 << length
                self._mirrored ^= 1 << (self.capacity - length)

    def lengths(self) -> list[int]:
        """Return the lengths of all remaining items."""
        return [
            length for length, count in enumerate(self.counts) for _ in range(count)
        ]

    def unavoidable_waste(self) -> int:
        """Return a lower bound on wasted space.

        This is the space in bins with an item over half the capacity that shorter items could not
        fill even if they were split.
        """
        waste = surplus = 0
        for free_space in range(1, (self.capacity + 1) // 2):
            surplus += free_space * (
                self.counts[free_space] - self.counts[self.capacity - free_space]
            )
            waste = waste + max(0, -surplus)
            surplus = max(0, surplus)
        return waste

    def fillings(self, free_space: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated completions for ``free_space``, ordered by waste, then item count."""
        candidates = self.present & _bit_range_mask(1, free_space)
        if not candidates:
            if free_space <= max_waste:
                yield ()
            return
        min_length = _lowest_set_bit(candidates)
        max_length = candidates.bit_length() - 1
        for total in range(free_space, max(min_length, free_space - max_waste) - 1, -1):
            for size in range(-(-total // max_length), total // min_length + 1):
                for completion in self._subsets(total, size, min_length, max_length):
                    if not self._is_dominated(completion, free_space - total):
                        yield completion
                if self.steps_left <= 0:
                    return

    def _subsets(
        self, total: int, size: int, min_length: int, max_length: int
    ) -> Iterator[Bin]:
        """Yield subsets of ``size`` items within the length range that sum to exactly ``total``."""
        self.steps_left -= 1
        upper_bound = min(max_length, total - (size - 1) * min_length)
        candidates = self.present & _bit_range_mask(-(-total // size), upper_bound)
        if size == 2:
            candidates &= self._mirrored >> (self.capacity - total)
        while candidates and self.steps_left > 0:
            length = _lowest_set_bit(candidates)
            candidates ^= 1 << length
            for copies in range(min(self.counts[length], size, total // length), 0, -1):
                head = (length,) * copies
                remainder = total - copies * length
                if copies == size:
                    yield head
                elif remainder:
                    for tail in self._subsets(
                        remainder, size - copies, min_length, length - 1
                    ):
                        yield head + tail

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an excluded item can replace part of ``completion`` with no extra waste."""
        excluded = self.present
        for length in set(completion):
            if self.counts[length] == completion.count(length):
                excluded ^= 1 << length
        zero_or_one_item_sums, multi_item_sums = 1, 0
        for length in completion:
            multi_item_sums |= (multi_item_sums | zero_or_one_item_sums - 1) << length
            zero_or_one_item_sums |= 1 << length
        dominating_lengths = multi_item_sums
        for gain in range(1, waste + 1):
            dominating_lengths |= (multi_item_sums | zero_or_one_item_sums) << gain
        self.steps_left -= 1 + (len(completion) + waste) // 8
        return bool(dominating_lengths & excluded)


def complete_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of length 1 to ``capacity`` into the fewest bins found within ``steps`` steps.

    Best-fit decreasing provides the initial incumbent. The search opens a bin with the longest
    remaining item, branches over its undominated completions, and prunes a branch once its waste
    rules out using fewer bins than the incumbent. Each dead end at a new maximum depth is completed
    with best-fit decreasing to try to improve the incumbent. The result is optimal unless the step
    budget is exhausted, and is never worse than best-fit decreasing.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    unpacked = UnpackedItems(lengths, capacity, steps)
    total_length = sum(lengths)
    lower_bound = -(-(total_length + unpacked.unavoidable_waste()) // capacity)
    bins: list[Bin] = []
    branches: list[tuple[int, Iterator[Bin]]] = []
    waste = max_depth = 0

    while len(incumbent) > lower_bound and unpacked.steps_left > 0:
        waste_budget = (len(incumbent) - 1) * capacity - total_length - waste
        if len(branches) == len(bins) and unpacked.present and waste_budget >= 0:
            longest = unpacked.present.bit_length() - 1
            unpacked.change([longest], -1)
            branches.append(
                (longest, unpacked.fillings(capacity - longest, waste_budget))
            )
        if len(branches) > len(bins):
            longest, completions = branches[-1]
            completion = next(completions, None)
            if (
                completion is not None
                and capacity - longest - sum(completion) <= waste_budget
            ):
                unpacked.change(completion, -1)
                bins.append((longest, *completion))
                waste += capacity - sum(bins[-1])
                continue
            unpacked.change([branches.pop()[0]], +1)

        if len(bins) > max_depth or not unpacked.present:
            max_depth = len(bins)
            remaining = unpacked.lengths()
            unpacked.steps_left -= len(remaining)
            incumbent = min(
                incumbent, bins + best_fit_decreasing(remaining, capacity), key=len
            )
        if not bins:
            break
        last_bin = bins.pop()
        unpacked.change(last_bin[1:], +1)
        waste -= capacity - sum(last_bin)
    return incumbent
