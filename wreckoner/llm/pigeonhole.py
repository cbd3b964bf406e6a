"""Plan a Hamming-distance join using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign thresholds of at least -1 that sum to d - m + 1. Two
fingerprints within distance d are then within the threshold of at least one partition. Any such
plan finds every pair; the statistics are only used to select the lowest-cost plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.llm.arrays import Batches

FINGERPRINT_BITS = 64

BitPositions = tuple[int, ...]

# Joint bit frequencies are counted in cells of this many bits. Cells are assumed independent.
_CELL_BITS = 8
_CELL_VALUES = 2**_CELL_BITS
# Shuffling one probe takes about as long as verifying this many candidates.
_CANDIDATES_PER_PROBE = 100


class BitPartition(NamedTuple):
    """A subset of fingerprint bits and a candidate's maximum Hamming distance on those bits."""

    bits: BitPositions
    threshold: int

    def mask(self) -> int:
        """Return the partition's bitmask as a signed 64-bit integer."""
        return _to_signed_mask(self.bits)

    def flips(self) -> list[int]:
        """Return the XOR masks mapping a key to every key within the threshold, itself included."""
        flip_counts = range(self.threshold + 1)
        return [
            _to_signed_mask(bits)
            for count in flip_counts
            for bits in combinations(self.bits, count)
        ]


def _to_signed_mask(bits: BitPositions) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def plan_partitions(fingerprints: DataFrame, max_distance: int) -> list[BitPartition]:
    """Return the lowest-cost plan for a self-join of the distinct fingerprints (``node``).

    Statistics cover all fingerprints, but only a few thousand sums are collected to the driver.
    """
    pair_counts = _sum_bit_statistics(
        fingerprints, _count_bit_pairs, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, -1)
    num_rows = pair_counts[FINGERPRINT_BITS, FINGERPRINT_BITS]
    correlation = _correlation(
        pair_counts[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(num_rows, 1)
    )
    layouts = [
        group_bits(correlation, num_partitions)
        for num_partitions in range(1, max_distance + 2)
    ]

    cells = sorted(
        {
            cell
            for layout in layouts
            for bits in layout
            for cell in _split_into_cells(bits)
        }
    )
    counts = _sum_bit_statistics(
        fingerprints, partial(_count_cells, cells=cells), len(cells) * _CELL_VALUES
    )
    frequencies = counts.reshape(len(cells), _CELL_VALUES) / max(num_rows, 1)
    distributions = dict(zip(cells, map(_distance_distribution, frequencies)))

    def plan_layout(layout: list[BitPositions]) -> tuple[float, list[BitPartition]]:
        costs = [
            _estimate_costs(bits, distributions, num_rows, max_distance)
            for bits in layout
        ]
        cost, thresholds = allocate_thresholds(costs, max_distance)
        return cost, [BitPartition(*pair) for pair in zip(layout, thresholds)]

    return min(map(plan_layout, layouts))[1]


def group_bits(correlation: np.ndarray, num_partitions: int) -> list[BitPositions]:
    """Build partitions of nearly equal width by greedily adding the most correlated bit.

    Correlated bits have poor selectivity. Grouping them lets their partition be given a low
    threshold, or be skipped, while the other partitions stay selective.
    """
    remaining = list(range(FINGERPRINT_BITS))
    groups = []
    for partition_idx in range(num_partitions):
        group = [max(remaining, key=lambda bit: correlation[bit, remaining].sum())]
        remaining.remove(group[0])
        while len(group) < (FINGERPRINT_BITS + partition_idx) // num_partitions:
            group.append(max(remaining, key=lambda bit: correlation[bit, group].sum()))
            remaining.remove(group[-1])
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, list[int]]:
    """Return the minimum total cost and its thresholds, computed by dynamic programming.

    ``costs[p][t]`` is the cost of partition p at threshold t; at -1 it is unused and costs nothing.
    A threshold t uses t + 1 bits of a budget that must total ``max_distance`` + 1.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for partition_costs in costs:
        cost_by_budget = [0.0, *partition_costs]
        best = {
            budget: min(
                (cost + cost_by_budget[budget - used], [*thresholds, budget - used - 1])
                for used, (cost, thresholds) in best.items()
                if used <= budget
            )
            for budget in range(max_distance + 2)
        }
    return best[max_distance + 1]


def _estimate_costs(
    bits: BitPositions,
    distributions: Mapping[BitPositions, np.ndarray],
    num_rows: float,
    max_distance: int,
) -> list[float]:
    """Estimate the cost per fingerprint (candidate count plus probe cost) at each threshold."""
    distance_probs = reduce(
        np.convolve, (distributions[cell] for cell in _split_into_cells(bits))
    )
    return [
        num_rows / 2 * distance_probs[: threshold + 1].sum()
        + _CANDIDATES_PER_PROBE
        * (1 + sum(comb(len(bits), k) for k in range(threshold + 1)))
        / 2
        for threshold in range(max_distance + 1)
    ]


def _split_into_cells(bits: BitPositions) -> list[BitPositions]:
    return [
        bits[start : start + _CELL_BITS] for start in range(0, len(bits), _CELL_BITS)
    ]


def _distance_distribution(shares: np.ndarray) -> np.ndarray:
    """Return the Hamming distance distribution of two random fingerprints within one cell."""
    values = np.arange(_CELL_VALUES)
    distance = np.bitwise_count(values[:, None] ^ values)
    return np.bincount(distance.ravel(), np.outer(shares, shares).ravel())


def _correlation(joint_probs: np.ndarray) -> np.ndarray:
    """Return absolute correlations, treating constant bits as fully correlated with each other."""
    mean = np.diag(joint_probs)
    std = np.sqrt(mean * (1 - mean))
    covariance = np.abs(joint_probs - np.outer(mean, mean))
    both_constant = np.outer(std == 0, std == 0)
    return covariance / np.maximum(np.outer(std, std), 1e-9) + both_constant


def _count_bit_pairs(bits: np.ndarray) -> np.ndarray:
    """Count co-occurrences of set bits. An appended column of ones provides the row count."""
    padded = np.column_stack([bits, np.ones(len(bits))])
    return (padded.T @ padded).ravel()


def _count_cells(bits: np.ndarray, cells: Sequence[BitPositions]) -> np.ndarray:
    values = (np.packbits(bits[:, cell], axis=1).ravel() for cell in cells)
    return np.concatenate(
        [np.bincount(value, minlength=_CELL_VALUES) for value in values]
    )


def _sum_bit_statistics(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's bit matrix and sum the length-``size`` results."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(to_bit_matrix(b["node"].to_numpy())) for b in batches),
            np.zeros(size),
        )
        yield pa.record_batch(
            {"place": np.flatnonzero(sums), "amount": sums[sums != 0]}
        )

    partial_sums = fingerprints.mapInArrow(sum_partition, "place long, amount double")
    sums = partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(
        sums["place"].to_numpy(), sums["amount"].to_numpy(), minlength=size
    )
