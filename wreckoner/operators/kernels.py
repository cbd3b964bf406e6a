"""The few steps that run as Python inside tasks, on Arrow batches.

They depend on NumPy and PyArrow only and travel to the executors with the job, so the library
needn't be installed there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

WHOLE_TEXT = -1
_CHARS_PER_CHUNK = 500_000
_CODE_POINT_BITS = 21


def distinct_per_batch(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop the copies within each batch."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        yield from rows.group_by(rows.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def set_headers_apart(batches: Batches) -> Iterator[pa.RecordBatch]:
    """For (``file``, ``split_start``, ``line``) as scanned: a file's first line as ``header``."""
    opened = pa.array([""])
    for batch in filter(len, batches):
        opening = pc.if_else(pc.equal(batch["split_start"], 0), batch["file"], "")
        before = pa.concat_arrays([opened.cast(opening.type), opening[:-1]])
        is_header = pc.and_(pc.not_equal(opening, ""), pc.not_equal(opening, before))
        opened = opening[-1:]
        yield pa.record_batch(
            {
                "file": batch["file"],
                "header": pc.if_else(is_header, batch["line"], None),
                "line": pc.if_else(is_header, None, batch["line"]),
            }
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 output function: a one-to-one map of 64-bit numbers that looks random."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def local_leaders(batches: Batches, seed: int) -> Iterator[pa.RecordBatch]:
    """For the edges (``a``, ``b``) of one task: each ``node`` and its component's ``leader``.

    The leader is the node with the smallest ``priority``, a hash of the node and ``seed``.
    """
    ends = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not ends:
        return
    nodes, edges = np.unique(np.concatenate(ends).ravel(), return_inverse=True)
    priority = _splitmix64(_splitmix64(nodes.view(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    by_priority = np.argsort(priority)
    nodes = nodes[by_priority]
    priority = priority[by_priority]
    edges = np.argsort(by_priority)[edges].reshape(-1, 2)

    leader = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(leader, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(leader, further := leader[leader]):
            leader = further
        edges = leader[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[leader], "priority": priority[leader]}
    )


def deletion_hashes(batches: Batches) -> Iterator[pa.RecordBatch]:
    """For each (``id``, ``text``): 128-bit hashes of the text whole and less each one character.

    ``place`` is the index of the character left out, or ``WHOLE_TEXT``. A hash is a sum over
    (character, place) pairs, so running sums give all of a text's hashes in linear time.
    """
    for batch in batches:
        ids, texts = batch["id"].to_numpy(), batch["text"].to_pylist()
        lengths = np.array([len(text) for text in texts], dtype=np.int64)
        portion = np.cumsum(lengths) // _CHARS_PER_CHUNK
        bounds = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(texts)]
        for start, end in zip(bounds, bounds[1:]):
            yield _compute_deletion_hashes(
                ids[start:end], "".join(texts[start:end]), lengths[start:end]
            )


def _compute_deletion_hashes(
    ids: np.ndarray, joined: str, lengths: np.ndarray
) -> pa.RecordBatch:
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    start = np.repeat(starts, lengths)
    end = np.repeat(ends, lengths)
    index = np.arange(len(codes))
    place = index - start

    def running_sums(places: np.ndarray, half: int) -> np.ndarray:
        pairs = (places.view(np.uint64) << _CODE_POINT_BITS | codes) << 1 | half
        return np.insert(np.cumsum(_splitmix64(_splitmix64(pairs))), 0, 0)

    def hashes(half: int) -> np.ndarray:
        unmoved = running_sums(place, half)
        moved_left = running_sums(place - 1, half)
        without_one = (
            unmoved[index] - unmoved[start] + moved_left[end] - moved_left[index + 1]
        )
        return np.concatenate([unmoved[ends] - unmoved[starts], without_one]).view(
            np.int64
        )

    return pa.record_batch(
        {
            "id": np.concatenate([ids, np.repeat(ids, lengths)]),
            "place": np.concatenate([np.full(len(ids), WHOLE_TEXT), place]).astype(
                np.int32
            ),
            "high": hashes(0),
            "low": hashes(1),
        }
    )
