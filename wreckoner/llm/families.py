"""Partition text into families to co-locate equal windows without comparing all pairs of shards.

A window's *anchor* is its minimizer: the minimum hash of its k-grams. Equal windows therefore have
equal anchors (Schleimer et al., 2003). Windows whose anchor occurs in only one document are pruned.
Every other anchor is assigned to a *family*, identified by the minimum label among the documents
that contain it. That label rarely changes within a shared passage, so consecutive windows can be
shuffled as long spans.

All occurrences of a window map to the same family. This module only generates candidates: hash
collisions can only add text to families, and duplicates are confirmed downstream.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, pmod, xxhash64

from wreckoner.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    enumerate_counts,
    search_sorted,
    is_run_start,
    pack_records,
    find_runs,
    splitmix64,
    unpack_records,
)
from wreckoner.llm.frames import DOCUMENT_KEYS
from wreckoner.session import get_shuffle_partitions

# The lowest bit of a label flags an anchor that occurs in multiple documents.
_ANCHOR_DTYPE = np.dtype([("label", "<u4"), ("key", "<u4")])
_PACKED_RECORDS_SCHEMA = "destination long, records binary, sender long"
_BLOCK_BYTES = 4 * 2**20
_WINDOWS_PER_BATCH = 2**15
_NO_FAMILY = -1


def find_candidate_spans(texts: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Return the text spans that may share a window with another document.

    The columns are ``doc_id``, ``text_key``, ``start``, ``family`` and ``content``. Each span has
    at most ``max_windows`` windows, and each window belongs to at most one span.
    """
    texts = texts.filter(col("doc_id").isNotNull() & (octet_length("text") >= window))
    doc_stats = texts.groupBy(*DOCUMENT_KEYS).agg(
        F.max(octet_length("text")).alias("size"), count("*").alias("rows")
    )
    total_bytes, max_rows_per_doc = doc_stats.agg(F.sum("size"), F.max("rows")).first()
    if max_rows_per_doc != 1:
        texts = texts.distinct()
    groups = max(
        get_shuffle_partitions(texts.sparkSession),
        ceil((total_bytes or 0) / _BLOCK_BYTES),
    )

    blocks = texts.withColumn("block", pmod(xxhash64(*DOCUMENT_KEYS), groups)).groupBy(
        "block"
    )
    anchors = blocks.applyInArrow(
        lambda block: _emit_block_anchors(block, window, groups), _PACKED_RECORDS_SCHEMA
    )
    families = anchors.groupBy("destination").applyInArrow(
        _assign_families, _PACKED_RECORDS_SCHEMA
    )
    return blocks.cogroup(families.groupBy("destination")).applyInArrow(
        lambda block, assignments: _extract_candidate_spans(
            block, assignments, window, groups, max_windows
        ),
        "doc_id long, text_key long, start long, family long, content binary",
    )


def _compute_anchors(content: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, with k up to two thirds of the window length."""
    hashes = (content + np.uint64(1)) * HASH_MULTIPLIER
    width = 1
    factor = int(HASH_MULTIPLIER)
    while 3 * width <= window:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % 2**64
    covered, num_kgrams = 1, window - width + 1
    while covered < num_kgrams:
        step = min(covered, num_kgrams - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_anchor_runs(
    content: np.ndarray, offsets: np.ndarray, window: int, groups: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and anchor key of each run of windows sharing an anchor.

    The upper 32 bits of a key identify the shuffle group that owns it.
    """

    def generate_batch_runs() -> Iterator[tuple[np.ndarray, ...]]:
        for batch_start in range(0, len(content) - window + 1, _WINDOWS_PER_BATCH):
            anchors = _compute_anchors(
                content[batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1],
                window,
            )
            batch_end = batch_start + len(anchors)
            is_start = is_run_start(anchors)
            is_start[
                offsets[slice(*np.searchsorted(offsets, [batch_start, batch_end]))]
                - batch_start
            ] = True
            start = batch_start + np.flatnonzero(is_start)
            text_idx = np.searchsorted(offsets, start, "right") - 1
            end = np.minimum(
                np.append(start[1:], batch_end), offsets[text_idx + 1] - window + 1
            )
            in_bounds = start < end
            keys = splitmix64(anchors[start[in_bounds] - batch_start]) % np.uint64(
                groups << 32
            )
            yield text_idx[in_bounds], start[in_bounds], end[in_bounds], keys.view(
                np.int64
            )

    return tuple(map(np.concatenate, zip(*generate_batch_runs())))


def _pack_with_sender(
    sender: int, records: np.ndarray, destinations: np.ndarray
) -> pa.Table:
    packed = pack_records(records, destinations)
    return pa.table(packed.append_column("sender", np.full(len(packed), sender)))


def _emit_block_anchors(block: pa.Table, window: int, groups: int) -> pa.Table:
    """Emit each distinct anchor in a block with the minimum label of the documents containing it."""
    text_idx, _, _, keys = _find_anchor_runs(
        *flatten_bytes(block["text"]), window, groups
    )
    order = np.argsort(keys)
    keys = keys[order]
    labels = (splitmix64(block["doc_id"].to_numpy()).astype(np.uint32) << 1)[
        text_idx[order]
    ]
    starts, _ = find_runs(keys)
    min_labels = np.minimum.reduceat(labels, starts)
    # Labels can collide, so use text indices to detect anchors shared by multiple documents.
    is_shared = np.minimum.reduceat(text_idx[order], starts) < np.maximum.reduceat(
        text_idx[order], starts
    )
    anchors = np.empty(len(starts), _ANCHOR_DTYPE)
    anchors["key"], anchors["label"] = keys[starts], min_labels | is_shared
    return _pack_with_sender(block["block"][0].as_py(), anchors, keys[starts] >> 32)


def _assign_families(received: pa.Table) -> pa.Table:
    """Assign each multi-document anchor its minimum label and route it back to its source blocks."""
    anchors, record_counts = unpack_records(received, _ANCHOR_DTYPE)
    order = np.argsort(anchors.view("<u8"))
    anchors = anchors[order]
    senders = np.repeat(received["sender"].to_numpy(), record_counts)[order]
    starts, sizes = find_runs(anchors["key"])
    min_labels = anchors["label"][starts]
    is_shared = np.repeat((sizes > 1) | (min_labels & 1 == 1), sizes)
    anchors["label"] = np.repeat(min_labels >> 1, sizes)
    return _pack_with_sender(
        received["destination"][0].as_py(), anchors[is_shared], senders[is_shared]
    )


def _extract_candidate_spans(
    block: pa.Table, assignments: pa.Table, window: int, groups: int, max_windows: int
) -> pa.Table:
    content, offsets = flatten_bytes(block["text"])
    text_idx, start, end, keys = _find_anchor_runs(content, offsets, window, groups)
    assignments = assignments.sort_by("sender")
    anchors, record_counts = unpack_records(assignments, _ANCHOR_DTYPE)
    shared_keys = (
        np.repeat(assignments["sender"].to_numpy() << 32, record_counts)
        | anchors["key"]
    )
    anchor_idx, is_shared = search_sorted(shared_keys, keys)
    family = np.full(len(keys), _NO_FAMILY)
    family[is_shared] = anchors["label"][anchor_idx[is_shared]]

    first_run, run_count = find_runs(text_idx, family)
    first_run, last_run = (
        first_run[is_shared[first_run]],
        (first_run + run_count - 1)[is_shared[first_run]],
    )
    span_idx, chunk_idx = enumerate_counts(
        -(-(end[last_run] - start[first_run]) // max_windows)
    )
    first_run, last_run = first_run[span_idx], last_run[span_idx]
    span_start = start[first_run] + chunk_idx * max_windows
    span_end = np.minimum(span_start + max_windows, end[last_run]) + window - 1
    content_bytes = content.tobytes()
    return pa.table(
        {
            **{key: block[key].take(text_idx[first_run]) for key in DOCUMENT_KEYS},
            "start": span_start - offsets[text_idx[first_run]],
            "family": family[first_run],
            "content": pa.array(
                [
                    content_bytes[lo:hi]
                    for lo, hi in zip(span_start.tolist(), span_end.tolist())
                ],
                pa.binary(),
            ),
        }
    )
