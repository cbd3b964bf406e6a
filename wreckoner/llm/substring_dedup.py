"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

``families`` groups the spans that may contain duplicates, so shards only need to be merged within
a family. Duplicates inside a shard are found with its suffix array and longest common prefix (LCP)
array. A family larger than one shard is split across several, and their sorted windows are merged
using binary search. Windows are always compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wreckoner.llm.arrays import (
    HASH_MULTIPLIER,
    Batches,
    flatten_bytes,
    search_sorted,
    pack_records,
    split_batches_by_bytes,
    find_runs,
    splitmix64,
    slice_by_size,
    rebatch_by_group,
)
from wreckoner.llm.families import find_candidate_spans
from wreckoner.llm.frames import (
    DOCUMENT_KEYS,
    store,
    select_texts,
    join_document_results,
)
from wreckoner.llm.suffix_array import build_lcp_array, build_suffix_array
from wreckoner.operators.skew import skew_join
from wreckoner.session import get_shuffle_partitions

_SPAN_SCHEMA = pa.schema(dict.fromkeys([*DOCUMENT_KEYS, "start", "end"], pa.int64()))
# Each shard emits both duplicate spans and packed runs of windows for the cross-shard merge.
_RESULTS_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("destination", pa.int64()), ("records", pa.binary())]
)
_PARTITION_KEYS = ["family", "part"]
_PORTION_BYTES = 4 * 2**20


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 2**18
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original input and never crosses a document boundary.
    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``) and the
    ``kept`` bytes for each row of ``docs``. Removal may split a multi-byte character.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns are ignored, and empty input produces empty output. ``shard_bytes`` only affects how
    the work is partitioned.
    """
    texts = select_texts(docs)
    duplicates = find_repeated_spans(texts, min_bytes, shard_bytes)
    spans = duplicates.groupBy(*DOCUMENT_KEYS).agg(
        collect_list(array("start", "end")).alias("found")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return join_document_results(texts, spans).mapInArrow(
        _remove_duplicate_spans, schema
    )


def find_repeated_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return duplicate spans (``doc_id``, ``text_key``, ``start``, ``end``), which may overlap."""
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    candidates = store(
        find_candidate_spans(texts, window, max(1, shard_bytes // 4)), "stretches"
    )
    large_families = (
        candidates.groupBy("family")
        .agg(ceil(F.sum(octet_length("content")) / shard_bytes).alias("parts"))
        .where("parts > 1")
    )
    search_shards = partial(
        _find_duplicates_in_shards, window=window, shard_bytes=shard_bytes
    )
    shard_results = (
        skew_join(
            candidates, store(large_families, "large-families"), ["family"], "left"
        )
        .fillna({"parts": 1})
        .withColumn("part", pmod(xxhash64(*DOCUMENT_KEYS, "start"), col("parts")))
        .repartition(num_partitions, *_PARTITION_KEYS)
        .sortWithinPartitions(*_PARTITION_KEYS)
        .mapInArrow(search_shards, from_arrow_schema(_RESULTS_SCHEMA))
    )
    shard_results = store(shard_results, "findings")
    cross_shard_spans = (
        shard_results.select("destination", "records")
        .dropna()
        .repartition(num_partitions, "destination")
        .sortWithinPartitions("destination")
        .mapInArrow(
            partial(_merge_shards, window=window), from_arrow_schema(_SPAN_SCHEMA)
        )
    )
    return (
        shard_results.select(*_SPAN_SCHEMA.names)
        .dropna()
        .unionByName(cross_shard_spans)
    )


def _occurrence_dtype(window: int) -> np.dtype:
    """Return the structured dtype for a window's bytes and location."""
    return np.dtype(
        [("window", f"S{window}"), *((key, "<i8") for key in [*DOCUMENT_KEYS, "start"])]
    )


def _windows_to_spans(
    doc_id: np.ndarray, text_key: np.ndarray, start: np.ndarray, window: int
) -> pa.RecordBatch:
    """Merge each run of consecutive windows into one span."""
    run_starts, run_lengths = find_runs(doc_id, text_key, start - np.arange(len(start)))
    end = start[run_starts] + run_lengths + window - 1
    return pa.record_batch(
        [doc_id[run_starts], text_key[run_starts], start[run_starts], end], _SPAN_SCHEMA
    )


def _find_duplicates_in_shards(
    batches: Batches, window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack complete (``family``, ``part``) groups into shards and search each for duplicates."""
    for candidates in rebatch_by_group(batches, _PARTITION_KEYS):
        group_starts, _ = find_runs(
            *(candidates[key].to_numpy() for key in _PARTITION_KEYS)
        )
        row_offsets = np.append(group_starts, len(candidates))
        for groups in slice_by_size(
            np.diff(flatten_bytes(candidates["content"])[1][row_offsets]), shard_bytes
        ):
            for result in _find_duplicates_in_shard(
                candidates[row_offsets[groups.start] : row_offsets[groups.stop]], window
            ):
                null_columns = {
                    field.name: pa.nulls(len(result), field.type)
                    for field in _RESULTS_SCHEMA
                }
                yield pa.record_batch(
                    null_columns | dict(zip(result.column_names, result.columns))
                )


def _find_duplicates_in_shard(
    shard: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, then the windows that may occur earlier in other shards."""
    content, offsets = flatten_bytes(shard["content"])
    doc_id, text_key, start, family, num_parts = (
        shard[column].to_numpy()
        for column in [*DOCUMENT_KEYS, "start", "family", "parts"]
    )
    row_by_position = np.repeat(np.arange(len(shard)), np.diff(offsets))
    shard_to_doc_offset = start - offsets[:-1]

    suffixes = build_suffix_array(content, window)
    window_ids = np.cumsum(build_lcp_array(content, suffixes, window) < window)
    in_bounds = suffixes + window <= offsets[1:][row_by_position[suffixes]]
    suffixes = suffixes[in_bounds]
    window_ids = window_ids[in_bounds]
    suffix_rows = row_by_position[suffixes]
    run_starts, run_lengths = find_runs(window_ids)
    is_duplicate = doc_id[suffix_rows] > np.repeat(
        np.minimum.reduceat(doc_id[suffix_rows], run_starts), run_lengths
    )

    duplicate_starts = np.sort(suffixes[is_duplicate])
    rows = row_by_position[duplicate_starts]
    yield _windows_to_spans(
        doc_id[rows],
        text_key[rows],
        duplicate_starts + shard_to_doc_offset[rows],
        window,
    )

    unresolved = suffixes[~is_duplicate & (num_parts[suffix_rows] > 1)]
    if len(unresolved):
        rows = row_by_position[unresolved]
        windows = sliding_window_view(content, window)[unresolved]
        run = np.empty(len(rows), _occurrence_dtype(window))
        run["window"] = windows.view(f"S{window}").ravel()
        run["doc_id"], run["text_key"] = doc_id[rows], text_key[rows]
        run["start"] = unresolved + shard_to_doc_offset[rows]
        # Hash partitioning by window keeps each packed run sorted and balances the merge sizes.
        hashes = np.zeros(len(rows), dtype=np.uint64)
        for column in windows.T:
            hashes = hashes * HASH_MULTIPLIER + column
        bucket = (splitmix64(hashes) >> 1).view(np.int64) % num_parts[rows]
        yield pack_records(run, (family[rows] << 32) + bucket)


def _merge_shards(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Merge each destination's sorted runs, similar lengths first, and yield duplicate spans."""
    keyed_runs = (
        (destination, np.frombuffer(records.as_py(), _occurrence_dtype(window)))
        for batch in batches
        for destination, records in zip(
            batch["destination"].to_pylist(), batch["records"]
        )
    )

    def merge_last_two(run_stack: list[np.ndarray]) -> pa.RecordBatch:
        merged, duplicates = _merge_runs(run_stack.pop(), run_stack.pop())
        run_stack.append(merged)
        duplicates = duplicates[
            np.lexsort(
                [duplicates["start"], duplicates["text_key"], duplicates["doc_id"]]
            )
        ]
        return _windows_to_spans(
            duplicates["doc_id"], duplicates["text_key"], duplicates["start"], window
        )

    for _, group in groupby(keyed_runs, key=lambda item: item[0]):
        run_stack: list[np.ndarray] = []
        for _, run in group:
            run_stack.append(run)
            while len(run_stack) > 1 and len(run_stack[-2]) <= 2 * len(run_stack[-1]):
                yield merge_last_two(run_stack)
        while len(run_stack) > 1:
            yield merge_last_two(run_stack)


def _merge_runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged run, with only each window's earliest document, and the duplicates."""

    def has_earlier_match(run: np.ndarray, other: np.ndarray) -> np.ndarray:
        indices, found = search_sorted(other["window"], run["window"])
        found[found] = other["doc_id"][indices[found]] < run["doc_id"][found]
        return found

    left_is_duplicate = has_earlier_match(left, right)
    right_is_duplicate = has_earlier_match(right, left)
    duplicates = np.concatenate([left[left_is_duplicate], right[right_is_duplicate]])
    left = left[~left_is_duplicate]
    right = right[~right_is_duplicate]
    return (
        np.insert(right, np.searchsorted(right["window"], left["window"]), left),
        duplicates,
    )


def _remove_duplicate_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches_by_bytes(batches, "text", _PORTION_BYTES):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in batch["found"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, span_type),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
        )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
