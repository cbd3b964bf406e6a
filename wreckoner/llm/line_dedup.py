"""Remove exact and near-duplicate lines across a corpus.

Lines are materialized once, sorted by length, and go through a two-stage edit-distance join.
Candidate generation shuffles only segment hashes to find the few lines that share a segment with a
different line. Verification then groups the text of those lines by bucket and compares it.
Identical lines are treated as a single node throughout, identified by their 64-bit hash.

Either stage can shuffle several times the corpus size. Both therefore run in passes (waves) of at
most roughly the corpus size, and each pass frees its shuffle files before the next starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil, inf, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from wreckoner.llm.arrays import (
    Batches,
    enumerate_counts,
    merge_packed_records,
    pack_records,
    split_batches_by_bytes,
    find_runs,
    splitmix64,
    slice_by_size,
    unpack_records,
)
from wreckoner.llm.buckets import link_buckets, union_roots, with_class_representative
from wreckoner.llm.edit_distance import (
    ALL_LENGTH_STEPS,
    OWN,
    NUM_POSITIONS,
    SAMPLES_PER_CHAR,
    SEGMENT_BITS,
    TRIGRAM_BINS,
    LineBuffer,
    SubstringHashes,
    EditTolerance,
    length_step,
    min_length_for_step,
    generate_signatures,
    estimate_signatures_per_step,
    within_edits,
)
from wreckoner.llm.frames import (
    DOCUMENT_KEYS,
    null_as_empty,
    store,
    select_texts,
    join_document_results,
)
from wreckoner.operators.skew import skew_join
from wreckoner.session import settings, get_shuffle_partitions

MIN_CHARS = 10

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"
_SIGNATURE_DTYPE = np.dtype(
    [
        ("node", "<i8"),
        ("key", "<u4"),
        ("around", "<u2"),
        ("place", "u1"),
        ("scale", "u1"),
    ]
)
# The lowest bits of ``key`` hold the signature's marker bits and the hot-bucket flag.
_MARK_BITS, _CROWDED = 4, 8
# ``scale`` holds the fractional part of log2(line length), quantized to this many steps.
_STEPS = 256
# Small Parquet pages let a length-range scan skip most lines outside the range.
_LINE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.compression.codec.zstd.level": "1",
}
_SIGNATURES_PER_GROUP = 230_000
# Amortize task startup, which takes longer than processing one group.
_GROUPS_PER_TASK = 16
# Each pass gets one byte of signatures per corpus character, but at least enough for this much text.
_LEAST_CHARS_PER_RANGE = 50_000_000
# A verification pass shuffles at most the corpus size or this many characters, whichever is larger.
_MIN_CHARS_PER_PASS = 200_000_000
# A bucket that exceeds either threshold is hot and skips pairwise filtering.
_MAX_SIGNATURES_PER_SLICE = 256
_PAIRS_PER_BATCH = 100_000
_PORTION_BYTES = 2**18
_HELD_BYTES = 2**25
# For tile sizing, a line counts as one entry plus one more per this many characters.
_CHARS_PER_ENTRY = 1_000


class _ShufflePass(NamedTuple):
    """One signature shuffle: shard ``share`` of ``shares`` of the buckets in length ``steps``."""

    steps: range
    share: int
    shares: int


_SINGLE_PASS = _ShufflePass(ALL_LENGTH_STEPS, 0, 1)


def is_comparable_line(line: Column, min_chars: int = MIN_CHARS) -> Column:
    """Check whether a line has a letter or digit, or is non-blank and at least ``min_chars`` long."""
    prefix = substring(line, 1, min_chars)
    is_long = (length(prefix) >= min_chars) & (btrim(line, lit(" \t\v\f\r")) != "")
    # The prefix check short-circuits for nearly every line; decoding or trimming a full line is slow.
    return (
        prefix.rlike(_ALPHANUMERIC_PATTERN)
        | line.rlike(_ALPHANUMERIC_PATTERN)
        | is_long
    )


def find_line_classes(
    docs: DataFrame,
    max_edits: int | None = None,
    chars_per_edit: int = 20,
    min_chars: int = MIN_CHARS,
    block_size: int = 1_024,
) -> DataFrame:
    """Map each line to the first line of its class, a connected component of matching lines.

    Lines are split on line feeds and numbered from 0. Two lines match if their edit distance in
    code points is at most one per ``chars_per_edit`` characters of the shorter line, capped at
    ``max_edits`` if given. Blank lines and lines under ``min_chars`` with no letter or digit, such
    as braces and list markers, are expected to repeat and are excluded. The first line is chosen by
    ascending ``doc_id`` (nulls last), then line number.

    The columns are ``doc_id``, ``text_key``, ``line_no``, ``first_doc_id``, ``first_line_no``,
    ``class_size`` and ``is_first``. ``block_size`` only affects how the work is partitioned.
    """
    tolerance = EditTolerance(max_edits, chars_per_edit)
    # Sorting by one packed key is much faster than sorting by two columns.
    sort_key = expr("shiftleft(bigint(length), 32) | shiftrightunsigned(node, 32)")
    lines = _explode_lines(select_texts(docs), min_chars).sortWithinPartitions(sort_key)
    with settings(docs.sparkSession, _LINE_PARQUET_OPTIONS):
        lines = store(lines, "lines")
    *histogram, char_counts = _length_histogram(lines, tolerance)
    signatures_per_pass = max(
        _LEAST_CHARS_PER_RANGE * SAMPLES_PER_CHAR,
        char_counts.sum() / _SIGNATURE_DTYPE.itemsize,
    )
    ranges = _plan_length_ranges(*histogram, tolerance, signatures_per_pass)
    entries = _build_candidate_entries(lines, ranges, tolerance, signatures_per_pass)
    wave_chars = max(_MIN_CHARS_PER_PASS, char_counts.sum())
    edges = _find_edit_distance_edges(
        entries, _fetch_lines(lines, entries), tolerance, block_size, wave_chars
    )

    occurrences = lines.drop("line", "length")
    repeated_nodes = _find_repeated_nodes(occurrences, edges)
    duplicates = store(
        skew_join(occurrences, repeated_nodes, ["node"], "left_semi"), "repeated-places"
    )
    rank = struct(isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEYS, "line_no")
    ranked = with_class_representative(duplicates, edges, rank).select(
        *DOCUMENT_KEYS,
        "line_no",
        col("first.doc_id").alias("first_doc_id"),
        col("first.line_no").alias("first_line_no"),
        "class_size",
        (col("first") == rank).alias("is_first"),
    )
    singletons = skew_join(occurrences, repeated_nodes, ["node"], "left_anti")
    return ranked.union(
        singletons.selectExpr(
            *DOCUMENT_KEYS, "line_no", "doc_id", "line_no", "1L", "true"
        )
    )


def remove_repeated_lines(docs: DataFrame, **match_options: int) -> DataFrame:
    """Keep only the first line of each class, passing ``match_options`` to ``find_line_classes``.

    Each input row yields ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``, and
    ``removed``, which lists each removed ``line_no`` with the ``first_doc_id`` and
    ``first_line_no`` of the retained line. ``row`` is a struct of the original columns.

    A null text stays null and has no lines; an empty one has one blank line. Lines are compared in
    full regardless of length. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Empty input gives empty output.
    """
    removal = struct("line_no", "first_doc_id", "first_line_no")
    removals = (
        find_line_classes(docs, **match_options)
        .filter("NOT is_first")
        .groupBy(*DOCUMENT_KEYS)
        .agg(sort_array(collect_set(removal)).alias("removed"))
    )
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        xxhash64(null_as_empty("text")).alias("text_key"),
        struct("*").alias("row"),
    )
    split_docs = join_document_results(keyed_docs, removals).select(
        "doc_id",
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce("removed", array()).alias("removed"),
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed.line_no"
    )
    return split_docs.select(
        "doc_id",
        array_join(transform(retained_indices, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
        "removed",
        "row",
    )


def _explode_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    return (
        texts.select(
            *DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(is_comparable_line(col("line"), min_chars))
        .withColumn("length", length("line"))
        .withColumn("node", xxhash64("line"))
    )


def _find_repeated_nodes(occurrences: DataFrame, edges: DataFrame) -> DataFrame:
    """Return nodes with an edge or multiple occurrences. Most have neither and can skip ranking."""
    node_refs = occurrences.select("node").union(edges.select(explode(array("a", "b"))))
    return store(
        node_refs.groupBy("node").count().filter("count > 1").drop("count"), "repeated"
    )


def _length_histogram(lines: DataFrame, tolerance: EditTolerance) -> np.ndarray:
    """Return min length, max length, line count and character count for each narrow length bin.

    Only lines long enough to allow an edit are included.
    """
    min_length = tolerance.chars_per_edit
    bins = (
        lines.filter(col("length") >= min_length)
        .groupBy(floor(64 * F.log2("length")))
        .agg(F.min("length"), F.max("length"), count("*"), F.sum("length"))
        .collect()
    )
    return np.array([row[1:] for row in bins] or [(min_length, min_length, 0, 0)]).T


def _plan_length_ranges(
    min_lengths: np.ndarray,
    max_lengths: np.ndarray,
    counts: np.ndarray,
    tolerance: EditTolerance,
    signatures_per_pass: float,
) -> list[tuple[int, int, int]]:
    """Return the length ranges to index, as (min length, max length, estimated probe signatures).

    Each range covers as many whole length steps as fit in one pass, so no signature is in two ranges.
    """
    estimates = estimate_signatures_per_step(max_lengths, counts, tolerance)
    ranges = []
    for step in np.union1d(length_step(min_lengths), length_step(max_lengths)).tolist():
        start = max(tolerance.chars_per_edit, min_length_for_step(step))
        signatures = estimates[step]
        if ranges and ranges[-1][2] + signatures <= signatures_per_pass:
            start, _, prev_signatures = ranges.pop()
            signatures += prev_signatures
        ranges.append((start, min_length_for_step(step + 1) - 1, int(signatures)))
    return ranges


def _build_candidate_entries(
    lines: DataFrame,
    ranges: list[tuple[int, int, int]],
    tolerance: EditTolerance,
    signatures_per_pass: float = inf,
) -> DataFrame:
    """Build (``bucket``, ``node``, ``indexed``) entries so that every matching pair shares a bucket.

    Buckets with the same minimum node are merged, using that node as the bucket id. Near-duplicates
    share most segments, so a line ends up in few buckets however many near-duplicates it has.

    Ranges that exceed ``signatures_per_pass``, as with hard-wrapped text, are sharded by bucket.
    """
    pass_entries = []
    for min_length, max_length, signatures in ranges:
        in_range = col("length").between(
            min_length, max_length + int(tolerance.edits(max_length))
        )
        steps = range(length_step(min_length), length_step(max_length) + 1)
        num_passes = max(1, ceil(signatures / signatures_per_pass))
        run_pass = partial(
            _find_shared_segment_entries,
            lines.filter(in_range),
            signatures // num_passes,
            tolerance,
        )
        pass_entries += [
            run_pass(_ShufflePass(steps, i, num_passes)) for i in range(num_passes)
        ]
    entries = reduce(DataFrame.union, pass_entries)
    bucket_ids = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("name"))
        .filter("name != bucket")
    )
    joined = skew_join(entries, store(bucket_ids, "bucket-names"), ["bucket"], "left")
    return _reduce_duplicate_pairs(
        joined.withColumn("bucket", coalesce("name", "bucket"))
    )


def _reduce_duplicate_pairs(entries: DataFrame) -> DataFrame:
    """Deduplicate entries and prune most redundant comparisons without losing candidate pairs.

    A line's *home* is its minimum bucket id, and it is indexed there if it is indexed anywhere, so
    lines with the same home need no comparison elsewhere. If a bucket's minimum node has a
    different home, only lines outside that home are indexed; if there are none, the bucket is dropped.
    """
    # Window partitions are bounded: a line has at most one bucket per signature.
    node_window = Window.partitionBy("node")
    entries = entries.groupBy("bucket", "node").agg(F.max("indexed").alias("indexed"))
    home_bucket = F.min("bucket").over(node_window)
    indexed = col("indexed") | (
        (col("bucket") == home_bucket) & F.max("indexed").over(node_window)
    )
    entries = store(
        entries.withColumns({"home": home_bucket, "indexed": indexed}), "segments"
    )
    active_buckets = (
        entries.groupBy("bucket")
        .agg(
            min_by("home", "node").alias("met_in"),
            expr("min(home) < max(home) AS mixed"),
        )
        .filter("mixed OR met_in = bucket")
    )
    entries = skew_join(
        entries, store(active_buckets.drop("mixed"), "open-buckets"), ["bucket"]
    )
    indexed = expr("IF(met_in = bucket, indexed, home != met_in) AS indexed")
    return store(entries.select("bucket", "node", indexed), "candidates")


def _generate_bucket_signatures(
    batches: Batches, tolerance: EditTolerance, wave: _ShufflePass = _SINGLE_PASS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the buckets and signatures of each line's probe substrings."""
    hash_substrings = SubstringHashes()
    for batch in split_batches_by_bytes(batches, "line", _PORTION_BYTES):
        nodes, first_rows = np.unique(batch["node"].to_numpy(), return_index=True)
        lines = LineBuffer(batch["line"].take(first_rows))
        chunks = generate_signatures(lines, tolerance, hash_substrings, wave.steps)
        if not chunks:
            continue
        scales = (np.log2(lines.lengths) * _STEPS % _STEPS).astype(np.uint8)
        buckets = np.concatenate([chunk.buckets for chunk in chunks])
        signatures = np.empty(len(buckets), _SIGNATURE_DTYPE)
        views = np.split(
            signatures, np.cumsum([len(chunk.buckets) for chunk in chunks])
        )
        for view, chunk in zip(views, chunks):
            view["node"], view["scale"] = nodes.repeat(chunk.counts), scales.repeat(
                chunk.counts
            )
            view["key"] = chunk.buckets.astype(np.uint32) << _MARK_BITS | chunk.marks
            view["place"], view["around"] = chunk.places, chunk.around
        if wave.shares > 1:
            rows = np.flatnonzero(
                (splitmix64(buckets) >> 32) * wave.shares >> 32 == wave.share
            )
            buckets = buckets.take(rows)
            signatures = signatures.take(rows)
        yield buckets, signatures


def _find_shared_segment_entries(
    lines: DataFrame, signatures: int, tolerance: EditTolerance, wave: _ShufflePass
) -> DataFrame:
    """Return the distinct bucket entries for one pass; ``signatures`` is its estimated size."""
    groups = max(
        get_shuffle_partitions(lines.sparkSession),
        ceil(signatures / _SIGNATURES_PER_GROUP),
    )
    num_tasks = max(
        lines.sparkSession.sparkContext.defaultParallelism, groups // _GROUPS_PER_TASK
    )

    def build_group_entries(group: pa.Table) -> pa.Table:
        chunks = _generate_bucket_entries(
            unpack_records(group, _SIGNATURE_DTYPE)[0], tolerance
        )
        return pa.table(
            list(map(np.concatenate, zip(*chunks))), ["bucket", "node", "indexed"]
        )

    pack_partition = partial(
        _pack_signatures, groups=groups, tolerance=tolerance, wave=wave
    )
    # Coalesce because a pass reads too little from each file to justify a task per file.
    lines = lines.select("node", "line").coalesce(num_tasks)
    # Task output depends on row order, which is stable across retries because lines are materialized.
    packed = lines.mapInArrow(pack_partition, "destination long, records binary")
    grouped = packed.repartition(num_tasks, "destination").groupBy("destination")
    entries = grouped.applyInArrow(
        build_group_entries, "bucket long, node long, indexed boolean"
    )
    return store(entries.distinct(), "meetings")


def _pack_signatures(
    batches: Batches,
    groups: int,
    tolerance: EditTolerance,
    wave: _ShufflePass = _SINGLE_PASS,
) -> Iterator[pa.RecordBatch]:
    """Pack line signatures into binary payloads by destination group.

    The group count grows with the corpus, so batches are buffered to avoid single-record payloads.
    """
    buffer, buffered_bytes = [], 0
    for buckets, signatures in _generate_bucket_signatures(batches, tolerance, wave):
        destinations = _compute_routing_hashes(buckets, signatures) * groups >> 32
        buffer.append(
            pack_records(signatures, destinations.astype(np.min_scalar_type(groups)))
        )
        buffered_bytes += signatures.nbytes
        if buffered_bytes >= _HELD_BYTES:
            yield from merge_packed_records(buffer, _PORTION_BYTES)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield from merge_packed_records(buffer, _PORTION_BYTES)


def _compute_routing_hashes(buckets: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Return a 32-bit routing hash per signature and flag hot-bucket signatures in place.

    One representative per hot bucket is routed by bucket. The rest don't need to be co-located, so
    they are distributed by node hash.
    """
    routing_hashes = (buckets >> 32).view(np.int64)
    slots = routing_hashes >> 20
    is_hot_slot = np.bincount(slots) > _MAX_SIGNATURES_PER_SLICE
    if is_hot_slot.any():
        rows = np.flatnonzero(is_hot_slot.take(slots))
        rows = rows[np.argsort(buckets[rows])]
        starts, sizes = find_runs(buckets[rows])
        is_hot = np.repeat(sizes > _MAX_SIGNATURES_PER_SLICE, sizes)
        signatures["key"][rows[is_hot]] |= _CROWDED
        is_hot[starts] = False
        routing_hashes[rows[is_hot]] = (
            signatures["node"][rows[is_hot]].view(np.uint64) >> 32
        )
    return routing_hashes


def _generate_bucket_entries(
    signatures: np.ndarray, tolerance: EditTolerance
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (bucket, node, indexed) arrays with one entry per candidate signature, not per pair.

    Each connected component of candidate pairs becomes a bucket identified by its minimum node. A
    hot bucket, which may span multiple groups, keeps its key and all its signatures.
    """
    signatures = _prefilter_signatures(signatures)
    # Sort by key, then position, leaving a gap so that position drift never reaches another key.
    keys = (signatures["key"] >> _MARK_BITS).astype(np.int64)
    sort_keys = keys * (2 * NUM_POSITIONS) + signatures["place"]
    order = np.argsort(sort_keys)
    signatures = signatures.take(order)
    keys = keys.take(order)
    sort_keys = sort_keys.take(order)
    nodes = signatures["node"]
    indexed = signatures["key"] & OWN > 0
    _, sizes = find_runs(keys)
    run_ids = np.repeat(np.arange(len(sizes)), sizes)

    indexed_rows = np.flatnonzero(indexed & (sizes > 1).take(run_ids))
    drift = tolerance.drift().take(signatures["place"][indexed_rows])
    probe_starts = np.searchsorted(sort_keys, sort_keys[indexed_rows] - drift)
    pair_counts = (
        np.searchsorted(sort_keys, sort_keys[indexed_rows] + drift, "right")
        - probe_starts
    )
    is_hot = (
        np.bincount(run_ids[indexed_rows], pair_counts, len(sizes)) > _PAIRS_PER_BATCH
    )
    is_hot[run_ids[signatures["key"] & _CROWDED > 0]] = True
    in_hot_bucket = is_hot.take(run_ids)
    pair_counts[in_hot_bucket[indexed_rows] | (pair_counts == 1)] = 0

    roots = np.arange(len(signatures))
    for batch in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
        row_idx, probe_offset = enumerate_counts(pair_counts[batch])
        left = indexed_rows[batch][row_idx]
        right = probe_starts[batch][row_idx] + probe_offset
        is_candidate = _may_match(
            signatures.take(left), signatures.take(right), tolerance
        )
        roots = union_roots(
            roots, roots[left[is_candidate]], roots[right[is_candidate]]
        )

    paired = np.flatnonzero(np.bincount(roots).take(roots) > 1)
    bucket_ids = nodes.copy()
    np.minimum.at(bucket_ids, roots[paired], nodes[paired])
    yield bucket_ids[roots[paired]], nodes[paired], indexed[paired]
    yield keys[in_hot_bucket], nodes[in_hot_bucket], indexed[in_hot_bucket]


def _prefilter_signatures(signatures: np.ndarray) -> np.ndarray:
    """Drop most signatures whose key is neither indexed nor hot, without sorting."""
    keys = signatures["key"].copy()
    bits = min(len(keys).bit_length() + 2, 32 - _MARK_BITS)
    slots = keys >> (32 - bits)
    occupied = np.zeros(2**bits, dtype=bool)
    occupied[slots.compress(keys & (OWN | _CROWDED) > 0)] = True
    return signatures.compress(occupied.take(slots))


def _may_match(
    indexed: np.ndarray, probes: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Check whether each signature pair in a bucket could be a segment shared by near-duplicates.

    The length filter is safe because the relative length difference cannot exceed the edit rate.
    """
    scale_diff = probes["scale"] - indexed["scale"]
    return (
        (indexed["node"] != probes["node"])
        & (scale_diff <= ceil(_STEPS * log2(1 + 1 / tolerance.chars_per_edit)))
        & (
            (indexed["around"] ^ probes["around"])
            & SEGMENT_BITS[indexed["key"] & (OWN - 1)]
            == 0
        )
    )


def _fetch_lines(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up the ``line`` for each distinct ``node`` in ``entries``."""
    candidate_nodes = store(entries.select("node").distinct(), "suspects")
    candidate_lines = skew_join(
        lines.select("node", "line"), candidate_nodes, ["node"], "left_semi"
    )
    return store(candidate_lines.distinct(), "suspect-lines")


def _find_edit_distance_edges(
    entries: DataFrame,
    lines: DataFrame,
    tolerance: EditTolerance,
    block_size: int,
    wave_chars: int,
) -> DataFrame:
    """Return edges that connect the distinct (``node``, ``line``) rows into components of matches.

    A line's text is shuffled once per bucket it belongs to, so buckets are verified in passes of
    about ``wave_chars`` characters. Each pass frees its shuffle files before the next starts.
    """
    lengths = store(
        lines.select("node", length("line").alias("length")), "suspect-lengths"
    )
    entries = store(skew_join(entries, lengths, ["node"]), "weighed-candidates")
    weight = 1 + col("length") / _CHARS_PER_ENTRY
    matcher = partial(_build_matcher, tolerance=tolerance)
    find_edges = partial(
        link_buckets, verifier=matcher, block_size=block_size, weight=weight
    )
    num_passes = ceil((entries.agg(F.sum("length")).first()[0] or 1) / wave_chars)
    shards = (
        entries.filter(f"pmod(xxhash64(bucket), {num_passes}) = {i}")
        for i in range(num_passes)
    )
    return reduce(
        DataFrame.union,
        [store(find_edges(shard, contents=lines), "links") for shard in shards],
    )


def _build_matcher(tiles: pa.RecordBatch, tolerance: EditTolerance) -> Callable:
    """Build a predicate for row pairs whose lines match directly or through earlier matches."""
    _, first_rows, row_to_line = np.unique(
        tiles["node"], return_index=True, return_inverse=True
    )
    lines = LineBuffer(tiles["line"].take(first_rows))
    letters, trigrams = lines.letter_counts(), np.empty(
        (len(first_rows), TRIGRAM_BINS), dtype=np.int8
    )
    roots, has_trigrams = np.arange(len(first_rows)), np.zeros(
        len(first_rows), dtype=bool
    )

    def match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        nonlocal roots
        left, right = row_to_line[left], row_to_line[right]
        edits = tolerance.edits(np.minimum(lines.lengths[left], lines.lengths[right]))
        pending = np.flatnonzero(
            np.abs(lines.lengths[left] - lines.lengths[right]) <= edits
        )
        pending = pending[
            _histogram_distance(letters, left[pending], right[pending])
            <= 2 * edits[pending]
        ]
        candidate_lines = np.concatenate([left[pending], right[pending]])
        uncached = np.unique(candidate_lines[~has_trigrams[candidate_lines]])
        trigrams[uncached], has_trigrams[uncached] = (
            lines.trigram_counts(uncached),
            True,
        )
        # Verify a sample first: a few pairs connect a near-duplicate cluster, so the rest can be skipped.
        for stride in (31, 7, 1) if len(pending) > len(roots) else (1,):
            sample, pending = pending[::stride], np.delete(pending, np.s_[::stride])
            sample = sample[
                _histogram_distance(trigrams, left[sample], right[sample])
                <= 6 * edits[sample]
            ]
            matched = sample[
                within_edits(lines, left[sample], right[sample], edits[sample])
            ]
            roots = union_roots(roots, roots[left[matched]], roots[right[matched]])
            pending = pending[roots[left[pending]] != roots[right[pending]]]
        return roots[left] == roots[right]

    return match


def _histogram_distance(
    counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    diffs = counts.take(left, axis=0)
    diffs -= counts.take(right, axis=0)
    return np.abs(diffs, out=diffs).view(np.uint8).sum(axis=1, dtype=np.uint32)
