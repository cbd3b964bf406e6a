"""Detect benchmark contamination in documents, even when numbers, names or units were changed.

Both sides are split into word windows (n-grams), hashed both as templates and literally, and joined
on the hash. A size-bounded Bloom filter removes nearly all corpus windows before the join; a
benchmark that saturates it only makes the join larger. Documents that share the same windows with
the benchmark are aligned once, so a phrase common to both sides doesn't cause a join explosion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wreckoner.llm.arrays import (
    HASH_MULTIPLIER,
    Batches,
    split_batches_by_bytes,
    splitmix64,
)
from wreckoner.llm.frames import DOCUMENT_KEYS, store, select_texts, exclude_documents
from wreckoner.llm.templates import NAME, UNIT, WORD_DTYPE, canonical_words
from wreckoner.llm.word_cache import WordCache
from wreckoner.operators.skew import null_safe_join, skew_join, semi_join

_WINDOWS_SCHEMA = (
    "doc_id long, text_key long, n_words long, start long, hash long,"
    " values array<long>, slots array<tinyint>"
)
_PORTION_BYTES = 4 * 2**20
_BLOOM_BITS_PER_WINDOW = 128
_MOST_FILTER_BITS = 2**27
# Bit offset in the window hash at which each Bloom filter probe starts reading.
_PROBE_SHIFTS = (0, 18, 36)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_item_words: int = 5
) -> DataFrame:
    """Flag each row of ``docs`` that contains a ``benchmark`` item (``item_id``, ``text``).

    Shared windows at the same offset form a match. A match counts if at least ``window`` of its
    words are unchanged and its slots are consistent: values repeated in the item are also repeated
    in the document, and distinct names remain distinct. A consistent match of an entire item needs
    only ``min_item_words`` unchanged words. Items shorter than a window must match in full; those
    under ``min_item_words`` are ignored to avoid false positives. Verbatim copies are detected
    regardless of case, punctuation and whitespace.

    The output columns are ``doc_id``, ``text_key``, ``contaminated``, ``n_items`` (items found),
    and the longest match's ``item_id`` (smallest on ties), ``matched_words`` and ``changed_slots``.
    Items are deduplicated by text. Null and empty texts on either side never match, and long texts
    are not truncated. Null ids and duplicate rows are preserved, and other columns are ignored.
    An empty benchmark flags nothing, and empty input produces empty output.
    """
    items_df = select_texts(
        benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id"))
    )
    sizes = range(min(min_item_words, window), window + 1)
    item_windows_df = _extract_windows(
        items_df, sizes, lambda hashes: np.arange(len(hashes))
    )
    item_windows_df = item_windows_df.filter(
        F.size("values") == least("n_words", lit(window))
    )
    item_windows_df = store(item_windows_df, "item-windows")

    sizes = [
        row[0] for row in item_windows_df.select(F.size("values")).distinct().collect()
    ]
    texts_df = select_texts(docs)
    candidates_df = _extract_windows(
        texts_df,
        sizes,
        partial(_probe_bloom_filter, bloom=_build_bloom_filter(item_windows_df)),
    )
    candidates_df = store(candidates_df.drop("n_words", "slots"), "candidate-windows")
    hits_df = store(
        _with_hit_signatures(semi_join(candidates_df, item_windows_df, ["hash"])),
        "shared-windows",
    )
    shared = skew_join(
        hits_df.drop(*DOCUMENT_KEYS).distinct(),
        item_windows_df.selectExpr(
            "hash",
            "doc_id AS item_id",
            "text_key AS item_key",
            "start AS item_start",
            "values AS item_values",
            "slots",
            "n_words",
            f"IF(n_words < {window}, {min_item_words}, {window}) AS needed",
            f"{min(min_item_words, window)} AS needed_if_whole",
        ),
        ["hash"],
    )
    match_sort_key = struct(
        -col("matched_words"), "changed_slots", "item_id", "matched_words"
    )
    best_matches_df = (
        _matches(shared)
        .groupBy("trace")
        .agg(
            count_distinct("item_key").alias("n_items"),
            F.min(match_sort_key).alias("best"),
        )
    )
    doc_signatures_df = hits_df.select(*DOCUMENT_KEYS, "trace").distinct()
    leaks_df = skew_join(
        doc_signatures_df, store(best_matches_df, "verdicts"), ["trace"]
    )
    return null_safe_join(
        texts_df.drop("text"), store(leaks_df, "leaks"), DOCUMENT_KEYS, "left"
    ).select(
        *DOCUMENT_KEYS,
        col("best").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.matched_words").alias("matched_words"),
        zeroifnull("best.changed_slots").alias("changed_slots"),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, which receives ``match_options``."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, **match_options).filter("contaminated")
    )


def _with_hit_signatures(hits_df: DataFrame) -> DataFrame:
    """Make ``start`` relative to each document's first hit and add ``trace``, a hash of its hits.

    Matching depends only on these hits, so documents with the same signature get the same result.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEYS)
    return (
        hits_df.distinct()
        .withColumn("start", col("start") - F.min("start").over(doc_window))
        .withColumn(
            "trace", bit_xor(xxhash64("start", "hash", "values")).over(doc_window)
        )
    )


def _matches(shared: DataFrame) -> DataFrame:
    """Align items with hit signatures and keep matches with enough words and consistent slots."""
    item_cols = ["item_id", "item_key", "n_words", "needed", "needed_if_whole"]
    aligned_df = shared.select(
        "trace",
        *item_cols,
        (col("start") - col("item_start")).alias("offset"),
        "item_start",
        (col("values") == col("item_values")).alias("verbatim"),
        posexplode(arrays_zip("slots", "item_values", "values")).alias("step", "word"),
    )
    match_keys = ["trace", *item_cols, "offset"]
    words_df = aligned_df.groupBy(*match_keys, col("item_start") + col("step")).agg(
        F.max("word.slots").alias("slot"),
        F.max("word.item_values").alias("was"),
        F.max("word.values").alias("now"),
        F.max("verbatim").alias("verbatim"),
    )

    def count_distinct_if(value: Column, condition: Column) -> Column:
        return F.size(collect_set(when(condition, value)))

    item_value = col("was")
    doc_value = col("now")
    pair_hash = xxhash64("was", "now")
    is_slot = col("slot") > 0
    is_name = col("slot") == NAME
    repeats_preserved = count_distinct_if(pair_hash, is_slot) == count_distinct_if(
        item_value, is_slot
    )
    names_distinct = count_distinct_if(pair_hash, is_name) == count_distinct_if(
        doc_value, is_name
    )
    min_words_expr = (
        "IF(consistent AND matched_words = n_words, needed_if_whole, needed)"
    )
    return (
        words_df.groupBy(*match_keys)
        .agg(
            count("*").alias("matched_words"),
            count_if(item_value != doc_value).alias("changed_slots"),
            (repeats_preserved & names_distinct).alias("consistent"),
            count_if("verbatim").alias("verbatim_words"),
        )
        # Keep mostly verbatim matches even if a slot is inconsistent.
        .filter("consistent OR 2 * verbatim_words > matched_words")
        .filter(f"matched_words - changed_slots >= {min_words_expr}")
    )


def _extract_windows(
    texts_df: DataFrame,
    sizes: Sequence[int],
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract word windows of the given sizes, using ``select_indices`` to filter them by hash.

    A window with slots is emitted twice: as a template, and literally with all ``slots`` zero.
    """

    def extract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        word_cache = WordCache(canonical_words, WORD_DTYPE)
        for batch in split_batches_by_bytes(batches, "text", _PORTION_BYTES):
            words, bounds = word_cache(batch["text"])
            slots = np.where(words["shape"] <= UNIT, words["shape"], 0).astype(np.int8)
            for size in sizes:
                literal_hashes, template_hashes = (
                    _hash_windows(words[field], size) for field in WORD_DTYPE.names
                )
                literal_idx = select_indices(literal_hashes)
                template_idx = select_indices(template_hashes)
                template_idx = template_idx[
                    template_hashes[template_idx] != literal_hashes[template_idx]
                ]
                starts = np.concatenate([literal_idx, template_idx])
                text_idx = np.searchsorted(bounds, starts, "right") - 1
                word_idx = starts[:, None] + np.arange(size)
                is_template = np.arange(len(starts)) >= len(literal_idx)
                columns = {
                    **{key: batch[key].take(text_idx) for key in DOCUMENT_KEYS},
                    "n_words": np.diff(bounds)[text_idx],
                    "start": starts - bounds[text_idx],
                    "hash": np.concatenate(
                        [literal_hashes[literal_idx], template_hashes[template_idx]]
                    ).view(np.int64),
                    "values": _to_list_array(words["value"][word_idx].view(np.int64)),
                    "slots": _to_list_array(slots[word_idx] * is_template[:, None]),
                }
                yield pa.record_batch(columns).filter(
                    starts + size <= bounds[text_idx + 1]
                )

    return texts_df.mapInArrow(extract_partition, _WINDOWS_SCHEMA)


def _hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    words, num_windows = splitmix64(words), max(0, len(words) - size + 1)
    hashes = np.zeros(num_windows, dtype=np.uint64)
    for offset in range(size):
        hashes *= HASH_MULTIPLIER
        hashes += words[offset : offset + num_windows]
    return hashes


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most 16 MiB from the window hashes."""
    num_bits = min(
        _MOST_FILTER_BITS, _BLOOM_BITS_PER_WINDOW << windows_df.count().bit_length()
    )
    probes = [
        shiftright("hash", shift).bitwiseAND(num_bits - 1) for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        windows_df.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_bits // 64, dtype=np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit = (hashes[indices].view(np.int64) >> shift) & (64 * len(bloom) - 1)
        indices = indices[(bloom[bit >> 6] >> (bit & 63)) & 1 == 1]
    return indices
