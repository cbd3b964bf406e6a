"""Near-duplicate document detection using 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before comparison. The distinct fingerprints are indexed and probed
using the bit partition plan from ``pigeonhole``, and each candidate pair is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from wreckoner.llm.arrays import Batches, split_batches_by_bytes
from wreckoner.llm.buckets import link_buckets, with_class_representative
from wreckoner.llm.frames import (
    DOCUMENT_KEYS,
    null_as_empty,
    store,
    select_texts,
    exclude_documents,
)
from wreckoner.llm.pigeonhole import (
    FINGERPRINT_BITS,
    BitPartition,
    to_bit_matrix,
    plan_partitions,
)

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_PORTION_BYTES = 4 * 2**20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned 64-bit SimHash of a UTF-8 text.

    A bit is set if it is set in more than half of the shingle hashes, counting duplicates.
    Tokenization lowercases A-Z and splits on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += to_bit_matrix(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and ``fingerprint`` (as a signed long) for each row."""

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _PORTION_BYTES):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            simhashes = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield batch.select(DOCUMENT_KEYS).append_column(
                "fingerprint", simhashes.view(np.int64)
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, text_key long, fingerprint long"
    )


def find_hamming_edges(
    nodes: DataFrame,
    plan: Sequence[BitPartition],
    max_distance: int,
    block_size: int = 4_096,
) -> DataFrame:
    """Find edges between distinct fingerprints (``node``) within Hamming distance ``max_distance``.

    The edges produce the same connected components as the full set of matching pairs.
    """
    probes = ", ".join(
        f"named_struct('mask', {partition.mask()}L, 'flip', {flip}L)"
        for partition in plan
        for flip in partition.flips()
    )
    bucket_entries = (
        nodes.selectExpr("node", f"inline(array({probes}))")
        # Matching is symmetric, so when two keys differ only the smaller needs to probe the larger.
        .filter("(node & mask) <= ((node & mask) ^ flip)").selectExpr(
            "xxhash64(mask, (node & mask) ^ flip) AS bucket",
            "node",
            "flip = 0 AS indexed",
        )
    )
    verifier_factory = partial(_build_hamming_verifier, max_distance=max_distance)
    return link_buckets(bucket_entries, verifier_factory, block_size)


def _build_hamming_verifier(tiles: pa.RecordBatch, max_distance: int) -> Callable:
    simhashes = tiles["node"].to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(simhashes[left] ^ simhashes[right])
        <= max_distance
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    Returns one row per input row with ``doc_id``, ``text_key``, ``fingerprint``, ``component_id``
    (the smallest ``doc_id`` in the component), ``group_size`` and ``is_first``.

    Null and empty texts have fingerprint zero and are matched like any other text. Texts are never
    truncated. Null IDs sort last, and ties are broken by ``text_key``. Duplicate rows are
    preserved, extra columns are ignored, and empty input produces empty output.
    """
    doc_fingerprints = fingerprints(docs, shingle_words).withColumnRenamed(
        "fingerprint", "node"
    )
    doc_fingerprints = store(doc_fingerprints, "fingerprints")
    nodes = store(doc_fingerprints.select("node").distinct(), "distinct-fingerprints")
    edges = find_hamming_edges(
        nodes, plan_partitions(nodes, max_distance), max_distance
    )
    sort_key = struct(isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEYS)
    return with_class_representative(doc_fingerprints, edges, sort_key).select(
        *DOCUMENT_KEYS,
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        col("class_size").alias("group_size"),
        (col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the first row in each near-duplicate group."""
    groups = store(
        find_near_duplicate_groups(docs, shingle_words, max_distance), "groups"
    )
    retained_docs = exclude_documents(docs, groups.filter("NOT is_first"))
    representatives = groups.filter("is_first AND group_size > 1")
    if representatives.groupBy(*DOCUMENT_KEYS).count().filter("count > 1").isEmpty():
        return retained_docs
    keyed_rows = retained_docs.select(
        "doc_id", xxhash64(null_as_empty("text")), struct("*")
    ).toDF(*DOCUMENT_KEYS, "row")
    return keyed_rows.dropDuplicates(DOCUMENT_KEYS).select("row.*")
