"""Pack documents into training sequences with few splits and little padding (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks are hash-partitioned into groups that each
approximate the corpus's length distribution, and each group is packed by bin completion. The work
therefore scales linearly, at a cost of about one extra sequence per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wreckoner.errors import InputError
from wreckoner.llm.arrays import Batches, split_batches_by_bytes
from wreckoner.llm.bin_completion import complete_bins
from wreckoner.llm.frames import store, select_texts
from wreckoner.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, read_tokenizer_definition
from wreckoner.operators.skew import NUM_SALTS_COL, find_hot_keys, null_safe_join

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PORTION_BYTES = 4 * 2**20
_MIN_SEARCH_STEPS = 20_000


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = 2048,
    separator: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``separator``, and split into chunks that fit ``capacity``.

    Each chunk has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). All chunks but the first are full.

    A null or empty text yields one chunk containing only the separator. Null ids and duplicate rows
    are processed normally, other columns are ignored, and empty input gives empty output.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    separator_bytes = np.array(separator, TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // itemsize
        ends = range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)
        for chunk_idx, (start, end) in enumerate(pairwise([0, *ends])):
            yield doc_id, chunk_idx, start, end - start, ids[
                start * itemsize : end * itemsize
            ]

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(definition)
        for batch in split_batches_by_bytes(batches, "text", _PORTION_BYTES):
            encoded = zip(batch["doc_id"].to_pylist(), encode(batch["text"]))
            chunks = [
                chunk
                for doc_id, ids in encoded
                for chunk in split_document(doc_id, ids + separator_bytes)
            ]
            yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)

    return (
        select_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize_partition, from_arrow_schema(_CHUNK_SCHEMA))
    )


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    group_size: int = 50_000,
    steps_per_chunk: int = 20,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks``, preserving all other columns.

    Each sequence holds at most ``capacity`` tokens, contiguous from offset 0. A task packs about
    ``group_size`` chunks using only their lengths. ``steps_per_chunk`` limits the search for a
    packing with fewer sequences than best fit; every chunk is assigned either way. Chunks of equal
    length are assigned in ``doc_id`` order.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = store(
        chunks.withColumn("_row", monotonically_increasing_id()), "pieces"
    )
    num_chunks, num_invalid = indexed_chunks.agg(
        count("*"), count_if(~col("length").between(1, capacity).eqNullSafe(True))
    ).first()
    if num_invalid:
        raise InputError(f"{num_invalid} pieces don't have a length of 1 to {capacity}")
    num_groups = max(1, ceil(num_chunks / group_size))

    lengths = indexed_chunks.select("_row", "doc_id", "piece", "length")
    partition_cols = [col("doc_id"), col("piece")]
    if num_groups > 1 and (hot_keys := find_hot_keys(lengths, ["doc_id"])) is not None:
        lengths = null_safe_join(lengths, hot_keys, ["doc_id"], "left")
        partition_cols.append(when(col(NUM_SALTS_COL).isNotNull(), col("_row")))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(key, "ascending") for key in ("length", "doc_id", "piece", "_row")]
        )
        max_steps = _MIN_SEARCH_STEPS + steps_per_chunk * len(group)
        sequences = complete_bins(group["length"].to_pylist(), capacity, max_steps)
        slots = sorted(
            (length, sequence_idx, end - length)
            for sequence_idx, sequence in enumerate(sequences)
            for length, end in zip(sequence, accumulate(sequence))
        )
        _, sequence_idx, offset = np.array(slots).T
        sequence_id = sequence_idx * num_groups + group["group"][0].as_py()
        return pa.table(
            {"_row": group["_row"], "sequence_id": sequence_id, "offset": offset}
        )

    assignments = (
        lengths.withColumn("group", pmod(xxhash64(*partition_cols), num_groups))
        .groupBy("group")
        .applyInArrow(pack_group, "_row long, sequence_id long, offset long")
    )
    return indexed_chunks.join(assignments, "_row").drop("_row")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
