"""Compute digests of formatted conversations for reconciliation against the source data.

Turns are parsed from the formatted text and the training targets are decoded from the masked ids,
so a bug in the template, tokenizer or loss mask causes a digest mismatch.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from wreckoner.llm.arrays import Batches, split_batches_by_bytes
from wreckoner.llm.chat import ChatTemplate
from wreckoner.llm.frames import store
from wreckoner.llm.tokens import read_tokenizer_definition

_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars"]
_DIGEST_COLUMNS = {"turns": "turns_sha256", "loss": "loss_sha256"}
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        **dict.fromkeys(_DIGEST_COLUMNS, pa.string()),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PORTION_BYTES = 2**20


def audit_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one audit row per conversation in the output of ``format_conversations``.

    The output columns are ``conv_id``, ``n_turns``, ``turns_sha256`` (over the roles and texts,
    each followed by a newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text
    selected by the loss mask), and ``formatted_chars``. A null id is treated like any other id,
    and empty input produces empty output.

    Unsplit conversations are hashed without a shuffle. SHA-256 is sequential, so the parts of a
    split conversation are shuffled to one partition and streamed through the hash in order.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def decode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer = template.tokenizer(definition)
        for batch in split_batches_by_bytes(batches, "formatted", _PORTION_BYTES):
            parts = batch.drop_columns(["input_ids", "loss_mask"]).to_pylist()
            for part, ids, mask in zip(parts, batch["input_ids"], batch["loss_mask"]):
                turns = template.parse(part["formatted"])
                loss_ids = ids.values.to_numpy()[
                    mask.values.to_numpy(zero_copy_only=False)
                ].tolist()
                loss_text = template.unescape(
                    tokenizer.decode(loss_ids, skip_special_tokens=False)
                )
                part.update(
                    n_turns=len(turns),
                    turns="".join(f"{role}\n{text}\n" for role, text in turns),
                    loss_chars=len(loss_text),
                    loss=loss_text,
                    formatted_chars=len(part["formatted"]),
                )
            yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)

    is_whole = col("whole")
    parts_df = formatted_df.mapInArrow(
        decode_partition, from_arrow_schema(_PARTS_SCHEMA)
    )
    for text_col, digest_col in _DIGEST_COLUMNS.items():
        digest_or_text = {
            digest_col: when(is_whole, sha2(text_col, 256)),
            text_col: when(~is_whole, col(text_col)),
        }
        parts_df = parts_df.withColumns(digest_or_text)
    parts_df = store(parts_df, "chat-digests")
    split_df = (
        parts_df.where(~is_whole)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    split_digests_df = split_df.mapInArrow(
        _hash_parts_in_order, from_arrow_schema(_DIGESTS_SCHEMA)
    )
    return (
        parts_df.where(is_whole)
        .select(*_DIGESTS_SCHEMA.names)
        .unionByName(split_digests_df)
    )


def _hash_parts_in_order(batches: Batches) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_batches_by_bytes(batches, "turns", _PORTION_BYTES)
        for row in batch.to_pylist()
    )
    for conv_id, parts in groupby(rows, key=itemgetter("conv_id")):
        counts, hashers = Counter(), {
            text_col: hashlib.sha256() for text_col in _DIGEST_COLUMNS
        }
        for part in parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for text_col, hasher in hashers.items():
                hasher.update(part[text_col].encode())
        digests = {
            _DIGEST_COLUMNS[text_col]: hasher.hexdigest()
            for text_col, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], _DIGESTS_SCHEMA
        )
