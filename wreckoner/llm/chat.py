"""Format conversations as training text, with a loss mask over the assistant's messages.

Each conversation is rendered in full and tokenized once. The character spans of the assistant's
messages are then mapped to token offsets by binary search. The template's markers are special
tokens, so no token crosses a message boundary and the mask is exact.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from wreckoner.llm.arrays import Batches, enumerate_counts, slice_by_size
from wreckoner.llm.frames import null_as_empty, store
from wreckoner.llm.tokens import TextEncoder, load_tokenizer, read_tokenizer_definition
from wreckoner.operators.ordered import RunningTotal, apply_window_functions
from wreckoner.operators.skew import null_safe_join

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_CHARS_PER_BATCH = 2**19


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``begin``, the role, ``speak``, the text and ``end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of any marker or ``reserved`` string. This prevents turn injection and is reversible.
    """

    begin: str = "<turn>"
    speak: str = "<text>"
    end: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls()):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    def _controls(self) -> list[str]:
        return [self.begin, self.speak, self.end, *self.reserved]

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self._controls()
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape ``text`` so that it contains no control strings."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Render (role, text) turns and return the string and each text's (start, end) span."""
        pieces, spans, length = [], [], 0
        for role, text in turns:
            header = self.begin + self.escape(role) + self.speak
            body = self.escape(text)
            pieces += [header, body, self.end]
            spans.append((length + len(header), length + len(header) + len(body)))
            length = spans[-1][1] + len(self.end)
        return "".join(pieces), np.array(spans, dtype=np.int64).reshape(-1, 2)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a string produced by ``render`` back into (role, text) turns."""
        begin, speak, end = map(re.escape, (self.begin, self.speak, self.end))
        turns = re.findall(f"{begin}(.*?){speak}(.*?){end}", formatted, flags=re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def tokenizer(self, definition: str) -> Tokenizer:
        """Load the tokenizer and append any missing markers to its vocabulary as special tokens."""
        tokenizer = load_tokenizer(definition)
        tokenizer.add_special_tokens([self.begin, self.speak, self.end])
        return tokenizer


def token_overlap_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap a span. Both inputs are sorted (start, end) rows."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    start_tokens = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    end_tokens = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    mask = np.zeros(len(offsets), dtype=bool)
    span_idx, pos_in_span = enumerate_counts(end_tokens - start_tokens)
    mask[start_tokens[span_idx] + pos_in_span] = True
    return mask


def _encode_conversations(
    turns: pa.ListArray,
    template: ChatTemplate,
    encoder: TextEncoder,
    trained_roles: Collection[str],
) -> list[pa.Array]:
    """Return the formatted text, token ids and loss mask for each list of turns."""
    roles, texts = (
        turns.flatten().field(name).to_pylist() for name in ("role", "text")
    )
    turn_iter = zip(roles, texts)
    rendered = []
    spans = []
    char_offset = 0
    for num_turns in turns.value_lengths().to_pylist():
        conversation, text_spans = template.render(islice(turn_iter, num_turns))
        rendered.append(conversation)
        spans.append(char_offset + text_spans)
        char_offset += len(conversation)

    formatted = pa.array(rendered)
    ids, offsets, bounds = encoder.with_offsets(formatted)
    mask = token_overlap_mask(
        offsets, np.concatenate(spans)[[role in trained_roles for role in roles]]
    )
    token_arrays = ids.astype(np.int32), mask
    return [
        formatted,
        *(pa.ListArray.from_arrays(bounds, values) for values in token_arrays),
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    tokenizer_path: str | None = None,
    part_chars: int = 2**19,
) -> DataFrame:
    """Format and tokenize conversations from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    The output columns are ``conv_id``, ``part``, ``whole``, ``formatted``, ``input_ids`` and
    ``loss_mask``. A conversation normally produces one row, with ``part`` 0 and ``whole`` true.
    Conversations over ``part_chars`` characters are split into parts, only at turn boundaries.
    Concatenating them in ``part`` order gives the same text, ids and mask as without splitting.

    Null roles and texts are treated as empty. Turns are ordered by number (nulls last), then by
    role and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    definition = template.tokenizer(read_tokenizer_definition(tokenizer_path)).to_str()

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        for batch in batches:
            for row_slice in slice_by_size(batch["chars"].to_numpy(), _CHARS_PER_BATCH):
                keys = batch[row_slice].drop_columns(["turns", "chars"]).columns
                encoded = _encode_conversations(
                    batch["turns"][row_slice], template, encoder, trained_roles
                )
                yield pa.record_batch([*keys, *encoded], schema=_FORMATTED_SCHEMA)

    marker_chars = len(template.begin + template.speak + template.end)
    normalized_df = turns.select(
        col("conv_id").cast("long"),
        isnull("turn").alias("unnumbered"),
        "turn",
        null_as_empty("role").alias("role"),
        null_as_empty("text").alias("text"),
    ).withColumn("chars", F.length("role") + F.length("text") + marker_chars)
    order_cols = ["unnumbered", "turn", "role", "text"]
    return (
        _with_parts(normalized_df, order_cols, part_chars)
        .groupBy("conv_id", "part", "whole")
        .agg(
            sort_array(collect_list(struct(*order_cols))).alias("turns"),
            F.sum("chars").alias("chars"),
        )
        .mapInArrow(encode_partition, from_arrow_schema(_FORMATTED_SCHEMA))
    )


def _with_parts(df: DataFrame, order_cols: list[str], part_chars: int) -> DataFrame:
    """Add ``part``: the turn's character offset in its conversation, divided by ``part_chars``.

    Also add ``whole``, which is true if the conversation is short enough not to be split.
    """
    sizes_df = df.groupBy("conv_id").agg(F.sum("chars").alias("chars"))
    oversized_ids_df = store(
        sizes_df.where(col("chars") > part_chars).select("conv_id"), "long-chats"
    )
    unsplit_df = df.withColumns({"part": lit(0).cast("long"), "whole": lit(True)})
    if oversized_ids_df.isEmpty():
        return unsplit_df
    unsplit_df = null_safe_join(unsplit_df, oversized_ids_df, ["conv_id"], "left_anti")
    oversized_df = null_safe_join(df, oversized_ids_df, ["conv_id"], "left_semi")
    oversized_df = store(
        oversized_df.withColumn("copy", monotonically_increasing_id()),
        "long-chat-turns",
    )
    running_totals_df = apply_window_functions(
        oversized_df,
        ["conv_id"],
        [*order_cols, "copy"],
        {"so_far": RunningTotal(col("chars"))},
    )
    split_df = running_totals_df.withColumn(
        "part", expr(f"(so_far - chars) div {part_chars}")
    )
    return unsplit_df.unionByName(
        split_df.withColumn("whole", lit(False)).select(*unsplit_df.columns)
    )
