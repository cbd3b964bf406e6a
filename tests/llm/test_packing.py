"""Test token ids against the reference tokenizer and bin packing against exhaustive search."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, supplied
from tests.support import assert_rows, data_dir
from wreckoner.errors import InputError
from wreckoner.llm import packing
from wreckoner.llm.bin_completion import best_fit_decreasing, complete_bins
from wreckoner.llm.queries import packed_pieces
from wreckoner.llm.tokens import TextEncoder, read_tokenizer_definition

FRAGMENTS = [
    *"as'. 7\n\t\r\x1c\0é\u00a0\u0085\u2003\u3000\u0301漢𝄞",
    *["'ll", "'re", "word", " the", "  ", "<|endoftext|>"],
]


@cache
def encoders():
    return Tokenizer.from_str(read_tokenizer_definition()), TextEncoder(
        read_tokenizer_definition()
    )


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, end in enumerate(ends):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, as_bytes(ids[start:end])


def validate_and_count_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for row in (
        packed_df.select("sequence_id", "offset", "length").sort("offset").collect()
    ):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@cache
def fewest_bins(lengths, rooms, capacity):
    if not lengths:
        return len(rooms)
    choices = (
        sorted([*rooms[:i], free_space - lengths[0], *rooms[i + 1 :]])
        for i, free_space in enumerate([*rooms, capacity])
        if free_space >= lengths[0]
    )
    return min(
        fewest_bins(lengths[1:], tuple(remaining), capacity) for remaining in choices
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    tokenizer, encode = encoders()
    expected = [
        as_bytes(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encode(pa.array(texts)) == expected


def test_bin_completion_finds_optimum_where_best_fit_does_not():
    rng, n_improved = random.Random(0), 0
    for _ in range(300):
        lengths = sorted(
            (rng.randint(4, rng.choice([14, 20])) for _ in range(9)), reverse=True
        )
        bins = complete_bins(lengths, 30, steps=10**6)
        assert sorted(length for bin_items in bins for length in bin_items) == sorted(
            lengths
        )
        assert max(map(sum, bins)) <= 30 and len(bins) == fewest_bins(
            tuple(lengths), (), 30
        )
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert n_improved >= 10


@pytest.mark.parametrize("steps", [0, 7, 300, 10**5])
def test_all_items_are_packed_regardless_of_step_limit(steps):
    rng = random.Random(steps)
    lengths = [rng.randint(200, 900) for _ in range(500)] + [1] * 3_000 + [2048]
    bins = complete_bins(lengths, 2048, steps)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert max(map(sum, bins)) <= 2048 and len(bins) <= len(
        best_fit_decreasing(lengths, 2048)
    )


def test_supplied_documents_fill_the_fewest_possible_sequences(spark):
    packed_df = packed_pieces(spark, data_dir("sf0.001"))
    rows = [(row["doc_id"], row["text"]) for row in supplied("documents", "sf0.001")]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 2048)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(packed_df, 2048) == ceil(
        sum(chunk[3] for chunk in expected) / 2048
    )


def test_packs_edge_cases_and_duplicate_rows_across_groups(spark, as_if_large):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, " the" * 63),
        (2, " the" * 64),
        *[(3, "again")] * 900,
    ]
    packed_df = packing.pack(
        packing.tokenize_and_chunk(documents(spark, rows), 64), 64, group_size=400
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), reference_chunks(rows, 64))
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for chunk in packed_df.collect():
        assert sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(InputError, match="1 pieces"):
        packing.pack(
            packing.tokenize_and_chunk(documents(spark, [(1, " the" * 9)])), capacity=4
        )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(packing.tokenize_and_chunk(documents(spark, []))).count() == 0
