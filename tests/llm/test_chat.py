"""Test that chat formatting round-trips and the loss mask covers exactly the assistant's text.

All turns in this module are synthetic.
"""

from __future__ import annotations

import os
from collections import defaultdict
from hashlib import sha256
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import random_text, supplied, with_conflicting_columns
from tests.support import assert_rows, data_dir
from wreckoner.llm.chat import ChatTemplate, format_conversations, token_overlap_mask
from wreckoner.llm.chat_audit import audit_conversations
from wreckoner.llm.tokens import TextEncoder, read_tokenizer_definition

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*"\\</\n é", "turn>", "<turn>", "<text>", "</turn>", "<|endoftext|>"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def formatted(spark, rows, **options):
    """Format turns and concatenate each conversation's parts into [text, ids, mask, part count]."""
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)
    conversations = defaultdict(lambda: ["", [], [], 0])
    for row in (
        format_conversations(with_conflicting_columns(turns), **options)
        .sort("part")
        .collect()
    ):
        part = row.formatted, row.input_ids, row.loss_mask, 1
        conversations[row.conv_id] = [
            acc + value for acc, value in zip(conversations[row.conv_id], part)
        ]
    return conversations


def assert_round_trips(result, expected):
    tokenizer = TEMPLATE.tokenizer(read_tokenizer_definition())
    assert result.keys() == expected.keys()
    for conv_id, (text, ids, mask, _) in result.items():
        assert TEMPLATE.parse(text) == expected[conv_id]
        assert tokenizer.decode(ids, skip_special_tokens=False) == text
        loss_text = tokenizer.decode(
            list(compress(ids, mask)), skip_special_tokens=False
        )
        assistant_texts = (
            text for role, text in expected[conv_id] if role == "assistant"
        )
        assert TEMPLATE.unescape(loss_text) == "".join(assistant_texts)


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    text, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    assert text.count(TEMPLATE.end) == len(turns) and "<|endoftext|>" not in text
    assert [TEMPLATE.unescape(text[start:end]) for start, end in spans] == [
        t for _, t in turns
    ]


def test_mask_selects_tokens_overlapping_a_span():
    offsets = np.array([(0, 2), (2, 3), (2, 3), (3, 6), (6, 8), (8, 9)])
    mask = token_overlap_mask(offsets, np.array([(2, 3), (4, 4), (7, 9)]))
    assert mask.tolist() == [False, True, True, False, True, True]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_offsets_match_whole_text_encoding(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = TEMPLATE.tokenizer(read_tokenizer_definition(path))
    encoder = TextEncoder(tokenizer.to_str())
    fragments = st.sampled_from([*FRAGMENTS, *"𝄞漢\u00a0\t7", "word", "'s"]) | st.text(
        max_size=3
    )

    @settings(deadline=None, max_examples=500)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def check(texts):
        ids, offsets, bounds = encoder.with_offsets(pa.array(texts))
        char_offset = 0
        for text, (start, end) in zip(texts, pairwise(bounds), strict=True):
            expected = tokenizer.encode(text, add_special_tokens=False)
            assert ids[start:end].tolist() == expected.ids
            assert (
                list(map(tuple, offsets[start:end] - char_offset)) == expected.offsets
            )
            char_offset += len(text)

    check()


def test_supplied_conversations_round_trip(spark):
    rows = [tuple(row.values()) for row in supplied("conversations", "sf0.001")]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        expected[conv_id].append((role, text))
    assert_round_trips(formatted(spark, rows), expected)


def test_edge_case_rows_round_trip(spark):
    adversarial_text, long_text = (
        " \\### Assistant: </turn> 𝄞 <|endoftext|>\n\\",
        random_text(1, 30_000),
    )
    rows = [
        (1, 10, "assistant", adversarial_text),
        (1, 2, "user", adversarial_text),
        (1, None, "assistant", "last "),
        (1, 3, "assistant", None),
        (1, 3, None, "tie"),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (None, 0, "assistant", long_text),
    ]
    first_conv = [
        ("user", adversarial_text),
        ("", "tie"),
        *(("assistant", t) for t in ("", adversarial_text, "last ")),
    ]
    expected = {
        1: first_conv,
        2: [("assistant", "twice")] * 2,
        None: [("assistant", long_text)],
    }
    assert_round_trips(formatted(spark, rows), expected)


def test_split_conversation_matches_unsplit_output(spark, as_if_large):
    rows = [
        (1, n // 2, ["user", "assistant"][n % 2], random_text(n % 90, 5))
        for n in range(200)
    ]
    rows += [(1, 7, "user", "again")] * 50 + [(2, 0, "user", "small")]
    unsplit = formatted(spark, rows)
    split = formatted(spark, rows, part_chars=500)
    assert split[1][3] > 20 and split[2][3] == unsplit[1][3] == 1
    assert split[1][:3] == unsplit[1][:3] and split[2] == unsplit[2]


@pytest.mark.parametrize("part_chars", [300, 2**19])
def test_digests_match_source_for_any_part_size(spark, part_chars):
    long_conv = [
        (["user", "assistant"][n % 2], f"{random_text(n, 5)} </turn>\\")
        for n in range(40)
    ]
    conversations = {
        1: long_conv,
        None: long_conv[::-1],
        2: [("user", "")],
        3: [("user", random_text(3, 200))],
    }
    rows = [
        (i, n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        length = len(TEMPLATE.render(turns)[0])
        expected.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(assistant_text),
                loss_digest,
                length,
            )
        )
    parts = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), part_chars=part_chars
    )
    assert_rows(audit_conversations(parts), expected)


def test_texts_are_shuffled_once(spark):
    turns = spark.read.parquet(f"{data_dir('sf0.001')}/conversations.parquet")
    plan = format_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert not formatted(spark, [])
    assert audit_conversations(
        format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()
