"""Test suffix arrays against naive sorting and substring removal against a brute-force window index."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import compress, pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    random_text,
    supplied,
)
from tests.support import assert_rows, data_dir
from wreckoner.llm.queries import deduplicated_passages
from wreckoner.llm.substring_dedup import remove_repeated_passages
from wreckoner.llm.suffix_array import build_lcp_array, build_suffix_array


def reference_substring_dedup(rows, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded if row[0] is not None):
        for pos in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[pos : pos + window], doc_id)
    for doc_id, text in encoded:
        keep_mask = bytearray([1] * len(text))
        for pos in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[pos : pos + window]] < doc_id
            ):
                keep_mask[pos : pos + window] = bytes(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        yield doc_id, len(text), spans, bytes(compress(text, keep_mask))


@pytest.mark.parametrize("depth", [1, 8, 16, 50, 1_000])
@pytest.mark.parametrize("alphabet", [b"\0", b"\0\1", b"ab\xff"])
def test_suffix_and_lcp_arrays_match_naive_sort(depth, alphabet):
    rng = random.Random(depth)
    fragments = [bytes(rng.choices(alphabet, k=rng.randint(1, 90))) for _ in range(5)]
    text = b"".join(rng.choices(fragments, k=14))
    content = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(content, depth)
    prefixes = [text[pos : pos + depth] for pos in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes))]
    assert build_lcp_array(content, suffix_array, depth).tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 2**18), (50, 600), (7, 3_000)]
)
def test_synthetic_duplicates_and_edge_cases_match_brute_force(
    spark, as_if_large, window, shard_bytes
):
    rng = random.Random(3)
    passage = random_text(1, 60)
    letters = re.sub("[^a-z]", "", random_text(2, 60))
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)} {apply_random_edits(passage, doc_id % 4, rng)}",
        )
        for doc_id in range(70, 10, -1)
    ]
    rows += [
        (1, letters[:200]),
        (2, f"<{letters[:49]}|{letters[60:110]}|{letters[:50]}{letters[150:200]}>"),
        (3, letters[200:230]),
        (4, letters[230:260]),
        (5, letters[200:260]),
        (6, random_text(6, 20) * 3),
        (8, "\0" * 700),
        (7, "\0" * 55),
        (9, EDGE_CASE_DOCUMENTS[-1][1][-3_000:]),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = remove_repeated_passages(documents(spark, rows), window, shard_bytes)
    assert_rows(result, reference_substring_dedup(rows, window))


def test_supplied_documents_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in supplied("documents", "sf0.001")]
    assert_rows(
        deduplicated_passages(spark, data_dir("sf0.001")),
        [
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
            for doc_id, size, spans, kept_bytes in reference_substring_dedup(rows, 50)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
