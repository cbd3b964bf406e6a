"""Test the edit-distance join against brute-force Levenshtein distance over all pairs."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations, product
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import assert_rows
from wreckoner.llm import edit_distance, line_dedup
from wreckoner.llm.arrays import unpack_records
from wreckoner.llm.edit_distance import (
    LineBuffer,
    EditTolerance,
    substrings_to_probe,
    within_edits,
)
from wreckoner.llm.frames import select_texts


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def generate_similar_pairs(count, max_edits):
    rng = random.Random(max_edits)
    originals = ("".join(rng.choices("ab", k=rng.randint(0, 70))) for _ in range(count))
    return [
        (text, apply_random_edits(text, rng.randint(0, max_edits), rng))
        for text in originals
    ]


@pytest.mark.parametrize("most_edits", [0, 3, 31])
def test_banded_distance_matches_levenshtein(most_edits):
    pairs = generate_similar_pairs(600, most_edits + 3)
    lines = LineBuffer(pa.array([line for pair in pairs for line in pair]))
    allowed_edits = np.arange(len(pairs)) % (most_edits + 1)
    left = 2 * np.arange(len(pairs))
    expected = [
        levenshtein(*pair) <= edits for pair, edits in zip(pairs, allowed_edits)
    ]
    assert within_edits(lines, left, left + 1, allowed_edits).tolist() == expected


def test_distances_beyond_band_match_levenshtein():
    rng = random.Random(1)
    texts = ["".join(rng.choices("abx", k=rng.randint(0, 200))) for _ in range(80)]
    pairs = [
        *((text, apply_random_edits(text, 70, rng)) for text in texts),
        *zip(texts, texts[1:]),
    ]
    lines = LineBuffer(pa.array([line for pair in pairs for line in pair]))
    distances = np.array([levenshtein(*pair) for pair in pairs])
    left = 2 * np.arange(len(pairs))
    assert within_edits(lines, left, left + 1, distances).all()
    assert not within_edits(lines, left, left + 1, distances - 1).any()


@pytest.mark.parametrize(
    "limits", [(None, 20), (None, 10), (None, 3), (12, 20), (3, 20)]
)
def test_lines_at_edit_limit_share_a_bucket(limits):
    tolerance, rng, lines = EditTolerance(*limits), random.Random(3), []
    for length in [*range(20, 420), 639, 640, 767, 768, 1_023, 1_024, 5_000]:
        text = random_text(length, length)[:length]
        edits = int(tolerance.edits(length))
        edited = list(text)
        evenly_spaced = range(rng.randrange(length // edits), length, length // edits)[
            :edits
        ]
        is_insertion = rng.randint(0, 1)
        for pos in rng.choice(
            [evenly_spaced, range(edits), rng.sample(range(length), edits)]
        ):
            edited[pos] = "#" + edited[pos] * is_insertion
        lines += [text, "".join(edited)]
    nodes = [rng.getrandbits(63) for _ in lines]
    batch = pa.record_batch({"node": nodes, "line": lines})
    signatures = np.concatenate(
        [
            chunk
            for _, chunk in line_dedup._generate_bucket_signatures([batch], tolerance)
        ]
    )
    probe_buckets = defaultdict(set)
    index_buckets = defaultdict(set)
    for entries in line_dedup._generate_bucket_entries(signatures, tolerance):
        for bucket, node, indexed in zip(*(column.tolist() for column in entries)):
            probe_buckets[node].add(bucket)
            if indexed:
                index_buckets[node].add(bucket)
    assert all(
        index_buckets[short] & probe_buckets[long]
        for short, long in zip(nodes[::2], nodes[1::2])
    )


@pytest.mark.parametrize("tolerance", [EditTolerance(3, 20), EditTolerance(5, 2)])
def test_matching_lines_share_an_index_key(tolerance):
    probe_table = substrings_to_probe(np.arange(90), tolerance)

    def get_keys(line, indexed_only):
        rows = probe_table[probe_table[:, 0] == len(line)].tolist()
        return {
            (index, line[start:end])
            for _, index, start, end, indexed in rows
            if indexed >= indexed_only
        }

    rng = random.Random(0)
    for seed in range(1_500):
        text = random_text(seed, 20)[: rng.randint(1, 80)]
        short, long = sorted(
            [text, apply_random_edits(text, tolerance.max_edits, rng)], key=len
        )
        assert len(get_keys(short, True)) == tolerance.edits(len(short)) + 1
        if levenshtein(short, long) <= tolerance.edits(len(short)):
            assert get_keys(short, True) & get_keys(long, False)


def test_classes_match_brute_force_when_buckets_are_tiled(spark, as_if_large):
    rng = random.Random(2)
    lines = [
        random_text(seed, 20)[:length]
        for seed, length in enumerate([12, 21, 39, 60, 64])
    ]
    for _ in range(110):
        lines.append(apply_random_edits(rng.choice(lines), rng.randint(1, 4), rng))
    positions = [(doc_id, line_no) for doc_id in range(60) for line_no in range(5)]
    line_by_pos = {
        pos: rng.choice([lines[3], *rng.sample(lines, 3)]) for pos in positions
    }
    rows = [
        (doc_id, "\n".join(line_by_pos[doc_id, line_no] for line_no in range(5)))
        for doc_id in range(60)
    ]

    def is_match(left, right):
        allowed_edits = min(len(left), len(right)) // 20
        return (
            abs(len(left) - len(right)) <= allowed_edits
            and levenshtein(left, right) <= allowed_edits
        )

    components = brute_force_components(line_by_pos.values(), is_match)
    classes_df = line_dedup.find_line_classes(documents(spark, rows), block_size=3)
    assert_rows(
        classes_df.select("doc_id", "line_no", "first_doc_id", "first_line_no"),
        [
            (
                *pos,
                *min(
                    other_pos
                    for other_pos, other in line_by_pos.items()
                    if other in components[line]
                ),
            )
            for pos, line in line_by_pos.items()
        ],
    )


def test_removes_repeated_lines_from_edge_case_documents(spark):
    footer = "All rights are reserved by the owner of this page."
    long_line = EDGE_CASE_DOCUMENTS[-1][1]
    edited_long_line = f"x{long_line[:4_000]}{long_line[4_001:]}"
    rows = [
        (2, f"{footer.replace('page', 'pages')}\n}}\nonly in the second\n\n{footer}"),
        (1, f"}}\n{footer}\n\n{footer}\n"),
        (2**62 + 1, edited_long_line),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected_changes = {
        rows[0]: ("}\nonly in the second\n", 2),
        rows[1]: (f"}}\n{footer}\n\n", 1),
        rows[2]: ("", 1),
        (None, random_text(9005, 40)): ("", 1),
    }
    result = line_dedup.remove_repeated_lines(documents(spark, rows))
    assert_rows(
        result.select("doc_id", "n_lines", "text", "n_removed"),
        [
            (
                i,
                0 if text is None else text.count("\n") + 1,
                *expected_changes.get((i, text), (text, 0)),
            )
            for i, text in rows
        ],
    )
    assert result.filter("doc_id = 2").first().removed == [(0, 1, 1), (4, 1, 1)]


def test_short_duplicate_lines_are_removed_unless_blank_or_punctuation(spark):
    repeated = "Read more\n}\né\n- -\n7\n\n漢字\n------------"
    rows = [(1, f"{repeated}\nRead more"), (2, f"{repeated}\nRead mor")]
    assert_rows(
        line_dedup.remove_repeated_lines(documents(spark, rows)).select(
            "text", "n_removed"
        ),
        [(repeated, 1), ("}\n- -\n\nRead mor", 5)],
    )


def test_edit_tolerance_scales_with_line_length(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LEAST_CHARS_PER_RANGE", 1)
    # Synthetic lines, with copies at the limit of one edit per 20 characters and one edit over it.
    rows, expected = [], []
    for length in (80, 179, 180, 639, 640, 876, 4_000):
        text = random_text(length, length)[:length]
        near, far = (
            re.sub("(.{10})(.{10})", replacement, text)
            for replacement in (r"\1\2#", r"\1@\2")
        )
        rows.append((length, f"{text}\n{near}\n@{far}"))
        expected.append((length, f"{text}\n@{far}"))
    rng, text = random.Random(4), random_text(1, 60)
    rows.append(
        (1, "\n".join([text, *(apply_random_edits(text, 9, rng) for _ in range(300))]))
    )
    result = line_dedup.remove_repeated_lines(documents(spark, rows), block_size=16)
    assert_rows(result.select("doc_id", "text"), [*expected, (1, text)])


def test_empty_input_returns_no_rows(spark):
    assert line_dedup.remove_repeated_lines(documents(spark, [])).count() == 0


def test_candidate_entries_scale_with_lines_not_pairs(spark):
    # Synthetic lines with random edits.
    rng = random.Random(5)
    texts = [random_text(seed, 80) for seed in range(20)]
    rows = [
        (doc_id, "\n".join(apply_random_edits(text, 6, rng) for text in texts))
        for doc_id in range(15)
    ]
    lines = line_dedup._explode_lines(
        select_texts(documents(spark, rows)), line_dedup.MIN_CHARS
    )
    entries = line_dedup._build_candidate_entries(
        lines, [(20, 1_000, 1)], EditTolerance(None, 20)
    )
    assert 15 * 20 <= entries.count() < 2 * 15 * 20


def test_shared_phrase_beyond_max_shift_yields_no_candidates():
    # Synthetic lines of random letters that share only a phrase near the start.
    rng = random.Random(8)
    tolerance = EditTolerance(None, 20)
    phrase = random_text(8, 20)[:45]
    fillers = ["".join(rng.choices(ascii_letters, k=955)) for _ in range(2)]
    lines = [
        filler[:pos] + phrase + filler[pos:] for filler, pos in zip(fillers, (10, 50))
    ]
    batch = pa.record_batch({"node": [1, 2], "line": lines})
    [(_, signatures)] = line_dedup._generate_bucket_signatures([batch], tolerance)
    assert not any(
        len(nodes)
        for _, nodes, _ in line_dedup._generate_bucket_entries(signatures, tolerance)
    )


@pytest.mark.parametrize("length", [180, 199, 260, 383, 1_000, 2_047])
def test_single_intact_segment_is_found_at_any_allowed_shift(length):
    # A synthetic line of random letters, edited in every segment but one.
    text = "".join(random.Random(length).choices(ascii_letters + "é漢😀", k=length))
    tolerance = EditTolerance(None, 20)
    n_segments = length // 20 + 1
    for intact, edit_before, edit_after in product(
        range(n_segments), ["", "#", "##"], ["", "#", "##"]
    ):
        edited = list(text)
        for segment in set(range(n_segments)) - {intact}:
            pos = length * segment // n_segments + 9
            edited[pos] = (edit_before if segment < intact else edit_after).replace(
                "##", "#" + text[pos]
            )
        edited = "".join(edited)
        if len(edited) >= length:
            batch = pa.record_batch({"node": [1, 2], "line": [text, edited]})
            [(_, signatures)] = line_dedup._generate_bucket_signatures(
                [batch], tolerance
            )
            _, nodes, indexed = next(
                line_dedup._generate_bucket_entries(signatures, tolerance)
            )
            assert 1 in nodes[indexed] and 2 in nodes


def test_unrelated_long_lines_are_rejected_without_diagonal_search(monkeypatch):
    monkeypatch.delattr(edit_distance, "_along_diagonals")
    lines = LineBuffer(
        pa.array([random_text(seed, 20_000)[:20_000] for seed in (1, 2)])
    )
    assert not within_edits(
        lines, np.array([0]), np.array([1]), np.array([1_000])
    ).any()


def test_distinguishes_characters_with_same_trailing_byte():
    lines = LineBuffer(pa.array(["é" * 100, "ĩ" * 100]))
    left = np.zeros(3, dtype=int)
    right = np.ones(3, dtype=int)
    assert within_edits(lines, left, right, np.array([5, 99, 100])).tolist() == [
        False,
        False,
        True,
    ]


def test_documents_are_scanned_once_across_length_ranges(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LEAST_CHARS_PER_RANGE", 1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    short = random_text(1, 40)[:100]
    long = random_text(2, 99)[:300]
    unique = random_text(3, 99)[:200]
    docs = documents(
        spark, [(1, f"{short}\n{long}"), (2, f"{long}!\n{unique}\n{short}")]
    )
    docs = docs.select("doc_id", "text")
    classes_df = line_dedup.find_line_classes(
        docs.mapInArrow(count_rows, docs.schema)
    ).drop("text_key")
    first_occurrences = [
        (1, 0, 1, 0, 2, True),
        (1, 1, 1, 1, 2, True),
        (2, 1, 2, 1, 1, True),
    ]
    assert_rows(
        classes_df, [*first_occurrences, (2, 0, 1, 1, 2, False), (2, 2, 1, 0, 2, False)]
    )
    assert rows_read.value == 2


@pytest.mark.parametrize(("held_bytes", "most_parcels"), [(2**25, 50), (2**18, 500)])
def test_packing_coalesces_chunks_and_preserves_all_signatures(
    monkeypatch, held_bytes, most_parcels
):
    monkeypatch.setattr(line_dedup, "_PORTION_BYTES", 1_000)
    monkeypatch.setattr(line_dedup, "_HELD_BYTES", held_bytes)
    tolerance = EditTolerance(None, 20)
    batch = pa.record_batch(
        {"node": range(300), "line": [random_text(seed, 80) for seed in range(300)]}
    )
    packed = pa.Table.from_batches(line_dedup._pack_signatures([batch], 50, tolerance))
    signatures = np.concatenate(
        [
            chunk
            for _, chunk in line_dedup._generate_bucket_signatures([batch], tolerance)
        ]
    )
    unpacked, records_per_row = unpack_records(packed, signatures.dtype)
    assert len(packed) <= most_parcels
    assert sorted(unpacked.tolist()) == sorted(signatures.tolist())
    buckets = np.concatenate(
        [
            chunk
            for chunk, _ in line_dedup._generate_bucket_signatures([batch], tolerance)
        ]
    )
    expected = zip(signatures.tolist(), ((buckets >> 32) * 50 >> 32).tolist())
    assert set(
        zip(unpacked.tolist(), np.repeat(packed["destination"], records_per_row))
    ) == set(expected)


def test_reducing_duplicate_pairs_preserves_all_candidate_pairs(spark):
    def get_candidate_pairs(entries):
        return {
            frozenset([left[1], right[1]])
            for left, right in combinations(entries, 2)
            if left[0] == right[0] and left[1] != right[1] and (left[2] or right[2])
        }

    rng, entries = random.Random(6), []
    for start in rng.choices(range(0, 300, 6), k=300):
        nodes = rng.sample(range(start, start + 8), rng.randint(2, 4))
        entries += [(min(nodes), node, rng.random() < 0.4) for node in nodes]
    entries_df = spark.createDataFrame(
        entries, "bucket long, node long, indexed boolean"
    )
    reduced = line_dedup._reduce_duplicate_pairs(entries_df).collect()
    assert get_candidate_pairs(reduced) >= get_candidate_pairs(entries)
    assert len(reduced) < len({entry[:2] for entry in entries})


def test_multi_pass_verification_preserves_all_edges(spark):
    lines = [
        (node, random_text(node // 2, 30)[:99] + str(node % 2)) for node in range(40)
    ]
    lines = spark.createDataFrame(lines, "node long, line string")
    entries = lines.selectExpr("node DIV 2 AS bucket", "node", "true AS indexed")
    edges = line_dedup._find_edit_distance_edges(
        entries, lines, EditTolerance(None, 20), 16, wave_chars=2_000
    )
    assert_rows(edges, [(node + 1, node) for node in range(0, 40, 2)])
    assert len({file.rpartition("/")[0] for file in edges.inputFiles()}) == 2


@pytest.mark.parametrize("lengths", [[72], [400], [40, 70, 110, 160, 220, 300]])
def test_signature_shuffle_size_is_bounded_relative_to_corpus(
    spark, monkeypatch, lengths
):
    monkeypatch.setattr(line_dedup, "_LEAST_CHARS_PER_RANGE", 1)
    # Synthetic lines, plus copies with one edit per 20 characters.
    texts = [
        random_text(seed, 99)[: lengths[seed % len(lengths)]] for seed in range(120)
    ]
    rows = list(enumerate(texts + [re.sub("(.{20})", r"\1#", text) for text in texts]))
    docs, shuffle_sizes = documents(spark, rows), []
    map_in_arrow = type(docs).mapInArrow

    def instrumented_map_in_arrow(df, function, schema):
        shuffle_sizes.append(shuffle_bytes := spark.sparkContext.accumulator(0))

        def count_bytes(batches):
            for batch in function(batches):
                shuffle_bytes.add(sum(map(len, batch.to_pydict().get("records", []))))
                yield batch

        return map_in_arrow(df, count_bytes, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", instrumented_map_in_arrow)
    classes_df = line_dedup.find_line_classes(docs).select("doc_id", "first_doc_id")
    assert_rows(classes_df, [(doc_id, doc_id % len(texts)) for doc_id, _ in rows])
    assert (
        0
        < max(shuffle_bytes.value for shuffle_bytes in shuffle_sizes)
        < 1.2 * sum(len(text) for _, text in rows)
    )


@pytest.mark.parametrize("limits", [(None, 20), (None, 5), (12, 20), (3, 20)])
def test_shuffle_passes_emit_each_signature_once_and_match_estimates(limits):
    tolerance = EditTolerance(*limits)
    lengths = np.arange(20, 560)
    lines = [random_text(length, length)[:length] for length in lengths.tolist()]
    batch = pa.record_batch({"node": lengths, "line": lines})
    expected = edit_distance.estimate_signatures_per_step(
        lengths, np.ones_like(lengths), tolerance
    )

    def collect_signatures(*shuffle_pass):
        chunks = line_dedup._generate_bucket_signatures(
            [batch], tolerance, *shuffle_pass
        )
        return [signature for _, chunk in chunks for signature in chunk.tolist()]

    multi_pass_signatures = []
    for step in np.flatnonzero(expected):
        passes = (
            line_dedup._ShufflePass(range(step, step + 1), shard, 3)
            for shard in range(3)
        )
        step_signatures = [
            signature
            for shuffle_pass in passes
            for signature in collect_signatures(shuffle_pass)
        ]
        assert len(step_signatures) == pytest.approx(expected[step], rel=0.15)
        multi_pass_signatures += step_signatures
    assert sorted(multi_pass_signatures) == sorted(collect_signatures())


def test_finds_near_duplicates_at_length_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_LEAST_CHARS_PER_RANGE", 1)
    lengths = [
        boundary + offset
        for boundary in (96, 2_048, 3_072)
        for offset in (-12, -4, -3, -1, 0)
    ]
    texts = {length: random_text(length, length)[:length] for length in lengths}
    docs = documents(
        spark, [(doc_id, f"{text}\n...{text}") for doc_id, text in texts.items()]
    )
    result = line_dedup.remove_repeated_lines(docs, max_edits=3)
    assert_rows(result.select("doc_id", "text"), list(texts.items()))


@pytest.mark.parametrize("letters", [3, 200, 2_000])
def test_single_word_band_verifies_up_to_63_edits_at_max_shift(monkeypatch, letters):
    monkeypatch.delattr(edit_distance, "_along_diagonals")
    # Synthetic lines, shifted as far as their edit limits allow.
    rng = random.Random(7)
    alphabet = [chr(0x4E00 + n) for n in range(letters)]
    pairs = []
    for edits in (14, 15, 16, 30, 31, 32, 62, 63):
        for shift in (0, 1, edits // 2, edits - edits // 2, edits - 1, edits):
            text = "".join(rng.choices(alphabet, k=90))
            pairs.append(("<" * shift + text, text + ">" * (edits - shift)))
    lines = LineBuffer(pa.array([line for pair in pairs for line in pair]))
    distances = np.array([levenshtein(*pair) for pair in pairs])
    left = 2 * np.arange(len(pairs))
    assert within_edits(lines, left, left + 1, distances).all()
    assert not within_edits(lines, left, left + 1, distances - 1).any()
