"""Test that verbatim and value-substituted leaks are detected and near misses are not flagged.

All questions in this module are synthetic.
"""

from __future__ import annotations

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    supplied,
    with_conflicting_columns,
)
from tests.support import assert_rows, data_dir
from wreckoner.llm import decontamination
from wreckoner.llm.queries import benchmark_leaks
from wreckoner.llm.templates import NAME, NUMBER, UNIT, slot_type

format_walk_item = "{} walks {} {} to meet {} and then {} walks {} {} more while {} waits at the gate".format
ORIGINAL = format_walk_item("Tom", 5, "km", "Ann", "Tom", 3, "km", "Ann")
BENCHMARK_ITEMS = [
    (7, ORIGINAL),
    (3, ORIGINAL),
    (4, "Which planet has the most moons?"),
    (5, "Yes or no?"),
]
BENCHMARK_ITEMS += [
    (6, None),
    (8, ""),
    (None, random_text(8, 12)),
    (9, "1 2 3 4 5 6 7 8 9"),
]

# Maps each text to its expected (item_id, matched_words, changed_slots).
EXPECTED_LEAKS = {
    f"{random_text(1, 20)} {ORIGINAL}. {random_text(2, 20)}": (3, 20, 0),
    ORIGINAL.upper().replace(" ", ",\n"): (3, 20, 0),
    ORIGINAL.lower(): (3, 20, 0),
    format_walk_item("Zoë", "1,250.5", "miles", "Li", "Zoë", "twelve", "miles", "Li"): (
        3,
        20,
        8,
    ),
    format_walk_item("Ann", 4, "km", "Tom", "Ann", 4, "km", "Tom"): (3, 20, 6),
    " ".join(ORIGINAL.split()[3:13]): (3, 10, 0),
    "Quiz: which planet has the most moons": (4, 6, 0),
    f"{random_text(3, 30_000)} {random_text(8, 12)}": (None, 12, 0),
}
CLEAN_TEXTS = [
    format_walk_item("Bob", 6, "miles", "Eve", "Sam", 2, "yards", "Joe"),
    format_walk_item("Bob", 6, "miles", "Bob", "Bob", 2, "miles", "Bob"),
    " ".join(ORIGINAL.split()[:7]),
    " ".join(ORIGINAL.split()[7:14]),
    "Answer yes or no? Which planet has the most rings?",
    "11 12 13 14 15 16 17 18 19",
]


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def assert_finds_only_leaks(spark):
    rows = [
        *enumerate([*EXPECTED_LEAKS, *CLEAN_TEXTS]),
        *[(99, ORIGINAL.lower())] * 40,
        *EDGE_CASE_DOCUMENTS,
    ]
    result = decontamination.find_leaks(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_rows(
        result.drop("text_key"),
        [
            (
                i,
                t in EXPECTED_LEAKS,
                int(t in EXPECTED_LEAKS),
                *EXPECTED_LEAKS.get(t, (None, 0, 0)),
            )
            for i, t in rows
        ],
    )


def test_slot_type_classifies_words():
    words = ["3.5", "Seven", "Miles", "$", "Élise", "How", "NASA", "walks"]
    assert list(map(slot_type, words)) == [
        NUMBER,
        NUMBER,
        UNIT,
        UNIT,
        NAME,
        None,
        None,
        None,
    ]


def test_flags_leaks_but_not_near_misses_or_edge_cases(spark, as_if_large):
    assert_finds_only_leaks(spark)


def test_detects_complete_short_item_with_substituted_values(spark):
    items = [
        (8, "Add 3 and 4 then take away 5"),
        (9, "Share 12 pears among 3 boys and 2 girls"),
        (10, "What is 15% of 240 dollars plus 30 dollars?"),
        (11, "Tom gives Ann 4 plums and Ann gives Tom 9 figs"),
        (12, "Sort 8, 3, 5, 1 and 7 from the smallest one up"),
    ]
    # Maps each text to its expected (item_id, matched_words, changed_slots).
    leaks = {
        "Quiz: Add 6 and 7 then take away 8 please": (8, 8, 3),
        "Share 20 pears among 4 boys and 6 girls": (9, 9, 3),
        "What is 20% of 350 dollars plus 45 dollars?": (10, 10, 3),
        "Bob gives Eve 2 plums and Eve gives Bob 3 figs": (11, 11, 6),
        "Sort 9, 4, 6, 2 and 0 from the smallest one up": (12, 12, 5),
    }
    partial_match = "What is 20% of 350 dollars plus 45 pears?"
    inconsistent_slots = "Bob gives Eve 2 plums and Sam gives Joe 3 figs"
    low_overlap = "What is 20 percent of 350 euros plus 45 euros?"
    rows = list(enumerate([*leaks, partial_match, inconsistent_slots, low_overlap]))
    result = decontamination.find_leaks(documents(spark, rows), benchmark(spark, items))
    assert_rows(
        result.select("doc_id", "item_id", "matched_words", "changed_slots"),
        [(i, *leaks.get(text, (None, 0, 0))) for i, text in rows],
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", 64)
    assert_finds_only_leaks(spark)


def test_phrase_shared_by_many_items_and_documents_is_aligned_once(spark, monkeypatch):
    phrase = random_text(0, 9)
    original_matches = decontamination._matches
    join_row_counts = []
    items = [(n, f"{phrase} {random_text(n, 10)}") for n in range(1, 101)]
    rows = [
        (n, f"{random_text(n, n % 30)} {phrase} {random_text(n + 500, 5)}")
        for n in range(200, 700)
    ]

    def spy_matches(joined_df):
        join_row_counts.append(joined_df.count())
        return original_matches(joined_df)

    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    docs = documents(spark, [*rows, items[41]])
    result = decontamination.find_leaks(docs, benchmark(spark, items))
    expected = [(n, 100, 1, 9) for n, _ in rows] + [(42, 100, 42, 19)]
    assert_rows(
        result.select("doc_id", "n_items", "item_id", "matched_words"), expected
    )
    # Two traces, each with two windows shared by every item, plus ten more for the full-item match.
    assert join_row_counts == [2 * 2 * len(items) + 10]


def test_flags_exactly_the_supplied_documents_containing_an_item(spark):
    items = [item["text"] for item in supplied("benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"] for item in items))
        for row in supplied("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result = benchmark_leaks(spark, data_dir("sf0.01"))
    assert_rows(result.select("doc_id", "contaminated"), expected)


def test_empty_tables(spark):
    docs = documents(spark, [(1, ORIGINAL)])
    assert (
        decontamination.drop_leaks(docs, benchmark(spark, [])).collect()
        == docs.collect()
    )
    assert (
        decontamination.find_leaks(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
