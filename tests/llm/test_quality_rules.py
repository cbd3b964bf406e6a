"""Test quality metrics against hand-computed values and reference SQL, plus policies and ablations."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text, supplied
from tests.support import assert_matches_sql, assert_rows, data_dir
from wreckoner.llm import quality_rules as rules
from wreckoner.llm.queries import quality_verdicts

EIGHT_WORDS = "a b c d e f g h"


@pytest.fixture(scope="module")
def ledger(spark):
    # Synthetic low-quality texts: symbol-heavy, uppercase, both, and too short.
    symbol_text = random_text(2, 30).replace(" ", "## ")
    texts = [
        random_text(1, 25),
        symbol_text,
        random_text(3, 40).upper(),
        symbol_text.upper(),
        random_text(4, 5),
    ]
    return rules.build_quality_metrics(documents(spark, enumerate(texts)))


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "é𝄞 <b>\x0bx\u00a0y\n\n \n \né𝄞 <b>\x0bx\u00a0y\né𝄞 <b>\x0bx\u00a0y ",
        f"{EIGHT_WORDS} x {EIGHT_WORDS} y",
        f"{EIGHT_WORDS} x a b c d e f g",
        "a " * 9,
        "a " * 8,
        None,
    ]
    metrics_df = rules.build_quality_metrics(documents(spark, enumerate(texts))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        metrics_df,
        [
            (0, 9, 24, 6, 1, 0),
            (1, 18, 18, 0, 0, 16),
            (2, 16, 16, 0, 0, 0),
            (3, 9, 9, 0, 0, 9),
            (4, 8, 8, 0, 0, 0),
            (5, 0, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables_match_reference_sql(spark, tmp_path, rows):
    table = documents(spark, rows).drop("lines").toArrow()
    pq.write_table(table, tmp_path / "documents.parquet")
    assert_matches_sql(
        quality_verdicts(spark, str(tmp_path)), str(tmp_path), "quality_verdicts"
    )


def test_supplied_documents_match_reference_sql_and_labels(spark):
    verdicts = quality_verdicts(spark, data_dir("sf0.01"))
    assert_matches_sql(verdicts, data_dir("sf0.01"), "quality_verdicts")
    kept_by_id = {
        row.doc_id: row.kept for row in verdicts.filter("n_words >= 20").collect()
    }
    labels = [row for row in supplied("labels") if row["doc_id"] in kept_by_id]
    matches_label = [kept_by_id[row["doc_id"]] == row["quality"] for row in labels]
    assert sum(matches_label) >= 0.99 * len(matches_label)


def test_policy_versions_reuse_the_same_metrics(ledger):
    def get_kept_ids(policy):
        return {
            row.doc_id
            for row in rules.apply_policy(ledger, policy).filter("kept").collect()
        }

    assert list(
        map(
            get_kept_ids, [rules.BASE_POLICY, rules.MARKUP_POLICY, rules.CURRENT_POLICY]
        )
    ) == [{0, 1, 2, 3}, {0, 2}, {0}]
    multi_failure_df = (
        rules.apply_policy(ledger)
        .filter("doc_id = 3")
        .select("failed_rules", "policy_version")
    )
    assert_rows(multi_failure_df, [("many_symbols,shouting", 3)])
    assert_rows(
        rules.compare_policies(ledger, rules.MARKUP_POLICY, rules.CURRENT_POLICY),
        [
            (True, True, 1, 25, 0),
            (True, False, 1, 40, 64),
            (False, False, 3, 65, 1 + 4 + 64),
        ],
    )


def test_ablation_reports_impact_of_removing_or_adding_a_rule(ledger):
    assert_rows(
        rules.ablate(ledger, rules.MARKUP_POLICY).filter("failing_docs > 0"),
        [
            ("few_words", True, 1, 1, 5, 0),
            ("many_symbols", True, 2, 2, 60, 0),
            ("shouting", False, 2, 1, 40, 0),
        ],
    )


def test_query_plan_splits_text_once_without_python_udfs(spark, monkeypatch):
    monkeypatch.setattr(rules, "store", lambda df, _: df)
    metrics_df = rules.build_quality_metrics(
        spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    )
    plan = (
        rules.apply_policy(metrics_df)
        .filter("kept")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("split(") == 1
