"""Rule-based quality filtering with a per-document failure bitmask.

A single scan of the texts computes all metrics, evaluates all rules and stores the results in a
narrow metrics table. A policy is just a mask over the failure bits, so applying a new version,
comparing versions and running rule ablations never rescan the texts. Only built-in Spark
expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wreckoner.llm.frames import store, select_texts

WINDOW_WORDS = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"

# Failure condition for each rule. Append only: a rule's position determines its persisted bit.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 15 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 40 * n_letters",
}
RULE_BITS = {rule: 1 << idx for idx, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A published, versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the rules this policy enforces."""
        return sum({RULE_BITS[rule] for rule in self.rules})

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)


BASE_POLICY = Policy(1, ("few_words", "repeated_passages"))
MARKUP_POLICY = Policy(2, (*BASE_POLICY.rules, "many_symbols", "repeated_lines"))
CURRENT_POLICY = Policy(
    3, (*MARKUP_POLICY.rules, "odd_word_length", "few_letters", "shouting")
)


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Store and return ``doc_id``, quality metrics and ``failure_bits`` for each row of ``docs``.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted.

    - ``n_words``, ``n_lines``; ``word_chars``: code points in words
    - ``n_letters``, ``n_capitals``; ``n_symbols``: the characters ``# * $ % & | < >``
    - ``n_dup_lines``: lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence

    Null text is treated as empty, so it fails ``few_words``. Texts are never truncated. Null ids
    and duplicate rows are preserved, other columns are ignored, and empty input produces empty
    output.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def compute_metrics(words: Column, lines: Column) -> Column:
        word_chars = length(concat_ws("", words))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(_SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_letters": word_chars - count_matches(_NON_LETTER_PATTERN),
            "n_capitals": count_matches(r"\p{Lu}"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metric_cols = inline(zip_with(array(words), array(lines), compute_metrics))
    bits_sql = " | ".join(
        f"IF({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    metrics = (
        select_texts(docs)
        .select("doc_id", metric_cols)
        .withColumn("failure_bits", expr(bits_sql))
    )
    return store(metrics, "ledger")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return transform(array(value), func)[0]


def _count_words_in_repeated_windows(words: Column) -> Column:
    def get_window(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, idx: Column) -> Column:
            prev_entry = get(sorted_windows, idx - 1)
            next_entry = get(sorted_windows, idx + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return sort_array(F.filter(sorted_windows, has_duplicate).getField("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, k: least(start - get(starts, k - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        indexed = transform(
            windows, lambda w, k: struct(w.alias("window"), k.alias("start"))
        )
        num_covered = _bind_once(
            _bind_once(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        # Most texts have no duplicate windows, so a hash-based check avoids the sort.
        return when(
            size(array_distinct(windows)) < size(windows), num_covered
        ).otherwise(0)

    windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), get_window)
    return when(
        size(words) > WINDOW_WORDS, _bind_once(windows, count_repeated_words)
    ).otherwise(0)


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Evaluate ``policy``, adding the ``kept``, ``failed_rules`` and ``policy_version`` columns."""
    failed_rules = [
        when(policy.failures().bitwiseAND(RULE_BITS[rule]) != 0, rule) for rule in RULES
    ]
    return metrics.withColumns(
        {
            "kept": policy.failures() == 0,
            "failed_rules": concat_ws(",", *failed_rules),
            "policy_version": lit(policy.version),
        }
    )


def ablate(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Measure each rule's impact under ``policy`` from counts grouped by failure bitmask.

    ``failing_docs`` counts documents that fail the rule. ``decided_docs`` and ``decided_words``
    cover those that fail no other rule in the policy: they would be kept if the rule were removed,
    or rejected if it were added. ``always_with`` is the bitmask of other rules that every document
    failing this rule also fails.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(rule).alias("rule"), lit(RULE_BITS[rule]).alias("bit"))
        for rule in RULES
    ]
    fails_rule = col("failure_bits").bitwiseAND(col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(bitwise_not("bit")) == 0
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        bitmask_counts.select("*", inline(array(*rules)))
        .groupBy("rule", (col("bit").bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            sum_if("docs", fails_rule).alias("failing_docs"),
            sum_if("docs", is_only_failure).alias("decided_docs"),
            sum_if("words", is_only_failure).alias("decided_words"),
            bit_and(when(fails_rule, col("failure_bits") - col("bit"))).alias(
                "always_with"
            ),
        )
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words by outcome under two policies, and OR their failure bits."""
    outcomes = [
        (old.failures() == 0).alias("kept_before"),
        (new.failures() == 0).alias("kept_after"),
    ]
    return metrics.groupBy(*outcomes).agg(
        F.count("*").alias("docs"),
        F.sum("n_words").alias("words"),
        bit_or(old.failures().bitwiseOR(new.failures())).alias("failure_bits"),
    )
