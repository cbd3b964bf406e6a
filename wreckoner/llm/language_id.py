"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the highest n-gram order for which any of its n-grams occurred in training.

Words and n-grams are counted over all training texts without pruning, so the model is stored as
DataFrames. Only the most frequent words are broadcast, which keeps hot keys out of the join that
looks up the rest. Feature scores are integers, so sums don't depend on aggregation order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    concat,
    count,
    desc,
    element_at,
    exp,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from wreckoner.errors import InputError
from wreckoner.llm.frames import (
    DOCUMENT_KEYS,
    repartition_if_small,
    store,
    select_texts,
    exclude_documents,
)
from wreckoner.operators.skew import skew_join

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_POINTS_PER_NAT = 1_000
_MAX_BROADCAST_WORD_LENGTH = 40
# Pseudocount for features unseen in a language, normalized by the largest language's total.
_UNSEEN_SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training size, and tables of ``feature``, ``count`` and ``points``.

    ``points`` holds each language's scaled log frequency relative to an unseen feature. ``ngrams``
    covers all orders up to ``longest_ngram``.
    """

    languages: list[str]
    words: DataFrame
    ngrams: DataFrame
    longest_ngram: int


def train(docs: DataFrame, longest_ngram: int = 4) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Rows are not deduplicated. Raises ``InputError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = repartition_if_small(docs.select("lang", "text").dropna())
    words = labelled.select("lang", explode(_words()).alias("feature"))
    word_counts = store(words.groupBy("lang", "feature").count(), "word-counts")
    language_totals = word_counts.groupBy("lang").agg(F.sum("count").alias("total"))
    ranked_languages = language_totals.orderBy(desc("total"), "lang")
    languages = [row.lang for row in ranked_languages.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"the column lang has over {MAX_LANGUAGES} different values")

    all_ngrams = concat(*(_ngrams("feature", n) for n in range(1, longest_ngram + 1)))
    ngram_counts = (
        repartition_if_small(word_counts)
        .select("lang", "count", explode(all_ngrams).alias("feature"))
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    return LanguageModel(
        languages,
        _with_points(word_counts, languages, lit(0)),
        _with_points(
            store(ngram_counts, "ngram-counts"), languages, F.length("feature")
        ),
        longest_ngram,
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)


def _ngrams(word_col: str, length: int) -> Column:
    """Extract a word's character n-grams, padding both ends with a space except for unigrams."""
    padded = concat(lit(" "), word_col, lit(" ")) if length > 1 else col(word_col)
    return regexp_extract_all(padded, lit(f"(?=(.{{{length}}}))."), 1)


def _with_points(counts: DataFrame, languages: list[str], kind: Column) -> DataFrame:
    """Return one row of scores per feature, normalizing counts by language and feature ``kind``."""
    counts = counts.withColumn("kind", kind)
    totals = counts.groupBy("lang", "kind").agg(F.sum("count").alias("total")).toArrow()
    unseen_log_freq = log(
        _UNSEEN_SMOOTHING / max(totals["total"].to_pylist(), default=1)
    )
    points = F.round(
        _POINTS_PER_NAT * (F.log(col("count") / col("total")) - unseen_log_freq)
    )
    language_points = [
        F.sum(when(col("lang") == language, points.cast("long")).otherwise(0))
        for language in languages or [UNDETERMINED]
    ]
    feature_points = (
        counts.join(
            broadcast(counts.sparkSession.createDataFrame(totals)), ["lang", "kind"]
        )
        .groupBy("feature")
        .agg(F.sum("count").alias("count"), array(*language_points).alias("points"))
    )
    return store(feature_points, "language-model")


def predict_languages(
    docs: DataFrame, model: LanguageModel, broadcast_points: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``lang_pred``, ``score`` and ``n_words`` for each row.

    Words are lowercased runs of letters, and every word in a text is used. ``score`` is the
    predicted language's softmax probability, with temperature ``sqrt(n_words)`` because words
    aren't independent. Ties resolve to the language with more training words, as do texts with
    only unseen letters.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input gives empty output. ``broadcast_points`` caps the broadcast size without affecting results.
    """
    lang_indices = range(max(1, len(model.languages)))
    short_words = model.words.filter(F.length("feature") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent_words = short_words.orderBy(desc("count"), "feature").limit(
        broadcast_points // len(lang_indices)
    )
    group_cols = [*DOCUMENT_KEYS, "n_words"]

    partial_totals = (
        select_texts(docs)
        .select(*DOCUMENT_KEYS, explode(array(_words())).alias("words"))
        .withColumn("n_words", size("words").cast("long"))
        .select(*group_cols, explode_outer("words").alias("feature"))
        .join(broadcast(frequent_words.drop("count")), "feature", "left")
        .groupBy(*group_cols, when(isnull("points"), col("feature")).alias("feature"))
        .agg(
            count("*").alias("count"),
            array(*(F.sum(col("points")[i]) for i in lang_indices)).alias("sums"),
        )
    )
    partial_totals = store(partial_totals, "word-tallies")
    rare_words = partial_totals.dropna(subset="feature").drop("sums")
    rare_points = _score_words(rare_words.select("feature").distinct(), model)
    rare_words = skew_join(rare_words, rare_points, ["feature"], "left")
    rare_words = rare_words.withColumn(
        "sums", transform("points", lambda x: x * col("count"))
    )

    totals = (
        partial_totals.filter(isnull("feature"))
        .unionByName(rare_words.drop("points"))
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("count"),
            array(*(zeroifnull(F.sum(col("sums")[i])) for i in lang_indices)).alias(
                "sums"
            ),
        )
    )
    return _predictions_from_totals(totals, model.languages)


def _score_words(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``points`` to distinct words (``feature``) with n-gram backoff, dropping unscored words."""
    lang_indices = range(max(1, len(model.languages)))
    mean_points = array(
        *(F.round(avg(col("points")[i])).cast("long") for i in lang_indices)
    )
    backoff_levels = [
        store(words.join(model.words.drop("count"), "feature", "left"), "word-points")
    ]
    for length in range(model.longest_ngram, 0, -1):
        unscored = (
            backoff_levels[-1].filter(isnull("points")).selectExpr("feature AS word")
        )
        if unscored.isEmpty():
            break
        ngrams = unscored.select(
            "word", explode_outer(_ngrams("word", length)).alias("feature")
        )
        ngram_points = model.ngrams.filter(F.length("feature") == length).drop("count")
        backoff_points = (
            skew_join(ngrams, ngram_points, ["feature"], "left")
            .groupBy(col("word").alias("feature"))
            .agg(when(count("points") > 0, mean_points).alias("points"))
        )
        backoff_levels.append(store(backoff_points, "word-points"))
    return reduce(DataFrame.unionByName, backoff_levels).dropna(subset="points")


def _predictions_from_totals(totals: DataFrame, languages: list[str]) -> DataFrame:
    """Convert totals to predictions, rescaling and restoring duplicate rows merged by aggregation."""
    num_copies = expr("count div greatest(n_words, 1)")
    max_points = array_max("sums")
    scale = _POINTS_PER_NAT * num_copies * sqrt("n_words")
    normalizer = aggregate(
        "sums", lit(0.0), lambda acc, x: acc + exp((x - max_points) / scale)
    )
    best_position = array_position("sums", max_points).cast("int")
    predicted_lang = element_at(lit(languages or [UNDETERMINED]), best_position)
    has_prediction = (col("n_words") > 0) & lit(bool(languages))
    return totals.withColumn("copy", explode(sequence(lit(1), num_copies))).select(
        *DOCUMENT_KEYS,
        when(has_prediction, predicted_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_prediction, 1 / normalizer).otherwise(0.0).alias("score"),
        "n_words",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose predicted language scores above ``min_score``.

    If the model has no languages, scores are uninformative and only texts without letters are dropped.
    """
    is_rejected = (
        (col("score") <= min_score) if model.languages else (col("n_words") == 0)
    )
    return exclude_documents(docs, predict_languages(docs, model).filter(is_rejected))
