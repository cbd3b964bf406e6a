"""Multi-label classification of free-text charges into offence types.

One logistic regression per type is trained on manually labelled charges and a short glossary.
Features are word unigrams, word bigrams and character n-grams, which makes the models robust to
typos. The full text and each clause are scored separately and their predicted types are combined,
so an offence is detected regardless of its position or of other offences in the same charge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_prepend,
    bool_or,
    broadcast,
    col,
    concat,
    desc,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    upper,
    when,
    xxhash64,
)

from wreckoner.functions import conditions
from wreckoner.operators.cleaning import select_distinct_non_null, drop_nulls
from wreckoner.operators.skew import skew_join
from wreckoner.plans.models.logistic import INTERCEPT, fit_multilabel_logistic
from wreckoner.plans.text.wordings import count_rows_per_charge
from wreckoner.plans.vehicles import aggregate_per_vehicle
from wreckoner.schema import PERSON_KEY, UNIT_KEY
from wreckoner.sources.scratch import materialize

# Offence types and their plain-English seed phrases.
GLOSSARY = {
    "alcohol": "alcohol; drunk; intoxicated; DWI; DUI; refused a breath test; open container",
    "distraction": "distracted; using a phone; texting; inattention",
    "equipment": "defective brakes; broken lamp; faulty speedometer; bald tyre; no belt; no helmet",
    "insurance": "no insurance; uninsured; insurance expired; lapsed cover",
    "leaving_scene": "left the scene; hit and run; fled; crash not reported",
    "licence": "no licence; suspended license; unlicensed; banned; no registration; false plates",
    "manoeuvre": "followed too closely; unsafe lane change; illegal turn; overtaking; reversing",
    "parking": "parked; illegal parking",
    "right_of_way": "failed to yield; did not give way; ran a red light; ignored a stop sign",
    "speeding": "speeding; excessive speed; too fast; over the speed limit; racing",
}

_CLAUSE_DELIMITER_PATTERN = r"[,;:/.]\s|\s(?:AND|ALSO)\s"
# Feature hashing bounds the size of the weights table.
_NUM_HASHED_FEATURES = 2**18
# Word unigrams and bigrams, and character 3-grams and 4-grams.
_NGRAM_PATTERNS = [r" \S+ ", r" \S+ \S+ ", ".{3}", ".{4}"]
# Floor for the decision threshold. Nearly every charge names an offence, so a type above this
# probability is accepted if it is more likely than all other types combined.
_MIN_PROBABILITY = 0.15


def _words(text: Column) -> Column:
    masked_text = regexp_replace(text, "[0-9]+", "#")
    return regexp_replace(
        concat(lit(" "), masked_text, lit(" ")), r"[^\p{L}\p{M}#]+", " "
    )


def _split_into_clauses(charge_texts: DataFrame) -> DataFrame:
    """Explode each ``charge`` into its full text and its clauses, normalized as ``words``.

    ``whole`` flags the full-text row.
    """
    text = upper("charge")
    text_and_clauses = array_prepend(split(text, _CLAUSE_DELIMITER_PATTERN), text)
    segments = array_distinct(transform(text_and_clauses, _words))
    exploded = charge_texts.select("*", posexplode(segments).alias("place", "words"))
    return exploded.withColumn("whole", col("place") == 0)


def _feature_indices() -> Column:
    """Return the feature indices of the intercept and the hashed n-grams in ``words``."""
    ngrams = concat(
        *(
            regexp_extract_all("words", lit(f"(?=({pattern}))."))
            for pattern in _NGRAM_PATTERNS
        )
    )
    indices = transform(
        ngrams, lambda ngram: 1 + pmod(F.hash(ngram), _NUM_HASHED_FEATURES)
    )
    return array_prepend(array_distinct(indices), INTERCEPT)


def _fit_weights(training_data: DataFrame, max_examples: int) -> DataFrame:
    """Fit the models and return one row per ``feature`` with a weight for each offence type."""
    group_cols = ["words", "whole", "coded_types"]
    examples = (
        _split_into_clauses(training_data)
        .groupBy(*group_cols)
        .count()
        .orderBy(desc("count"), xxhash64(*group_cols))
        .limit(max_examples)
        .select("whole", "coded_types", "count", _feature_indices().alias("features"))
        .toArrow()
    )
    coded_types = examples["coded_types"].to_pylist()
    labels = np.array(
        [[offence in types for offence in GLOSSARY] for types in coded_types]
    )
    # Negative labels hold for every clause. Positive labels hold only for the full text, because
    # we don't know which clause names the offence.
    label_mask = ~labels | examples["whole"].to_numpy()[:, None]
    sample_weights = label_mask * examples["count"].to_numpy()[:, None]
    features, weights = fit_multilabel_logistic(
        examples["features"].combine_chunks(), labels, sample_weights
    )
    weights_table = pa.table(
        {"feature": features, **dict(zip(GLOSSARY, weights.T.astype(float)))}
    )
    return training_data.sparkSession.createDataFrame(weights_table)


def charge_offence_types(
    charges: DataFrame,
    labelled_charges: DataFrame | None = None,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return each distinct charge with its predicted ``offence_types`` and its ``row_count``.

    ``labelled_charges`` supplies training texts (``charge``) and their labels (``coded_types``).
    If omitted, only the glossary is used. The models are fitted to at most ``max_examples`` texts
    and clauses, most frequent first.

    ``offence_types`` is sorted and may be empty. ``confidence`` is the probability of the most
    likely type. ``mentions_speed`` is the result of the 'SPEED' keyword search, for comparison.
    """
    seed_examples = [
        {"charge": phrase, "coded_types": [offence]}
        for offence, phrases in GLOSSARY.items()
        for phrase in phrases.split("; ")
    ]
    training_data = charges.sparkSession.createDataFrame(
        pa.Table.from_pylist(seed_examples)
    )
    if labelled_charges is not None:
        training_data = training_data.unionByName(
            drop_nulls(labelled_charges.select(*training_data.columns))
        )

    charge_counts = count_rows_per_charge(charges).withColumn(
        "id", monotonically_increasing_id()
    )
    charge_counts = materialize(charge_counts, "wordings")
    probabilities = (
        _split_into_clauses(charge_counts)
        .select("id", "place", explode(_feature_indices()).alias("feature"))
        .join(broadcast(_fit_weights(training_data, max_examples)), "feature")
        .groupBy("id", "place")
        .agg(*((1 / (1 + exp(-F.sum(offence)))).alias(offence) for offence in GLOSSARY))
    )
    threshold = greatest(
        least(sum(map(col, GLOSSARY)), lit(1.0)) / 2, lit(_MIN_PROBABILITY)
    )
    predicted_types = (
        when(bool_or(col(offence) > threshold), offence) for offence in sorted(GLOSSARY)
    )
    predictions = probabilities.groupBy("id").agg(
        array_compact(array(*predicted_types)).alias("offence_types"),
        F.max(greatest(*GLOSSARY)).alias("confidence"),
    )
    return charge_counts.join(predictions, "id").select(
        "charge",
        "offence_types",
        "confidence",
        "row_count",
        conditions.is_speeding_charge().alias("mentions_speed"),
    )


def speeding_makes_by_meaning(
    units: DataFrame,
    charges: DataFrame,
    persons: DataFrame,
    classified_charges: DataFrame,
) -> DataFrame:
    """Count vehicles per make with a licensed person whose charge is classified as speeding.

    ``classified_charges`` is the output of ``charge_offence_types``. Relative to the classifier,
    the 'SPEED' keyword search has ``missed_count`` false negatives and ``mistaken_count`` false
    positives, such as vehicles with a broken speedometer.
    """
    is_speeding = array_contains("offence_types", "speeding").alias("meant")
    speed_flags = classified_charges.select("charge", is_speeding, "mentions_speed")
    speed_flags = materialize(
        speed_flags.filter("meant OR mentions_speed"), "speed-wordings"
    )
    flag_aggs = [bool_or(flag).alias(flag) for flag in ("meant", "mentions_speed")]
    licensed_persons = select_distinct_non_null(
        persons.filter(conditions.is_licensed()), PERSON_KEY
    )
    charged_persons = (
        skew_join(charges.select(*PERSON_KEY, "charge"), speed_flags, ["charge"])
        .groupBy(*PERSON_KEY)
        .agg(*flag_aggs)
        .join(licensed_persons, PERSON_KEY, "left_semi")
    )
    return (
        units.selectExpr(*UNIT_KEY, "veh_make_id AS make")
        .distinct()
        .join(aggregate_per_vehicle(charged_persons, *flag_aggs), UNIT_KEY)
        .groupBy("make")
        .agg(
            expr("count_if(meant) AS vehicle_count"),
            expr("count_if(meant AND NOT mentions_speed) AS missed_count"),
            expr("count_if(mentions_speed AND NOT meant) AS mistaken_count"),
        )
    )
