"""Co-occurrence analysis and spelling-variant grouping for charge texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, trim

from wreckoner.functions.text import ascii_upper, normalize_text
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.operators.graph import connected_components, build_one_edit_edges
from wreckoner.operators.pairs import find_cooccurring_pairs
from wreckoner.operators.skew import skew_join
from wreckoner.schema import PERSON_KEY
from wreckoner.sources.scratch import materialize


def count_rows_per_charge(charges: DataFrame) -> DataFrame:
    """Return each distinct ``charge`` with its ``row_count``, so each text is processed once."""
    return (
        drop_nulls(charges, ["charge"])
        .groupBy("charge")
        .agg(count("*").alias("row_count"))
    )


def charge_cooccurrence(charges: DataFrame) -> DataFrame:
    """Return charge pairs shared by at least two persons, ignoring case and surrounding spaces.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    person_charges = (
        drop_nulls(charges, PERSON_KEY)
        .filter(trim("charge") != "")
        .select(*PERSON_KEY, ascii_upper(trim("charge")).alias("wording"))
        .distinct()
    )
    person_charges = materialize(person_charges, "wordings")
    num_persons = (
        person_charges.select(*PERSON_KEY)
        .distinct()
        .agg(count("*").cast("double"))
        .scalar()
    )
    return find_cooccurring_pairs(person_charges, PERSON_KEY, "wording").select(
        col("item_a").alias("charge_a"),
        col("item_b").alias("charge_b"),
        col("holders").alias("person_count"),
        (col("holders") * num_persons / expr("double(holders_a) * holders_b")).alias(
            "lift"
        ),
    )


def charge_spelling_groups(charges: DataFrame) -> DataFrame:
    """Return each distinct charge with its group's most frequent variant and total row count.

    Groups are the connected components of texts that are one edit apart after normalizing case,
    whitespace and numbers.
    """
    charge_counts = count_rows_per_charge(charges).withColumn(
        "text", normalize_text(col("charge"))
    )
    charge_counts = materialize(charge_counts, "wordings")
    nodes = charge_counts.groupBy("text").agg(
        expr("sum(row_count) AS form_rows"),
        expr("min(struct(-row_count AS rarity, charge)) AS form_best"),
    )
    # Materialize to keep the IDs stable, since a recomputed task could assign different ones.
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()), "forms")

    components = connected_components(build_one_edit_edges(nodes))
    connected_nodes = nodes.join(components.withColumnRenamed("node", "id"), "id")
    groups = connected_nodes.groupBy("component").agg(
        F.sum("form_rows").alias("group_rows"), F.min("form_best").alias("group_best")
    )
    node_groups = skew_join(components, groups, ["component"]).withColumnRenamed(
        "node", "id"
    )
    group_labels = nodes.join(node_groups, "id", "left").selectExpr(
        "text",
        "coalesce(group_best, form_best).charge AS group_label",
        "coalesce(group_rows, form_rows) AS group_rows",
    )
    return skew_join(charge_counts, group_labels, ["text"]).select(
        "charge", "group_label", "group_rows"
    )
