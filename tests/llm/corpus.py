"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir

Document = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "text_key row node count score fingerprint length part lines feature hash".split()
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a sequence of random words that is unique to ``seed``."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply ``num_edits`` random single-character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "x", "ü", "𝄞"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, random_text(9004, 40)),
    (9004, random_text(9004, 40)),
    (9004, random_text(9005, 40)),
    (None, random_text(9006, 40)),
    (None, random_text(9005, 40)),
    (None, None),
    (-(2**62), "nul \0 and 𝄞, no-break\u00a0space and 漢字"),
    (2**62, random_text(9007, 30_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def documents(
    spark: SparkSession, rows: Iterable[Document], **extra_columns: Sequence
) -> DataFrame:
    """Build a three-partition documents DataFrame with extra string and conflicting columns."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            **{
                name: pa.array(values, pa.string())
                for name, values in extra_columns.items()
            },
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def supplied(name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a table from the supplied dataset as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def brute_force_components(values: Iterable, is_linked: Callable[..., bool]) -> dict:
    """Map each value to its connected component, using all-pairs comparison."""
    values = list(set(values))
    components = {value: {value} for value in values}
    for i, left in enumerate(values):
        for right in values[:i]:
            if right not in components[left] and is_linked(left, right):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components
