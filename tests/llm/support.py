"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = "ba de ki lo mu na pe ri so tu ve wa xi yo zu ñé".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """text_hash _text_hash _doc_id node bucket key _key _edit _fields _file _place _first
    _row _words line start length rank sequence day _url kept copies words""".split()


def generate_text(seed: Hashable, n_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions."""
    return table(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could conflict with operator internals, all set to `mine`."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*_CONFLICTING_COLUMNS, "a.b"]}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that each column from `with_conflicting_columns` appears once and is unchanged."""
    arrow_table = df.toArrow()
    assert all(
        set(arrow_table[name].to_pylist()) == {"mine"}
        for name in [*_CONFLICTING_COLUMNS, "a.b"]
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
