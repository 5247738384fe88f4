"""Join findings back to their source rows.

Findings grow with the corpus, so they are never broadcast. A shuffle hash join is used to avoid
sorting rows with long texts. In both functions, `keys` maps each join key column of `findings` to
an expression over `rows`. The other columns of `findings` overwrite any with the same name, and
null keys never match.
"""

from pyspark.sql import Column, DataFrame

from plumeworks.llm.corpus import unique_column_name
from plumeworks.llm.sieve import bloom_prefilter


def attach(rows: DataFrame, findings: DataFrame, **keys: Column) -> DataFrame:
    """Left join `findings` onto `rows`. Unmatched rows get nulls."""
    keyed_rows, keyed_findings, join_keys = _with_helper_keys(rows, findings, keys)
    return keyed_rows.join(keyed_findings.hint("shuffle_hash"), join_keys, "left").drop(
        *join_keys
    )


def join_sparse_findings(
    rows: DataFrame, findings: DataFrame, how: str, **keys: Column
) -> DataFrame:
    """Perform a `left` or `left_anti` join optimized for wide rows that mostly have no match.

    `rows` is scanned twice so that rows rejected by the Bloom filter can skip the shuffle.
    """
    keyed_rows, keyed_findings, join_keys = _with_helper_keys(rows, findings, keys)
    joined = bloom_prefilter(keyed_rows, keyed_findings, *join_keys).join(
        keyed_findings.hint("shuffle_hash"), join_keys, how
    )
    unmatched = bloom_prefilter(keyed_rows, keyed_findings, *join_keys, passing=False)
    return joined.drop(*join_keys).unionByName(
        unmatched.drop(*join_keys), allowMissingColumns=True
    )


def _with_helper_keys(
    rows: DataFrame, findings: DataFrame, keys: dict[str, Column]
) -> tuple[DataFrame, DataFrame, list[str]]:
    value_cols = [name for name in findings.columns if name not in keys]
    key_aliases = {name: unique_column_name(rows, name) for name in keys}
    keyed_rows = rows.withColumns(
        {key_aliases[name]: key for name, key in keys.items()}
    ).drop(*value_cols)
    return (
        keyed_rows,
        findings.withColumnsRenamed(key_aliases),
        list(key_aliases.values()),
    )
