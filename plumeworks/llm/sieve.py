"""Bloom filtering to drop rows with no matching join key before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import named
from plumeworks.llm.corpus import unique_column_name

# Filter dimensions: rows, and 64-bit words per row. The size is 8 MB regardless of the key count.
_N_ROWS, _N_WORDS = 1024, 1000
_BITS_PER_KEY = 3


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, *keys: str, passing: bool = True
) -> DataFrame:
    """Return the rows of `df` whose keys may be in `keys_df`.

    The result can include false positives, so it must be followed by an exact join. The blocked
    Bloom filter is stored as a table, so it is built and probed with built-in functions. It is
    selective up to about ten million keys, beyond which the false positive rate keeps rising.
    With `passing=False`, return the remaining rows, whose keys are definitely not in `keys_df`.
    """
    row, word, mask = _place(F.xxhash64(*keys))
    word_masks = keys_df.groupBy(*named(row=row, word=word)).agg(
        *named(bits=F.bit_or(mask))
    )
    sparse_rows = word_masks.groupBy("row").agg(
        *named(used="sort_array(collect_list(struct(word, bits)))")
    )
    padding_expr = (
        "array_repeat(0L, each.word - coalesce(get(used, i - 1).word, -1) - 1)"
    )
    dense_expr = f"flatten(transform(used, (each, i) -> concat({padding_expr}, array(each.bits))))"
    row_col = unique_column_name(df, "row")
    words_col = unique_column_name(df, "words")
    bloom_filter = sparse_rows.select(*named(**{row_col: "row", words_col: dense_expr}))
    might_contain = (F.col(row_col) == row) & (
        F.get(words_col, word).bitwiseAND(mask) == mask
    )
    return df.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_semi" if passing else "left_anti",
    )


def _place(key_hash: Column) -> tuple[Column, Column, Column]:
    """Return the Bloom filter row index, word index and bit mask for a key hash."""

    def hash_index(shift: int, size: int) -> Column:
        return F.pmod(F.shiftright(key_hash, shift), size).cast("int")

    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, hash_index(6 * n, 64))
        for n in range(_BITS_PER_KEY)
    )
    return (
        hash_index(32, _N_ROWS),
        hash_index(48, _N_WORDS),
        reduce(lambda a, b: a.bitwiseOR(b), bits),
    )
