"""Distributed suffix array over integer sequences, built and searched with sorts and joins.

Each input row has a unique `sequence` ID and a `symbols` array. A suffix is identified by
(`sequence`, `offset`), and that ordering defines which suffix occurs earlier. Suffixes with a
common prefix are only aggregated or range-sorted, so frequent symbols or passages cause no skew.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, union_all
from plumeworks.llm.numbering import number_stored_rows
from plumeworks.operators.joins import join_null_safe
from plumeworks.storage.workspace import Workspace

_FORWARD_WINDOW = "OVER (PARTITION BY sequence ORDER BY offset)"
_BACKWARD_WINDOW = (
    "OVER (PARTITION BY sequence ORDER BY offset DESC ROWS UNBOUNDED PRECEDING)"
)


def build_suffix_array(
    sequences: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Return all suffixes with their lexicographic position (`place`), and the suffix count.

    Uses prefix doubling (Manber and Myers, 1993): sorting on a suffix's rank and the rank `depth`
    symbols ahead gives the ranks for twice the depth. A sequence is excluded from later iterations
    once none of its suffixes ties with a different one. `ranks` holds the rank from each iteration.
    """
    exploded = sequences.selectExpr(
        "sequence", "size(symbols) AS length", "posexplode(symbols) AS (offset, rank)"
    )
    suffixes = with_columns(
        exploded, length="length - offset", ranks="array(rank)", tied="true"
    )
    resolved_dfs, depth = [], 1
    while True:
        paired = with_columns(
            suffixes,
            next=f"lead(rank, {depth}) {_FORWARD_WINDOW}",
            tied="any(tied) OVER (PARTITION BY sequence)",
        )
        paired, has_ties = workspace.store_measured(paired, F.expr("any(tied)"))
        resolved_dfs.append(
            paired.filter("NOT tied").select("sequence", "offset", "length", "ranks")
        )
        if not has_ties:
            break
        depth *= 2
        unresolved = paired.filter("tied").drop("tied")
        rank_pairs = unresolved.groupBy("rank", "next").agg(
            *named(tied=f"count(*) > 1 AND max(length) > {depth}")
        )
        # Ranks must preserve order but may have gaps, so no per-partition offsets are needed.
        ranked = with_columns(
            rank_pairs.orderBy("rank", "next"), deeper=F.monotonically_increasing_id()
        )
        reranked = join_null_safe(unresolved, workspace.store(ranked), ["rank", "next"])
        suffixes = with_columns(
            reranked, rank="deeper", ranks="array_append(ranks, deeper)"
        )
        suffixes = suffixes.drop("deeper")
    sorted_suffixes = union_all(resolved_dfs).orderBy("ranks", "sequence", "offset")
    return number_stored_rows(workspace.store(sorted_suffixes), "place")


def compute_lcp(suffix_array: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute each suffix's longest common prefix length (`lcp`) with its predecessor in the array.

    The number of iterations in which two suffixes tied bounds their LCP within a factor of two, so
    only the remaining range is compared. If the suffixes at the next offsets are also adjacent, the
    LCP is theirs plus one (Kasai et al., 2001), which avoids rescanning a long repeat per offset.
    """
    predecessors = suffix_array.selectExpr(
        "place + 1 AS place",
        "sequence AS other",
        "offset AS other_offset",
        "ranks AS other_ranks",
    )
    pairs = with_columns(
        suffix_array.join(predecessors, "place", "left"),
        rounds=_common_prefix_length_sql("ranks", "other_ranks"),
    )
    bounded = with_columns(
        pairs, sure="if(rounds > 0, least(shiftleft(1, rounds - 1), length), 0)"
    )
    next_pair_sql = (
        f"(lead(other) {_FORWARD_WINDOW}, lead(other_offset) {_FORWARD_WINDOW})"
    )
    chained = with_columns(
        bounded, follows=f"sure > 0 AND {next_pair_sql} <=> (other, other_offset + 1)"
    )

    def unverified_slice_sql(offset_col: str) -> str:
        return f"slice(symbols, {offset_col} + sure + 1, if(follows, 0, sure))"

    symbols = sequences.select("sequence", "symbols")
    with_own_slice = with_columns(
        chained.join(symbols, "sequence"), own=unverified_slice_sql("offset")
    ).drop("symbols")
    with_other_symbols = with_own_slice.join(
        symbols.withColumnRenamed("sequence", "other"), "other", "left"
    )
    extra_length_sql = f"coalesce({_common_prefix_length_sql('own', unverified_slice_sql('other_offset'))}, 0)"
    with_mismatch = with_columns(
        with_other_symbols,
        mismatch=f"if(follows, NULL, offset + sure + {extra_length_sql})",
    )
    return with_mismatch.selectExpr(
        "place",
        "sequence",
        "offset",
        f"last(mismatch, true) {_BACKWARD_WINDOW} - offset AS lcp",
    )


def _common_prefix_length_sql(left: str, right: str) -> str:
    """Build a SQL expression for the length of two arrays' common prefix."""
    matches_sql = f"zip_with({left}, {right}, (a, b) -> a <=> b)"
    return f"int(array_position(array_append({matches_sql}, false), false) - 1)"


def find_longest_previous_matches(
    sequences: DataFrame, workspace: Workspace, block_size: int = 1024
) -> DataFrame:
    """Return the `length` of each suffix's longest prefix that also starts earlier, if any.

    This is the depth of the innermost LCP interval in which the suffix is not the earliest. Each
    task resolves the intervals within a block of the suffix array. The few suffixes whose intervals
    cross a block boundary carry over to the next pass, with blocks `block_size` times as wide.
    """
    suffix_array, n_suffixes = build_suffix_array(sequences, workspace)
    pending = compute_lcp(suffix_array, sequences)
    block_span = 1
    match_dfs = []
    while True:
        block_span *= block_size
        is_final_pass = block_span >= n_suffixes
        pass_results = workspace.store(
            _sweep_blocks(pending, block_span, is_final_pass)
        )
        match_dfs.append(
            pass_results.filter("length > 0").select("sequence", "offset", "length")
        )
        if is_final_pass:
            return union_all(match_dfs)
        pending = pass_results.filter("length IS NULL").drop("length")


class _Suffix(NamedTuple):
    """A suffix row within a block. Tuple comparison sorts earlier occurrences first."""

    sequence: int
    offset: int
    place: int
    lcp: int
    length: int | None = None


def _sweep_blocks(
    suffixes: DataFrame, block_span: int, is_final_pass: bool
) -> DataFrame:
    schema = pa.schema([(name, pa.int64()) for name in _Suffix._fields])

    def sweep_block(block: pa.Table) -> pa.Table:
        columns = (
            block.sort_by("place").select(_Suffix._fields[:-1]).to_pydict().values()
        )
        rows = _close_intervals(list(map(_Suffix, *columns)), is_final_pass)
        return pa.table(list(map(list, zip(*rows, strict=True))), schema=schema)

    blocks = with_columns(suffixes, block=f"place div {block_span}").groupBy("block")
    return blocks.applyInArrow(
        sweep_block, ", ".join(f"{name} long" for name in _Suffix._fields)
    )


def _close_intervals(block: list[_Suffix], is_final_pass: bool) -> list[_Suffix]:
    """Compute the match lengths resolvable within one block (based on Crochemore and Ilie, 2008).

    A suffix's longest previous match is the nearest earlier-occurring suffix on either side. It is
    popped from the stack once both are known or cannot affect the result. Unresolved suffixes are
    returned with `lcp` relative to their new predecessors.
    """
    resolved: list[_Suffix] = []
    stack: list[_Suffix] = []
    for suffix in [*block, _Suffix(-1, -1, -1, 0)] if is_final_pass else block:
        while stack:
            top = stack[-1]
            is_left_resolved = top.lcp == 0 or (len(stack) > 1 and stack[-2] < top)
            if not (is_left_resolved and (suffix < top or suffix.lcp <= top.lcp)):
                break
            resolved.append(stack.pop()._replace(length=max(top.lcp, suffix.lcp)))
            if top.lcp < suffix.lcp:
                suffix = suffix._replace(lcp=top.lcp)
        stack.append(suffix)
    return resolved + (stack[:-1] if is_final_pass else stack)
