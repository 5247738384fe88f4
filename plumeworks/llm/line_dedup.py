"""Deduplicate repeated runs of lines using a suffix array, keeping the first occurrence.

Each line is identified by the 64-bit hash of its trimmed text. A unique line cannot be part of a
repeated run, so documents are split into segments of recurring lines. Identical segments are exact
duplicates. A suffix array over the distinct segments finds their partial overlaps.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plumeworks.functions.columns import with_columns, named
from plumeworks.llm.batches import use_small_batches
from plumeworks.llm.corpus import document_key, flatten_struct, unique_column_name
from plumeworks.llm.findings import join_sparse_findings
from plumeworks.llm.sieve import bloom_prefilter
from plumeworks.llm.suffix_array import find_longest_previous_matches
from plumeworks.storage.scratch import materialize_parquet
from plumeworks.storage.workspace import Workspace, open_workspace

_PADDING = " \t\r"
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LINE_ORDER_WINDOW = "OVER (PARTITION BY doc_id, text_hash ORDER BY line)"


def cut_repeated_runs(
    docs: DataFrame, min_chars: int = 100, min_lines: int = 1
) -> DataFrame:
    """Remove from `text` every run of lines that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the document. A run must have at
    least `min_lines` lines and `min_chars` characters, including the newlines between them. The
    defaults preserve common phrases but catch any passage of over fifty words. Lines are compared
    after trimming spaces, tabs and carriage returns. Blank lines neither count toward nor interrupt
    a run, and are removed if they fall inside one.

    Every row is returned, with `removed_spans` (0-based `first_line` and `n_lines` in the original
    text) and their total, `n_removed_lines`. A fully duplicated document gets an empty text. Null
    and empty texts and rows with a null id are unchanged. Rows with the same id and text are treated
    as one document and get the same result. Empty input gives empty output. The two added columns
    overwrite any with the same name; others pass through.
    """
    edit_col = unique_column_name(docs, "edit")
    output_cols = named(
        text=f"coalesce({edit_col}.text, text)",
        removed_spans=f"{edit_col}.spans",
        n_removed_lines=f"aggregate({edit_col}.spans.n_lines, 0L, (total, n) -> total + n)",
    )
    return flatten_struct(
        _with_edits(docs, edit_col, min_chars, min_lines), F.struct(*output_cols)
    ).drop(edit_col)


def drop_repeated_runs(
    docs: DataFrame, min_chars: int = 100, min_lines: int = 1
) -> DataFrame:
    """Like `cut_repeated_runs`, but add no columns and drop rows that deduplication leaves empty.

    If an `n_chars` column is present, it is recomputed for rows whose text changes.
    """
    edit_col = unique_column_name(docs, "edit")
    updates = {"text": f"coalesce({edit_col}.text, text)"}
    if "n_chars" in docs.columns:
        updates["n_chars"] = f"coalesce(length({edit_col}.text), n_chars)"
    remaining = _with_edits(docs, edit_col, min_chars, min_lines).where(
        f"NOT {edit_col}.is_emptied"
    )
    return with_columns(remaining, **updates).drop(edit_col)


def _with_edits(
    docs: DataFrame, edit_col: str, min_chars: int, min_lines: int
) -> DataFrame:
    """Add a struct column with the removed `spans`, new `text` (null if unchanged) and `is_emptied`."""
    with open_workspace(docs.sparkSession) as workspace:
        by_document = _find_repeated_runs(
            docs, min_chars, min_lines, workspace
        ).groupBy(*_DOCUMENT_KEY)
        runs = materialize_parquet(
            by_document.agg(
                *named(**{edit_col: "sort_array(collect_list(array(start, stop)))"})
            )
        )
    use_small_batches(docs.sparkSession)
    text_to_edit = F.when(F.col(edit_col).isNotNull(), F.col("text"))
    docs_with_runs = join_sparse_findings(docs, runs, "left", **document_key())
    return docs_with_runs.withColumn(
        edit_col, _apply_run_removal_udf(text_to_edit, F.col(edit_col))
    )


def _find_repeated_runs(
    docs: DataFrame, min_chars: int, min_lines: int, workspace: Workspace
) -> DataFrame:
    """Return the maximal repeated runs as [`start`, `stop`) ranges over non-blank lines."""

    def meets_min_length(start: str, stop: str) -> str:
        n_chars = f"marks[int({stop})] - marks[int({start})] - 1"
        return f"{stop} - {start} >= {min_lines} AND {n_chars} >= {min_chars}"

    segments = _find_candidate_segments(docs, workspace).where(
        meets_min_length("0", "size(symbols)")
    )
    segments = workspace.store(segments)
    first_occurrences = segments.groupBy("symbols").agg(
        *named(first="min(struct(doc_id, text_hash, start, marks))")
    )
    sorted_segments = first_occurrences.select("symbols", "first.*").orderBy(
        *_DOCUMENT_KEY, "start"
    )
    distinct_segments = workspace.store(
        with_columns(sorted_segments, sequence=F.monotonically_increasing_id())
    )

    matches = find_longest_previous_matches(distinct_segments, workspace)
    maximal_matches = matches.groupBy("sequence", *named(reach="offset + length"))
    maximal_matches = maximal_matches.agg(*named(offset="min(offset)")).join(
        distinct_segments, "sequence"
    )
    partial_duplicates = maximal_matches.where(
        meets_min_length("offset", "reach")
    ).selectExpr(*_DOCUMENT_KEY, "start + offset AS start", "start + reach AS stop")
    exact_duplicates = segments.join(
        distinct_segments, [*_DOCUMENT_KEY, "start"], "left_anti"
    )
    return partial_duplicates.union(
        exact_duplicates.selectExpr(
            *_DOCUMENT_KEY, "start", "start + size(symbols) AS stop"
        )
    )


def _find_candidate_segments(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return segments of recurring lines: `start`, line hashes (`symbols`) and character offsets (`marks`)."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    non_blank_lines = F.posexplode(F.array_remove(trimmed, "")).alias("line", "content")
    lines = docs.where("doc_id IS NOT NULL").select(*named(**document_key()), "text")
    lines = lines.select(*_DOCUMENT_KEY, non_blank_lines)
    lines = with_columns(
        lines, symbol="xxhash64(content)", width="length(content) + 1"
    ).drop("content")
    lines = workspace.store(lines)
    repeated_hashes = workspace.store(
        lines.groupBy("symbol").count().where("count > 1").drop("count")
    )
    repeated_lines = (
        bloom_prefilter(lines, repeated_hashes, "symbol")
        .join(repeated_hashes, "symbol", "left_semi")
        .distinct()
    )
    segmented_lines = with_columns(
        repeated_lines,
        stretch=f"line - row_number() {_LINE_ORDER_WINDOW}",
        mark=f"sum(width) {_LINE_ORDER_WINDOW}",
    )
    segments = segmented_lines.groupBy(*_DOCUMENT_KEY, "stretch").agg(
        *named(lines="sort_array(collect_list(struct(line, symbol, mark, width)))")
    )
    return segments.selectExpr(
        *_DOCUMENT_KEY,
        "lines[0].line AS start",
        "lines.symbol AS symbols",
        "array_prepend(lines.mark, lines[0].mark - lines[0].width) AS marks",
    )


def _apply_run_removal_udf(text: Column, runs: Column) -> Column:
    edit_schema = StructType.fromDDL(
        "text string, spans array<struct<first_line: int, n_lines: int>>, is_emptied boolean"
    )
    arrow_type = to_arrow_type(edit_schema)

    @F.arrow_udf(edit_schema)
    def remove_runs_udf(texts: pa.Array, run_lists: pa.Array) -> pa.Array:
        rows = zip(texts, run_lists.to_pylist(), strict=True)
        edits = [
            _remove_runs(text.as_py(), runs) if runs else (None, [], False)
            for text, runs in rows
        ]
        return pa.array(edits, arrow_type)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return remove_runs_udf.asNondeterministic()(text, runs)


def _remove_runs(
    text: str, runs: list[list[int]]
) -> tuple[str, list[tuple[int, int]], bool]:
    """Remove the sorted `runs`. Return the new text, the merged spans, and whether no content remains."""
    lines = text.split("\n")
    non_blank_indices = [
        index for index, line in enumerate(lines) if line.strip(_PADDING)
    ]
    merged: list[list[int]] = []
    for start, stop in runs:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    output_lines, spans, cursor = [], [], 0
    for start, stop in merged:
        output_lines += lines[cursor : non_blank_indices[start]]
        cursor = non_blank_indices[stop - 1] + 1
        spans.append((non_blank_indices[start], cursor - non_blank_indices[start]))
    return (
        "\n".join(output_lines + lines[cursor:]),
        spans,
        merged == [[0, len(non_blank_indices)]],
    )
