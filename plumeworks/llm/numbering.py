"""Contiguous row numbering without a shuffle or a single-partition window."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import create_report_df
from plumeworks.llm.corpus import unique_column_name


def number_stored_rows(df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Add zero-based row numbers to an unfiltered Parquet scan and return it with its row count.

    Rows are ordered by file and row index, so the numbers do not depend on input splits or task
    retries. One offset per file is collected and broadcast, which is smaller than the file listing
    that Spark already holds to plan the scan.
    """
    file_col, index_col, offset_col = (
        unique_column_name(df, name) for name in ("file", "place", "first")
    )
    metadata = df.metadataColumn("_metadata")
    indexed = df.withColumns(
        {file_col: metadata["file_path"], index_col: metadata["row_index"]}
    )
    counts = sorted(
        indexed.groupBy(file_col).count().collect(),
        key=lambda row: _file_sort_key(row[0]),
    )
    *starts, total = accumulate((n_rows for _, n_rows in counts), initial=0)
    offsets = create_report_df(
        df.sparkSession,
        (
            {file_col: path, offset_col: start}
            for (path, _), start in zip(counts, starts, strict=True)
        ),
        f"{file_col} string, {offset_col} long",
    )
    joined = indexed.join(F.broadcast(offsets), file_col)
    return (
        joined.withColumn(output_col, F.col(offset_col) + F.col(index_col)).drop(
            file_col, index_col, offset_col
        ),
        total,
    )


def _file_sort_key(path: str) -> tuple[str, int, str]:
    """Sort shorter file names first within a directory, so `part-100000` follows `part-99999`."""
    directory, _, name = path.rpartition("/")
    return directory, len(name), name
