"""Schema inference and pre-load validation for landed CSV files."""

from pyspark.sql import DataFrame, SparkSession

from plumeworks.functions.columns import with_columns, named
from plumeworks.operators.joins import join_summary
from plumeworks.sources.feeds import FIELD_READINGS
from plumeworks.sources.inference import inferred_type
from plumeworks.sources.landed import (
    IS_FEED_FILE,
    read_landed_files,
    split_fields,
    split_files,
    typed_records,
)
from plumeworks.storage.scratch import materialize


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer, per feed and column, the narrowest type that fits all values across all files."""
    parsed_df = split_files(files.filter(IS_FEED_FILE))
    # Prepend a null line as a header sentinel, so that one pass counts both files and values.
    lines_df = parsed_df.selectExpr(
        "feed", "names", "explode(array_prepend(lines, NULL)) AS line"
    )
    values_df = (
        with_columns(lines_df, fields=split_fields("line"))
        .selectExpr(
            "*", "explode(array_remove(array_distinct(names), '')) AS column_name"
        )
        .selectExpr(
            "feed",
            "column_name",
            "line IS NULL AS is_header",
            "nullif(get(fields, int(array_position(names, column_name)) - 1), '') AS value",
        )
    )
    agg_exprs = named(
        inferred_type=inferred_type("value"),
        n_files="count_if(is_header)",
        n_values="count(value)",
    )
    return values_df.groupBy("feed", "column_name").agg(*agg_exprs)


def audit_files(files: DataFrame) -> DataFrame:
    """Check each file for header drift within its feed, ragged rows and duplicate content.

    Content is read once. Duplicates are detected by hash, which avoids shuffling the content.
    """
    field_counts_sql = f"transform(lines, line -> size({split_fields('line')}))"
    profiles_df = materialize(
        split_files(files.filter(IS_FEED_FILE)).selectExpr(
            "file_path",
            "feed",
            "received_at",
            "sha2(content, 256) AS digest",
            "array_join(names, ',') AS header",
            "bigint(size(lines)) AS n_records",
            f"bigint(size(filter({field_counts_sql}, width -> width != size(names)))) AS n_ragged",
        )
    )
    most_common_headers = (
        profiles_df.filter("header IS NOT NULL")
        .groupBy("feed", "header")
        .count()
        .groupBy("feed")
        .agg(*named(usual_header="min(struct(-count, header)).header"))
    )
    original_files = profiles_df.groupBy("feed", "digest").agg(
        *named(original="min(struct(received_at, file_path)).file_path")
    )
    joined_df = join_summary(profiles_df, most_common_headers, ["feed"], "left")
    audited_df = join_summary(joined_df, original_files, ["feed", "digest"]).selectExpr(
        "file_path",
        """CASE WHEN header IS NULL THEN 'EMPTY'
                WHEN header = usual_header THEN 'USUAL'
                WHEN sort_array(split(header, ',')) = sort_array(split(usual_header, ','))
                    THEN 'REORDERED'
                ELSE 'DIFFERENT' END AS status""",
        "header",
        "n_records",
        "n_ragged",
        "nullif(original, file_path) AS copy_of",
    )
    ignored_df = files.filter(f"NOT {IS_FEED_FILE}").selectExpr(
        "file_path", "'IGNORED' AS status"
    )
    return audited_df.unionByName(ignored_df, allowMissingColumns=True)


def field_readings(files: DataFrame) -> DataFrame:
    """Parse portable-analyser files into typed records, each with a count of malformed fields."""
    malformed_count_sql = " + ".join(
        f"int(text.{name} IS NOT NULL AND {name} IS NULL)"
        for name in FIELD_READINGS.columns
    )
    return typed_records(files, FIELD_READINGS).selectExpr(
        "file_path",
        "record_number",
        *FIELD_READINGS.columns,
        f"{malformed_count_sql} AS n_malformed",
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed feed's column types from all of its files."""
    return infer_column_types(read_landed_files(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that would corrupt a load."""
    return audit_files(read_landed_files(spark, data_dir))


def csv_typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed field readings, turning malformed values into nulls instead of failing."""
    return field_readings(read_landed_files(spark, data_dir, FIELD_READINGS))
