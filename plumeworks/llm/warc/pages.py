"""Archive pages as WARC with payload deduplication, and restore them."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named
from plumeworks.llm.warc.source import register
from plumeworks.storage.scratch import materialize_parquet

_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
) -> None:
    """Append one record per page (`page_id`, `url`, `html`) to `archive_dir`, with HTML as UTF-8.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID is written as a response and the rest as revisits referring to it. All other pages, including
    any without an ID, are responses. Null HTML is treated as empty, and a null ID or URL omits that
    header. Duplicate rows produce duplicate records, and empty input produces an empty directory.
    Other columns are ignored.
    """
    register(pages.sparkSession)
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # Archives record SHA-1, but deduplicate on SHA-256 because SHA-1 collisions can be forged.
    dedup_condition = (
        f"octet_length(payload) >= {min_revisit_bytes} AND page_id IS NOT NULL"
    )
    hashed = with_columns(
        payloads, content=f"if({dedup_condition}, unhex(sha2(payload, 256)), NULL)"
    )
    payload_groups = hashed.filter(dedup_condition).groupBy("content")
    id_bounds = payload_groups.agg(
        *named(original="max(page_id)", other="min(page_id)")
    )
    originals = materialize_parquet(id_bounds.filter("other < original").drop("other"))
    classified = with_columns(
        hashed.join(originals, "content", "left"),
        is_revisit="(page_id < original) IS TRUE",
        digest="sha1(payload)",
    )
    records = classified.select(
        *named(
            record_type="if(is_revisit, 'revisit', 'response')",
            record_id=_record_id("page_id"),
            date=F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
            target_uri="url",
            page_id="string(page_id)",
            payload_digest="concat('sha1:', digest)",
            refers_to=F.when(F.col("is_revisit"), _record_id("original")),
            profile=F.when(F.col("is_revisit"), _REVISIT_PROFILE),
            content_type=F.lit("application/http; msgtype=response"),
            http_headers=F.concat(
                F.lit(_HTTP_HEADERS), F.octet_length("payload").cast("string")
            ),
            payload="if(is_revisit, NULL, payload)",
        )
    )
    records.write.format("warc").mode("append").save(archive_dir)


def read_archives(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Read records from a WARC file or directory, using the session's maximum file partition size.

    Header predicates in `where` are pushed down and evaluated before a record's payload is decoded.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.options(
        partitionBytes=partition_bytes, pushDown=where is not None
    )
    records = reader.load(path, "warc", schema)
    if where is None:
        return records
    # Block pushdown of later predicates so every query on the result pushes down the same filters.
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def restore_pages(
    spark: SparkSession, archive_dir: str, **derived_cols: Column | str
) -> DataFrame:
    """Return each archived page's `page_id`, `url`, `record_type` and, for revisits, `refers_to`.

    `refers_to` is the original page's ID. The result also includes `html` or, if given, the
    `derived_cols` expressions over `payload`. These are computed once per response before joining
    revisits, so only the requested values are shuffled. They are null, as is `refers_to`, for a
    revisit whose response is missing from `archive_dir`.
    """
    derived_cols = derived_cols or {"html": "string(payload)"}
    page_cols = named(
        page_id="bigint(page_id)", url="target_uri", record_type="record_type"
    )

    def read_by_type(record_type: str, extra_fields: str) -> DataFrame:
        schema = (
            f"record_type string, page_id string, target_uri string, {extra_fields}"
        )
        return read_archives(
            spark, archive_dir, schema, F.col("record_type") == record_type
        )

    responses = read_by_type("response", "record_id string, payload binary")
    responses = materialize_parquet(
        responses.select(*page_cols, "record_id", *named(**derived_cols))
    )
    revisits = read_by_type("revisit", "refers_to string").select(
        *page_cols, *named(record_id="refers_to")
    )
    originals = responses.select(
        "record_id", *named(refers_to="page_id"), *derived_cols
    )
    resolved = revisits.join(
        materialize_parquet(originals.dropDuplicates(["record_id"])),
        "record_id",
        "left",
    )
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so a revisit can reference a response written by another task."""
    name_hash = F.md5(F.concat_ws(" ", F.col(page_id_col).cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
