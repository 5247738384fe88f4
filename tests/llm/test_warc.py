"""Tests for WARC archives. All records are synthetic, and some are deliberately corrupted."""

import gzip
import io
import random
import re
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.datasource import EqualTo, GreaterThan, IsNotNull
from pyspark.sql.types import StructType

from plumeworks.expected_sql import load_expected_sql
from plumeworks.llm.jobs import archived_pages
from plumeworks.llm.warc.pages import archive_pages, read_archives, restore_pages
from plumeworks.llm.warc.records import (
    WarcError,
    encode_record,
    gzip_member,
    read_records,
)
from plumeworks.llm.warc.source import SCHEMA, WarcReader, WarcWriter
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import (
    at,
    data_dir,
    sort_rows,
    get_physical_plan,
    table,
    collect_sorted_rows,
)

WARC_LIKE_PAYLOAD = b"<p>\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n\xff"
RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n\tline\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n",
    encode_record(
        {"WARC-Type": "request", "WARC-Target-URI": "http://a.example/"}, b""
    ),
    encode_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "https://b.example/é",
            "Content-Type": "application/http; msgtype=response",
        },
        b"HTTP/1.1 200 OK\r\n\r\n" + WARC_LIKE_PAYLOAD,
    ),
]
COMPRESSORS = {
    "plain": bytes,
    "gzip": gzip.compress,
    "skippable": lambda r: gzip_member(r, 6),
}
LARGE_BODY = "é" * 500
PAGES = [
    (1, "http://a.example/", LARGE_BODY, "revisit", 7),
    (7, None, LARGE_BODY, "response", None),
    (7, None, LARGE_BODY, "response", None),
    (-3, "http://c.example/", LARGE_BODY, "revisit", 7),
    (None, "http://d.example/", LARGE_BODY, "response", None),
    (10, "", "x" * 999, "response", None),
    (11, "", "x" * 999, "response", None),
    (12, "http://e.example/", None, "response", None),
    (
        13,
        "http://f.example/",
        generate_text(1, 400_000) + "\r\n\r\n\0",
        "response",
        None,
    ),
]


def parse_records(content, needs_block=lambda headers: True):
    return list(read_records(io.BytesIO(content), 0, len(content), needs_block))


def pages(spark, rows):
    return table(
        spark, "page_id long, url string, html string", [row[:3] for row in rows]
    )


@pytest.mark.parametrize("packing", COMPRESSORS)
def test_reads_only_requested_blocks(packing):
    encoded = [COMPRESSORS[packing](record) for record in RECORDS]
    parsed = parse_records(
        b"".join(encoded * 2), lambda headers: headers["warc-type"] == "warcinfo"
    )
    assert [record.block for record in parsed] == [b"hi", None, None] * 2
    assert (parsed[0].headers["note"], parsed[1].offset) == (
        "folded line",
        len(encoded[0]),
    )


def test_skipped_payload_is_not_decompressed():
    member = gzip_member(encode_record({}, random.Random(1).randbytes(50_000)), 1)
    corrupted = member[:30_000] + bytes(100) + member[30_100:]
    assert len(parse_records(corrupted * 2, lambda headers: False)) == 2
    with pytest.raises(WarcError, match="at byte 0"):
        parse_records(corrupted)


@pytest.mark.parametrize("wanted", [True, False])
@pytest.mark.parametrize(
    "content",
    [
        *(compress(RECORDS[2])[:-3] for compress in COMPRESSORS.values()),
        gzip.compress(b"".join(RECORDS)),
        RECORDS[0].replace(b"Length: 2", b"Length: 1"),
        RECORDS[0].replace(b"Length: 2", b"Length: x"),
        b"<html>",
    ],
    ids=range(7),
)
def test_malformed_archive_raises_warc_error(content, wanted):
    with pytest.raises(WarcError):
        parse_records(content, lambda headers: wanted)


def test_header_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    for name, compress in COMPRESSORS.items():
        suffix = ".warc" if name == "plain" else ".warc.gz"
        (tmp_path / f"{name}{suffix}").write_bytes(b"".join(map(compress, RECORDS)))
    (tmp_path / "unfinished.warc.gz.open").write_bytes(b"junk")
    (tmp_path / "empty.warc").write_bytes(b"")
    reader = WarcReader(
        str(tmp_path), StructType.fromDDL(SCHEMA), 2**20, push_down=True
    )
    residual_filters = [IsNotNull(("payload",)), GreaterThan(("offset",), 0)]
    assert (
        reader.pushFilters([EqualTo(("record_type",), "response"), *residual_filters])
        == residual_filters
    )
    [batch] = reader.read(*reader.partitions())
    assert batch["payload"].to_pylist() == [WARC_LIKE_PAYLOAD] * 3

    unfiltered_df = spark.createDataFrame(read_archives(spark, str(tmp_path)).toArrow())
    for condition, n_rows in {
        "record_type IN ('request', 'warcinfo') AND content_length > 0": 3,
        "NOT startswith(target_uri, 'https')": 3,
        "target_uri IS NULL AND NOT (content_type <=> 'x')": 3,
        "target_uri LIKE '%é' AND target_uri LIKE '%b.ex%' AND length(payload) > 5": 3,
        "record_type NOT IN ('request', NULL)": 0,
        "record_type = 'request' OR headers['note'] IS NOT NULL": 6,
    }.items():
        actual = collect_sorted_rows(
            read_archives(spark, str(tmp_path), where=condition), "file", "offset"
        )
        assert actual == collect_sorted_rows(
            unfiltered_df.filter(condition), "file", "offset"
        )
        assert len(actual) == n_rows


@pytest.mark.parametrize(
    ("where", "n_rows"), [(None, 3), ("target_uri LIKE 'http%'", 2)]
)
def test_loaded_dataframe_is_reusable_with_different_filters(
    spark, tmp_path, where, n_rows
):
    (tmp_path / "one.warc").write_bytes(b"".join(RECORDS))
    archive_df = read_archives(spark, str(tmp_path), where=where)
    assert (
        "StringStartsWith(target_uri" in get_physical_plan(archive_df, "formatted")
    ) == bool(where)
    requests_df, responses_df = (
        archive_df.filter(f"record_type = '{t}'") for t in ("request", "response")
    )
    assert requests_df.count() == 1
    assert archive_df.count() == n_rows
    assert collect_sorted_rows(requests_df.union(responses_df), "record_type") == [
        ("request",),
        ("response",),
    ]


def test_splits_large_archive_and_reads_only_committed_attempts(spark, tmp_path):
    payloads = [random.Random(n).randbytes(300_000) for n in range(20)]
    input_batch = pa.record_batch(
        {"record_type": ["resource"] * 20, "payload": payloads}
    )
    writer = WarcWriter(str(tmp_path), gzip_level=1)
    writer.write(iter([input_batch]))
    writer.commit([writer.write(iter([input_batch]))])
    reader = WarcReader(
        str(tmp_path), StructType.fromDDL("payload binary"), 2**21, push_down=False
    )
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert len(reader.partitions()) == 5
    assert pa.Table.from_batches(batches)["payload"].to_pylist() == payloads


def test_pages_round_trip_through_archive(shuffling_spark, tmp_path):
    archive_dir = tmp_path / "with space"
    archive_pages(
        with_conflicting_columns(pages(shuffling_spark, PAGES)), str(archive_dir), at()
    )
    restored_df = restore_pages(shuffling_spark, str(archive_dir))
    expected = [
        (page_id, url, html or "", *rest) for page_id, url, html, *rest in PAGES
    ]
    actual = collect_sorted_rows(
        restored_df, "page_id", "url", "html", "record_type", "refers_to"
    )
    assert actual == sort_rows(expected)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert content.count(b"WARC-Date: 2024-02-01T00:00:00Z\r\n") == len(PAGES)
    assert content.count(LARGE_BODY.encode()) == 3
    assert len(re.findall(rb"WARC-Refers-To: <urn:uuid:[0-9a-f-]{36}>", content)) == 2


def test_escapes_header_values_to_prevent_injection():
    record = encode_record({"WARC-Target-URI": "x\r\nWARC-Type: revisit"}, b"")
    assert zlib.decompress(gzip_member(record, 1), 31) == record
    [parsed] = parse_records(record)
    assert parsed.headers == {
        "warc-target-uri": "x%0D%0AWARC-Type: revisit",
        "content-length": "0",
    }


@pytest.mark.parametrize(
    "rows", [None, [], PAGES[:2] + PAGES[5:]], ids=["given", "empty", "odd"]
)
def test_job_matches_reference_sql(spark, tmp_path, rows):
    input_dir = data_dir("sf0.01")
    file_pattern = "pages.parquet"
    if rows is not None:
        input_dir = str(tmp_path)
        file_pattern = "pages.parquet/*.parquet"
        pages(spark, rows).write.parquet(f"{input_dir}/pages.parquet")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{input_dir}/{file_pattern}'")
        expected = connection.sql(load_expected_sql("archived_pages")).to_arrow_table()
    assert collect_sorted_rows(archived_pages(spark, input_dir)) == collect_sorted_rows(
        expected
    )
