import tempfile
from pathlib import Path

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from plumeworks.operators.slicing import HOT_KEY_ROWS_SETTING
from plumeworks.sources import feeds
from plumeworks.sources.csv_folders import CsvFolders, export_feeds, reading
from plumeworks.sources.feeds import UnreadableFeedError
from tests.support import at, create_feed_df, sort_rows, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes synthetic, possibly malformed files to a new directory."""

    def write_feed_files(feed, files):
        source = CsvFolders(spark, tempfile.mkdtemp(dir=tmp_path))
        Path(source.folder(feed)).mkdir()
        for name, text in files.items():
            path = Path(source.folder(feed), name)
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(text.encode())
        return source

    return write_feed_files


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.floats(allow_nan=False),
            st.none() | st.text(' ,"\\\r\n\t#é☃a\x00') | st.text(),
        ),
        min_size=40,
        max_size=60,
    )
)
@example(
    [
        (0.1, text)
        for text in ("\r", "a\rb", "\r\n", "\n", '"', '""', "\\", " ", "x" * 90_000)
    ]
)
def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path, values):
    maintenance_records = [
        {"travel_miles": miles, "notes": notes} for miles, notes in values
    ]
    source = CsvFolders(spark, tempfile.mkdtemp(dir=tmp_path))
    source.write(
        create_feed_df(spark, feeds.MAINTENANCE, maintenance_records), feeds.MAINTENANCE
    )
    loaded_df = source.records(feeds.MAINTENANCE)
    expected = sort_rows((miles, notes or None) for miles, notes in values)
    assert sorted(
        collect_sorted_rows(loaded_df, "travel_miles", "notes"), key=repr
    ) == sorted(expected, key=repr)


def test_export_writes_multiple_files(spark, awkward_dir, tmp_path):
    source = export_feeds(spark, awkward_dir, [feeds.READINGS], str(tmp_path / "feeds"))
    assert len(list(Path(source.folder(feeds.READINGS)).glob("*.csv"))) > 1


@pytest.mark.parametrize("split_bytes", [700, 2**27])
@pytest.mark.parametrize(
    ("feed", "columns", "fields"),
    [
        (feeds.ALERTS, ("alert_id", "severity"), ['"a, ""b"""']),
        (
            feeds.SITES,
            ("site_id", "location"),
            ['"a, ""b"""', '"a\n7,b\r\n\n"', '"a\rb\r"'],
        ),
    ],
    ids=["one line each", "free text"],
)
def test_line_endings_blank_lines_and_input_splits_do_not_affect_rows(
    splitting_spark, deliver, feed, columns, fields, split_bytes
):
    session = splitting_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set(HOT_KEY_ROWS_SETTING, split_bytes // 100)
    values = [" North ", *fields] * 150
    line_endings = ["\n", "\r\n", "\n   \n", "\r\n\r\n", "\n"]
    body = "".join(
        f"{n},{value}{line_endings[n % 5]}" for n, value in enumerate(values)
    )
    header = ",".join(columns)
    files = {
        "a.csv": f"{header}\r\n{body}",
        "b.csv": f"\ufeff{header}\n{body.rstrip()}",
    }
    loaded_df = CsvFolders(session, deliver(feed, files).base_path).records(feed)
    unquoted_values = [
        value[1:-1].replace('""', '"') if '"' in value else value for value in values
    ]
    assert collect_sorted_rows(loaded_df, *columns) == sorted(
        [*enumerate(unquoted_values)] * 2
    )


def test_infers_types_for_unknown_columns(deliver):
    header = "site_id,wells,opened\n"
    files = {"a.csv": f"{header}1,4,2024-02-01\n", "b.csv": f"{header}2,,\n"}
    loaded_df = deliver(feeds.SITES, files).records(feeds.SITES)
    assert loaded_df.dtypes == [
        *feeds.SITES.columns.items(),
        ("wells", "int"),
        ("opened", "date"),
    ]


def test_parses_timestamps_with_fractional_seconds_and_time_zones(deliver):
    cases = {
        "2024-02-01T06:00:00.000001Z": at(hours=6, microseconds=1),
        "2024-02-01T06:00:00+02:00": at(hours=4),
        "2024-02-01 06:00:00.5": at(hours=6, milliseconds=500),
        "2024-02-01": at(),
    }
    lines = [f"{alert_id},{text}" for alert_id, text in enumerate(cases)]
    source = deliver(feeds.ALERTS, {"a.csv": "\n".join(["alert_id,raised_at", *lines])})
    actual = collect_sorted_rows(source.records(feeds.ALERTS), "alert_id", "raised_at")
    assert actual == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    "text", ["2024-02-30 06:00:00", "06:00:00", "01/02/2024 10:00", "2024"]
)
def test_invalid_timestamps_raise_unreadable_feed_error(deliver, text):
    source = deliver(feeds.ALERTS, {"a.csv": f"alert_id,raised_at\n1,{text}"})
    with pytest.raises(UnreadableFeedError, match="a.csv"), reading(feeds.ALERTS):
        source.records(feeds.ALERTS).collect()
