from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest

from plumeworks.functions import utc
from plumeworks.functions.parsing import parse
from plumeworks.functions.readings import quality_score, status_or_unknown
from plumeworks.functions.units import distance_km, register_sql_functions
from tests.support import at, records, table


def evaluate_column(spark, schema, rows, column):
    return [
        row["v"]
        for row in records(table(spark, schema, rows).select(column.alias("v")))
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {" +7 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "12.7", "12.", "1e3", "x"],
        ),
        ("bigint", {"5000000000": 5 * 10**9}, ["9" * 20, "", " ", "7\n", None]),
        (
            "double",
            {" 8.0 ": 8.0, "1.2e+02": 120.0, ".5": 0.5, "7.": 7.0},
            ["12,5", "<0.1", "NaN", "Infinity", "1d", "0x1p3", ".", "1e", "\t1"],
        ),
        ("decimal(12,2)", {"3718.23": Decimal("3718.23")}, ["1e12", "free"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-02-01 10:00:00"],
        ),
        (
            "timestamp",
            {
                "2024-02-01 06:00:00": at(hours=6),
                " 2024-03-10T02:30:00 ": at(38, 2, 30),
            },
            ["2024-02-30 00:00:00", "2024-02-01", "2024-02-01 24:00:00", "tbd"],
        ),
    ],
)
def test_only_well_formed_text_is_parsed(spark, data_type, readable, unreadable):
    cases = readable | dict.fromkeys(unreadable)
    parsed = evaluate_column(
        spark, "t string", [(text,) for text in cases], parse("t", data_type)
    )
    assert parsed == list(cases.values())


def test_timestamp_truncation_uses_utc_before_and_after_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    timestamps = [at(), at(microseconds=-1), at(38, 5, 59), before_epoch]

    def apply(function):
        return evaluate_column(
            spark, "t timestamp", [(t,) for t in timestamps], function("t")
        )

    hour_starts = [t.replace(minute=0, second=0, microsecond=0) for t in timestamps]
    assert apply(utc.hour_start) == hour_starts
    assert apply(utc.day_start) == [t.replace(hour=0) for t in hour_starts]
    assert apply(utc.month_start) == [t.replace(day=1, hour=0) for t in hour_starts]
    assert apply(utc.utc_date) == [t.date() for t in timestamps]


def test_status_labels_and_scores_use_exact_matching(spark):
    rows = [
        (s,) for s in ("NORMAL", "WARNING", "CRITICAL", "WARNING ", "normal", "", None)
    ]
    scores = evaluate_column(spark, "s string", rows, quality_score("s"))
    labels = evaluate_column(spark, "s string", rows, status_or_unknown("s"))
    assert scores == [1.0, 0.7, 0.3, 0.5, 0.5, 0.5, 0.5]
    assert labels[3:] == ["WARNING ", "normal", "UNKNOWN", "UNKNOWN"]


def test_distance_km_matches_in_python_and_sql(spark):
    register_sql_functions(spark)
    miles = [(49.8,), (-1.0,), (None,)]
    expected = [float(np.float32(49.8 * 1.60934)), float(np.float32(-1.60934)), None]
    sql_df = table(spark, "m double", miles).selectExpr("distance_km(m) AS v")
    assert evaluate_column(spark, "m double", miles, distance_km("m")) == expected
    assert [row["v"] for row in records(sql_df)] == expected
