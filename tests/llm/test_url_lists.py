"""Tests for point-in-time URL blocklists and allowlists. All URLs are synthetic."""

import random

from plumeworks.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import at, table, collect_sorted_rows

ENTRY_SCHEMA = """list_name string, pattern string, action string, listed_at timestamp,
    expires_at timestamp"""
CAPTURE_SCHEMA = "n int, url string, fetched_at timestamp"


def get_blocked_flags(spark, entries, captures):
    captures_df = table(
        spark, CAPTURE_SCHEMA, [(n, *capture) for n, capture in enumerate(captures)]
    )
    flagged_df = flag_blocked_captures(
        with_conflicting_columns(captures_df),
        with_conflicting_columns(table(spark, ENTRY_SCHEMA, entries)),
    )
    if captures:
        assert_conflicting_columns_preserved(flagged_df)
    return [blocked for _, blocked in collect_sorted_rows(flagged_df, "n", "blocked")]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("abuse", "HTTP://Bad.Example./", "block", at(1), None),
        ("abuse", "bad.example", "remove", at(3), None),
        ("abuse", "bad.example", "allow", at(5), None),
        ("abuse", "bad.example", " Block", at(5), at(6)),
        ("abuse", "bad.example", "block", at(5), at(7)),
        (None, "bad.example", "allow", at(2), None),
        ("abuse", "lapsed.example", "block", at(2), at(1)),
        ("abuse", "never.example", "remove", at(2), None),
        ("abuse", "undated.example", "block", None, None),
        ("abuse", "odd.example", "shun", at(2), None),
        ("abuse", None, "block", at(2), None),
        ("abuse", "/path", "block", at(2), None),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(table(spark, ENTRY_SCHEMA, entries * 2))
    ) == [
        ("", "bad.example", "allow", at(2), None),
        ("abuse", "bad.example", "block", at(1), at(3)),
        ("abuse", "bad.example", "block", at(5), at(7)),
    ]


def test_capture_matches_most_specific_entry_active_at_fetch_time(spark):
    entries = [
        ("abuse", "bad.example", "block", at(1, 12), at(9, 12)),
        ("appeals", "bad.example/über/us", "allow", at(4), None),
        ("appeals", "bad.example", "allow", at(0), None),
    ]
    cases = {
        ("http://bad.example/", at(1, 12, microseconds=-1)): False,
        ("http://bad.example/", at(1, 12)): True,
        ("http://bad.example/", at(9, 12, microseconds=-1)): True,
        ("http://bad.example/", at(9, 12)): False,
        ("HTTPS://ann@A.B.BAD.example.:8080?x=1#y", at(2)): True,
        ("bad.example:80/über/us", at(3)): True,
        ("http://www.bad.example/%C3%9Cber//us/team?x", at(5)): False,
        ("http://bad.example/über/users", at(5)): True,
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 5000 + "%", at(5)): True,
        ("http://notbad.example/", at(5)): False,
        ("http://bad.example@fine.example/bad.example", at(5)): False,
        ("http://bad.example/", None): False,
        (None, at(5)): False,
        ("", at(5)): False,
    }
    assert get_blocked_flags(spark, entries, [*cases, *cases]) == [*cases.values()] * 2


def test_handles_empty_entries_or_captures(spark):
    assert get_blocked_flags(spark, [], [("http://a.example/", at())]) == [False]
    assert (
        get_blocked_flags(spark, [("abuse", "a.example", "block", at(), None)], [])
        == []
    )


def test_random_lists_match_per_capture_replay(splitting_spark):
    rng = random.Random(3)
    hosts = ["example", "a.example", "b.example", "c.a.example"]
    paths = ["", "/x", "/x/y", "/z"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["block", "allow", "remove"]),
            at(hours=hour),
            rng.choice([None, at(hours=hour + rng.randrange(60))]),
        )
        for hour in rng.sample(range(400), 200)
    ]
    captures = [
        (rng.choice([*hosts, *["a.example"] * 3]) + rng.choice(paths), at(hours=hour))
        for hour in range(420)
    ]

    def is_blocked(url, fetched_at):
        history = sorted(
            (e for e in entries if e[3] <= fetched_at), key=lambda entry: entry[3]
        )
        host, _, path = f"{url}/".partition("/")
        ranks = [(0, 0, False)]
        for _, pattern, action, _, expires_at in {
            entry[:2]: entry for entry in history
        }.values():
            pattern_host, _, pattern_path = f"{pattern}/".partition("/")
            is_match = f".{host}".endswith(f".{pattern_host}") and path.startswith(
                pattern_path
            )
            if (
                is_match
                and action != "remove"
                and (expires_at is None or fetched_at < expires_at)
            ):
                ranks.append((len(pattern_host), len(pattern_path), action == "block"))
        return max(ranks)[2]

    expected = [is_blocked(*capture) for capture in captures]
    assert 50 < sum(expected) < 370
    assert get_blocked_flags(splitting_spark, entries, captures) == expected
