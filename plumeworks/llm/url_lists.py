"""Match each capture against the URL blocklists and allowlists in effect at its fetch time.

Each list is a change log with `list_name`, `pattern`, `action` (block, allow or remove),
`listed_at` and a nullable `expires_at`. A pattern is a host with an optional path, such as
`example.com/shop`, and also matches subdomains and subpaths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named, all_not_null
from plumeworks.functions.utc import day_start
from plumeworks.llm.findings import attach
from plumeworks.llm.sieve import bloom_prefilter
from plumeworks.operators.asof import join_as_of
from plumeworks.operators.series import Series
from plumeworks.storage.scratch import materialize_parquet
from plumeworks.storage.workspace import Workspace, open_workspace

# Matches an optional scheme and user, the host (group 1), an optional port and the path (group 2).
_URL = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*+:(?=//))?+(?://)?+(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)
_ACTIONS_BY_STRICTNESS = "array('remove', 'allow', 'block')"
_ENTRY_KEY = ["pattern", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build entry validity intervals: `list_name`, `pattern`, `action`, `valid_from`, `valid_to`.

    An entry is valid from `listed_at` up to, but excluding, its expiry or the same list's next
    entry for the pattern. `valid_to` is null for open intervals. Timestamp ties are resolved by the
    strictest action, then the latest expiry. Entries without a host, timestamp or known action are
    ignored. A null list name defaults to the empty string.
    """
    labels, segments = _split_url("pattern")
    events = entries.select(
        *named(
            list_name="coalesce(list_name, '')",
            pattern=F.when(F.size(labels) > 0, _pattern(labels, segments)),
            strictness=f"array_position({_ACTIONS_BY_STRICTNESS}, lower(trim(action)))",
            valid_from="listed_at",
            expires_at="expires_at",
        )
    ).filter(f"{all_not_null('pattern', 'valid_from')} AND strictness > 0")
    deduplicated = events.groupBy(*_ENTRY_KEY, "valid_from").agg(
        *named(
            holds="max(struct(strictness, expires_at IS NULL AS is_open, expires_at))"
        )
    )
    deduplicated = materialize_parquet(
        deduplicated.select(
            *_ENTRY_KEY, "valid_from", "holds.strictness", "holds.expires_at"
        )
    )
    series = Series.of(deduplicated, _ENTRY_KEY, ["valid_from"])
    intervals = series.following(
        deduplicated, replaced_at=("valid_from", 1)
    ).selectExpr(
        "list_name",
        "pattern",
        f"element_at({_ACTIONS_BY_STRICTNESS}, int(strictness)) AS action",
        "valid_from",
        "least(replaced_at, expires_at) AS valid_to",
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the matching list entry to each capture (`url`, `fetched_at`).

    Among active entries matching the URL, precedence goes to the longest host, then the longest
    path, then block over allow. The entry columns are those of `build_validity_intervals`, all null
    if nothing matches. Matching ignores scheme, user, port, query, fragment, case and
    percent-encoding.

    A capture without a host or timestamp matches nothing and is not blocked. Duplicate rows are
    each flagged, and either input may be empty. The six added columns overwrite existing columns
    of the same name; other columns pass through.
    """
    with open_workspace(captures.sparkSession) as workspace:
        labels, segments = _split_url("pattern")
        with_lengths = with_columns(
            build_validity_intervals(entries),
            n_labels=F.size(labels),
            depth=F.size(segments),
        )
        max_lengths = F.expr(
            "array(coalesce(max(n_labels), 1), coalesce(max(depth), 0))"
        )
        intervals, (max_labels, max_depth) = workspace.store_measured(
            with_lengths, max_lengths
        )
        lookups = bloom_prefilter(
            _expand_lookup_patterns(captures, max_labels, max_depth),
            intervals,
            "pattern",
        )
        lookups = workspace.store(with_columns(lookups, day=day_start("fetched_at")))
        candidates = lookups.join(
            _get_entries_by_day(lookups, intervals, workspace), ["pattern", "day"]
        )
        active_matches = candidates.filter(
            "valid_from <= fetched_at AND (fetched_at < valid_to) IS NOT FALSE"
        )
        precedence = (
            "struct(n_labels, depth, action, list_name, pattern, valid_from, valid_to)"
        )
        best_matches = active_matches.groupBy("url", "fetched_at").agg(
            *named(entry=f"max({precedence})")
        )
        matched_entries = materialize_parquet(
            best_matches.select("url", "fetched_at", "entry.*").drop(
                "n_labels", "depth"
            )
        )
    enriched = attach(
        captures, matched_entries, url=F.col("url"), fetched_at=F.col("fetched_at")
    )
    return with_columns(enriched, blocked="action <=> 'block'")


def _get_entries_by_day(
    lookups: DataFrame, intervals: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return entries per pattern and crawl day: those as of its start and those added during it.

    The as-of join processes each host once per day regardless of its capture count, and each
    capture joins only to that day's entries rather than to the host's full history.
    """
    pattern_days = workspace.store(lookups.select("pattern", "day").distinct())
    daily_keys = workspace.store(
        pattern_days.join(intervals.select(*_ENTRY_KEY).distinct(), "pattern")
    )
    as_of = join_as_of(
        daily_keys, intervals, _ENTRY_KEY, "day", "valid_from", latest="entry"
    )
    start_of_day_entries = as_of.filter("entry IS NOT NULL").select(
        *_ENTRY_KEY, "day", "entry.*"
    )
    intraday_entries = with_columns(intervals, day=day_start("valid_from")).filter(
        "valid_from > day"
    )
    return workspace.store(start_of_day_entries.unionByName(intraday_entries))


def _expand_lookup_patterns(
    captures: DataFrame, max_labels: int, max_depth: int
) -> DataFrame:
    """Generate every `pattern` that could match a capture, up to the longest listed host and path."""
    labels, segments = _split_url("url")
    parsed = captures.filter(all_not_null("url", "fetched_at")).select(
        "url", "fetched_at", *named(labels=labels, segments=segments)
    )
    hosts = with_columns(
        parsed.filter("size(labels) > 0"),
        n=f"explode(sequence(1, least(size(labels), {max_labels})))",
    )
    paths = with_columns(
        hosts, depth=f"explode(sequence(0, least(size(segments), {max_depth})))"
    )
    lookup_pattern = _pattern(
        F.expr("slice(labels, -n, n)"), F.expr("slice(segments, 1, depth)")
    )
    return paths.select("url", "fetched_at", lookup_pattern.alias("pattern"))


def _split_url(url_col: str) -> tuple[Column, Column]:
    """Split a column of URLs or patterns into host labels and path segments."""
    host, path = (F.regexp_extract(F.lower(url_col), _URL, group) for group in (1, 2))
    decoded = F.lower(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2b"))))
    segments = F.split(F.rtrim(F.coalesce(decoded, path)), "/")
    return F.array_remove(F.split(host, r"\."), ""), F.array_remove(segments, "")


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
