"""Detect benchmark items in documents, including copies with different numbers, names or units.

Items and documents are normalized to templates, and each sliding window of a document's template is
joined to the item windows on its hash. Matches at the same offset form an alignment. An alignment
is valid if its slots are substituted consistently: values repeated in the item are also repeated in
the document, and distinct names stay distinct. Only built-in functions are used, so no Python runs
on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeworks.functions.columns import with_columns, named
from plumeworks.llm.corpus import document_key
from plumeworks.llm.findings import attach, join_sparse_findings
from plumeworks.llm.sieve import bloom_prefilter
from plumeworks.llm.templates import NAME, UNIT, with_templates
from plumeworks.storage.scratch import materialize_parquet, materialize_with_metric

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_ITEM_COLUMNS = ["item_id", "item_hash", "item_words"]
# A window with fewer literal words would match any numeric table, so it must match verbatim.
_MIN_LITERALS = 3


@dataclass(frozen=True)
class OverlapConfig:
    """Minimum overlap between a document and an item: `min_words` words, in runs of `window` words.

    Shorter items must match in full, and items under `min_item_words` words are ignored as too
    generic. Words are counted on both sides, so a single occurrence of a phrase that an item
    repeats is not enough.
    """

    min_words: int = 13
    window: int = 8
    min_item_words: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per document and leaked item of `benchmark` (`item_id`, `text`).

    Output columns are `doc_id`, `text_hash`, `item_id`, the counts `item_words` and `matched_words`,
    and the `reparameterised` flag. Null and empty texts on either side never match. Null ids are
    treated like any other id, and duplicate rows count once. Either table may be empty, and other
    columns are ignored.
    """
    alignments = _build_alignments(find_window_matches(docs, benchmark, config))
    required_words = f"least({config.min_words}, item_words)"
    match_mask = "array_join(transform(pairs, pair -> if(pair.expected = pair.found, '=', 'x')), '')"
    valid_alignments = with_columns(alignments, same=match_mask).filter(
        _slots_are_consistent()
        | F.expr(f"contains(same, repeat('=', {required_words}))")
    )
    # The first `min_words` positions of each alignment are enough to check document coverage.
    doc_positions = (
        f"transform(slice(pairs.position, 1, {config.min_words}), at -> at + shift)"
    )
    overlaps = valid_alignments.groupBy(*_DOCUMENT_KEY, *_ITEM_COLUMNS).agg(
        *named(
            matched_words="size(array_distinct(flatten(collect_set(pairs.position))))",
            n_places=f"size(array_distinct(flatten(collect_set({doc_positions}))))",
            reparameterised="NOT max(struct(size(pairs), NOT contains(same, 'x') AS exact)).exact",
        )
    )
    return overlaps.filter(f"least(matched_words, n_places) >= {required_words}").drop(
        "item_hash", "n_places"
    )


def find_window_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Join each document window (`found`, at position `place`) to item windows with the same template.

    A document is only joined to the items if the benchmark as a whole covers enough of its words
    for a leak. This stops a common phrase from pairing every document and item that contain it.
    """
    item_windows = _build_item_windows(benchmark, config)
    item_windows, widths = materialize_with_metric(item_windows, F.collect_set("width"))
    texts = docs.select(*named(**document_key()), "text")
    doc_templates = with_templates(texts, *_DOCUMENT_KEY).withColumn(
        "width", F.explode(F.lit(sorted(widths or [config.window])))
    )
    # Only the tiny fraction of windows that pass the Bloom filter is copied or shuffled.
    candidates = bloom_prefilter(
        _hash_windows(doc_templates, config), item_windows, "window_hash"
    ).select(
        *_DOCUMENT_KEY,
        "window_hash",
        *named(place="start", found="slice(words, start, width)"),
    )
    benchmark_hashes = item_windows.groupBy("window_hash").agg(
        *named(item_words="min(item_words)")
    )
    by_document = candidates.join(benchmark_hashes, "window_hash").groupBy(
        *_DOCUMENT_KEY
    )
    doc_matches = by_document.agg(
        *named(
            needed=f"least({config.min_words}, min(item_words))",
            windows="collect_set(struct(window_hash, place, found))",
        )
    )
    spans = "transform(windows, hit -> sequence(hit.place, hit.place + size(hit.found) - 1))"
    candidate_docs = doc_matches.filter(
        f"size(array_distinct(flatten({spans}))) >= needed"
    )
    return candidate_docs.selectExpr(*_DOCUMENT_KEY, "inline(windows)").join(
        item_windows, "window_hash"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a `contaminated` flag and the number of leaked items, `n_items`, to every row.

    `item_id`, `matched_words` and `reparameterised` describe the longest leak and are null for clean
    rows. Existing columns with these names are overwritten; others pass through. See `find_leaks`.
    """
    by_document = find_leaks(docs, benchmark, config).groupBy("text_hash", "doc_id")
    summary = by_document.agg(
        *named(
            n_items="count(*)",
            longest="max(struct(matched_words, item_id, reparameterised))",
        )
    )
    findings = summary.select(
        *named(key="xxhash64(doc_id, text_hash)"), "n_items", "longest.*"
    )
    flagged = attach(
        docs, materialize_parquet(findings), key=F.xxhash64(*document_key().values())
    )
    return with_columns(
        flagged, n_items="coalesce(n_items, 0)", contaminated="n_items IS NOT NULL"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config).select(
        *named(key="xxhash64(doc_id, text_hash)")
    )
    return join_sparse_findings(
        docs,
        materialize_parquet(leaks),
        "left_anti",
        key=F.xxhash64(*document_key().values()),
    )


def _hash_windows(templates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode into one row per window of `width` words, with its 1-based `start` and `window_hash`."""
    window_starts = (
        "if(size(words) >= width, sequence(1, size(words) - width + 1), NULL)"
    )
    n_literals = " + ".join(
        f"if({offset} < width AND template[start + {offset - 1}] < 0, 1, 0)"
        for offset in range(config.window)
    )
    template_hash, words_hash = (
        f"xxhash64(slice({column}, start, width))" for column in ("template", "words")
    )
    window_hash = f"if({n_literals} >= {_MIN_LITERALS}, {template_hash}, {words_hash})"
    return with_columns(
        with_columns(templates, start=f"explode({window_starts})"),
        window_hash=window_hash,
    )


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    # Names cannot be detected in an all-lowercase or all-uppercase copy, so also index each item
    # in lowercase, which has no name slots.
    case_variants = benchmark.selectExpr(
        "item_id",
        "xxhash64(text) AS item_hash",
        "explode(array(text, lower(text))) AS text",
    )
    items = with_columns(
        with_templates(case_variants, "item_id", "item_hash"), item_words="size(words)"
    )
    items = items.filter(f"item_words >= {config.min_item_words}")
    windows = _hash_windows(
        with_columns(items, width=f"least(item_words, {config.window})"), config
    )
    slice_cols = named(
        expected="slice(words, start, width)", code="slice(template, start, width)"
    )
    return windows.select(
        *_ITEM_COLUMNS, "window_hash", "start", "width", *slice_cols
    ).distinct()


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Merge window matches into aligned word `pairs` per document, item and shift.

    Group size is bounded by the number of windows in the item.
    """
    paired = with_columns(
        with_columns(matches, position="sequence(start, start + width - 1)"),
        pairs="arrays_zip(position, code, expected, found)",
    )
    grouped = paired.groupBy(
        *_DOCUMENT_KEY, *_ITEM_COLUMNS, *named(shift="place - start")
    ).agg(*named(windows="sort_array(collect_set(struct(start, pairs)))"))
    slice_length = "coalesce(get(windows, i + 1).start - hit.start, size(hit.pairs))"
    pairs = (
        f"flatten(transform(windows, (hit, i) -> slice(hit.pairs, 1, {slice_length})))"
    )
    return with_columns(grouped, pairs=pairs).drop("windows")


def _slots_are_consistent() -> Column:
    """Check that each slot value in the item has one replacement, and that no two names share one."""

    def count_distinct(value: str, condition: str) -> str:
        return f"size(array_distinct(transform(filter(pairs, p -> {condition}), p -> {value})))"

    def singularize_unit(word: str) -> str:
        return f"if(p.code = {UNIT}, trim(TRAILING 's' FROM {word}), {word})"

    replacement = f"concat(p.expected, ' ', {singularize_unit('p.found')})"
    is_slot = "p.code > 0"
    is_name = f"p.code = {NAME}"
    return F.expr(
        f"{count_distinct(replacement, is_slot)} = {count_distinct('p.expected', is_slot)}"
        f" AND {count_distinct(replacement, is_name)} = {count_distinct('p.found', is_name)}"
    )
