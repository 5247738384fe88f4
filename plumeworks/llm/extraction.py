"""Extract a page's main text using its line-block distribution (Chen, 2010).

With the markup stripped, an article is a dense run of long lines, while boilerplate consists of
short, sparse lines. Text lengths are summed over a sliding window of lines. The sum rises sharply
where the article begins and drops to zero where it ends.

Minified pages have no line breaks, so lines are derived from the markup: one per block, plus empty
lines for the layout elements between consecutive blocks.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeworks.llm.batches import use_small_batches
from plumeworks.llm.markup import Element, Line, Zone, extract_text_lines

_LINES_PER_CONTAINER = 2
# Per-character weight by zone. An explicitly marked-up article may be very short.
_ZONE_WEIGHTS = {Zone.UNMARKED: 1, Zone.MAIN: 20, Zone.ARTICLE: 60}
# Lines with a higher fraction of link text are treated as navigation and count as empty.
_MAX_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame, window_size: int = 3, surge: float = 0.5
) -> DataFrame:
    """Add a `text` column by applying `extract_article_text` to `html`. Requires no shuffle.

    Null and empty pages produce an empty string. Duplicate rows are preserved, and empty input gives
    empty output. An existing `text` column is overwritten; other columns pass through.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        texts = (
            extract_article_text(html.as_py() or "", window_size, surge)
            for html in html_batch
        )
        return pa.array(texts, pa.string(), size=len(html_batch))

    use_small_batches(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf("html"))


def extract_article_text(html: str, window_size: int = 3, surge: float = 0.5) -> str:
    """Return the article's blocks in page order, one per line, with HTML entities decoded.

    Each run of nonzero window sums that reaches `surge` times the page's maximum is kept in full,
    so short headings and closing lines stay with their article.
    """
    lines = _lay_out_blocks(extract_text_lines(html), window_size)
    lengths = _lengths(lines)
    prefix_sums = [0] * window_size + list(accumulate(lengths + [0] * window_size))
    window_sums = [
        prefix_sums[end + window_size] - prefix_sums[end]
        for end in range(len(lines) + window_size)
    ]
    article_lines: list[Line] = []
    for start, end in _find_content_spans(window_sums, surge * max(window_sums)):
        if not article_lines:
            preceding_lines = [line for line in lines[:start] if line]
            article_lines = [
                line for line in preceding_lines[-1:] if line.element.tag == "h1"
            ]
        last_index = end - window_size
        article_lines += filter(None, lines[start : last_index + 1])
    return "\n".join(line.text for line in article_lines)


def _find_content_spans(
    window_sums: list[int], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end of each run of nonzero sums that reaches `threshold`.

    `window_sums[i]` is the sum over the window ending at line i.
    """
    start, reached_threshold = 0, False
    for index, total in enumerate(window_sums):
        if total == 0:
            if reached_threshold:
                yield start, index
            start, reached_threshold = index + 1, False
        elif total >= threshold:
            reached_threshold = True


def _lengths(lines: list[Line | None]) -> list[int]:
    """Return each line's zone-weighted length, or 0 for empty and navigation lines."""
    return [
        (
            len(line.text) * _ZONE_WEIGHTS[line.element.zone]
            if line and not _is_navigation(line)
            else 0
        )
        for line in lines
    ]


def _is_navigation(line: Line) -> bool:
    """Return whether a line is mostly links and is not an article paragraph or heading."""
    if line.n_linked <= _MAX_LINK_DENSITY * len(line.text):
        return False
    block = line.element.parent if line.element.tag == "a" else line.element
    return not (block.zone and block.tag in ("p", "h1", "h2", "h3"))


def _lay_out_blocks(blocks: list[Line], window_size: int) -> list[Line | None]:
    lines: list[Line | None] = []
    for block in blocks:
        if lines:
            lines += [None] * _count_gap_lines(
                lines[-1].element, block.element, window_size
            )
        lines.append(block)
    return lines


def _count_gap_lines(before: Element, after: Element, window_size: int) -> int:
    """Return the number of empty lines to insert between two consecutive blocks."""
    exited, entered = [], []
    while before is not after:
        if before.depth >= after.depth:
            exited.append(before)
            before = before.parent
        else:
            entered.append(after)
            after = after.parent
    common_ancestor = before
    traversed = exited + entered
    if any(element.tag == "article" for element in traversed):
        return window_size
    if common_ancestor.zone == Zone.ARTICLE:
        return 0
    if any(
        element.zone != common_ancestor.zone and element.is_container
        for element in traversed
    ):
        return window_size
    n_exited, n_entered = (
        sum(element.is_container for element in path) for path in (exited, entered)
    )
    if common_ancestor.zone and not (n_exited and n_entered):
        # A figure or callout box between paragraphs does not split the text.
        return 0
    exited_blocks, entered_blocks = (
        [(e.tag, e.classes) for e in path if e.is_block] for path in (exited, entered)
    )
    if exited_blocks == entered_blocks and common_ancestor.parent is not None:
        # Sibling wrappers with matching tags and classes hold paragraphs or cells of the same text.
        return 0
    return min(window_size, _LINES_PER_CONTAINER * (n_exited + n_entered))
