"""Strip the markup from an HTML page, producing one line of text per block."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Elements whose content is never part of the page text.
_UNRENDERED_TAGS = (
    "script style title textarea noscript template svg iframe select".split()
)
# Layout containers, block-level text elements, and line breaks.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol
    p pre section summary table th tr ul""".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Void elements, and elements whose end tag can be ignored.
_UNPAIRED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Keywords that mark the article and the main content area, which may hold more than the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
# Keywords of modifier classes such as `has-sidebar`, which do not describe the element's purpose.
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |({"|".join(_UNRENDERED_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})(?:>|\Z)
        |[!?][^<>]*+>)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+(?![a-z])|[0-9][a-z0-9]*")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Zone(IntEnum):
    """The type of a page region, as indicated by its markup."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(slots=True, eq=False)
class Element:
    """An open HTML element, including the state inherited from its ancestors.

    `suspect` is the nearest block, either this element or an ancestor, whose attribute keywords
    mark it as possible boilerplate.
    """

    tag: str = ""
    classes: str = ""
    parent: "Element | None" = None
    depth: int = 0
    is_block: bool = False
    is_container: bool = False
    zone: Zone = Zone.UNMARKED
    in_furniture: bool = False
    in_form: bool = False
    in_link: bool = False
    suspect: "Element | None" = None


class Line(NamedTuple):
    """A block's text, its number of link characters, and the element it starts in."""

    text: str
    n_linked: int
    element: Element


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, excluding those marked as boilerplate or hidden.

    Tolerates unclosed and unmatched tags, and runs in time linear in the page length.
    """
    parser = _PageParser()
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_line()
    wrapper = _find_article_wrapper(parser.lines)
    return [line for line in parser.lines if line.element.suspect in (None, wrapper)]


def _find_article_wrapper(lines: list[Line]) -> Element | None:
    """Find the block, if any, that is named like boilerplate but wraps the article.

    A block such as `page right-sidebar` qualifies if it has an `h1` in a main or article zone and
    more non-link text than the surrounding page, and the surrounding page has no article zone.
    """
    n_chars: Counter[Element | None] = Counter()
    candidates = []
    for text, n_linked, element in lines:
        if element.suspect is None and element.zone == Zone.ARTICLE:
            return None
        n_chars[element.suspect] += len(text) - n_linked
        if element.zone and "h1" in (element.tag, element.parent.tag):
            candidates.append(element.suspect)
    return max([None, *candidates], key=n_chars.__getitem__)


class _PageParser:
    """Accumulates text lines while tracking the stack of open elements."""

    def __init__(self):
        self.lines: list[Line] = []
        self._current = self._line_start = Element()
        self._n_open: dict[str, int] = {}
        self._pieces: list[str] = []
        self._n_linked = 0

    def add_text(self, text: str) -> None:
        element = self._current
        if element.in_furniture or element.in_form:
            return
        if element.suspect is not self._line_start.suspect:
            self.end_line()
        if not self._pieces:
            self._line_start = element
        self._pieces.append(_decode_entities(text))
        if element.in_link:
            self._n_linked += len(self._pieces[-1].strip())

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(Line(text, self._n_linked, self._line_start))
            self._pieces, self._n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.end_line()
            return
        if tag in _BLOCK_TAGS:
            self.close("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._current.tag)
        elif tag in _UNPAIRED_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        self._current = _build_element(tag, attributes, self._current)
        self._n_open[tag] = self._n_open.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._n_open.get(tag):
            closed, self._current = self._current, self._current.parent
            self._n_open[closed.tag] -= 1
            if closed.tag == tag:
                break


def _decode_entities(text: str) -> str:
    """Decode HTML character references, first truncating numbers too long for `int` to parse."""
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    # Inside an article, a heading's id is just a slug of its text, such as `related-work`.
    id_is_anchor = tag in _HEADING_TAGS and parent.zone == Zone.ARTICLE
    attrs, words = (
        _parse_attributes(attributes, id_is_anchor) if attributes else ({}, frozenset())
    )
    is_block = tag in _BLOCK_TAGS
    is_main = tag == "main" or attrs.get("role") == "main"
    has_boilerplate_name = not words.isdisjoint(_BOILERPLATE_WORDS)
    is_boilerplate = not is_main and (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or ("style" in attrs and _INVISIBLE.search(attrs["style"]) is not None)
        or (has_boilerplate_name and parent.is_container and not is_block)
        or ((tag == "header" or "header" in words) and not parent.zone)
    )
    declared_zone = _infer_zone({tag, *words}) if is_block else Zone.UNMARKED
    element = Element(
        tag,
        attrs.get("class") or attrs.get("id", ""),
        parent,
        parent.depth + 1,
        is_block=is_block,
        is_container=tag in _CONTAINER_TAGS,
        zone=max(declared_zone, parent.zone),
        in_furniture=is_boilerplate or (parent.in_furniture and not is_main),
        # Some sites wrap the whole page in a form.
        in_form=tag == "form" or (parent.in_form and not declared_zone),
        in_link=(tag == "a" and "href" in attrs) or parent.in_link,
    )
    if not is_main:
        element.suspect = (
            element if has_boilerplate_name and is_block else parent.suspect
        )
    return element


def _infer_zone(words: set[str]) -> Zone:
    if not words.isdisjoint(_ARTICLE_WORDS):
        return Zone.ARTICLE
    return Zone.UNMARKED if words.isdisjoint(_MAIN_WORDS) else Zone.MAIN


def _parse_attributes(
    attributes: str, id_is_anchor: bool
) -> tuple[dict[str, str], frozenset[str]]:
    """Return a tag's attributes and the keywords in its class, id, role and itemprop."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if id_is_anchor:
        attrs.pop("id", None)
    words: set[str] = set()
    for attribute in ("class", "id", "role", "itemprop"):
        for name in attrs.get(attribute, "").split():
            parts = [part.lower() for part in _NAME_WORD.findall(name)]
            if _MODIFIER_WORDS.isdisjoint(parts):
                words.update(parts)
    return attrs, frozenset(words)
