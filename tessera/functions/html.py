"""Text extraction from HTML pages.

Nested markup needs a stack, which regular expressions cannot keep, so pages are
parsed with the standard library's ``html.parser`` inside Arrow-batched pandas
UDFs: one Python call per batch of pages, never per row, and no third-party
parser. Script and style content and comments never count as text; character
references are decoded in text nodes, i.e. after the tags are gone.
"""

from __future__ import annotations

import html as _html
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.shipping import ship_by_value

ship_by_value(__name__)

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not text.
SKIPPED_ELEMENTS = frozenset(("script", "style"))


class _PageParser(HTMLParser):
    """Collects text nodes and, optionally, the text of chosen elements."""

    def __init__(self, targets=()):
        super().__init__(convert_charrefs=True)
        self.targets = frozenset(t.lower() for t in targets)
        self.nodes: list[str] = []
        self.stack: list[tuple[str, int | None]] = []
        self.elements: list[tuple[str, list[str]]] = []
        self.skip_depth = 0
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if tag in VOID_ELEMENTS:
            self.handle_startendtag(tag, attrs)
            return
        if tag in SKIPPED_ELEMENTS:
            self.skip_depth += 1
        index = None
        if tag in self.targets:
            index = len(self.elements)
            self.elements.append((tag, []))
        self.stack.append((tag, index))

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        if tag in self.targets:
            self.elements.append((tag, []))

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_pi = unknown_decl = handle_comment

    def handle_endtag(self, tag):
        self.in_text = False
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                for name, _ in self.stack[depth:]:
                    if name in SKIPPED_ELEMENTS:
                        self.skip_depth -= 1
                del self.stack[depth:]
                return

    def handle_data(self, data):
        if self.skip_depth:
            return
        # A stray "<" makes the parser report one text node in several pieces.
        holders = [self.nodes, *(self.elements[index][1] for _, index in self.stack if index is not None)]
        for nodes in holders:
            if self.in_text:
                nodes[-1] += data
            else:
                nodes.append(data)
        self.in_text = True


def _parse(page: str, targets=()) -> _PageParser | None:
    parser = _PageParser(targets)
    try:
        parser.feed(page)
        parser.close()
    except Exception:
        return None
    return parser


def page_text(page):
    """Stripped, non-empty text nodes joined by one space; None for null/empty/unparsable."""
    if page is None or page == "":
        return None
    parsed = _parse(page)
    if parsed is None:
        return None
    return " ".join(s for s in (n.strip() for n in parsed.nodes) if s)


def page_raw_text(page):
    """All text nodes concatenated as they are."""
    if page is None or page == "":
        return None
    parsed = _parse(page)
    if parsed is None:
        return None
    return "".join(parsed.nodes)


def page_tag_text(page, tags):
    """Text of the ``tags`` elements: tag-list order, then document order."""
    if page is None or page == "":
        return None
    parsed = _parse(page, tags)
    if parsed is None:
        return None
    pieces = []
    for tag in (t.lower() for t in tags):
        for name, nodes in parsed.elements:
            if name == tag:
                pieces.append("".join(s for s in (n.strip() for n in nodes) if s))
    return " ".join(pieces)


def html_text(c) -> Column:
    """Visible text of a page: text nodes stripped, empty ones dropped, joined by a space."""

    @F.pandas_udf(StringType())
    def _text(pages: pd.Series) -> pd.Series:
        return pages.map(page_text, na_action="ignore")

    return _text(F.col(c) if isinstance(c, str) else c)


def html_strip_tags(c) -> Column:
    """Page text with markup removed and nothing added or trimmed."""

    @F.pandas_udf(StringType())
    def _strip(pages: pd.Series) -> pd.Series:
        return pages.map(page_raw_text, na_action="ignore")

    return _strip(F.col(c) if isinstance(c, str) else c)


def html_tag_text(c, tags) -> Column:
    """Text of the listed elements, each element's nodes joined with nothing."""
    tags = tuple(tags)

    @F.pandas_udf(StringType())
    def _tags(pages: pd.Series) -> pd.Series:
        return pages.map(lambda p: page_tag_text(p, tags), na_action="ignore")

    return _tags(F.col(c) if isinstance(c, str) else c)


def html_unescape(c) -> Column:
    """Decode every HTML character reference once; tags and unknown names stay."""

    @F.pandas_udf(StringType())
    def _unescape(values: pd.Series) -> pd.Series:
        return values.map(_html.unescape, na_action="ignore")

    return _unescape(F.col(c) if isinstance(c, str) else c)
