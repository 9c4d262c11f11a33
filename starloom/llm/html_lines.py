"""Parse an HTML page into lines of text using the standard library's event-based parser.

Lines are split at block boundaries, so line breaks in the source are ignored. No DOM tree is
built: each block only references its parent and the range of lines it covers.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements used for text content rather than page layout.
PROSE_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre summary ul".split()
)
_BOILERPLATE_BLOCKS = frozenset(
    "aside dialog footer form header menu nav search".split()
)
_LAYOUT_BLOCKS = frozenset(
    """article body center div fieldset hgroup html main section table tbody td tfoot th thead
    tr""".split()
)
_BLOCKS = PROSE_BLOCKS | _BOILERPLATE_BLOCKS | _LAYOUT_BLOCKS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open blocks it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
}
_IMPLIED_END_TAGS |= {"th": ["td", "th"], "tr": ["td", "th", "tr"]}

# Keywords in a class, id or role that identify adverts and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup recommended
    related replies reply respond search share sharing side sidebar signup social subscribe
    toolbar topbar widget""".split()
)
# A header with one of these keywords is part of the article.
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate an element's purpose.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and no valid code point is this long.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block:
    """A block element spanning the lines from `first` (inclusive) to `end` (exclusive)."""

    def __init__(
        self, tag: str, classes: str, parent: Block | None, first: int
    ) -> None:
        self.tag = tag
        self.classes = classes
        self.parent = parent
        self.first = self.end = first
        self.furniture = False
        self.container: Block = parent.container if tag in PROSE_BLOCKS else self
        # Blocks with the same sequence of tags and classes from the root share this hash.
        self.path: int = hash((parent and parent.path, tag, classes))


class Line(NamedTuple):
    """A line of text, with the tag count since the previous line and its link text length.

    `links_out` is true if any of its links points to another page.
    """

    text: str
    tags: int
    link_chars: int
    links_out: bool
    block: Block


class Page(NamedTuple):
    """A parsed page: its visible lines and blocks in document order, and its title."""

    lines: list[Line]
    blocks: list[Block]
    title: str


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", None, 0)]
        self.title: list[str] = []
        self._block = self.blocks[0]
        self._stack: list[tuple[str, bool]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = self._unread = 0
        self._link_leaves = self._links_out = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS or tag in ("br", "hr"):
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        skip_text = tag in _SKIPPED_TAGS
        keywords = set()
        attr_map = dict(attrs)
        if tag == "a":
            self._link_leaves = not (attr_map.get("href") or "#").startswith("#")
        if attr_map:
            label = " ".join(
                attr_map.get(name) or "" for name in ("class", "id", "role")
            )
            keywords = {
                word.lower()
                for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", label))
            }
            skip_text |= "hidden" in attr_map or bool(
                _HIDDEN_STYLE.search(attr_map.get("style") or "")
            )
        if tag in _BLOCKS:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._block.tag)
            block_tag = (
                "main"
                if attr_map.get("role") == "main" and tag in ("div", "section")
                else tag
            )
            self._block = Block(
                block_tag, attr_map.get("class") or "", self._block, len(self.lines)
            )
            self._block.furniture = self._is_furniture(block_tag, keywords)
            self.blocks.append(self._block)
        else:
            skip_text |= not keywords.isdisjoint(_ADVERT_WORDS)
        self._stack.append((tag, skip_text))
        self._open[tag] += 1
        self._unread += skip_text

    def _is_furniture(self, tag: str, keywords: set[str]) -> bool:
        if tag in ("html", "body", "main") or tag in HEADINGS:
            return False
        signals = (keywords & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_BLOCKS)
        if self._open["article"] or self._open["main"] or keywords & _ARTICLE_WORDS:
            signals.discard("header")
        return bool(signals)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._pieces.append(data)
            if self._open["a"]:
                self._link_chars += len(" ".join(data.split()))
                self._links_out |= self._link_leaves and not data.isspace()
        elif self._open["title"] and not self._open["svg"]:
            self.title.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _close(self, tag: str | None) -> None:
        """Close elements up to the nearest `tag`. A misnested inline end tag leaves blocks open."""
        while self._stack:
            open_tag, skip_text = self._stack[-1]
            if open_tag in _BLOCKS:
                if (
                    tag is not None
                    and tag not in _BLOCKS
                    and tag not in _SKIPPED_TAGS
                    and tag != "a"
                ):
                    return
                self._end_line()
                self._block.end, self._block = len(self.lines), self._block.parent
            self._stack.pop()
            self._open[open_tag] -= 1
            self._unread -= skip_text
            if open_tag == tag:
                return

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            line = Line(
                text, self._tags, self._link_chars, self._links_out, self._block
            )
            self.lines.append(line)
            self._tags = 0
        self._pieces, self._link_chars, self._links_out = [], 0, False

    def close(self) -> None:
        super().close()
        self._close(None)
        self._end_line()
        self.blocks[0].end = len(self.lines)


def parse_page(html: str) -> Page:
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("�", html))
    parser.close()
    return Page(parser.lines, parser.blocks, " ".join("".join(parser.title).split()))
