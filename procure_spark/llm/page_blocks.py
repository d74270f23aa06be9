"""Parse a web page into text blocks annotated with markup features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements, grouped by how they affect text flow.
HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADINGS | _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul"""
)
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
SKIPPED_TAGS = _word_set(
    """audio button canvas iframe noembed noframes noscript object script select style svg
    template textarea title video"""
)
IMPLICITLY_CLOSED_TAGS = _word_set("a dd dt li td th tr")

# Elements, ARIA roles and words in a class or id that mark boilerplate.
BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav")
BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_WORDS = _word_set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment commentlist comments consent cookie cookies copyright disclaimer discussion foot footer
    gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget"""
)
# Words in a class or id that mark the article itself.
ARTICLE_WORDS = _word_set("article content entry main post story")
# Class prefixes that describe a topic or state rather than a page region.
MODIFIER_WORDS = _word_set("category has no tag with without")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references far outside the Unicode range, which may exceed Python's int digit limit.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{99,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An open or closed HTML element.

    ``box``, ``furniture`` and ``article`` are the nearest enclosing block-level, boilerplate and
    article elements respectively. Each may be the element itself.
    """

    tag: str
    parent: Element | None = None
    box: Element | None = None
    furniture: Element | None = None
    article: Element | None = None
    claim: int = 0
    """Article markup priority: 3 for ``<article>``, 2 for ``<main>``, 1 for a class or id match."""
    unread: bool = False
    link: bool = False
    prose: int = 0
    """Number of non-link text characters in this element and its descendants."""
    has_title: bool = False
    has_main: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    link_density: float
    box: Element


def parse_page_blocks(html: str) -> tuple[list[Block], Element]:
    """Return the visible blocks in order and the root element, tolerating malformed HTML."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    return parser.blocks, parser.root


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.root = self._current = Element("")
        self.root.box = self.root
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS and (
            self._current.box.unread or not self._current.unread
        ):
            self._end_block()
            if self._current.box.tag == "p":
                self.handle_endtag("p")
        if tag in IMPLICITLY_CLOSED_TAGS and tag in (
            self._current.tag,
            self._current.box.tag,
        ):
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self._current = _build_element(
                tag, {k: v or "" for k, v in attrs}, self._current
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_depth:
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._current.link:
                self._linked += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()  # Skipped for an unterminated tag or comment, which is not text.
        while self._current is not self.root:
            self._leave()
        self._end_block()

    def _leave(self) -> None:
        element = self._current
        if element.box is element and not element.unread:
            self._end_block()
        self._open[element.tag] -= 1
        self._current = parent = element.parent
        parent.prose += element.prose
        parent.has_title |= element.has_title
        parent.has_main |= element.has_main

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            non_space_chars = len(text) - len(words) + 1
            self.blocks.append(
                Block(text, self._linked / non_space_chars, self._current.box)
            )
            self._current.box.prose += non_space_chars - self._linked
        self._pieces, self._linked, self._after_break = [], 0, False


def _build_element(tag: str, attrs: dict[str, str], parent: Element) -> Element:
    words = set()
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        tokens = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        # Ignore heading ids, which are anchors generated from the heading text.
        is_heading_anchor = tag in HEADINGS and name == attrs.get("id")
        if tokens and tokens[0] not in MODIFIER_WORDS and not is_heading_anchor:
            words.update(tokens)
    role = attrs.get("role", "").lower()
    is_block = tag in BLOCK_TAGS
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or bool(words & BOILERPLATE_WORDS)
    )
    is_hidden = bool(attrs) and (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    )

    element = Element(tag, parent, parent.box, parent.furniture, parent.article)
    element.unread = (
        parent.unread
        or tag in SKIPPED_TAGS
        or is_hidden
        or (is_boilerplate and not is_block)
    )
    element.link = parent.link or (tag == "a" and "href" in attrs)
    element.has_title, element.has_main = tag == "h1", "main" in (tag, role)
    if is_block:
        element.box = element
    if is_block and tag not in ("html", "body"):
        if is_boilerplate:
            element.furniture = element
        if "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
            element.claim = 3
        elif element.has_main:
            element.claim = 2
        elif (
            words & ARTICLE_WORDS
            and not is_boilerplate
            and tag in ("div", "section", "td")
        ):
            element.claim = 1
        if element.claim > (parent.article.claim if parent.article else 0):
            element.article = element
    return element
