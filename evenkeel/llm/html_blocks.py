"""Lenient HTML parser that builds a tree of block elements and text blocks.

Inline elements are not part of the tree, so unclosed inline tags do not affect its structure.
"""

import functools
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements used for page layout, and those used to structure text.
LAYOUT_TAGS = frozenset(
    """article aside center dialog div fieldset footer form header main menu nav search
    section""".split()
)
TEXT_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup legend li ol p pre
    summary table tbody td tfoot th thead tr ul""".split()
)

# Class name tokens that mark an advert, even on inline elements.
ADVERT_WORDS = frozenset("ad ads advert advertisement adverts promo sponsor".split())

# Elements whose content is not readable text. Raw-text elements contain no markup either.
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Inline elements whose text is skipped if they are hidden or marked as an advert.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sup".split())

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Class names such as "has-sidebar" or "tag-social" are modifiers, not the element's own role.
_QUALIFIERS = frozenset("category has no tag with without".split())

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Match comments, raw-text elements, tags and declarations. As in a browser, unclosed markup extends
# to the end of the page, so no input is scanned twice.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{_RAW_TEXT_TAGS})(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>"
    r"(?P<content>.*?)(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# A numeric character reference with too many digits to convert; it is not a valid code point.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """A block element. ``names`` holds its class and role tokens, and ``parts`` its children."""

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    is_hidden: bool = False
    is_closed: bool = False
    parts: list["Element | Block"] = field(default_factory=list)


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block boundaries. ``n_plain`` counts the characters outside links."""

    element: Element
    text: str
    n_plain: int

    @property
    def is_heading(self) -> bool:
        """Whether the enclosing element's tag is in ``HEADING_TAGS``."""
        return self.element.tag in HEADING_TAGS


@dataclass(frozen=True)
class Page:
    """A page's ``<title>``, elements (root first) and non-empty blocks, in document order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse an HTML page in a single pass."""
    parser, title, position = _BlockParser(), "", 0
    for markup in _MARKUP_PATTERN.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.close_element(markup["tag"].lower())
        elif markup["tag"]:
            parser.open_element(markup["tag"].lower(), markup["attributes"])
        elif not title and (markup["raw"] or "").lower() == "title":
            title = " ".join(_decode_entities(markup["content"]).split())
    parser.add_text(html[position:])
    parser.end_block()
    return Page(title, parser.elements, parser.blocks)


class _BlockParser:
    def __init__(self):
        self.elements = [Element("div")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._n_open = Counter()
        self._n_silent = Counter()
        self._silent_depth = 0
        self._in_link = False
        self._pieces: list[str] = []
        self._n_linked = 0
        self._traits = functools.cache(_traits)

    def open_element(self, tag: str, attributes: str) -> None:
        if (
            tag in _IGNORED_TAGS
            or tag in _INLINE_TAGS
            and self._is_silent_span(tag, attributes)
        ):
            if not self._n_silent.total():
                self._silent_depth = len(self._open)
            self._n_silent[tag] += not attributes.endswith("/")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in LAYOUT_TAGS or tag in TEXT_TAGS:
            self.end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
            element = Element(tag, self._open[-1], *self._traits(tag, attributes))
            element.parent.parts.append(element)
            self.elements.append(element)
            self._open.append(element)
            self._n_open[tag] += 1

    def close_element(self, tag: str) -> None:
        if self._n_silent[tag]:
            self._n_silent[tag] -= 1
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self.end_block()
            self._in_link = False
            while self._open[-1].tag != tag:
                self._leave()
            self._leave().is_closed = True

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._n_silent.total():
            text = _decode_entities(raw_text)
            self._pieces.append(text)
            self._n_linked += len(text) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Block(self._open[-1], text, max(len(text) - self._n_linked, 0))
            block.element.parts.append(block)
            self.blocks.append(block)
        self._pieces, self._n_linked = [], 0

    def _leave(self) -> Element:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if len(self._open) < self._silent_depth:
            self._n_silent.clear()
        return element

    def _is_silent_span(self, tag: str, attributes: str) -> bool:
        names, is_hidden = self._traits(tag, attributes)
        return bool(self._n_silent[tag] or is_hidden or names & ADVERT_WORDS)


def _traits(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's class, role and id tokens, and whether it is hidden."""
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ids describe page regions on layout elements, but are only link anchors on text elements.
    keys = (
        ("class", "role", "id")
        if tag in LAYOUT_TAGS or tag == "td"
        else ("class", "role")
    )
    names = " ".join([attrs[key] for key in keys if key in attrs]).split()
    token_sets = [
        {token.lower() for token in _NAME_PART_PATTERN.findall(name)} for name in names
    ]
    name_tokens = frozenset().union(
        *[tokens for tokens in token_sets if not tokens & _QUALIFIERS]
    )
    return name_tokens, "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )


def _decode_entities(raw_text: str) -> str:
    return unescape(
        _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", raw_text)
    )
