"""Structural heuristics for detecting a page's boilerplate, headline and lists of posts.

Every function makes a fixed number of passes over the elements, regardless of nesting depth.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import pairwise

from evenkeel.llm.html_blocks import (
    ADVERT_WORDS,
    HEADING_TAGS,
    LAYOUT_TAGS,
    Block,
    Element,
    Page,
)

# Tags, and class, id or role tokens, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner complementary consent contentinfo dialog header masthead menu modal nav navbar
    navigation notice pagination popup related replies reply share social sponsored
    subscribe""".split()
)

# Boilerplate stems that also match inside longer tokens, such as "commentlist" or "sitefooter".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "breadcrumb|comment(?!ar)|cookie|footer|newsletter|sidebar"
)

# Tokens that mark an element as main content.
_CONTENT_WORDS = frozenset(
    "article entry intro lead paragraph post standfirst story".split()
)

# Maximum length of a byline, and minimum text length of an untagged article.
_BYLINE_CHARS = 80
_ARTICLE_CHARS = 200


def find_closest_ancestors(
    page: Page, predicate: Callable[[Element], object]
) -> dict[Element, Element | None]:
    """Map each element to its closest ancestor-or-self matching ``predicate``, or ``None``."""
    closest = {None: None}
    for element in page.elements:
        closest[element] = element if predicate(element) else closest[element.parent]
    return closest


def with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def is_story(element: Element) -> bool:
    """Return whether the element has a semantic content tag, ``article`` or ``main``."""
    return element.tag in ("article", "main")


def is_region(element: Element) -> bool:
    """Return whether the element is a layout region, not a div or cell used as one paragraph."""
    if len(element.parts) == 1 and isinstance(element.parts[0], Block):
        return element.parent is None or is_story(element)
    return element.tag in LAYOUT_TAGS or element.tag == "td"


def has_content_name(element: Element) -> bool:
    """Return whether the element's class, id or role marks it as article content."""
    return bool(element.names & _CONTENT_WORDS)


def remove_boilerplate(page: Page) -> Page:
    """Return the page without the blocks inside hidden or boilerplate elements.

    Headings in an article's own header are kept, as is main content inside a wrapper that is marked
    as boilerplate.
    """
    marked_boilerplate = {
        element for element in page.elements if _is_marked_boilerplate(element)
    }
    marked_boilerplate -= _find_content_wrappers(page, marked_boilerplate)
    closest_boilerplate = find_closest_ancestors(
        page, lambda element: element.is_hidden or element in marked_boilerplate
    )
    closest_story = find_closest_ancestors(page, is_story)
    paragraph_parents = {
        block.element.parent for block in page.blocks if block.element.tag == "p"
    }

    def is_article_header(header: Element) -> bool:
        parent = header.parent
        if (
            header.is_hidden
            or not _is_header(header)
            or closest_boilerplate[parent]
            or not parent.parent
        ):
            return False
        is_marked_content = has_content_name(header) or has_content_name(parent)
        return (
            bool(closest_story[parent])
            or is_marked_content
            or parent in paragraph_parents
        )

    def should_keep(block: Block) -> bool:
        container = closest_boilerplate[block.element]
        return not container or block.is_heading and is_article_header(container)

    return Page(page.title, page.elements, list(filter(should_keep, page.blocks)))


def find_headline(page: Page) -> Block | None:
    """Return the article headline: a non-logo ``h1``, or a heading that appears in ``<title>``."""
    closest_story = find_closest_ancestors(page, is_story)
    story_chars = Counter()
    for block in page.blocks:
        story_chars[closest_story[block.element]] += block.n_plain
    scores = {}
    for block in page.blocks:
        if block.is_heading:
            story = closest_story[block.element]
            length = len(block.text)
            title_overlap = (
                length
                if 3 * length >= len(page.title) and block.text in page.title
                else 0
            )
            if title_overlap or block.element.tag == "h1" and (block.n_plain or story):
                is_teaser = not (block.n_plain or title_overlap)
                scores[block] = (
                    not is_teaser,
                    bool(story),
                    title_overlap,
                    story_chars[story],
                )
    return max(scores, key=scores.get, default=None)


def find_posts(page: Page, headline: Block | None) -> set[Element]:
    """Comments and teasers: nested articles, and runs of like elements that open with a byline."""
    signatures, first_blocks = {}, {}
    posts = set()
    for element in reversed(page.elements):
        children = [
            child
            for child in element.parts
            if isinstance(child, Block) or child in first_blocks
        ]
        if not children:
            continue
        first_block = first_blocks[element] = first_blocks.get(children[0], children[0])
        if element.tag == "article":
            signatures[element] = element.tag
        elif len(children) == 1:
            signatures[element] = signatures.get(children[0])
        elif element.tag in LAYOUT_TAGS and _is_byline(
            first_block, first_blocks.get(children[-1], children[-1])
        ):
            signatures[element] = (
                element.tag,
                first_block.element.tag,
                first_block.element.names,
            )
        for left, right in pairwise(children):
            if signatures.get(left) and signatures[left] == signatures.get(right):
                posts |= {left, right}
    closest_article = find_closest_ancestors(
        page, lambda element: element.tag == "article"
    )
    posts.update(
        article
        for article in closest_article.values()
        if article and closest_article[article.parent]
    )
    return posts - with_ancestors([headline.element] if headline else [])


def _is_byline(block: Block, later_block: Block) -> bool:
    """Return whether ``block`` is a short label whose markup differs from ``later_block``."""
    is_label = len(block.text) <= _BYLINE_CHARS and not block.text.endswith(
        (".", "?", "!")
    )
    left, right = block.element, later_block.element
    return (
        is_label
        and not block.is_heading
        and (left.tag, left.names) != (right.tag, right.names)
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or element.names & _BOILERPLATE_WORDS == {"header"}


def _is_marked_boilerplate(element: Element) -> bool:
    names = element.names - {"header"} if element.tag in HEADING_TAGS else element.names
    has_boilerplate_name = names and (
        names & _BOILERPLATE_WORDS or any(map(_BOILERPLATE_STEM_PATTERN.search, names))
    )
    return element.tag in _BOILERPLATE_TAGS or bool(has_boilerplate_name)


def _find_content_wrappers(
    page: Page, marked_boilerplate: set[Element]
) -> set[Element]:
    """Apparent furniture that holds the article: a page-wide form, or a "right-sidebar" layout."""
    h1_ancestors = with_ancestors(
        block.element for block in page.blocks if block.element.tag == "h1"
    )
    main_ancestors = with_ancestors(
        element for element in page.elements if element.tag == "main"
    )
    article_ancestors = with_ancestors(
        element for element in h1_ancestors if element.tag == "article"
    )
    n_chars, wrappers = Counter(), set()
    for block in page.blocks:
        n_chars[block.element] += block.n_plain

    def is_content_wrapper(element: Element) -> bool:
        is_definite_boilerplate = (
            element.is_closed
            and element.tag != "form"
            and element.tag in _BOILERPLATE_TAGS
        )
        is_long = n_chars[element] >= _ARTICLE_CHARS and not _is_header(element)
        contains_article = (
            element in article_ancestors or element in h1_ancestors and is_long
        )
        return (
            element in main_ancestors
            or contains_article
            and not is_definite_boilerplate
        )

    for element in reversed(page.elements):
        if element in marked_boilerplate and is_content_wrapper(element):
            wrappers.add(element)
        if element not in marked_boilerplate or element in wrappers:
            n_chars[element.parent] += n_chars[element]
    return wrappers
