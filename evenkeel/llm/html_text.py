"""Main text extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Content is concentrated in a few tag paths with high text and punctuation counts, in total and per
block. These features are aggregated per path, down-weighted away from the headline and in post
lists, and smoothed over nearby paths so that an article's headings, lists and short lines are kept
with its paragraphs. They are then combined into one score and thresholded relative to the page's
highest score. Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from evenkeel.llm.html_blocks import LAYOUT_TAGS, Block, Element, Page, parse_page
from evenkeel.llm.html_layout import (
    find_headline,
    find_posts,
    has_content_name,
    is_region,
    is_story,
    find_closest_ancestors,
    with_ancestors,
    remove_boilerplate,
)
from evenkeel.llm.workers import map_texts

THRESHOLD = 0.6

# Fraction of a region's feature values that propagates to a nested region.
_NESTED_SHARE = 0.7

# Weights for text outside the headline's region, outside all article and main elements, and in
# a post list, respectively.
_BESIDE_WEIGHT = 0.4
_OUTSIDE_WEIGHT = 0.25
_POST_WEIGHT = 0.05

# Minimum fraction of the highest score for paragraphs under a headline to count as its article.
_ARTICLE_SHARE = 0.3

# Sentence punctuation in the Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?،؛؟।、。，；：！？]")


@dataclass(eq=False, slots=True)
class _TagPath:
    """Blocks that share a root-to-leaf tag path within one region, list or table."""

    blocks: list[Block]
    leaf: Element
    plain_share: float
    figures: np.ndarray


def main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Extract the content blocks in page order, one per line.

    Character references are decoded and whitespace is collapsed. A path is content if it scores at
    least ``threshold`` times the highest score, so tied paths are all kept. Returns an empty string
    for null pages and pages with only explicitly marked boilerplate or links.
    """
    return map_texts(
        html,
        lambda pages: [extract_page_text(page, threshold) for page in pages],
        pa.string(),
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract each page's main text, adding or replacing ``text`` and ``n_chars``.

    The ``html`` column is dropped. Pages are parsed in full regardless of length or depth, and null
    or empty pages yield an empty string. Duplicate rows and all other columns are preserved. Empty
    input returns an empty DataFrame.
    """
    extracted = pages.withColumn("text", main_text("html", threshold)).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page. See ``main_text``."""
    page = remove_boilerplate(parse_page(html))
    headline = find_headline(page)
    scores = _PathRatios(page, headline).block_scores()
    cutoff = threshold * max(scores.values(), default=0)
    lines, next_is_content = [], False
    for block in filter(scores.__contains__, reversed(page.blocks)):
        # Keep a heading that precedes content, even if it is outside that content's region.
        is_content_heading = next_is_content and block.is_heading and block.n_plain > 0
        is_content = (
            is_content_heading
            or 0 < cutoff <= scores[block]
            or 0 < cutoff
            and block is headline
        )
        if is_content:
            lines.append(block.text)
        next_is_content = is_content and block is not headline
    return "\n".join(reversed(lines))


class _PathRatios:
    """Scores a page's tag paths using each element's enclosing region, story, post and scope."""

    def __init__(self, page: Page, headline: Block | None):
        self._page = page
        self._routes = _routes(page)
        self._regions = find_closest_ancestors(page, is_region)
        self._stories = find_closest_ancestors(page, is_story)
        self._forks = find_closest_ancestors(
            page, lambda element: len(element.parts) > 1
        )
        self._posts = find_closest_ancestors(
            page, find_posts(page, headline).__contains__
        )
        self._paths = self._aggregate()
        self._scope = headline and self._scope_of(headline)
        self._in_scope = find_closest_ancestors(
            page, lambda element: element is self._scope
        )

    def block_scores(self) -> dict[Block, float]:
        """Map each block to its path's score, omitting blocks outside a titled article element."""
        scores = {}
        for path, features in self._smoothed().items():
            scores |= dict.fromkeys(
                path.blocks, _geometric_mean(features) * path.plain_share
            )
        return scores

    def _aggregate(self) -> list[_TagPath]:
        """Compute each path's non-link text and punctuation counts, in total and per block."""
        containers = find_closest_ancestors(
            self._page, lambda e: e.tag in ("ul", "ol", "table") or is_region(e)
        )
        groups, paths = defaultdict(list), []
        for block in self._page.blocks:
            groups[containers[block.element], self._routes[block.element]].append(block)
        for blocks in groups.values():
            leaf = blocks[0].element
            n_plain = sum(block.n_plain for block in blocks)
            plain_ratio = n_plain / sum(len(block.text) for block in blocks)
            n_punctuation = sum(
                len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
            )
            totals = [n_plain, (n_punctuation + 1) * plain_ratio]
            features = np.array(totals + [total / len(blocks) for total in totals])
            weight = _POST_WEIGHT if self._posts[leaf] else 1
            paths.append(_TagPath(blocks, leaf, plain_ratio, features * weight))
        return paths

    def _scope_of(self, headline: Block) -> Element:
        """Return the headline's article element, or its smallest enclosing region with body text."""
        story = self._stories[headline.element]
        if story and story.tag == "article":
            return story
        prose_scores = {
            path: _geometric_mean(path.figures)
            for path in self._paths
            if not path.blocks[0].is_heading
        }
        max_score = max(prose_scores.values(), default=0)
        containers = with_ancestors(
            path.leaf
            for path, score in prose_scores.items()
            if score >= max_score * (_ARTICLE_SHARE if len(path.blocks) > 1 else 1)
        )
        candidate_scopes = {
            element for element in containers if element.tag != "section"
        }
        scope = self._regions[headline.element]
        while scope.parent and scope is not story and scope not in candidate_scopes:
            scope = self._regions[scope.parent]
        return scope

    def _weighted(self) -> dict[_TagPath, np.ndarray]:
        """Return the features of candidate content paths, weighted by position in the page."""
        stories, scope = self._stories, self._scope
        leaves_in_scope = {
            path.leaf for path in self._paths if not scope or self._in_scope[path.leaf]
        }
        has_story = any(
            stories[leaf] and not self._posts[leaf] for leaf in leaves_in_scope
        )
        path_counts = Counter(self._routes[path.leaf] for path in self._paths)

        def position_weight(leaf: Element) -> float:
            if leaf in leaves_in_scope:
                return _OUTSIDE_WEIGHT if has_story and not stories[leaf] else 1
            if is_story(scope) or stories[scope] and not stories[leaf]:
                return 0
            # Treat repeated structures outside the article as posts, even without bylines.
            return (
                _POST_WEIGHT if path_counts[self._routes[leaf]] > 2 else _BESIDE_WEIGHT
            )

        return {
            path: path.figures * weight
            for path in self._paths
            if (weight := position_weight(path.leaf))
        }

    def _smoothed(self) -> dict[_TagPath, np.ndarray]:
        """Smooth features to the maximum of the path's pool and its decayed enclosing regions.

        Posts do not inherit values from the surrounding page. Neither does a single line in its
        own layout element, since embedded inserts would otherwise be classified as content.
        """
        path_features = self._weighted()
        pool_max = defaultdict(float)
        for path, features in path_features.items():
            pool = self._pool(self._regions[path.leaf])
            pool_max[pool] = np.maximum(pool_max[pool], features)
        region_features = {None: 0.0}
        for region in filter(is_region, self._page.elements):
            parent_region = self._regions[region.parent]
            decay = (
                _NESTED_SHARE
                if self._posts[region] is self._posts[parent_region]
                else 0
            )
            region_features[region] = np.maximum(
                pool_max[self._pool(region)], decay * region_features[parent_region]
            )
        return {
            path: (
                features
                if _is_embedded_layout(path.leaf)
                else region_features[self._regions[path.leaf]]
            )
            for path, features in path_features.items()
        }

    def _pool(self, region: Element) -> Element | tuple:
        """Return the key that pools a post, an article or a text's sections with the same path."""
        post = self._posts[region]
        story = self._stories[region]
        scope = self._in_scope[region]
        if post or story and story.tag == "article":
            return post or story
        is_section = region.tag == "section" or region.names or scope and scope.parent
        return (
            (scope, self._forks[region.parent], self._routes[region])
            if is_section
            else region
        )


def _routes(page: Page) -> dict[Element, int]:
    """Map each element to an ID for its path of tags and names from the root."""
    ids_by_key, path_ids = {}, {None: -1}
    for element in page.elements:
        key = path_ids[element.parent], element.tag, element.names
        path_ids[element] = ids_by_key.setdefault(key, len(ids_by_key))
    return path_ids


def _is_embedded_layout(leaf: Element) -> bool:
    return (
        leaf.tag in LAYOUT_TAGS and not is_region(leaf) and not has_content_name(leaf)
    )


def _geometric_mean(values: np.ndarray) -> float:
    """Return the geometric mean of ``values``."""
    return math.prod(values.tolist()) ** (1 / len(values))
