"""Extracts the main text of web pages using tag path ratios.

An article's paragraphs share one path from the root, and that path contains long, punctuated text;
menus and teasers spread short text over many elements (Wu et al., "Web News Extraction via Path
Ratios", 2013). For each page:

1. Sum text length and punctuation per path, and normalise both by the number of containers.
2. Smooth both ratios over the path tree, so that headings, lists and quotations score similarly
   to adjacent paragraphs.
3. Combine the ratios into one score, and select the paths that reach a fraction of the top score.

Markup hints (``<nav>``, ``class="comments"``, ``<article>``) adjust the weight of a path's text.
Pages are processed independently, so no shuffle is needed.
"""

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.html_blocks import HEADING_TAGS, Page
from tallyhouse.llm.html_elements import Element

# Keywords that distinguish a site header from an article header.
_MASTHEAD_WORDS = frozenset("banner header masthead topbar".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Tags that are part of their parent's text flow, unlike containers such as div.
_FLOW_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…、。，；：！？،؟।]")

# Fraction of a ratio propagated from a container to its parent, and from a parent to its children.
_CONTAINER_EXIT_DECAY = 0.2
_WITHIN_ARTICLE_DECAY = 0.8
_INWARD_DECAY = 0.92

# Each comment or teaser has its own container. Some articles also wrap each paragraph in one,
# so totals are divided by a sublinear power of the container count.
_SCATTER_POWER = 0.75
_OUTSIDE_ARTICLE_WEIGHT = 0.05
_NEAR_HEADLINE_WEIGHT = 3
_HEADLINE_BONUS = 4
_PUNCTUATION_WEIGHT = 0.25


def extract_main_text(
    pages: DataFrame, *, threshold: float = 0.4, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column from paths scoring at least ``threshold`` times the page's top score.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Tied paths are all selected.

    Null, empty and boilerplate-only pages produce an empty string. Malformed or truncated markup
    produces whatever text is recoverable. Duplicate rows get the same result, and empty input
    returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        sources = (
            (html.as_py() or b"").decode("utf-8-sig", "replace") for html in html_batch
        )
        return pa.array(
            [main_text(source, threshold) for source in sources], pa.string()
        )

    text = F.arrow_udf(extract_batch, "string")(F.col(html_column).cast("binary"))
    return with_struct_fields(pages, F.struct(text.alias("text")))


def main_text(html: str, threshold: float = 0.4) -> str:
    """Return the main text of a single page; see :func:`extract_main_text`."""
    page = Page(html)
    paths, path_ids = _aggregate_paths(page)
    scores = _score_paths(paths)
    min_score = threshold * max(scores)
    selected = [score > 0 and score >= min_score for score in scores]
    for path_id, path in enumerate(paths):
        selected[path_id] |= (
            path.tag == "h1" and scores[path_id] * _HEADLINE_BONUS > min_score
        )
    return "\n".join(
        block.text for block in page.blocks if selected[path_ids[block.element]]
    )


@dataclass(slots=True)
class _TagPath:
    """A tag path, stored as its last ``tag`` and ``parent`` path index, with its text totals."""

    tag: str
    parent: int
    furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    by_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    containers: set[int] = field(default_factory=set)


def _aggregate_paths(page: Page) -> tuple[list[_TagPath], list[int]]:
    """Return the page's tag paths, parents first, and the path index of each element.

    A path segment is a tag plus its ``names``, so ``div.post`` differs from ``div.teaser``.
    Unnamed ancestors of the headline get a separate segment from other unnamed elements.
    """
    headline_ancestors = _find_headline_ancestors(page)
    wrappers = _find_article_wrappers(page, headline_ancestors)
    nested_articles = _find_nested_articles(page) - headline_ancestors
    headline_parent = page.elements[max(headline_ancestors, default=0)].parent
    paths = [_TagPath("body", 0)]
    path_ids = [0]
    path_id_by_key = {}
    for index, element in enumerate(page.elements[1:], 1):
        parent = paths[parent_id := path_ids[element.parent]]
        is_boilerplate = parent.furniture or element.hidden or index in nested_articles
        is_boilerplate |= index not in wrappers and _is_boilerplate(element, parent)
        key = (
            parent_id,
            element.tag,
            element.names or index in headline_ancestors,
            is_boilerplate,
        )
        if key not in path_id_by_key:
            path_id_by_key[key] = len(paths)
            in_article = parent.in_article or element.tag == "article"
            in_main = parent.in_main or element.is_main
            near_headline = parent.by_headline or index == headline_parent
            paths.append(
                _TagPath(
                    element.tag,
                    parent_id,
                    is_boilerplate,
                    in_article,
                    in_main,
                    near_headline,
                )
            )
        path_ids.append(path_id_by_key[key])

    for block in page.blocks:
        element = page.elements[block.element]
        path = paths[path_ids[block.element]]
        path.chars += len(block.text)
        path.link_chars += 0 if element.tag == "h1" else block.link_chars
        path.marks += len(_PUNCTUATION_PATTERN.findall(block.text))
        path.containers.add(
            element.parent if element.tag in _FLOW_TAGS else block.element
        )
    return paths, path_ids


def _find_headline_ancestors(page: Page) -> set[int]:
    """Return the indices of the headline and its ancestors; empty if there is no unique headline.

    If the site name is also an ``h1``, the headline is the one outside the masthead.
    """
    candidates = [
        block.element
        for block in page.blocks
        if page.elements[block.element].tag == "h1"
    ]
    if len(candidates) > 1:
        in_masthead, in_content = [False], [False]
        for element in page.elements[1:]:
            is_content = (
                element.is_main
                or element.tag == "article"
                or element.names & _ARTICLE_WORDS
            )
            in_content.append(in_content[element.parent] or bool(is_content))
            is_masthead = bool(element.signs & _MASTHEAD_WORDS) and not in_content[-1]
            in_masthead.append(in_masthead[element.parent] or is_masthead)
        candidates = [index for index in candidates if not in_masthead[index]]
    ancestors = candidates if len(candidates) == 1 else []
    while ancestors and ancestors[-1]:
        ancestors.append(page.elements[ancestors[-1]].parent)
    return set(ancestors)


def _find_article_wrappers(page: Page, headline_ancestors: set[int]) -> set[int]:
    """Find article wrappers, which are not boilerplate even if named like ``div.layout-sidebar``.

    A wrapper contains either the main element, or the headline and most of the page's prose.
    Boilerplate that does not contain the headline is excluded from the prose count, so a long
    comment thread cannot outweigh the article.
    """
    num_elements = len(page.elements)
    prose_chars = [0] * num_elements
    main_counts = [0] * num_elements
    for block in page.blocks:
        if page.elements[block.element].tag != "h1":
            prose_chars[block.element] += len(block.text) - block.link_chars
    for index in range(num_elements - 1, 0, -1):
        element = page.elements[index]
        main_counts[index] += element.is_main
        main_counts[element.parent] += main_counts[index]
        if index in headline_ancestors or not (element.hidden or element.signs):
            prose_chars[element.parent] += prose_chars[index]
    total_chars = sum(len(block.text) - block.link_chars for block in page.blocks)

    def contains_most_prose(index: int) -> bool:
        element = page.elements[index]
        # On a page with no article, a masthead tagline would otherwise account for all the prose.
        baseline_chars = (
            total_chars if element.signs & _MASTHEAD_WORDS else prose_chars[0]
        )
        return element.tag != "header" and 2 * prose_chars[index] > baseline_chars

    return set(filter(contains_most_prose, headline_ancestors)) | {
        index for index in range(num_elements) if main_counts[index]
    }


def _find_nested_articles(page: Page) -> set[int]:
    """Find articles nested in one that has its own paragraphs, the HTML convention for comments."""
    nearest_article = [0]
    for index, element in enumerate(page.elements[1:], 1):
        nearest_article.append(
            index if element.tag == "article" else nearest_article[element.parent]
        )
    paragraphs = (
        block.element
        for block in page.blocks
        if page.elements[block.element].tag == "p"
    )
    articles_with_paragraphs = {nearest_article[index] for index in paragraphs} - {0}
    return {
        i
        for i in set(nearest_article)
        if nearest_article[page.elements[i].parent] in articles_with_paragraphs
    }


def _is_boilerplate(element: Element, parent: _TagPath) -> bool:
    # An article's own header contains its headline, so it is not boilerplate.
    belongs_to_article = (
        parent.in_article or parent.in_main or element.names & _ARTICLE_WORDS
    )
    return bool(element.signs - {"header"} if belongs_to_article else element.signs)


def _score_paths(paths: list[_TagPath]) -> list[float]:
    """Score paths by a weighted geometric mean of smoothed ratios, discounted by link density."""
    content_paths = [path for path in paths if path.chars and not path.furniture]
    has_article = any(path.in_article for path in content_paths)
    has_main = any(path.in_main for path in content_paths)
    weights, length_ratios, punctuation_ratios = [], [], []
    for path in paths:
        weight = (
            1 - path.link_chars / path.chars if path.chars and not path.furniture else 0
        )
        weights.append(weight)
        if weight:
            weight *= (
                _NEAR_HEADLINE_WEIGHT if path.by_headline and path.tag != "h1" else 1
            )
            weight /= len(path.containers) ** _SCATTER_POWER
            if (has_article and not path.in_article) or (has_main and not path.in_main):
                weight *= _OUTSIDE_ARTICLE_WEIGHT
        length_ratios.append(weight * path.chars)
        punctuation_ratios.append(weight * (path.marks + 1))
    length_ratios, punctuation_ratios = _smooth_ratios(
        paths, length_ratios
    ), _smooth_ratios(paths, punctuation_ratios)
    return [
        weight * length ** (1 - _PUNCTUATION_WEIGHT) * punctuation**_PUNCTUATION_WEIGHT
        for weight, length, punctuation in zip(
            weights, length_ratios, punctuation_ratios
        )
    ]


def _smooth_ratios(paths: list[_TagPath], ratios: list[float]) -> list[float]:
    """Propagate ratios through the path tree, first bottom-up and then top-down."""
    smoothed = ratios.copy()
    for path_id in range(len(paths) - 1, 0, -1):
        path = paths[path_id]
        parent = paths[paths[path_id].parent]
        if path.tag in _FLOW_TAGS:
            decay = 1.0
        elif parent.in_article or parent.by_headline:
            decay = _WITHIN_ARTICLE_DECAY
        else:
            decay = _CONTAINER_EXIT_DECAY
        smoothed[path.parent] += decay * smoothed[path_id]
    for path_id, path in enumerate(paths):
        smoothed[path_id] = max(
            smoothed[path_id], _INWARD_DECAY * smoothed[path.parent]
        )
    return smoothed
