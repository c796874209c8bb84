"""Extract the main text of web pages using per-host consensus on its selector path.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Pages on the same host
share templates, so each page votes for the path of its highest-scoring container. Spark aggregates the votes by host,
and a second pass extracts each page's text from the container at a consensus path.
"""

from collections import Counter
from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.batches import map_texts
from jobloom.llm.frames import join_lookup_table
from jobloom.llm.html_outline import ARTICLE_WORDS, BOILERPLATE_WORDS, Element, Outline
from jobloom.storage import materialize

# Minimum share of a host's votes for a consensus path. This allows at most ten paths per host, one per template.
MIN_VOTE_SHARE = 0.1
# Tags that structure text within a container but are not containers themselves.
TEXT_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
# Class/id keywords that identify article content.
CONTENT_WORDS = ARTICLE_WORDS | {"body", "content", "main", "text"}

# The fraction of a container's score propagated to its parent, and the score multiplier for article markers.
_DEPTH_DECAY = 0.6
_ARTICLE_BOOST = 1.5
_MENU_LINK_DENSITY = 0.7
_MIN_LIST_ITEMS = 3
_WRAPPER_TAGS = ("article", "div", "form", "main", "section")


def extract_main_text(pages_df: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract the main text from pages with ``page_id``, ``url`` and ``html`` columns.

    Returns ``page_id``, ``url``, ``text``, ``path`` and ``by_consensus`` for each input row. The text consists of the
    container's blocks in document order, joined by single spaces, excluding boilerplate such as menus, ads and comments.

    Each page uses the highest-ranked consensus path at which it has text. If there is none (e.g. the URL is null), it
    falls back to its own best container. Null, empty or boilerplate-only HTML yields empty text and a null path. Pass
    ``paths`` to reuse the stored ``find_consensus_paths`` output from an earlier crawl.
    """
    paths = (
        materialize(find_consensus_paths(pages_df), "paths") if paths is None else paths
    )
    joined_df = join_lookup_table(
        pages_df.select("page_id", "url", "html", _extract_host().alias("host")),
        paths,
        ["host"],
        "left",
    )
    extracted = map_texts(
        _extract_page_text,
        "text string, path string, by_consensus boolean",
        "html",
        F.array_join("paths", "\n"),
    )
    return joined_df.select("page_id", "url", extracted.alias("found")).select(
        "page_id", "url", "found.*"
    )


def find_consensus_paths(
    pages_df: DataFrame, min_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return the consensus ``paths`` for each ``host``, sorted by vote count and then path, both descending.

    A path needs at least two votes. Votes are deduplicated by the text extracted at that path, so duplicate pages or a
    long site-wide notice cannot form a consensus.
    """
    vote = map_texts(_vote_for_path, "path string, digest long", "html").alias("vote")
    page_votes_df = (
        pages_df.where(_extract_host().isNotNull())
        .select(_extract_host().alias("host"), vote)
        .select("host", "vote.*")
    )
    path_votes_df = materialize(
        page_votes_df.groupBy("host", "path").agg(
            F.count_distinct("digest").alias("votes")
        ),
        "votes",
    )
    host_totals_df = materialize(
        path_votes_df.groupBy("host").agg(F.sum("votes").alias("turnout")), "turnout"
    )
    consensus_df = join_lookup_table(
        path_votes_df.where("votes > 1"), host_totals_df, ["host"]
    ).where(F.col("votes") >= min_share * F.col("turnout"))
    ranked_paths = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    return consensus_df.groupBy("host").agg(ranked_paths["path"].alias("paths"))


class ScoredPage:
    """A page whose containers are scored by non-link text length, discounted by nesting depth."""

    def __init__(self, html: str):
        outline = Outline(html)
        self._elements = _remove_boilerplate(outline)
        self._scores = dict.fromkeys(self._elements, 0.0)
        self._blocks = [
            block for block in outline.blocks if block.element in self._scores
        ]
        for block in self._blocks:
            self._scores[block.element] += len(block.text) - block.linked
        for element in reversed(self._elements):
            if element.children:
                self._scores[element] += self._inherited(element)

    def best(self) -> Element | None:
        """Return the highest-scoring container or its outermost enclosing article, or ``None`` if no text remains."""
        containers = [
            element
            for element in self._elements
            if self._scores[element] and _is_container(element)
        ]
        if not containers:
            return None
        best = max(containers, key=self._merit)
        article = next(
            (
                element
                for element in reversed(_get_ancestry(best))
                if element.tag == "article"
            ),
            None,
        )
        while (
            not article
            and best.parent
            and best.parent.parent
            and self._is_only_wrapper(best)
        ):
            best = best.parent
        return article or best

    def at(self, path: str) -> Element | None:
        """Return the highest-scoring container with text at ``path``, if any."""
        matches = self._elements[:1]
        for step in path.split(" ")[1:]:
            matches = [
                child
                for element in matches
                for child in element.children
                if child.step == step
            ]
        return max(filter(self._scores.get, matches), key=self._merit, default=None)

    def text(self, container: Element) -> str:
        """Return a container's text, including same-selector siblings if they are sections or have an id or class."""
        include_siblings = container.tag == "section" or container.tag not in (
            "article",
            container.selector,
        )
        siblings = container.parent.children if include_siblings else [container]
        selected = {
            sibling for sibling in siblings if sibling.selector == container.selector
        }
        for element in self._elements:
            if element.parent in selected:
                selected.add(element)
        return " ".join(
            block.text for block in self._blocks if block.element in selected
        )

    def _inherited(self, element: Element) -> float:
        """Return the weighted sum of the children's scores.

        Outside an article, repeated containers are treated as comments or teasers, so their combined score grows only
        with the square root of their count.
        """
        children = [child for child in element.children if child in self._scores]
        weights = [_DEPTH_DECAY if _is_container(child) else 1 for child in children]
        if _score_article_markers(element) < 2:
            selector_counts = Counter(
                child.step
                for child in children
                if child.tag in ("article", "div") and _is_container(child)
            )
            repeat_counts = [
                selector_counts[child.step] or _count_block_list_items(child)
                for child in children
            ]
            weights = [
                _DEPTH_DECAY / count**0.5 if count >= _MIN_LIST_ITEMS else weight
                for count, weight in zip(repeat_counts, weights)
            ]
        return sum(
            self._scores[child] * weight for child, weight in zip(children, weights)
        )

    def _merit(self, element: Element) -> float:
        return self._scores[element] * _ARTICLE_BOOST ** _score_article_markers(element)

    def _is_only_wrapper(self, element: Element) -> bool:
        """Return whether the element's parent adds a title but no other kind of container."""
        siblings = [
            sibling
            for sibling in filter(self._scores.get, element.parent.children)
            if sibling.selector != element.selector
        ]
        return any(map(_is_title, siblings)) and not any(map(_is_container, siblings))


def get_selector_path(element: Element) -> str:
    """Return the selector path from the body to an element, e.g. ``body div#page article.post``."""
    return " ".join(ancestor.step for ancestor in reversed(_get_ancestry(element)))


def _is_container(element: Element) -> bool:
    """Return whether the element is a container. A nested, text-only ``div`` with no id or class is a paragraph."""
    is_paragraph = (
        element.step == "div"
        and not element.children
        and element.parent.parent is not None
    )
    return not (is_paragraph or element.tag in TEXT_TAGS or _is_title(element))


def _count_block_list_items(element: Element) -> int:
    """Count the list items that contain block elements."""
    return sum(child.tag == "li" and bool(child.children) for child in element.children)


def _is_title(element: Element) -> bool:
    """Return whether the element is an ``h1`` or a non-boilerplate header that wraps one."""
    is_header = not element.is_furniture and (
        element.tag in ("header", "hgroup") or "header" in element.words
    )
    return element.tag == "h1" or (
        is_header and any(child.tag == "h1" for child in element.children)
    )


def _score_article_markers(element: Element) -> int:
    """Return 2 for an ``article`` tag or a child title, 1 for a ``main`` tag or a content keyword, otherwise 0."""
    if element.tag == "article" or (
        element.parent is not None and any(map(_is_title, element.children))
    ):
        return 2
    return int(element.tag == "main" or not CONTENT_WORDS.isdisjoint(element.words))


def _has_layout_name(element: Element) -> bool:
    """Return whether the element is a layout wrapper, such as ``sidebar-right``, around both boilerplate and content."""
    shared_words = (
        child.words & element.words & BOILERPLATE_WORDS
        for child in element.children
        if child.is_furniture
    )
    return any(shared_words) and any(
        _score_article_markers(child)
        for child in element.children
        if not child.is_furniture
    )


def _get_ancestry(element: Element) -> list[Element]:
    ancestors = [element]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _remove_boilerplate(outline: Outline) -> Sequence[Element]:
    """Filter out boilerplate and link lists, keeping wrappers that contain the title and most of the page's text."""
    char_counts = Counter()
    link_char_counts = Counter()
    link_counts = Counter()
    title_counts = Counter()
    for block in outline.blocks:
        char_counts[block.element] += len(block.text)
        link_char_counts[block.element] += block.linked
    body, *descendants = outline.elements
    for element in reversed(descendants):
        link_counts[element] += element.links
        title_counts[element] += element.tag in ("h1", "main")
        for counts in (char_counts, link_char_counts, link_counts, title_counts):
            counts[element.parent] += counts[element]
    content_elements = {body: None}
    for element in descendants:
        is_list = (
            element.tag in ("div", "ul", "ol")
            and link_counts[element] >= _MIN_LIST_ITEMS
        )
        is_menu = (
            is_list
            and link_char_counts[element] > _MENU_LINK_DENSITY * char_counts[element]
        )
        wraps_page = (
            element.tag in _WRAPPER_TAGS
            and 2 * char_counts[element] > char_counts[body]
        )
        wraps_page = wraps_page and (title_counts[element] or _has_layout_name(element))
        if element.parent in content_elements and (
            wraps_page or not (element.is_furniture or is_menu)
        ):
            content_elements[element] = None
    return list(content_elements)


def _extract_host() -> Column:
    """Extract the lowercase host without ``www.``, or null if the URL has no host."""
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(?i:www\.)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _vote_for_path(html: str) -> tuple[str | None, int | None]:
    page = ScoredPage(html)
    container = page.best()
    return (
        (get_selector_path(container), crc32(page.text(container).encode()))
        if container
        else (None, None)
    )


def _extract_page_text(html: str, paths: str) -> tuple[str, str | None, bool]:
    page = ScoredPage(html)
    consensus_match = next(
        filter(None, map(page.at, paths.split("\n") if paths else [])), None
    )
    container = consensus_match or page.best()
    return (
        (
            page.text(container),
            get_selector_path(container),
            consensus_match is not None,
        )
        if container
        else ("", None, False)
    )
