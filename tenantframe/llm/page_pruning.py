"""Extracts a page's main text by pruning subtrees with low importance in the site style tree."""

import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tenantframe.llm.dom import (
    BOILERPLATE_TAGS,
    PARAGRAPH_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Element,
    Page,
    hash_text,
)

# Tokens in class, id and role attributes that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
# Minimum fraction of a site's articles that must contain a block verbatim for it to count as template text.
SITE_WIDE_SHARE = 0.9

# Headings, definition terms and table cells give context to nearby text, so they are kept even when repeated.
_LABEL_TAGS = TABLE_TAGS | frozenset("caption dd dt h1 h2 h3 h4 h5 h6".split())
_PRESENTATION_WEIGHT = 0.1
_LINK_WEIGHT = 0.2
# Constant text gets a small non-zero importance, so that a site of identical pages does not lose its content.
_MIN_CONTENT_IMPORTANCE = 0.01
# Fractions of the parent's information that classify a subtree as dominant, dominant if it has the title, or minor.
_DOMINANT_SHARE = 0.7
_TITLED_SHARE = 0.33
_MINOR_SHARE = 0.15
# Minimum fraction of the page's information needed to trust an <article> or <main> element that has no title.
_ARTICLE_SHARE = 0.25


class SiteNode(NamedTuple):
    """Statistics for one style tree node, aggregated over a site's pages."""

    presentation: float
    content: float
    mean_chars: float
    pages: int = 0
    fixed_blocks: Sequence[Mapping[str, int]] = ()
    """Blocks found on nearly all of the node's pages: ``block`` is the ``verbatim_hash``, ``pages`` the page count."""


@dataclass
class _Subtree:
    """Statistics for an element and its descendants."""

    chars: int = 0
    has_title: bool = False
    has_article: bool = False
    weight: float = 1.0
    """0 if the markup indicates that the element is not article content."""
    in_article: bool = False
    own: float = 0.0
    """The importance of the element's own text."""
    composite: float = 0.0
    peak: float = 0.0
    """The maximum importance in the subtree."""
    information: float = 0.0
    """The site-average character count, weighted by importance."""


def names_furniture(names: Iterable[str]) -> bool:
    return not BOILERPLATE_NAMES.isdisjoint(names)


def verbatim_hash(text: str) -> int:
    """Hash a block's exact text. Text with digits is prefixed so that it cannot match a number-masked block."""
    return hash_text(
        f"\n{text}" if any(digit in text for digit in string.digits) else text
    )


def get_main_text(
    page: Page,
    style_tree: Mapping[int, SiteNode],
    threshold: float,
    trust_markup: bool = True,
) -> str:
    """Prune unimportant subtrees and return the page's remaining text blocks, joined by spaces.

    A subtree is pruned if its maximum importance is below ``threshold`` times that of the page's most informative
    text, or if it is a minor sibling of the dominant subtree (the one with the title and much of the information,
    or else with most of the information). Elements missing from the style tree are treated as unique to the page.
    Site-wide template blocks inside an ``<article>`` or ``<main>`` element are also removed.
    """
    subtrees = {element: _Subtree() for element in page.elements}
    _summarise_subtrees(page, subtrees)
    if trust_markup:
        _discount_boilerplate(page, subtrees, style_tree)
        _compute_importance(page, subtrees, style_tree)
        _discount_outside_articles(page, subtrees)
    min_importance = threshold * _compute_importance(page, subtrees, style_tree)

    main_path = [page.elements[0]]
    while not subtrees[main_path[-1]].in_article and (
        child := _find_dominant_child(main_path[-1], subtrees)
    ):
        main_path.append(child)
    dominant_children = dict(zip(main_path, main_path[1:]))
    retained = set(main_path)
    body_elements = {main_path[-1]}
    for element in page.elements[1:]:
        subtree = subtrees[element]
        parent = element.parent
        if element in retained or parent not in retained or not subtree.peak:
            continue
        body_text_tags = (
            PROSE_TAGS | TABLE_TAGS
            if subtree.in_article or parent.tag in PROSE_TAGS | TABLE_TAGS
            else PARAGRAPH_TAGS - {"h1"}
        )
        is_body_text = (
            (parent in body_elements or subtree.in_article)
            and element.tag in body_text_tags
            and not element.names
        )
        if is_body_text or (
            subtree.peak >= min_importance
            and not _is_minor(element, dominant_children.get(parent), subtrees)
        ):
            retained.add(element)
            if parent in body_elements or subtree.in_article:
                body_elements.add(element)
    blocks = [
        (element, text)
        for element, text in page.blocks
        if element in retained
        and subtrees[element].weight
        and (element in body_elements or subtrees[element].own >= min_importance)
    ]
    repeated_blocks = _find_repeated_blocks(blocks, subtrees, style_tree)
    return " ".join(
        text for element, text in blocks if (element, text) not in repeated_blocks
    )


def _find_repeated_blocks(
    blocks: Sequence[tuple[Element, str]],
    subtrees: Mapping[Element, _Subtree],
    style_tree: Mapping[int, SiteNode],
) -> set[tuple[Element, str]]:
    """Return the article blocks that appear verbatim in nearly all of the site's corresponding articles.

    Paragraphs share one style tree node, so its entropy cannot distinguish them and per-block page counts are used
    instead. A page with neither its own headline nor mostly unique text is treated as a duplicate of the other
    pages, and its shared blocks are kept as content.
    """
    article_roots: dict[Element, Element] = {}
    for element, subtree in subtrees.items():
        if subtree.in_article and element.key in style_tree:
            article_roots[element] = article_roots.get(element.parent, element)
    node_keys = {element.key for element in article_roots}
    page_counts = {
        (key, entry["block"]): entry["pages"]
        for key in node_keys
        for entry in style_tree[key].fixed_blocks
    }
    shared_blocks = {
        (element, text)
        for element, text in (blocks if page_counts else ())
        if element in article_roots
        and page_counts.get((element.key, verbatim_hash(text)), 0)
        >= SITE_WIDE_SHARE * style_tree[article_roots[element].key].pages
    }
    if not shared_blocks:
        return shared_blocks
    unique_blocks = [block for block in blocks if block not in shared_blocks]
    has_own_title = any(
        e.tag == "h1"
        and (
            e in article_roots
            or e.key not in style_tree
            or style_tree[e.key].content > 0.5
        )
        for e, _ in unique_blocks
    )
    if has_own_title or sum(len(text) for _, text in unique_blocks) > sum(
        len(text) for _, text in shared_blocks
    ):
        return {
            (element, text)
            for element, text in shared_blocks
            if element.tag not in _LABEL_TAGS
        }
    return set()


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main")


def _summarise_subtrees(page: Page, subtrees: Mapping[Element, _Subtree]) -> None:
    for element in reversed(page.elements):
        subtree = subtrees[element]
        child_subtrees = [subtrees[child] for child in element.children]
        subtree.chars, subtree.has_title, subtree.has_article = (
            element.chars,
            element.tag == "h1",
            _is_article(element),
        )
        for child in child_subtrees:
            subtree.chars += child.chars
            subtree.has_title |= child.has_title
            subtree.has_article |= child.has_article


def _discount_boilerplate(
    page: Page, subtrees: Mapping[Element, _Subtree], style_tree: Mapping[int, SiteNode]
) -> None:
    total_chars = subtrees[page.elements[0]].chars
    article_elements = set()
    for element in page.elements[1:]:
        subtree = subtrees[element]
        if _is_article(element) or element.parent in article_elements:
            article_elements.add(element)
        if (
            element.tag == "h1"
            and element.key in style_tree
            and style_tree[element.key].content > 0.5
        ):
            # A headline that varies across pages belongs to the article, regardless of its container.
            continue
        if not subtrees[element.parent].weight:
            subtree.weight = 0
        elif element.tag != "main" and (
            element.tag in BOILERPLATE_TAGS or names_furniture(element.names)
        ):
            # A form or a "has-sidebar" container may wrap the whole page, and an article's own header holds its title.
            may_wrap_page = (
                subtree.has_article or element.tag not in BOILERPLATE_TAGS - {"form"}
            )
            wraps_page = may_wrap_page and 2 * subtree.chars > total_chars
            is_main_article = (
                wraps_page
                and element.tag == "article"
                and not subtrees[page.elements[0]].has_title
            )
            if not (
                is_main_article
                or (subtree.has_title and (wraps_page or element in article_elements))
            ):
                subtree.weight = 0


def _discount_outside_articles(
    page: Page, subtrees: Mapping[Element, _Subtree]
) -> None:
    """Zero the weights outside trusted article elements, if any. An outside title is kept if the articles have none."""
    min_information = _ARTICLE_SHARE * subtrees[page.elements[0]].information
    candidates = [
        element
        for element, subtree in subtrees.items()
        if _is_article(element)
        and subtree.weight
        and (subtree.has_title or subtree.information >= min_information)
    ]
    articles = {element for element in candidates if element.tag == "article"} or set(
        candidates
    )
    article_has_title = any(subtrees[element].has_title for element in articles)
    for element, subtree in subtrees.items() if articles else ():
        subtree.in_article = element in articles or bool(
            element.parent and subtrees[element.parent].in_article
        )
        if not subtree.in_article and (article_has_title or element.tag != "h1"):
            subtree.weight = 0


def _compute_importance(
    page: Page, subtrees: Mapping[Element, _Subtree], style_tree: Mapping[int, SiteNode]
) -> float:
    """Compute importance scores bottom-up and return the score of the most informative node."""
    key_counts = Counter(element.key for element in page.elements if element.chars)
    best = (0.0, 0.0)
    for element in reversed(page.elements):
        subtree = subtrees[element]
        site_node = style_tree.get(element.key)
        subtree.own = subtree.information = 0.0
        if element.chars and subtree.weight:
            link_density = (
                0 if element.tag == "h1" else min(element.link_chars / element.chars, 1)
            )
            subtree.own = (
                max(site_node.content, _MIN_CONTENT_IMPORTANCE) if site_node else 1
            ) * (1 - (1 - _LINK_WEIGHT) * link_density)
            subtree.information = subtree.own * (
                site_node.mean_chars / key_counts[element.key]
                if site_node
                else element.chars
            )
            best = max(
                best,
                (
                    subtree.own
                    * (site_node.mean_chars if site_node else element.chars),
                    subtree.own,
                ),
            )
        weighted_sum, subtree.peak = subtree.own * element.chars, subtree.own
        for child in map(subtrees.get, element.children):
            weighted_sum += child.composite * child.chars
            subtree.information += child.information
            subtree.peak = max(subtree.peak, child.peak)
        subtree.composite = weighted_sum / max(subtree.chars, 1)
        if element.children and site_node and weighted_sum:
            subtree.composite += _PRESENTATION_WEIGHT * (
                site_node.presentation - subtree.composite
            )
            subtree.peak = max(subtree.peak, subtree.composite)
    return best[1]


def _find_dominant_child(
    element: Element, subtrees: Mapping[Element, _Subtree]
) -> Element | None:
    total = subtrees[element].information
    containers = [child for child in element.children if child.tag not in PROSE_TAGS]
    with_title = (
        child
        for child in containers
        if subtrees[child].has_title
        and subtrees[child].information > _TITLED_SHARE * total
    )
    largest = (
        child
        for child in containers
        if subtrees[child].information > _DOMINANT_SHARE * total
    )
    return next(with_title, None) or next(largest, None)


def _is_minor(
    element: Element, dominant: Element | None, subtrees: Mapping[Element, _Subtree]
) -> bool:
    subtree = subtrees[element]
    if (
        dominant is None
        or subtree.has_title
        or element.tag in PARAGRAPH_TAGS
        or element.label == dominant.label
    ):
        return False
    if subtrees[dominant].has_title and not subtree.has_article:
        return True
    return subtree.information < _MINOR_SHARE * subtrees[element.parent].information
