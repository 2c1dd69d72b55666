"""Prunes boilerplate subtrees from a page, using statistics from its site style tree."""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from cardvigil.llm.html_blocks import CONTENT_CONTAINER_TAGS, Element, Page

# Tags, and words in ids, classes and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_TAGS = ("main", "article")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_ATTENUATION = 0.9
_MAX_LINK_DENSITY = 0.5
_MAIN_BRANCH_RATIO = 0.6
_DIRECT_TEXT_RATIO = 0.1


class SiteNode(NamedTuple):
    """Statistics for a site style tree node, aggregated over all pages that contain it.

    Attributes:
        styles: Number of distinct layouts of its children.
        presentation: Entropy of those layouts, from 0 to 1.
        content: 1 minus the entropy of its lines' distribution across pages: 0 if every page has
            the same lines, and 1 if no line repeats. None if the node never has direct text.
        mean_chars: Mean length of its direct text.
    """

    styles: int
    presentation: float
    content: float | None
    mean_chars: float


def extract_article_text(
    page: Page, site_stats: Mapping[int, tuple], threshold: float, trust_markup: bool
) -> str:
    """Extract the page's article text. `site_stats` holds the `SiteNode` fields of nodes seen on multiple pages."""
    nodes = {}
    children = defaultdict(list)
    headline_containers = _find_headline_containers(page)
    for element in (
        _remove_boilerplate(page, site_stats, headline_containers)
        if trust_markup
        else page.elements
    ):
        default_stats = 1, 1.0, 1.0 if element.lines else None, _count_chars(element)
        nodes[element] = SiteNode(*site_stats.get(element.node, default_stats))
        children[element.parent].append(element)
    important_elements = _find_important_elements(nodes, children, threshold)
    lines = [
        (line, owner, is_headline)
        for line, owner, is_headline in page.lines
        if owner in important_elements
    ]

    article_elements = {
        element
        for element in headline_containers
        if trust_markup and element.tag in _ARTICLE_TAGS
    }
    main_subtree = {
        _find_main_branch(nodes, children, important_elements, article_elements)
    }
    for element in nodes:
        if element.parent in main_subtree:
            main_subtree.add(element)
    body_indices = [i for i, (_, owner, _) in enumerate(lines) if owner in main_subtree]
    if not body_indices:
        return ""
    # The headline often comes just before the subtree that contains the body.
    headline_index = max(
        (i for i in range(body_indices[-1] + 1) if lines[i][2]), default=body_indices[0]
    )
    return "\n".join(
        line
        for line, _, _ in lines[
            min(headline_index, body_indices[0]) : body_indices[-1] + 1
        ]
    )


def _count_chars(element: Element) -> int:
    return sum(map(len, element.lines))


def _find_headline_containers(page: Page) -> set[Element]:
    """Return the elements that contain a headline or the page's `main` element."""
    containers = {owner for _, owner, is_headline in page.lines if is_headline}
    for element in reversed(page.elements[1:]):
        if element in containers or element.tag == "main":
            containers.update((element, element.parent))
    return containers


def _find_important_elements(
    nodes: Mapping[Element, SiteNode], children: Mapping, threshold: float
) -> set[Element]:
    """Return the elements whose subtree has a score of at least `threshold` times the page's highest content score.

    Importance is a weighted average of an element's presentation score and the mean score of its direct text
    and children. Unnamed lists, tables and quotations inside important text are kept, however often they repeat.
    """
    importance, subtree_max = {}, {}
    for element, node in reversed(nodes.items()):
        direct_scores = [] if node.content is None else [node.content]
        scores = direct_scores + [importance[child] for child in children[element]]
        weight = _ATTENUATION**node.styles
        importance[element] = (1 - weight) * node.presentation + weight * sum(
            scores
        ) / max(len(scores), 1)
        subtree_max[element] = max(
            [
                importance[element],
                *direct_scores,
                *(subtree_max[child] for child in children[element]),
            ]
        )

    cutoff = threshold * max(node.content or 0 for node in nodes.values())
    important_elements, prose_elements = set(), set()
    for element, node in nodes.items():
        is_embedded = (
            element.parent in prose_elements
            and element.tag in CONTENT_CONTAINER_TAGS
            and not element.names
        )
        if is_embedded or (element.lines and node.content >= cutoff):
            prose_elements.add(element)
        if is_embedded or subtree_max[element] >= cutoff:
            important_elements.add(element)
    return important_elements


def _find_main_branch(
    nodes: Mapping[Element, SiteNode],
    children: Mapping,
    important_elements: set,
    article_elements: set,
) -> Element:
    """Find the article root by descending while one child is in `article_elements` or has most of the informative text."""
    direct_weights = {
        e: node.mean_chars * (node.content + 0.01)
        for e, node in nodes.items()
        if e in important_elements and e.lines
    }
    subtree_weights = Counter(direct_weights)
    for element in reversed(nodes):
        subtree_weights[element.parent] += subtree_weights[element]

    branch = next(iter(nodes))
    while branch.tag != "article":
        candidates = [child for child in children[branch] if subtree_weights[child]]
        best_child = max(
            candidates,
            key=lambda child: (child in article_elements, subtree_weights[child]),
            default=None,
        )
        if (
            best_child is None
            or sum(
                (child.tag, child.names) == (best_child.tag, best_child.names)
                for child in candidates
            )
            > 1
        ):
            break
        is_dominant = (
            subtree_weights[best_child] >= _MAIN_BRANCH_RATIO * subtree_weights[branch]
        )
        if not (
            best_child in article_elements
            or (
                is_dominant
                and direct_weights.get(branch, 0)
                <= _DIRECT_TEXT_RATIO * subtree_weights[branch]
            )
        ):
            break
        branch = best_child
    return branch


def _remove_boilerplate(
    page: Page, site_stats: Mapping[int, tuple], headline_containers: set[Element]
) -> list[Element]:
    """Return the page's elements, excluding subtrees with boilerplate markup and leaves with high link density.

    Boilerplate markup is ignored if the element wraps the article or may be the article's own header.
    """
    subtree_chars = Counter()
    for element in reversed(page.elements):
        subtree_chars[element] += _count_chars(element)
        subtree_chars[element.parent] += subtree_chars[element]

    leaves = (
        set(page.elements)
        - {element.parent for element in page.elements}
        - headline_containers
    )
    retained = dict.fromkeys(page.elements[:1])
    in_article = set()
    for element in page.elements[1:]:
        if element.tag in _ARTICLE_TAGS or element.parent in in_article:
            in_article.add(element)
        words = {
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(
                _STATE_CLASS_PATTERN.sub("", element.names)
            )
        }
        is_boilerplate = element.tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS
        is_link_list = (
            element in leaves
            and element.linked_chars > _MAX_LINK_DENSITY * subtree_chars[element]
        )
        defer_to_entropy = (
            "header" in (element.tag, *words) and element.node in site_stats
        )
        is_exempt = element in headline_containers and (
            element in in_article
            or defer_to_entropy
            or 2 * subtree_chars[element] > subtree_chars[None]
        )
        if element.parent in retained and (
            is_exempt or not (is_boilerplate or is_link_list)
        ):
            retained[element] = None
    return list(retained)
