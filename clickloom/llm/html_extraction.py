"""Extract the main content of web pages by composite text density (Sun, Song and Liao 2011), without a shuffle.

An element's density is its characters per tag, penalized by its link ratio. The container whose children have the
highest density sum is the main block. The minimum density on the path from that block to the body is the threshold
for including other regions. Boilerplate and comment threads are removed first. A unique title biases the search for
the main block toward the title's container, and if an article element encloses the main block, it defines the content
boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    Element,
    parse_html,
    prune_elements,
    collect_subtrees,
)
from clickloom.llm.furniture import remove_boilerplate
from clickloom.llm.tasks import make_text_udf

_REGION_TAGS = CONTAINER_TAGS | {"ol", "ul"}
_MAIN_CONTENT_TAGS = ("article", "main")
# Take the main block from the title's container unless another region has this many times its density sum.
_TITLE_WEIGHT = 8
# Regions outside that container are treated as sidebars if their link text ratio exceeds this value.
_SIDEBAR_LINK_RATIO = 0.1


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the extracted main ``text``, overwriting any existing ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. Null, empty and boilerplate-only pages produce an empty string. Malformed markup and arbitrarily
    deep nesting are supported. Duplicate rows are preserved, and density ties are broken by document order.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page or "") for page in html.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", make_text_udf(pages.sparkSession, extract_batch, "string")("html")
    ).drop("html")


def html_to_main_text(html: str) -> str:
    """Extract the main text from a single page."""
    elements = remove_boilerplate(parse_html(html))
    _compute_densities(elements)
    densest = _find_densest_containers(elements)
    content_root = _find_content_root(elements, densest)
    main_block = densest[content_root]
    threshold = min(element.density for element in main_block.path())
    article = _find_article_element(elements, main_block)
    selected = (
        {article}
        if article
        else _find_dense_regions(elements, densest, content_root, threshold)
        | _find_headline(elements, main_block)
    )
    sparse_regions = [
        element
        for element in elements
        if element.density < threshold and element.tag in _REGION_TAGS
    ]
    link_lists = set(filter(_is_mostly_links, sparse_regions))
    return _render_text(elements[0], selected, set(elements) - link_lists)


def _compute_densities(elements: Sequence[Element]) -> None:
    """Populate counts and densities in place. An element's direct text is treated as one additional child."""
    own_chars = [element.own_chars() for element in elements]
    for element, chars in zip(elements[::-1], own_chars[::-1]):
        element.chars += chars
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            element.link_chars = element.chars
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.link_tags += element.link_tags + is_link

    page_link_ratio = elements[0].link_chars / max(elements[0].chars, 1)
    for element, chars in zip(elements, own_chars):
        element.density = composite_density(
            element.chars,
            element.tags,
            element.link_chars,
            element.link_tags,
            page_link_ratio,
        )
        element.density_sum = composite_density(chars, 0, 0, 0, page_link_ratio)
        if element.parent:
            element.parent.density_sum += element.density


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by a logarithmic link penalty. Zero counts are treated as 1 in ratios."""
    if not chars:
        return 0.0
    non_link_chars = (chars - link_chars) or 1
    tags = tags or 1
    link_chars = link_chars or 1
    link_tags = link_tags or 1
    base = log(chars / non_link_chars * link_chars + page_link_ratio * chars + e)
    return chars / tags * log(chars / link_chars * tags / link_tags, base)


def _find_densest_containers(elements: Sequence[Element]) -> dict[Element, Element]:
    """Map each element to the container in its subtree with the highest density sum, if there is one."""
    densest: dict[Element, Element] = {}
    for element in reversed(elements):
        best = densest.get(element)
        if element.tag in CONTAINER_TAGS and (
            best is None or element.density_sum > best.density_sum
        ):
            best = densest[element] = element
        if (
            best
            and element.parent
            and best.density_sum >= densest.get(element.parent, best).density_sum
        ):
            densest[element.parent] = best
    return densest


def _find_content_root(
    elements: Sequence[Element], densest: dict[Element, Element]
) -> Element:
    """Find the smallest container with body text enclosing the unique h1, article or main. Defaults to the body."""
    body = elements[0]
    landmark = (
        _find_unique_element(elements, "h1")
        or _find_unique_element(elements, "article")
        or _find_unique_element(elements, "main")
        or body
    )
    title_chars = landmark.chars if landmark.tag == "h1" else 0
    for ancestor in landmark.path():
        if (
            ancestor.tag in CONTAINER_TAGS
            and ancestor.chars - ancestor.link_chars > title_chars
        ):
            is_semantic_root = (
                ancestor.tag == "main" or ancestor.tag == "article" and title_chars > 0
            )
            non_title_density = densest[ancestor].density_sum - (
                landmark.density if title_chars else 0
            )
            if (
                is_semantic_root
                or _TITLE_WEIGHT * non_title_density >= densest[body].density_sum
                and not _has_continuation(ancestor)
            ):
                return ancestor
    return body


def _has_continuation(container: Element) -> bool:
    """Check whether subsequent sibling paragraphs have more text than the container, e.g. after a title and lead."""
    following = (
        container.parent.children[container.parent.children.index(container) :]
        if container.parent
        else []
    )
    return (
        sum(
            child.chars
            for child in following
            if isinstance(child, Element) and child.tag == "p"
        )
        > container.chars
    )


def _find_dense_regions(
    elements: Sequence[Element],
    densest: dict[Element, Element],
    content_root: Element,
    threshold: float,
) -> set[Element]:
    """Traverse the elements that meet the density threshold top-down and select the densest region of each.

    On a link-heavy page, any link-free container meets the threshold. A region must therefore also have a density sum
    comparable to the main block's, share its tag and class, or be body text alongside it. Regions outside the content
    root qualify only if they follow it and the root is not an article or main element.
    """
    main_block = densest[content_root]
    root_subtree = collect_subtrees(elements, {content_root})
    following = (
        set()
        if content_root.tag in _MAIN_CONTENT_TAGS
        else set(elements[elements.index(content_root) :])
    )

    def is_content(region: Element) -> bool:
        if region not in root_subtree and (
            region not in following
            or region.link_chars > _SIDEBAR_LINK_RATIO * region.chars
        ):
            return False
        if region.tag not in CONTAINER_TAGS:
            return region.parent in (main_block.parent, content_root.parent)
        is_same_kind = region.kind == main_block.kind and region.kind not in (
            ("div", None),
            ("td", None),
        )
        return is_same_kind or 3 * region.density_sum >= main_block.density_sum

    candidates = prune_elements(
        elements, {element for element in elements if element.density < threshold}
    )
    return set(
        filter(is_content, (densest.get(element, element) for element in candidates))
    )


def _find_article_element(
    elements: Sequence[Element], main_block: Element
) -> Element | None:
    """Find the article enclosing the main block, or else its only article or main child if titled or large enough."""
    enclosing_articles = [
        element for element in main_block.path() if element.tag == "article"
    ]
    content_children = [
        element
        for element in elements
        if element.parent is main_block and element.tag in _MAIN_CONTENT_TAGS
    ]
    if enclosing_articles:
        return enclosing_articles[0]
    has_title = any(
        element.tag == "h1" and element.parent in content_children
        for element in elements
    )
    return (
        content_children[0]
        if len(content_children) == 1
        and (has_title or 3 * content_children[0].chars >= main_block.chars)
        else None
    )


def _find_headline(elements: Sequence[Element], main_block: Element) -> set[Element]:
    """Select the unique h1 if it precedes the main block. Titles are too short to meet the density threshold."""
    title = _find_unique_element(elements, "h1")
    return (
        {title}
        if title and elements.index(title) < elements.index(main_block)
        else set()
    )


def _find_unique_element(elements: Sequence[Element], tag: str) -> Element | None:
    matches = [
        element
        for element in elements
        if element.tag == tag and element.chars and not _is_mostly_links(element)
    ]
    return matches[0] if len(matches) == 1 else None


def _render_text(body: Element, selected: set[Element], retained: set[Element]) -> str:
    blocks: list[list[str]] = [[]]
    # None is a sentinel that marks the end of a block.
    stack: list[tuple[Element | str | None, bool]] = [(body, False)]
    after_break = False
    while stack:
        node, in_selection = stack.pop()
        if isinstance(node, str):
            blocks[-1].append(node if in_selection else " ")
            after_break = after_break and node.isspace()
        elif node is None or node.tag in BLOCK_TAGS or node.tag == "br" and after_break:
            blocks.append([])
        elif node.tag == "br":
            blocks[-1].append(" ")
            after_break = True
        if isinstance(node, Element) and node in retained:
            end_marker = [None] if node.tag in BLOCK_TAGS else []
            stack += [
                (child, in_selection or node in selected)
                for child in reversed(node.children + end_marker)
            ]
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _is_mostly_links(element: Element) -> bool:
    return 2 * element.link_chars > element.chars
