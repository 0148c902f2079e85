"""Remove boilerplate identified by a page's markup or structure, before text densities are computed."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from clickloom.llm.dom import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    prune_elements,
    collect_subtrees,
)

# Elements that render no body text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas dialog iframe noscript object script select style svg template textarea title video".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad adbox ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Class names that describe the page or its topic rather than the element, such as "has-sidebar".
_MODIFIER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_SIGNAL_TAGS = frozenset("a article b cite h1 main p small span strong time".split())
_POST_TAGS = CONTAINER_TAGS - {"td"} | {"li"}
_BYLINE_TAGS = frozenset("a b cite small span strong time".split())
_MAX_BYLINE_CHARS = 60


def remove_boilerplate(elements: Sequence[Element]) -> list[Element]:
    """Remove hidden elements, explicitly marked boilerplate and comment threads."""
    visible = prune_elements(elements, set(filter(_is_hidden, elements)))
    candidates = prune_elements(visible, _SubtreeStats(visible).declared_furniture())
    return prune_elements(candidates, _SubtreeStats(candidates).comment_threads())


class _SubtreeStats:
    """The character count and signal tags of each element's subtree."""

    def __init__(self, elements: Sequence[Element]) -> None:
        self._elements, self._body = elements, elements[0]
        self._sizes = {element: element.own_chars() for element in elements}
        self._holds = {element: {element.tag} & _SIGNAL_TAGS for element in elements}
        for element in elements[:0:-1]:
            self._sizes[element.parent] += self._sizes[element]
            self._holds[element.parent] |= self._holds[element]

    def declared_furniture(self) -> set[Element]:
        """Return the elements marked as boilerplate, except those that wrap the main content.

        An article's header is reduced to its title, which modifies the header's children in place.
        """
        subtree_tags, to_remove = self._holds, set()
        in_article = collect_subtrees(
            self._elements,
            {node for node in self._elements if node.tag in ("article", "main")},
        )
        for element in self._elements[1:]:
            if _is_boilerplate(element) and not self._wraps_content(element):
                if element.parent in in_article and "h1" in subtree_tags[element]:
                    element.children = [
                        child for child in element.children if child in subtree_tags
                    ]
                    to_remove |= {
                        child
                        for child in element.children
                        if "h1" not in subtree_tags[child]
                    }
                else:
                    to_remove.add(element)
        return to_remove

    def comment_threads(self) -> set[Element]:
        """Find comment threads: siblings with the same tag and class that all start with a byline.

        The page must also have other text. Inside the title's container, such siblings could be a list belonging to
        the article, so each must also be an article or contain a time or article element.
        """
        siblings = defaultdict(list)
        for element in self._elements[1:]:
            if element.tag in _POST_TAGS and self._sizes[element]:
                siblings[element.parent, element.kind].append(element)
        threads = [
            posts
            for posts in siblings.values()
            if len(posts) > 1 and all(map(self._has_byline, posts))
        ]
        title_subtree = (
            collect_subtrees(self._elements, {self._titled_box()}) if threads else set()
        )
        to_remove = set()
        for posts in threads:
            container = posts[0].parent
            thread_chars = sum(self._sizes[post] for post in posts)
            is_comment_thread = container not in title_subtree or all(
                self._holds[post] & {"article", "time"} for post in posts
            )
            if (
                is_comment_thread
                and self._sizes[self._body] - thread_chars > _MAX_BYLINE_CHARS
            ):
                to_remove.update(posts)
                while (
                    self._sizes[container] - thread_chars <= _MAX_BYLINE_CHARS
                    and "h1" not in self._holds[container]
                ):
                    to_remove.add(container)
                    container = container.parent
        return to_remove

    def _wraps_content(self, element: Element) -> bool:
        is_large = 2 * self._sizes[element] > self._sizes[
            self._body
        ] and element.tag not in _BOILERPLATE_TAGS - {"form"}
        return (
            "main" in self._holds[element]
            or is_large
            and self._holds[element] >= {"h1", "p"}
        )

    def _has_byline(self, post: Element) -> bool:
        """Check whether the post starts with a short element with byline markup, followed by a separate text block."""
        sizes = self._sizes
        first, *rest = (
            node
            for node in post.children
            if sizes.get(node) or isinstance(node, str) and node.strip()
        )
        if (
            isinstance(first, str)
            or first.tag in HEADING_TAGS
            or sizes[first] > _MAX_BYLINE_CHARS
            or "h1" in self._holds[post]
        ):
            return False
        has_block = any(
            isinstance(child, Element) and child.tag in ("blockquote", "div", "p")
            for child in rest
        )
        return has_block and bool(self._holds[first] & _BYLINE_TAGS)

    def _titled_box(self) -> Element:
        """Return the last h1's enclosing article, or else its nearest ancestor with more than a byline of other text.

        Falls back to the body.
        """
        title = next(
            (element for element in reversed(self._elements) if element.tag == "h1"),
            self._body,
        )
        articles = [ancestor for ancestor in title.path() if ancestor.tag == "article"]
        text_ancestors = [
            ancestor
            for ancestor in title.path()
            if self._sizes[ancestor] - self._sizes[title] > _MAX_BYLINE_CHARS
        ]
        return [*articles, *text_ancestors, self._body][0]


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        element.tag in _NON_CONTENT_TAGS
        or has_hidden_attr
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if not attributes or element.tag in HEADING_TAGS:
        return False
    names = _MODIFIER_NAME_PATTERN.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS
        for word in _NAME_WORD_PATTERN.findall(names)
    )
