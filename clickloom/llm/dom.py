"""A lenient HTML parser that builds a DOM tree without recursion."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary".split()
    )
    | frozenset("table tbody tfoot th thead tr ul".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
} | dict.fromkeys(HEADING_TAGS | {"p"}, tuple(HEADING_TAGS))


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element with its text and element children in document order. Statistics cover the entire subtree."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def kind(self) -> tuple[str, str | None]:
        """The (tag, class) signature shared by elements rendered from the same template."""
        return self.tag, self.attributes.get("class")

    def own_chars(self) -> int:
        """Count the characters in this element's direct text nodes, ignoring surrounding whitespace."""
        return sum(
            [len(child.strip()) for child in self.children if isinstance(child, str)]
        )

    def path(self) -> list[Element]:
        """Return this element and its ancestors, up to the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def parse_html(html: str) -> list[Element]:
    """Parse HTML into elements in document order. The first is always a synthetic body that serves as the root."""
    builder = _TreeBuilder()
    # The standard library parser rejects unknown marked sections, which browsers treat as comments.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    return builder.elements


def prune_elements(
    elements: Sequence[Element], to_remove: set[Element]
) -> list[Element]:
    """Return ``elements`` without the subtrees rooted at ``to_remove``. The body is always retained."""
    retained = {elements[0]: None}
    for element in elements[1:]:
        if element.parent in retained and element not in to_remove:
            retained[element] = None
    return list(retained)


def collect_subtrees(elements: Sequence[Element], roots: set[Element]) -> set[Element]:
    """Return ``roots`` and their descendants in ``elements``."""
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._current, self._blocks = self.elements[0], self.elements[:]
        self._open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._blocks[-1].tag == end_tag:
                    self.handle_endtag(end_tag)
        elif tag == "a":
            self.handle_endtag("a")
        element = Element(tag, dict(attrs), self._current)
        self.elements.append(element)
        self._current.children.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1
            if tag in BLOCK_TAGS:
                self._blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed is self._blocks[-1]:
                self._blocks.pop()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        self._current.children.append(data)
