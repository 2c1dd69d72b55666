"""Parse a web page into a tree of block elements and their lines of text.

Malformed markup is tolerated. A node's ID is a hash of its host and its path of tags, ids and
classes, so the same part of a template has the same node ID on every page of a site.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Elements that contain prose. Their text is assigned to the parent unless they have an id, class or role.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre address li dt dd figcaption caption summary thead tbody tfoot tr".split()
)
# Elements that can belong to either an article or a template.
CONTENT_CONTAINER_TAGS = frozenset(
    "ul ol dl table td th blockquote figure section details".split()
)
_LAYOUT_TAGS = frozenset(
    "div main article nav header footer aside form menu dialog fieldset center hgroup".split()
)
_BLOCK_TAGS = _PROSE_TAGS | CONTENT_CONTAINER_TAGS | _LAYOUT_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DIGITS_PATTERN = re.compile(r"[0-9]+")

# Above this count, siblings with the same label are treated as a list of records and merged into one node.
_MAX_DISTINCT_SIBLINGS = 5


@dataclass(eq=False)
class Element:
    """A block element, or several merged elements at the same position in the template.

    Attributes:
        names: The element's id, class and role values, with digits removed.
        style: The labels of its block-level children, in order.
        lines: The lines of text it directly contains, of which `linked_chars` characters are link text.
    """

    parent: "Element | None"
    tag: str
    names: str = ""
    node: int = 0
    style: list[str] = field(default_factory=list)
    lines: list[str] = field(default_factory=list)
    linked_chars: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page: `elements`, parents first, and `lines` as (text, element, is_headline) in document order."""

    elements: list[Element]
    lines: list[tuple[str, Element, bool]]


def hash_text(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of the text."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str, site: str) -> Page:
    """Parse HTML, skipping scripts, styles, comments, form controls and hidden elements. `<br>` ends a line."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_line()
    return _merge_elements(parser.elements, parser.lines, site)


class _PageParser:
    """Tracks the stack of open elements while consuming a stream of tags and text."""

    def __init__(self) -> None:
        self.elements = [Element(None, "body")]
        self.lines = []
        # Stack of open tags, each with the element its text belongs to, or None if the text is hidden.
        self._open = [("", self.elements[0])]
        self._open_counts = Counter()
        self._pieces, self._in_link = [], False

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, self._owner_of_block(tag, attributes))
        elif tag in ("br", "hr"):
            self.end_line()
        elif (
            tag in _IGNORED_TAGS or self._open_counts.get(tag) or _is_hidden(attributes)
        ):
            if (
                tag not in _VOID_TAGS
                and tag not in ("html", "body")
                and not attributes.endswith("/")
            ):
                self._push(tag, None)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _BLOCK_TAGS or tag == "a":
            self._in_link = False
        if self._open_counts.get(tag):
            while self._pop() != tag:
                pass

    def text(self, text: str) -> None:
        if element := self._open[-1][1]:
            self._pieces.append(unescape(text))
            if self._in_link:
                element.linked_chars += len(text.strip())

    def end_line(self) -> None:
        if self._pieces:
            if line := " ".join("".join(self._pieces).split()):
                element = next(
                    element for _, element in reversed(self._open) if element
                )
                self.lines.append((line, element, bool(self._open_counts.get("h1"))))
            self._pieces = []

    def _owner_of_block(self, tag: str, attributes: str) -> Element | None:
        parent = self._open[-1][1]
        if parent is None or _is_hidden(attributes):
            return None
        identifiers = _extract_identifiers(attributes) if attributes else ""
        parent.style.append(tag + identifiers)
        if tag in _PROSE_TAGS and not identifiers:
            return parent
        self.elements.append(Element(parent, tag, identifiers))
        return self.elements[-1]

    def _push(self, tag: str, element: Element | None) -> None:
        self._open.append((tag, element))
        self._open_counts[tag] += 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }


def _extract_identifiers(attributes: str) -> str:
    values = _parse_attributes(attributes)
    return " ".join(
        _DIGITS_PATTERN.sub(
            "", " ".join(values.get(key, "") for key in ("id", "class", "role"))
        ).split()
    )


def _is_hidden(attributes: str) -> bool:
    if "hidden" not in attributes and "none" not in attributes:
        return False
    values = _parse_attributes(attributes)
    return "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )


def _merge_elements(
    elements: list[Element], lines: list[tuple[str, Element, bool]], site: str
) -> Page:
    """Assign node IDs and merge elements that share an ID into the first occurrence."""
    sibling_counts = Counter(
        (element.parent, element.tag, element.names) for element in elements
    )
    ordinals, elements_by_node = Counter(), {}
    for element in elements:
        label = element.parent, element.tag, element.names
        ordinals[label] += sibling_counts[label] <= _MAX_DISTINCT_SIBLINGS
        if element.parent is None:
            element.node = hash_text(site)
        else:
            element.parent = elements_by_node[element.parent.node]
            element.node = hash_text(
                f"{element.tag} {ordinals[label]} {element.names}", element.parent.node
            )
        if (
            canonical := elements_by_node.setdefault(element.node, element)
        ) is not element:
            canonical.linked_chars += element.linked_chars
    lines = [
        (line, elements_by_node[container.node], is_headline)
        for line, container, is_headline in lines
    ]
    for line, container, _ in lines:
        container.lines.append(line)
    return Page(list(elements_by_node.values()), lines)
