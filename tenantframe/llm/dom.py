"""Parse HTML into a tree of block elements and their text in linear time, even if it is malformed or deeply nested."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Tags grouped by layout and parsing behaviour.
PARAGRAPH_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "address caption dd dl dt figcaption figure hgroup li ol ul".split()
)
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
SECTION_TAGS = frozenset(
    "article center details div fieldset legend main section summary".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | SECTION_TAGS | BOILERPLATE_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to any open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

ROOT = 0

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_DISTINCT_SIBLINGS = 8


@dataclass(eq=False)
class Element:
    tag: str
    names: tuple[str, ...] = ()
    """Lowercase words from the class, id and role attributes."""
    parent: "Element | None" = None
    key: int = ROOT
    """Hash of the element's DOM path, shared by matching elements on the site's other pages."""
    hidden: bool = False
    children: "list[Element]" = field(default_factory=list)
    chars: int = 0
    """Length of the element's own text, excluding its children."""
    link_chars: int = 0

    @property
    def label(self) -> str:
        return ".".join((self.tag, *self.names))


class Page:
    """A parsed page: ``elements`` in document order (root first) and ``blocks`` as ``(element, text)`` pairs.

    Character references are decoded and whitespace is collapsed. Inline elements only get their own node if
    they are hidden or ``is_notable`` returns true for their names.
    """

    def __init__(self, markup: str, is_notable=lambda names: False):
        self.elements = [Element("body")]
        self.blocks: list[tuple[Element, str]] = []
        self._is_notable = is_notable
        self._open: list[tuple[str, Element]] = [("", self.elements[0])]
        self._depths: Counter[str] = Counter()
        self._siblings: Counter[tuple[Element, str]] = Counter()
        self._pending: list[str] = []
        pos = 0
        while match := _MARKUP.search(markup, pos):
            self._text(markup[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                pos = (
                    pos
                    if match[3].endswith("/")
                    else _CLOSING_TAG_PATTERNS[tag].search(markup, pos).end()
                )
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, match[3])
        self._text(markup[pos:])
        self._finish_block()

    def _text(self, raw_text: str) -> None:
        if raw_text and not (element := self._open[-1][1]).hidden:
            self._pending.append(text := _unescape(raw_text))
            element.link_chars += len(text) if self._depths["a"] else 0

    def _finish_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            element = self._open[-1][1]
            element.chars += len(text)
            self.blocks.append((element, text))
        self._pending.clear()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and raw_attributes.endswith("/")
        ):
            return self._text(" " if tag in ("br", "hr") else "")
        if tag in BLOCK_TAGS or tag == "a":
            self._end_implied(tag)
        parent, (names, hidden) = self._open[-1][1], (
            _parse_attributes(raw_attributes) if raw_attributes else ((), False)
        )
        if parent.hidden or hidden or tag in SKIPPED_TAGS:
            element = Element(tag, hidden=True)
        elif tag in BLOCK_TAGS or self._is_notable(names):
            self._finish_block()
            element = self._add(Element(tag, names, parent))
        else:
            element = parent
        self._open.append((tag, element))
        self._depths[tag] += 1

    def _end_implied(self, tag: str) -> None:
        if self._depths[tag_to_close := "a" if tag == "a" else "p"]:
            self._end(tag_to_close)
        while self._open[-1][1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1][1].tag)

    def _add(self, element: Element) -> Element:
        # Sibling paragraphs and list items share a node in the site's tree; layout containers are keyed by position.
        parent, label = element.parent, element.label
        self._siblings[parent, label] += element.tag not in PROSE_TAGS
        path = f"{parent.key}/{label}[{min(self._siblings[parent, label], _MAX_DISTINCT_SIBLINGS)}]"
        element.key = hash_text(path)
        parent.children.append(element)
        self.elements.append(element)
        return element

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self._depths[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in BLOCK_TAGS or tag == "br":
            self._text(" ")
        else:
            # An inline end tag never closes a visible block element that was opened inside it.
            while self._depths[tag] and (
                self._open[-1][0] not in BLOCK_TAGS or self._open[-1][1].hidden
            ):
                if self._close_innermost() == tag:
                    break

    def _close_innermost(self) -> str:
        tag, element = self._open[-1]
        if element is not self._open[-2][1] and not element.hidden:
            self._finish_block()
        self._open.pop()
        self._depths[tag] -= 1
        return tag


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _unescape(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", raw_text))


def _parse_attributes(raw_attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the words in an element's class, id and role attributes, and whether the element is hidden."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    words = _NAME_WORD.findall(
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    return tuple(map(str.lower, words)), "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
