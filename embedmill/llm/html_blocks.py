"""Parse HTML into a well-nested sequence of block and text nodes, tolerating malformed or deeply nested markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from embedmill.llm.html_names import HEADINGS, BoilerplateSignal, describe

TEXT = "#text"

# HTML tags, grouped by how the parser handles them.
_SKIPPED_CONTENT_TAGS = (
    "script|style|title|textarea|noscript|template|svg|iframe|select|button"
)
_IGNORED_TAGS = {
    "html",
    "head",
    "body",
    "tbody",
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
}
_IGNORED_TAGS |= {"param", "source", "track", "wbr"}
_BREAK_TAGS = {"br", "hr"}
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(HEADINGS, HEADINGS)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({_SKIPPED_CONTENT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_TITLE = re.compile(r"<title>([^<]*)", re.IGNORECASE)


class Node(NamedTuple):
    """A block element, or one block of `text` with character references decoded and whitespace collapsed.

    `parent` is the index of the enclosing element in the page.
    """

    parent: int
    tag: str
    label: str
    marking: int = 0
    text: str = ""
    link_chars: int = 0


Page = list[Node]


def parse_page(html: str) -> Page:
    """Return a root node with the page title, then the text nodes and their ancestor blocks in document order.

    Scripts, styles, comments and inline tags are stripped.
    """
    title = _TITLE.search(html)
    parts = _MARKUP.split(html)
    stack = _OpenTagStack(title[1] if title else "")
    stack.add_text(parts[0])
    for name, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if name and name[0] == "/":
            stack.close(name[1:].lower())
        elif name:
            stack.open(name.lower(), attributes)
        if text:
            stack.add_text(text)
    return stack.finish()


@dataclass(slots=True, eq=False)
class _Element:
    """An open element. Its page index (`place`) is assigned on its first text, unless it is discarded (`is_lost`)."""

    outer: "_Element | None"
    tag: str
    label: str = ""
    marking: int = 0
    place: int | None = None
    is_lost: bool = False
    unfinished: list[str] = field(default_factory=list)
    link_chars: int = 0


class _OpenTagStack:
    """A stack of open tags, each paired with the element that buffers its text. Missing end tags are inferred."""

    def __init__(self, title: str) -> None:
        self.page = [Node(-1, "", "", text=title)]
        self.tags = [""]
        self.elements = [_Element(None, "", place=0)]
        self.open_count = Counter()

    def add_text(self, text: str) -> None:
        element = self.elements[-1]
        element.unfinished.append(_unescape(text) if "&" in text else text)
        if self.open_count.get("a"):
            element.link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_text(self.elements[-1])
        elif tag in _INLINE_TAGS:
            if tag == "a":
                self.close(tag)
            # Inline boilerplate gets its own discarded element, so the surrounding text stays one block.
            is_boilerplate = describe(tag, attributes)[1] == BoilerplateSignal.CERTAIN
            self._push(
                tag,
                (
                    _Element(None, tag, is_lost=True)
                    if is_boilerplate
                    else self.elements[-1]
                ),
            )
        elif tag not in _IGNORED_TAGS:
            self.close("p")
            while (innermost := self.elements[-1].tag) in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(innermost)
            self._end_text(parent := self.elements[-1])
            # Ignore attributes inside <pre>, where class names are for syntax highlighting.
            label, signal = describe(
                tag, "" if self.open_count.get("pre") else attributes
            )
            self._push(
                tag, _Element(parent, tag, label, signal, is_lost=parent.is_lost)
            )

    def close(self, tag: str) -> None:
        if not self.open_count.get(tag):
            return
        if tag in _INLINE_TAGS and self.tags[-1] not in _INLINE_TAGS:
            # A block element is still open inside this inline tag; leave it open.
            self.open_count[tag] -= 1
            return
        while self._pop() != tag and len(self.tags) > 1:
            continue

    def finish(self) -> Page:
        while len(self.tags) > 1:
            self._pop()
        self._end_text(self.elements[0])
        return self.page

    def _push(self, tag: str, element: _Element) -> None:
        self.tags.append(tag)
        self.elements.append(element)
        self.open_count[tag] += 1

    def _pop(self) -> str:
        tag = self.tags.pop()
        element = self.elements.pop()
        self.open_count[tag] = max(0, self.open_count[tag] - 1)
        if tag not in _INLINE_TAGS:
            self._end_text(element)
        return tag

    def _end_text(self, element: _Element) -> None:
        if element.unfinished:
            if not element.is_lost and (
                text := " ".join("".join(element.unfinished).split())
            ):
                self.page.append(
                    Node(
                        self._place(element),
                        TEXT,
                        TEXT,
                        0,
                        text,
                        min(element.link_chars, len(text)),
                    )
                )
            element.unfinished, element.link_chars = [], 0

    def _place(self, element: _Element) -> int:
        ancestors = [element]
        while ancestors[-1].place is None:
            ancestors.append(ancestors[-1].outer)
        for child in reversed(ancestors[:-1]):
            child.place = len(self.page)
            self.page.append(
                Node(child.outer.place, child.tag, child.label, child.marking)
            )
        return element.place


def _unescape(text: str) -> str:
    """Decode character references, truncating overlong numeric ones first.

    Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
    """
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
