"""Find selector matches in one HTML page, the lenient way browsers read pages.

This is the only Python that runs per row: Spark hands pages to it in Arrow
batches (see ``shelfscan.operators.markup``) and everything after the match
list is native Spark.  Pages are read with one compiled regular expression
that splits them into comments, raw-text elements, tags and text; attributes
are read only for tags some selector names, which keeps the scan fast.

* comments and the contents of ``script``/``style`` hold no elements or text;
* void elements (``img``, ``br``...) have no end tag;
* an end tag closes everything opened after its element; a stray end tag is
  ignored; ``<p>`` and ``<li>`` are closed implicitly as HTML prescribes;
* elements still open at the end of input end there, and a tag cut off by the
  end of input is dropped, so a truncated page keeps what began before the cut;
* character references in text and attribute values are decoded.

A selector is a tag name (ASCII case ignored) plus a class value: one token
matches any element having it among its classes; several tokens must equal the
element's whole class value.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> (HTML's implied end tag for paragraphs).
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul "
    "li dd dt".split()
)
# Elements that bound the search for an open <p> or <li> to close.
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template button".split())
LIST_BOUNDARY = SCOPE_BOUNDARY | frozenset(("ul", "ol"))

# No part can fail after it has begun: a tag, or a quoted value in it, that has no end runs to the end
# of the input.  So the page is read once, however broken it is.  Such a tag is dropped (its last group is a "cut").
_ATTRS = r"""(?:[^'">]++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"  # comment (an unclosed one runs to the end)
    r"|<(?P<raw>script|style)(?=[\s/>])" + _ATTRS
    + r"(?:>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|(?P<cut_raw>\Z))"  # raw text
    r"|</(?P<end>[A-Za-z][^\t\n\r\f />\x00]*+)[^>]*+(?:>|(?P<cut_end>\Z))"  # end tag
    r"|<(?P<start>[A-Za-z][^\t\n\r\f />\x00]*+)(?P<attrs>" + _ATTRS + r")(?:>|(?P<cut_start>\Z))"  # start tag
    r"|<[!?][^>]*+(?:>|\Z)",  # doctype, processing instruction
    re.S | re.I,
)
# The start of a tag or comment that the end of input cut off.
_CUT_TAG = re.compile(r"<[A-Za-z/!?]")
_ATTR = re.compile(r"""([^\s/>"'=][^\s/>"'=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_ASCII_WS = re.compile(r"[ \t\n\f\r]+")
# Different tags (name and attributes) that a reader remembers with their selectors.
KNOWN_TAGS = 4096


class Selector(NamedTuple):
    selector_id: int
    field: str
    tag: str
    class_attr: str


class Match(NamedTuple):
    selector_id: int
    field: str
    pos: int  # order among this selector's matches on the page
    elem_pos: int  # order among all matched elements on the page
    text: str | None


def _class_test(class_attr: str):
    """A test of (class value, its tokens) for one selector's class."""
    tokens = _ASCII_WS.split(class_attr.strip())
    if len(tokens) > 1:
        return lambda value, _tokens: value == class_attr
    token = tokens[0]
    return lambda _value, value_tokens: token in value_tokens


def _class_value(attrs: str) -> str | None:
    """The first ``class`` attribute's value (decoded), or None when there is none."""
    for found in _ATTR.finditer(attrs):
        if found.group(1).lower() == "class":
            value = found.group(2) or ""
            if value[:1] in ("'", '"'):
                value = value[1:-1]
            return unescape(value) if "&" in value else value
    return None


class PageReader:
    """Reads pages, one after the other, for the same selectors.

    Pages of a shop repeat the same tags over and over, so the selectors of a tag are remembered.
    """

    def __init__(self, selectors, text_fields=None, first_only=False):
        self.selectors = selectors
        self._text_fields = None if text_fields is None else frozenset(text_fields)
        self._first_only = first_only
        self._by_tag: dict[str, list] = {}
        for sel in selectors:
            self._by_tag.setdefault(sel.tag.lower(), []).append((sel, _class_test(sel.class_attr)))
        self._known: dict[tuple[str, str], list[Selector]] = {}
        self._begin()

    def _begin(self) -> None:
        self._counts: dict[int, int] = {}
        self._stack: list[tuple[str, int]] = []  # (tag, element index or -1)
        self._depth: dict[str, int] = {}  # open elements per tag name
        self._open: list[int] = []  # matched elements still open whose text is kept
        self._texts: list[list[str] | None] = []
        self._hits: list[tuple] = []  # (selector_id, field, pos, element index)

    def _pop_to(self, index: int) -> None:
        while len(self._stack) > index:
            tag, elem = self._stack.pop()
            self._depth[tag] -= 1
            if elem >= 0 and self._texts[elem] is not None:
                self._open.remove(elem)

    def _close_in_scope(self, name: str, boundary) -> None:
        if not self._depth.get(name):
            return
        for i in range(len(self._stack) - 1, -1, -1):
            tag = self._stack[i][0]
            if tag == name:
                self._pop_to(i)
                return
            if tag in boundary:
                return

    def _selected(self, tag: str, attrs: str) -> list[Selector]:
        """The selectors that match a tag."""
        found = self._known.get((tag, attrs))
        if found is None:
            class_value = _class_value(attrs)
            tokens = _ASCII_WS.split(class_value or "")
            found = [sel for sel, test in self._by_tag[tag] if class_value is not None and test(class_value, tokens)]
            if len(self._known) >= KNOWN_TAGS:
                self._known.clear()
            self._known[tag, attrs] = found
        return found

    def _match(self, tag: str, attrs: str) -> int:
        selected = self._selected(tag, attrs) if tag in self._by_tag else ()
        if not selected:
            return -1
        elem, wants_text = len(self._texts), False
        for sel in selected:
            pos = self._counts.get(sel.selector_id, 0)
            self._counts[sel.selector_id] = pos + 1
            self._hits.append((sel.selector_id, sel.field, pos, elem))
            wanted = self._text_fields is None or sel.field in self._text_fields
            wants_text = wants_text or (wanted and (pos == 0 or not self._first_only))
        self._texts.append([] if wants_text else None)
        return elem

    def _start(self, tag: str, attrs: str) -> None:
        if tag in CLOSES_P:
            self._close_in_scope("p", SCOPE_BOUNDARY)
        if tag == "li":
            self._close_in_scope("li", LIST_BOUNDARY)
        elif tag in ("dd", "dt"):
            self._close_in_scope("dd", LIST_BOUNDARY)
            self._close_in_scope("dt", LIST_BOUNDARY)
        elem = self._match(tag, attrs)
        if tag in VOID_ELEMENTS:
            return
        self._stack.append((tag, elem))
        self._depth[tag] = self._depth.get(tag, 0) + 1
        if elem >= 0 and self._texts[elem] is not None:
            self._open.append(elem)

    def _end(self, tag: str) -> None:
        if not self._depth.get(tag):
            return
        if self._stack[-1][0] == tag:
            self._pop_to(len(self._stack) - 1)
            return
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i][0] == tag:
                self._pop_to(i)
                return

    def _text(self, data: str) -> None:
        if data and self._open:
            if "&" in data:
                data = unescape(data)
            for elem in self._open:
                self._texts[elem].append(data)

    def _read(self, html: str) -> list[str | None]:
        """Go through a page; returns the matched elements' texts."""
        at = 0
        for token in _TOKEN.finditer(html):
            if self._open and token.start() > at:
                self._text(html[at:token.start()])
            at = token.end()
            kind = token.lastgroup
            if kind == "attrs":
                tag, attrs = token.group("start", "attrs")
                self._start(tag.lower(), attrs)
            elif kind == "end":
                self._end(token.group("end").lower())
            elif kind == "raw":
                raw = token.group("raw")
                # A raw-text element can match a selector; it holds no text or elements.
                self._match(raw.lower(), token.group(0)[len(raw) + 1:].split(">", 1)[0])
        tail = html[at:]
        cut = _CUT_TAG.search(tail)
        self._text(tail if cut is None else tail[:cut.start()])
        return ["".join(parts) if parts is not None else None for parts in self._texts]

    def matches(self, html: str | None) -> list[Match]:
        """All matches of the selectors in ``html``, in document order of start tags."""
        if not html or not self.selectors:
            return []
        self._begin()
        texts = self._read(html)
        return [Match(sid, field, pos, elem, texts[elem]) for sid, field, pos, elem in self._hits]


class _KindScanner(PageReader):
    """Takes in every element, and the text of those without elements inside."""

    def __init__(self):
        super().__init__(())
        self._kinds: list[tuple[str, str]] = []

    def _match(self, tag: str, attrs: str) -> int:
        outer = self._stack[-1][1] if self._stack else -1
        if outer >= 0 and self._texts[outer] is not None:
            self._texts[outer] = None
            self._open.remove(outer)
        self._kinds.append((tag, _class_value(attrs) or ""))
        self._texts.append([])
        return len(self._texts) - 1

    def count(self, html: str) -> Counter:
        texts = self._read(html)
        return Counter((*kind, text) for kind, text in zip(self._kinds, texts, strict=True))


def count_kinds(html: str) -> Counter:
    """How often each tag, class value ('' if none) and text occurs among all elements; text is None for elements that hold others."""
    return _KindScanner().count(html)


def find_matches(html: str | None, selectors, text_fields=None, first_only=False) -> list[Match]:
    """All matches of ``selectors`` in ``html``, in document order of start tags.

    Text is collected for elements of ``text_fields`` only (all when None), and
    with ``first_only`` only for each selector's first match; other matches
    carry None, which spares building texts (a container's is a whole page).
    """
    return PageReader(selectors, text_fields, first_only).matches(html)
