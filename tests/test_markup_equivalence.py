"""The page reader agrees with an independent reader built on the standard library's
``html.parser``, on every stored page of the sample tables (a brute-force check)."""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscan.functions.markup import Selector, find_matches

VOID = set("area base br col embed hr img input keygen link meta param source track wbr".split())
CLOSES_P = set("address article aside blockquote details dialog div dl fieldset figcaption figure footer "
               "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul li dd dt".split())
BOUNDARY = set("applet caption html table td th marquee object template button".split())


class TreeReader(HTMLParser):
    """Keeps a stack of open elements; records each element's class and text."""

    def __init__(self, selectors):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.stack, self.found, self.raw = [], [], 0
        self.counts = {}

    def close_scope(self, name, boundary):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == name:
                del self.stack[i:]
                return
            if self.stack[i][0] in boundary:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self.close_scope("p", BOUNDARY)
        if tag == "li":
            self.close_scope("li", BOUNDARY | {"ul", "ol"})
        elif tag in ("dd", "dt"):
            self.close_scope("dd", BOUNDARY | {"ul", "ol"})
            self.close_scope("dt", BOUNDARY | {"ul", "ol"})
        cls = next((v or "" for k, v in attrs if k == "class"), None)
        record = None
        if cls is not None:
            hits = []
            for sel in self.selectors:
                wanted = sel.class_attr.split()
                ok = (cls == sel.class_attr) if len(wanted) > 1 else wanted[0] in re.split(r"[ \t\n\f\r]+", cls)
                if sel.tag.lower() == tag and ok:
                    pos = self.counts.get(sel.selector_id, 0)
                    self.counts[sel.selector_id] = pos + 1
                    hits.append((sel.selector_id, sel.field, pos))
            if hits:
                record = [hits, len(self.found), []]
                self.found.append(record)
        if tag in ("script", "style"):
            self.raw += 1
            return
        if tag not in VOID:
            self.stack.append((tag, record))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.raw = max(0, self.raw - 1)
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if not self.raw:
            for _tag, record in self.stack:
                if record is not None:
                    record[2].append(data)

    def matches(self, html):
        self.feed(html)
        tail = self.rawdata
        if len(tail) > 1 and tail[0] == "<" and (tail[1].isalpha() or tail[1] in "/!?"):
            self.rawdata = ""
        self.close()
        out = [(sid, field, pos, elem, "".join(parts)) for hits, elem, parts in self.found
               for sid, field, pos in hits]
        return sorted(out, key=lambda m: (m[3], m[0]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reader_matches_independent_reader(scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    pages = con.execute(f"SELECT layout, html FROM '{root}/search_pages.parquet' WHERE length(html) > 0").fetchall()
    selector_rows = con.execute(f"SELECT * FROM '{root}/shop_selectors.parquet'").fetchall()
    for layout, html in pages:
        selectors = [Selector(r[0], r[2], r[3], r[4]) for r in selector_rows if r[1] == layout]
        if not selectors:
            continue
        ours = sorted((tuple(m) for m in find_matches(html, selectors)), key=lambda m: (m[3], m[0]))
        assert ours == TreeReader(selectors).matches(html)


# Random pages built from markup pieces (made up for the test): nesting, stray and
# missing end tags, comments, scripts, entities and quote styles, cut at any point.

GEN_SELECTORS = [Selector(1, "name", "span", "t1"), Selector(2, "price", "div", "p1 p2"),
                 Selector(3, "specs", "li", "s"), Selector(4, "box", "div", "box")]
CLASSES = ["t1", "p1 p2", "p2 p1", "s", "box", "x t1", "other", "", "t1 ", "P1 p2"]


def _start(tag, cls, quote):
    if cls is None:
        return f"<{tag}>"
    return f"<{tag} class={quote}{cls}{quote}>" if quote else f"<{tag} class={cls.split()[0] if cls.strip() else 'z'}>"


piece = st.one_of(
    st.builds(_start, st.sampled_from(["span", "div", "li", "p", "ul", "SPAN", "b"]),
              st.one_of(st.none(), st.sampled_from(CLASSES)), st.sampled_from(['"', "'", ""])),
    st.sampled_from(["</span>", "</div>", "</li>", "</p>", "</ul>", "</b>", "</DIV>", "<br>", "<img src='a.png'>",
                     "<!-- <span class=\"t1\">no</span> -->", "<script>var s='</div><span class=t1>';</script>",
                     "<style>.t1{}</style>", "&amp;", "&#8377;", "&copy;", "&quot;", " 4.3 out of 5 stars ",
                     '<span id="a" CLASS="t1" class="s">', "<li data-x='1' class = \"s\">",
                     '<div title="a > b" class="box">', "<span class=t1 class=x>", "<span class>",
                     "<div class='p1 p2' class='box'>", "<li class=\"s\"/>",
                     "₹12,999", "6 GB RAM | 128 GB ROM", "text", " ", "\n", "x < y"]),
)


@settings(max_examples=1000, deadline=None)
@given(st.lists(piece, max_size=40).map("".join), st.integers(min_value=0, max_value=2000))
def test_reader_matches_independent_reader_on_random_pages(html, cut):
    page = html[:cut]
    ours = sorted((tuple(m) for m in find_matches(page, GEN_SELECTORS)), key=lambda m: (m[3], m[0]))
    expected = TreeReader(GEN_SELECTORS).matches(page) if page else []
    assert ours == expected
