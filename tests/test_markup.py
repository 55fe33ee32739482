"""The lenient page parser on hand-written pages (made up for the test)."""

from __future__ import annotations

import time

import pytest

from shelfscan.functions import markup
from shelfscan.functions.markup import PageReader, Selector, find_matches

NAME = Selector(1, "name", "span", "pt-title pt-base")
STARS = Selector(2, "rating", "span", "stars")
PRICE = Selector(3, "price", "div", "pz")
BOX = Selector(4, "box", "div", "grid main")


def found(html, selectors=(NAME, STARS, PRICE, BOX), text_fields=None):
    return [(m.field, m.pos, m.elem_pos, m.text) for m in find_matches(html, list(selectors), text_fields)]


def test_multi_token_class_must_equal_whole_value():
    html = ('<span class="pt-title pt-base">A</span><span class="pt-base pt-title">B</span>'
            '<span class="pt-title pt-base extra">C</span><span class="pt-title  pt-base">D</span>')
    assert found(html) == [("name", 0, 0, "A")]


def test_single_token_matches_among_other_classes():
    html = '<span class="x stars y">4.3 out of 5 stars</span><span class="starsx">no</span>'
    assert found(html) == [("rating", 0, 0, "4.3 out of 5 stars")]


def test_tag_case_and_single_quoted_attributes():
    html = "<SPAN CLASS='stars'>5</SPAN><Span class=stars>4</Span>"
    assert found(html) == [("rating", 0, 0, "5"), ("rating", 1, 1, "4")]


def test_comments_scripts_and_styles_hold_no_elements():
    html = ('<!-- <span class="stars">1</span> --><script>var t="<span class=\\"stars\\">2</span>";'
            'var s="</div>";</script><style>.stars{}</style><span class="stars">3</span>')
    assert found(html) == [("rating", 0, 0, "3")]


def test_nested_text_entities_and_nested_matches():
    html = ('<div class="grid main"><div class="pz">&#8377;1,299<span>.</span></div>'
            '<span class="stars">4 &amp; up &copy; &quot;x&quot;</span></div>')
    assert found(html) == [
        ("box", 0, 0, "₹1,299.4 & up © \"x\""),
        ("price", 0, 1, "₹1,299."),
        ("rating", 0, 2, "4 & up © \"x\""),
    ]


def test_nested_same_name_tags_close_in_order():
    sel = Selector(9, "x", "div", "pz")
    html = '<div class="pz">a<div class="pz">b</div>c</div>d'
    assert found(html, [sel]) == [("x", 0, 0, "abc"), ("x", 1, 1, "b")]


def test_unclosed_paragraph_and_void_elements():
    html = '<p>intro<span class="stars">4<img src="s.svg"><br>.5</span><div class="pz">9</div>'
    assert found(html) == [("rating", 0, 0, "4.5"), ("price", 0, 1, "9")]


def test_unclosed_element_ends_with_parent_and_stray_end_tags_are_ignored():
    html = '<div><span class="stars">4</div></b><span class="stars">5</span>'
    assert found(html) == [("rating", 0, 0, "4"), ("rating", 1, 1, "5")]


def test_page_cut_short_keeps_elements_begun_before_the_cut():
    assert found('<span class="stars">4.1 out of 5</sp') == [("rating", 0, 0, "4.1 out of 5")]
    assert found('<span class="stars">4</span><span class="sta') == [("rating", 0, 0, "4")]


def test_empty_null_and_unmatched_pages():
    assert found(None) == []
    assert found("") == []
    assert found("<html><body><p>nothing here</body></html>") == []


def test_element_with_no_text_gives_empty_string():
    assert found('<span class="stars"></span>') == [("rating", 0, 0, "")]


def test_text_only_for_requested_fields():
    html = '<div class="grid main"><span class="stars">4</span></div>'
    assert found(html, text_fields=("rating",)) == [("box", 0, 0, None), ("rating", 0, 1, "4")]


def test_first_only_keeps_each_selectors_first_text():
    html = '<span class="stars">4</span><span class="stars">5</span><div class="pz">9</div>'
    got = [(m.field, m.pos, m.text) for m in find_matches(html, [STARS, PRICE], None, first_only=True)]
    assert got == [("rating", 0, "4"), ("rating", 1, None), ("price", 0, "9")]


@pytest.mark.parametrize("piece", ["<a ", "</a ", '<a title="', "<a x='", "<script ", "<script></script ", "<!", "<span class=t>"])
def test_a_page_of_unclosed_tags_is_read_in_one_pass(piece):
    page = "<span class=t>text" + piece * (1_000_000 // len(piece))
    start = time.process_time()
    assert find_matches(page, [Selector(1, "name", "span", "t")])[0].text == "text"
    assert time.process_time() - start < 10


def test_reader_reads_a_repeated_tag_once_and_forgets_the_page_before(monkeypatch):
    read, class_value = [], markup._class_value
    monkeypatch.setattr(markup, "_class_value", lambda attrs: read.append(attrs) or class_value(attrs))
    reader = PageReader([Selector(1, "name", "span", "t"), Selector(2, "price", "span", "p")])
    first = reader.matches('<span class="t">a</span><span class="p">1</span><span class="t">b</span><span class="t">cut')
    second = reader.matches('x<span class="t">c</span>')
    assert [(m.field, m.pos, m.elem_pos, m.text) for m in first] == [("name", 0, 0, "a"), ("price", 0, 1, "1"), ("name", 1, 2, "b"), ("name", 2, 3, "cut")]
    assert [(m.field, m.pos, m.elem_pos, m.text) for m in second] == [("name", 0, 0, "c")]
    assert read == [' class="t"', ' class="p"']
