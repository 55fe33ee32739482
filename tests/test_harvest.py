"""Harvest on hand-built pages (made up for the test) and on the sample tables."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscan.operators import align as A
from shelfscan.operators import layouts as L
from shelfscan.operators import markup as M
from shelfscan.plans import harvest as H
from shelfscan.schemas import SEARCH_PAGES, SHOP_SELECTORS
from shelfscan.sources import snapshots

SELECTORS = [
    (101, "a", "rating", "span", "rv-stars"),
    (102, "a", "name", "span", "pt-title pt-base pt-norm"),
    (103, "a", "price", "span", "pr-whole"),
    (104, "b", "box", "div", "res-grid res-main"),
    (105, "b", "name", "div", "nm7Qx"),
    (106, "b", "price", "div", "pz3Lk pz-main"),
    (107, "b", "spec_block", "div", "spc9Wd"),
    (108, "b", "specs", "li", "spl+kq"),
    (109, "b", "rating", "div", "rtX5b"),
]


def card_a(title, stars=None, price=None):
    out = f'<div class="s-card"><span class="pt-title pt-base pt-norm">{title}</span>'
    if stars is not None:
        out += f'<span class="rv-stars">{stars} out of 5 stars</span>'
    if price is not None:
        out += f'<span class="pr-whole">{price}</span>'
    return out + "</div>"


def card_b(name, rating=None, bullets=(), price=None):
    out = f'<div class="cell"><div class="nm7Qx">{name}</div>'
    if rating is not None:
        out += f'<div class="rtX5b">{rating}<img src="s.svg"></div>'
    out += '<div class="spc9Wd"><ul>' + "".join(f'<li class="spl+kq">{b}</li>' for b in bullets) + "</ul></div>"
    if price is not None:
        out += f'<div class="pz3Lk pz-main">{price}</div>'
    return out + "</div>"


PAGE_A = ('<html><body><!-- <span class="pr-whole">1</span> -->'
          + card_a("Alpha 5G (Blue, 6GB RAM, 128GB Storage)", "4.3", "12,999")
          + card_a("Beta (Red, 6 GB RAM)", None, "7,499<span>.</span>")
          + card_a("Gamma (4GB RAM, 64GB Storage)", "5.0", None)
          + "</body></html>")
PAGE_B = ('<html><body><div class="res-grid res-main">'
          + card_b("Delta (Black, 64 GB)", "4.1", ["4 GB RAM | 64 GB ROM | Expandable", "5000 mAh Battery"], "₹9,999")
          + card_b("Epsilon", None, ["32 MB RAM | 32 MB ROM"], "â‚¹1,29,999")
          + "</div></body></html>")
T0 = dt.datetime(2026, 6, 1, 12, 0)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, SEARCH_PAGES)


def sample_pages(spark):
    return pages_frame(spark, [
        (1, 9, "a", 2, "u-a2", T0, 200, PAGE_A),
        (1, 9, "a", 2, "u-a2", T0, 200, PAGE_A),  # a page stored twice
        (2, 9, "b", 1, "u-b1", T0, 200, PAGE_B),
        (3, 9, "b", 2, "u-b2", T0, 503, "<html>busy</html>"),
        (4, 9, "a", 3, "u-a3", T0, 200, ""),
        (5, 9, "c", 1, "u-c1", T0, 200, PAGE_A),  # a shop with no selectors
        (6, 9, "a", 4, "u-a4", T0, None, None),
    ])


def test_anchor_harvest_of_both_shops(spark):
    rows = H.harvest_rows(sample_pages(spark), spark.createDataFrame(SELECTORS, SHOP_SELECTORS))
    got = sorted(tuple(r) for r in rows.select("page_id", "slot", "layout", *A.LISTING_TEXT_COLUMNS).collect())
    assert got == [
        (1, 0, "a", "Alpha 5G (Blue, 6GB RAM, 128GB Storage)", "12,999", "4.3", "6", "128"),
        (1, 1, "a", "Beta (Red, 6 GB RAM)", "7,499.", None, None, None),
        (1, 2, "a", "Gamma (4GB RAM, 64GB Storage)", None, "5.0", "4", "64"),
        (2, 0, "b", "Delta (Black, 64 GB)", "9999", "4.1", "4", "64"),
        (2, 1, "b", "Epsilon", "129999", None, None, None),
    ]


def test_literal_positional_harvest(spark):
    rows = H.harvest_rows(sample_pages(spark), spark.createDataFrame(SELECTORS, SHOP_SELECTORS), literal=True)
    got = [tuple(r) for r in rows.orderBy("row_id").collect()]
    # Layout a first: names, then prices (Gamma has none), digit-only ratings
    # with no fallback for a missing element, page-wide specs (6, 128); then
    # layout b: prices only after the garbled sign, one storage per bullet,
    # no RAM at all.
    assert got == [
        (0, "Alpha 5G (Blue, 6GB RAM, 128GB Storage)", "12,999", "3", "6", "128"),
        (1, "Beta (Red, 6 GB RAM)", "7,499.", "0", "6", "128"),
        (2, "Gamma (4GB RAM, 64GB Storage)", "8000", "4.1", "6", "128"),
        (3, "Delta (Black, 64 GB)", "129999", None, None, "64"),
        (4, "Epsilon", None, None, None, "64"),
        (5, None, None, None, None, "64"),
    ]


def test_field_counts_report_all_fields(spark):
    fields = L.extract_fields(
        M.page_elements(sample_pages(spark), spark.createDataFrame(SELECTORS, SHOP_SELECTORS), L.TEXT_FIELDS))
    got = {r.field: (r.n, r.max_n, r.padding) for r in A.field_counts(fields).collect()}
    assert got == {"name": (5, 5, 0), "price": (4, 5, 1), "rating": (3, 5, 2),
                   "ram_gb": (3, 5, 2), "storage_gb": (3, 5, 2)}


@pytest.mark.parametrize("sparse", [False, True])
def test_position_pairing_equals_padded_lists(spark, sf0001, sparse):
    """Brute force on the smallest tables, with ids as stored and scattered: build the padded lists in plain Python."""
    fields = H.fields(spark, sf0001, ("a", "b"), L.INTENDED)
    if sparse:
        fields = fields.withColumn("page_id", F.xxhash64("page_id"))
    values = fields.select("field", "layout", "page_id", "pos", "value").collect()
    lists = {f: [] for f in L.FIELDS}
    for r in sorted(values, key=lambda r: (r.layout, r.page_id, r.pos)):
        lists[r.field].append(r.value)
    longest = max(len(v) for v in lists.values())
    expected = [tuple([n] + [lists[f][n] if n < len(lists[f]) else None for f in A.LISTING_TEXT_COLUMNS])
                for n in range(longest)]
    got = [tuple(r) for r in A.align_by_position(fields).orderBy("row_id").collect()]
    assert got == expected


def test_anchor_rows_cover_every_name_once(spark, sf001):
    rows = H.align_by_anchor(spark, sf001)
    names = H.fields(spark, sf001).filter(F.col("field") == "name")
    assert rows.count() == names.count()
    assert rows.select("page_id", "slot").distinct().count() == rows.count()


def test_first_matches_and_joined_titles_follow_from_all_texts(spark, odd):
    texts = {}
    for m in sorted(H.html_text(spark, odd).collect(), key=lambda m: m.pos):
        texts.setdefault((m.page_id, m.selector_id), []).append(m.text)
    selectors = spark.read.parquet(f"{odd}/shop_selectors.parquet").collect()
    pages = spark.read.parquet(f"{odd}/search_pages.parquet").where("http_status = 200 AND length(html) > 0").select("page_id", "layout").distinct().collect()
    pairs = {(p.page_id, s.selector_id): texts.get((p.page_id, s.selector_id), []) for p in pages for s in selectors if s.layout == p.layout}
    assert {(r.page_id, r.selector_id): (r.first_text, r.n_matches) for r in H.html_select_first(spark, odd).collect()} == {
        key: (own[0] if own else None, len(own)) for key, own in pairs.items()}
    title = next(s.selector_id for s in selectors if (s.layout, s.field) == ("a", "name"))
    joined = {r.page_id: (r.joined, r.n_parts) for r in H.join_fragments(spark, odd).collect()}
    assert joined == {p.page_id: (" ".join(pairs[p.page_id, title]), len(pairs[p.page_id, title])) for p in pages if p.layout == "a"}


def test_raw_layout_b_values(spark):
    # One card without a price, and a bullet that isn't about memory.
    page = ('<div class="nm7Qx"> Okapi M24 </div><ul><li class="spl+kq">6 GB RAM | 128 GB ROM</li><li class="spl+kq">1 Year Warranty</li></ul>'
            '<div class="pz3Lk pz-main">₹12,999</div><div class="nm7Qx">Okapi M9</div>')
    selectors = [(1, "b", "name", "div", "nm7Qx"), (2, "b", "specs", "li", "spl+kq"), (3, "b", "price", "div", "pz3Lk pz-main")]
    elements = M.page_elements(pages_frame(spark, [(1, 9, "b", 1, "u-b1", T0, 200, page)]), spark.createDataFrame(selectors, SHOP_SELECTORS))
    values = {}
    for r in sorted(L.extract_fields(elements, ("b",), L.RAW).collect(), key=lambda r: r.pos):
        values.setdefault(r.field, []).append(r.value)
    assert values == {"name": [" Okapi M24 ", "Okapi M9"], "price": ["₹12,999"], "ram_gb": ["6", "8"], "storage_gb": ["128", "64"]}


def test_harvest_is_stable_across_partitionings(spark, sf001):
    pages = spark.read.schema(SEARCH_PAGES).parquet(f"{sf001}/search_pages.parquet")
    selectors = spark.read.schema(SHOP_SELECTORS).parquet(f"{sf001}/shop_selectors.parquet")
    one = H.harvest_rows(pages.repartition(3), selectors)
    two = H.harvest_rows(pages.repartition(11), selectors)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_quarantine_gives_one_reason_per_fetch_and_passes_the_rest(spark, scratch):
    pages = sample_pages(spark).unionByName(pages_frame(spark, [
        (7, 9, "b", 3, "u-b3", T0, 200, "<html><body><p>No results</body></html>"),
    ]))
    selectors = spark.createDataFrame(SELECTORS, SHOP_SELECTORS)
    bad = H.quarantine_pages(spark, pages, selectors, f"{scratch}/bad", f"{scratch}/passed")
    assert sorted((r.page_id, r.reason) for r in bad.collect()) == [
        (3, "http_error"), (4, "empty"), (5, "unknown_layout"), (6, "timeout"), (7, "no_listings")]
    passed = snapshots.read_latest(spark, f"{scratch}/passed")
    assert sorted(set(r.page_id for r in passed.collect())) == [1, 2]


def test_very_many_selectors_find_the_same(spark):
    pages = pages_frame(spark, [(1, 9, "a", 2, "u-a2", T0, 200, PAGE_A), (2, 9, "b", 1, "u-b1", T0, 200, PAGE_B)])
    selectors = spark.createDataFrame(SELECTORS, SHOP_SELECTORS)
    others = spark.range(100, M.MAX_BROADCAST_SELECTORS + 200).selectExpr(
        "id selector_id", "'a' layout", "'name' field", "'span' tag", "concat('other', id) class_attr")
    want = sorted(map(tuple, M.scan_elements(pages, selectors).collect()), key=str)
    got = sorted(map(tuple, M.scan_elements(pages, selectors.unionByName(others)).collect()), key=str)
    assert got == want and want


def test_a_page_stored_many_times_is_parsed_once_per_task(spark):
    copies = [(1, 9, "a", 2, "u-a2", T0, 200, PAGE_A)] * 300 + [(2, 9, "b", 1, "u-b1", T0, 200, PAGE_B)]
    pages = pages_frame(spark, copies).coalesce(2)
    selectors = spark.createDataFrame(SELECTORS, SHOP_SELECTORS)
    scanned = M.scan_elements(pages, selectors, L.TEXT_FIELDS)
    per_page = {r.page_id: r["count"] for r in scanned.groupBy("page_id").count().collect()}
    # Page 1 has 7 matches; at most one copy per task reaches the shuffle.
    tasks = max(pages.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    assert per_page[1] % 7 == 0 and per_page[1] <= 7 * tasks
    rows = H.harvest_rows(pages, selectors)
    assert rows.filter("page_id = 1").count() == 3


def test_pages_are_parsed_a_piece_at_a_time(monkeypatch):
    # Made-up pages: a batch is cut by its HTML, so a worker never holds all of a batch's pages as objects.
    monkeypatch.setattr(M, "PIECE_BYTES", 20)
    selectors = [[{"selector_id": 1, "field": "name", "tag": "b", "class_attr": "t"}]] * 4
    batch = pa.RecordBatch.from_pydict({
        "page_id": [1, 2, 3, 4], "layout": ["a"] * 4, "url": ["u"] * 4, "fetched_at": [T0] * 4,
        "html": ["<b class=t>x</b>", None, "<b class=t>long enough</b>", "<b class=t>y</b>"], "selectors": selectors})
    for scan in (M._scan_batches, lambda b: M._slot_batches(b, ("name",), "name")):
        found = list(scan(iter([batch])))
        assert [b.column("page_id").to_pylist() for b in found] == [[1], [3], [4]]


def test_listing_rows_are_made_without_sorting_pages(spark):
    rows = H.harvest_rows(sample_pages(spark), spark.createDataFrame(SELECTORS, SHOP_SELECTORS))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan


def test_more_parsing_tasks_share_their_pages_among_more_partitions(spark):
    selectors = spark.createDataFrame(SELECTORS, SHOP_SELECTORS)
    for tasks in (10, 20):
        pages = sample_pages(spark).repartition(tasks)
        for found in (M.page_slots(pages, selectors, L.TEXT_FIELDS), M.page_elements(pages, selectors)):
            assert found.rdd.getNumPartitions() == M.PARTITIONS_PER_TASK * tasks
