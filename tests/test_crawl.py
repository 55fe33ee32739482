"""Crawl bookkeeping on hand-built targets and fetches (made up for the test)."""

from __future__ import annotations

import datetime as dt

from shelfscan.operators import crawl as C
from shelfscan.schemas import CRAWL_TARGETS, SEARCH_PAGES

T = dt.datetime(2026, 6, 10, 8, 0)
BASE = "https://shop.example/s?page="


def targets(spark):
    return spark.createDataFrame([
        (1, "a", BASE, 2, 4),          # pages 2 and 3
        (2, "a", BASE, 3, 5),          # the same base url again: pages 3 and 4
        (3, "b", "https://b.example/p=", 1, None),  # end unknown: nothing
        (4, "b", "https://b.example/q=", 5, 5),     # empty range: nothing
    ], CRAWL_TARGETS)


def fetches(spark):
    ok = "<html><body>x</body></html>"
    return spark.createDataFrame([
        (10, 1, "a", 2, BASE + "2", T, 200, ok),
        (10, 1, "a", 2, BASE + "2", T, 200, ok),                        # stored twice
        (11, 1, "a", 3, BASE + "3", T, 503, "busy"),
        (12, 1, "a", 3, BASE + "3", T - dt.timedelta(days=2), 200, ok),  # late, older usable fetch
        (13, 2, "a", 4, BASE + "4", T, None, None),                      # time-out
        (14, 2, "a", 4, BASE + "4", T + dt.timedelta(hours=1), 200, ""), # empty body
        (15, 1, "a", 9, BASE + "9", T, 200, ok),                         # outside every range
    ], SEARCH_PAGES)


def test_manifest_lists_each_target_page(spark):
    got = sorted(tuple(r) for r in C.page_manifest(targets(spark)).collect())
    assert got == [(1, "a", 2, BASE + "2"), (1, "a", 3, BASE + "3"), (2, "a", 3, BASE + "3"), (2, "a", 4, BASE + "4")]


def test_page_scan_keeps_manifest_fetches_once(spark):
    got = sorted(r.page_id for r in C.page_scan(fetches(spark), C.page_manifest(targets(spark))).collect())
    assert got == [10, 11, 12, 13, 14]


def test_latest_usable_fetch_ignores_arrival_order(spark):
    got = {r.url: (r.page_id, r.n_fetches, r.n_usable) for r in C.latest_page_fetch(C.fetch_meta(fetches(spark))).collect()}
    assert got == {BASE + "2": (10, 1, 1), BASE + "3": (12, 2, 1), BASE + "9": (15, 1, 1)}


def test_gaps_and_progress(spark):
    meta = C.fetch_meta(fetches(spark))
    manifest = C.page_manifest(targets(spark))
    gaps = sorted(tuple(r) for r in C.crawl_gaps(manifest, meta).collect())
    assert gaps == [(2, 4, BASE + "4", 2, 200)]
    progress = {r.target_id: (r.n_pages, r.n_fetched, r.n_usable, r.n_missing, r.done_share)
                for r in C.crawl_target_progress(targets(spark), manifest, meta).collect()}
    assert progress == {1: (2, 2, 2, 0, 1.0), 2: (2, 2, 1, 1, 0.5), 3: (0, 0, 0, 0, None), 4: (0, 0, 0, 0, None)}


def test_manifest_for_one_listing(spark):
    got = [tuple(r) for r in C.manifest_for(spark, "b", "https://b.example/s?page=", 2, 5).orderBy("page_no").collect()]
    assert got == [(0, "b", p, f"https://b.example/s?page={p}") for p in (2, 3, 4)]
