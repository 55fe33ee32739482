"""Refetch handling: upserts keep the latest usable fetch, resumed harvests neither lose nor repeat rows."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from frames import assert_same
from shelfscan.plans import harvest as H
from shelfscan.plans import recrawl as RC
from shelfscan.sources.tables import read_search_pages, read_selectors


def test_merge_keeps_latest_fetch_whatever_the_arrival_order(spark, sf001, scratch):
    pages = read_search_pages(spark, sf001)
    selectors = read_selectors(spark, sf001)
    one_go = RC.run_merge_recrawl(spark, pages, selectors, os.path.join(scratch, "one"))
    # Apply the newest fetches first and the older ones afterwards, as late rows would arrive.
    cut = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    root = os.path.join(scratch, "two")
    RC.run_merge_recrawl(spark, pages.filter(F.col("fetched_at") >= cut), selectors, root)
    late = RC.run_merge_recrawl(spark, pages.filter(F.col("fetched_at") < cut), selectors, root)
    assert_same(late, one_go.toPandas())
    rerun = RC.run_merge_recrawl(spark, pages, selectors, root)
    assert_same(rerun, one_go.toPandas())
    chosen = one_go.select("url", "page_id").distinct()
    assert chosen.groupBy("url").count().filter(F.col("count") > 1).count() == 0


def test_resumed_harvest_equals_one_harvest(spark, sf001, scratch):
    pages = read_search_pages(spark, sf001)
    selectors = read_selectors(spark, sf001)
    want = H.harvest_rows(pages, selectors).toPandas()
    first_half = pages.filter(F.col("page_id") % 2 == 0)
    RC.run_resumable_harvest(spark, first_half, selectors, scratch)
    # A run that stopped before committing leaves an incomplete folder behind.
    os.makedirs(os.path.join(scratch, "runs", "0000000002-000"))
    done = RC.run_resumable_harvest(spark, pages, selectors, scratch)
    assert_same(done, want)
    again = RC.run_resumable_harvest(spark, pages, selectors, scratch)
    assert_same(again, want)


def _number(text):
    if text is None:
        return None
    text = text.replace(",", "")
    return float(text.strip()) if re.fullmatch(r"\s*[+-]?[0-9]+(\.[0-9]*)?\s*", text) else None


def test_price_changes_equal_a_brute_force(spark, sf001):
    pages = read_search_pages(spark, sf001)
    selectors = read_selectors(spark, sf001)
    fetches = {}
    for m in RC.usable_fetches(pages).collect():
        fetches.setdefault(m.url, []).append((m.fetched_at, m.page_id))
    first_price = {}
    for r in sorted(H.harvest_rows(pages, selectors).collect(), key=lambda r: r.slot):
        if r.name is not None:
            first_price.setdefault((r.page_id, r.name), r.price)
    want = set()
    for url, seen in fetches.items():
        if len(seen) < 2:
            continue
        (_, new_id), (_, old_id) = sorted(seen, reverse=True)[:2]
        for (page_id, name), price in first_price.items():
            if page_id == old_id and (new_id, name) in first_price:
                old, new = _number(price), _number(first_price[(new_id, name)])
                if old is not None and new is not None and old != new:
                    want.add((url, name, old_id, new_id, old, new))
    got = {tuple(r) for r in RC.price_changes_on_refetch(spark, sf001).collect()}
    assert got == want and len(got) > 0
