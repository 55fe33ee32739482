"""Drift, selector health, page yield and the search for selectors, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest

from shelfscan.functions.markup import count_kinds
from shelfscan.operators.drift import daily_distance
from shelfscan.plans import harvest as H
from shelfscan.plans import listings as LS
from shelfscan.plans import watch as W
from shelfscan.plans.recrawl import harvest_with_time, usable_fetches
from shelfscan.sources.tables import read_export, read_search_pages, read_selectors


def drift_by_comparison(rows, trained, features):
    """The distance at every value of either side."""
    result = {}
    for day in {r["day"] for r in rows}:
        for f in features:
            own = [r[f] for r in rows if r["day"] == day and r[f] is not None]
            base = [t[f] for t in trained]
            gaps = [abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in base) / len(base)) for x in {*own, *base}] if own else [None]
            result[day, f] = len(own), sum(v < min(base) or v > max(base) for v in own), max(gaps)
    return result


def measured(df):
    return {(r.day, r.feature): (r.n, r.n_outside, r.distance if r.distance is None else pytest.approx(r.distance)) for r in df.collect()}


def test_drift_matches_the_comparison_at_every_value(spark):
    rng = random.Random(9)
    days = [dt.date(2026, 6, d) for d in (1, 2, 5)]
    rows = [{"day": rng.choice(days), "a": rng.choice([None, -5.0, rng.uniform(0, 9000)]), "b": rng.choice([4, 6, 8])} for _ in range(200)]
    rows.append({"day": dt.date(2026, 6, 9), "a": None, "b": 6})
    trained = [{"a": float(rng.randrange(10, 6000)), "b": rng.choice([4, 6])} for _ in range(150)]
    got = measured(daily_distance(spark.createDataFrame(rows, "day date, a double, b int"), spark.createDataFrame(trained, "a double, b int"), ("a", "b")))
    assert got == drift_by_comparison(rows, trained, ("a", "b"))


def test_drift_of_stored_requests(spark, sf001):
    requests = [r.asDict() | {"day": r.requested_at.date()} for r in LS.parse_requests(spark, sf001).collect()]
    trained = [r.asDict() for r in LS.split_rows(spark, sf001).where("split = 'train'").collect()]
    assert measured(W.request_drift(spark, sf001)) == drift_by_comparison(requests, trained, ("price", "ram_gb", "storage_gb"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_selector_health(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    selectors = read_selectors(spark, tables).collect()
    page_days, matches = defaultdict(set), defaultdict(lambda: defaultdict(int))
    days = {p.page_id: (p.layout, p.fetched_at.date()) for p in read_search_pages(spark, tables).where("http_status = 200 AND length(html) > 0").collect()}
    for page_id, at in days.items():
        page_days[at].add(page_id)
    for m in H.html_select_all(spark, tables).collect():
        matches[m.selector_id, days[m.page_id][1]][m.page_id] += 1
    expected = set()
    for s in selectors:
        seen = False
        for layout, day in sorted(page_days, key=str):
            if layout == s.layout:
                own = matches[s.selector_id, day]
                seen = seen or bool(own)
                expected.add((s.selector_id, day, len(page_days[layout, day]), len(own), sum(own.values()), seen and not own))
    assert {tuple(r) for r in W.selector_health(spark, tables).collect()} == expected and expected


def test_a_selector_stops_and_matches_again(spark):
    bodies = ["<b class='x'>1</b>", "<i>0</i>", "<i>0</i>", "<b class='x'>1</b><b class='x'>2</b>"]
    pages = [(k, "n", f"u{k}", dt.datetime(2026, 6, 1 + k, 12), 200, html) for k, html in enumerate(bodies)]
    df = spark.createDataFrame(pages, "page_id long, layout string, url string, fetched_at timestamp, http_status int, html string").selectExpr("*", "page_id AS page_no")
    selectors = spark.createDataFrame([(1, "n", "name", "b", "x"), (2, "n", "price", "u", "x")], "selector_id long, layout string, field string, tag string, class_attr string")
    got = W.daily_selector_matches(df, selectors).orderBy("selector_id", "day").collect()
    assert [r.stopped for r in got] == [False, True, True, False] + [False] * 4
    assert [r.n_elements for r in got][:4] == [1, 0, 0, 2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_yield(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    pages = read_search_pages(spark, tables)
    place = {p.page_id: (p.target_id, p.page_no) for p in pages.select("page_id", "target_id", "page_no").collect()}
    latest, names = {}, defaultdict(set)
    for f in usable_fetches(pages).collect():
        latest[f.url] = max(latest.get(f.url, (dt.datetime.min, 0)), (f.fetched_at, f.page_id))
    for row in H.harvest_rows(pages, read_selectors(spark, tables)).collect():
        names[row.page_id].add(row["name"])
    first = {}
    for _, page_id in latest.values():
        target, number = place[page_id]
        for name in names[page_id]:
            first[target, name] = min(first.get((target, name), number), number)
    expected = {(url, *place[p], len(names[p]), sum(first[place[p][0], name] == place[p][1] for name in names[p])) for url, (_, p) in latest.items()}
    assert {tuple(r) for r in W.page_yield(spark, tables).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_index(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    seen = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for r in harvest_with_time(read_search_pages(spark, tables), read_selectors(spark, tables)).collect():
        text = (r.price or "").replace(",", "").strip()
        if re.fullmatch(r"[0-9]+\.?[0-9]*", text) and float(text) > 0:
            seen[r.layout][r.fetched_at.date()][r["name"]].append(float(text))
    expected = {}
    for layout, days in seen.items():
        index, previous = 100.0, {}
        for day in sorted(days):
            prices = {name: math.prod(p ** (1 / len(own)) for p in own) for name, own in days[day].items()}
            both = prices.keys() & previous.keys()
            change = math.prod((prices[n] / previous[n]) ** (1 / len(both)) for n in both)
            index *= change
            expected[layout, day] = (len(prices), len(both), pytest.approx(change), pytest.approx(index))
            previous = prices
    assert {(r.layout, r.day): tuple(r)[2:] for r in W.shop_price_index(spark, tables).collect()} == expected and len(expected) > 10


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_find_selectors(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd

    def model(text):
        return re.split(r"[(|]", text)[0].strip().lower()

    known = {model(r.mobile_name) for r in read_export(spark, tables).where("mobile_name IS NOT NULL").collect()} - {""}
    price = re.compile(r"\s*(₹|â‚¹|Rs\.)?\s*(?=[\d,]*\d)(?=[\d,]*,)[0-9,]+\s*")
    pages = {p.page_id: p for p in read_search_pages(spark, tables).where("http_status = 200 AND length(html) > 0").collect()}
    counts = defaultdict(lambda: [0, 0, 0, set()])
    for page in pages.values():
        for (tag, value, text), n in count_kinds(page.html).items():
            entry = counts[page.layout, tag, value]
            entry[0] += n
            if text is not None:
                hits = n * (model(text) in known), n * bool(price.fullmatch(text))
                entry[1] += hits[0]
                entry[2] += hits[1]
                if any(hits):
                    entry[3].add(page.page_id)
    expected = {(*kind, *entry[:3], len(entry[3])) for kind, entry in counts.items() if entry[3]}
    got = {tuple(r) for r in W.find_selectors(spark, tables).collect()}
    assert got == expected and {r[0] for r in got} >= {"a", "b"}


def test_every_kind_of_element_is_counted():
    found = count_kinds('<div class="a b">x<p>hi<br>there<span>₹1,2</span><img class=q></div><B>t</B><script>1</script>')
    assert dict(found) == {("div", "a b", None): 1, ("p", "", None): 1, ("br", "", ""): 1, ("span", "", "₹1,2"): 1, ("img", "q", ""): 1,
                           ("b", "", "t"): 1, ("script", "", ""): 1}
