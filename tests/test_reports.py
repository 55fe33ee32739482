"""Reports whose results are estimates or samples, checked against exact computations."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from shelfscan.operators import profile as P
from shelfscan.plans import listings as LS
from shelfscan.plans import matching as MT
from shelfscan.plans import recrawl as RC
from shelfscan.sources import csvfiles


def test_approx_distinct_titles_within_five_percent(spark, sf001):
    got = {r.export_id: r.approx_titles for r in LS.approx_distinct_titles(spark, sf001).collect()}
    exact = {r.export_id: r.n for r in LS.export(spark, sf001).groupBy("export_id").agg(
        F.countDistinct("mobile_name").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_price_quantiles_within_rank_tolerance(spark, sf001):
    prices = sorted(r.price for r in LS.cleaned(spark, sf001).filter(F.col("price").isNotNull()).collect())
    n = len(prices)
    for row in LS.approx_price_quantiles(spark, sf001).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, p in enumerate(prices) if p == row.price]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_quantiles_of_no_prices_are_null(spark):
    empty = spark.createDataFrame([(1, None)], "row_id long, price double")
    got = P.approx_price_quantiles(empty).collect()
    assert len(got) == 5 and all(r.price is None for r in got)


def test_sample_size_and_repeatability(spark, sf001):
    export = LS.export(spark, sf001)
    n = export.count()
    one = P.sample_rows(export.repartition(3))
    two = P.sample_rows(export.repartition(7))
    k = one.count()
    assert abs(k - n / 100) <= 4 * math.sqrt(n * 0.0099) + 1
    assert one.exceptAll(two).count() == 0 and one.select("row_id").distinct().count() == k


def test_csv_round_trip_keeps_awkward_texts(spark, scratch):
    # Titles made up for the test: quotes, commas, line breaks, spaces, Unicode.
    rows = [(0, '6.5" HD, Blue', "12,999", "4.3", "6", "128"),
            (1, " lead and trail ", "", None, "NA", "1"),
            (2, "two\nlines", "₹1,299", "8", None, None),
            (3, "Café Mocha X", "7,499.", " 4.3 ", "0", "64")]
    df = spark.createDataFrame(rows, LS.CSV_SCHEMA)
    path = f"{scratch}/csv"
    csvfiles.csv_sink(df, path, csvfiles.CSV_HEADERS)
    back = csvfiles.csv_scan(spark, path, LS.CSV_SCHEMA)
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)


def test_shop_comparison_counts_both_shops(spark, sf001):
    got = RC.shop_price_comparison(spark, sf001)
    assert got.filter((F.col("n_a") < 1) | (F.col("n_b") < 1)).count() == 0
    bad = got.filter(((F.col("cheaper") == "a") & (F.col("min_price_a") >= F.col("min_price_b")))
                     | ((F.col("cheaper") == "b") & (F.col("min_price_b") >= F.col("min_price_a"))))
    assert bad.count() == 0


def test_segment_counts_by_layout_has_six_rows(spark, sf001):
    got = RC.segment_counts_by_layout(spark, sf001).collect()
    assert sorted((r.layout, r.segment) for r in got) == sorted(
        (a, s) for a in ("a", "b") for s in ("budget", "mid", "none"))


def test_model_clusters_are_connected_components(spark):
    # Titles made up for the test.
    titles = spark.createDataFrame(
        [("Nuvora Z5 5G (Slate, 6GB RAM, 128GB Storage)",), ("Nuvora Z5 (Slate, 128 GB)",),
         ("NUVORA Z5 5G | Dual SIM",), ("Marlo C2 Pro+ (Black, 32 GB)",), ("Marlo C2 Pro Plus",),
         ("Okapi S38",)], "title string")
    labels = {r.title: r.label for r in MT.connected_titles(spark, MT.title_keys(titles)).collect()}
    groups = {}
    for title, label in labels.items():
        groups.setdefault(label, set()).add(title)
    assert sorted(len(g) for g in groups.values()) == [1, 1, 2, 2]
    assert labels["Nuvora Z5 (Slate, 128 GB)"] != labels["NUVORA Z5 5G | Dual SIM"]


def test_titles_one_letter_apart_are_linked(spark):
    # Titles made up for the test.  A whole line names one phone.
    phones = [["Okapi M24", "Okapii M24 (8GB RAM)", "Okappi m24", "Okpi  M24"], ["Okapi M24 5G", "Okapy M24 5G | blue"], ["Okapi M25"], ["Okapi M2 45G"],
              ["Tapir Prime G Pro+", "Tapir PrimeG ProPlus", "Tapor Prime G Pro Plus"], ["Tapir Prime E Pro+"], ["Tapir Prime G Pro"]]
    titles = spark.createDataFrame([(t,) for phone in phones for t in phone] + [("",), ("(x)",)], "title string")
    found = {}
    for r in MT.connected_titles(spark, MT.title_keys(titles)).collect():
        found.setdefault(r.label, set()).add(r.title)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, phones))


def test_price_history_equals_a_brute_force(spark, sf001):
    rows = RC.harvest_with_time(RC.read_search_pages(spark, sf001), RC.read_selectors(spark, sf001)).collect()
    want = {}
    for r in rows:
        if r.name is None or r.price is None:
            continue
        model = re.split(r"[(|]", r.name, maxsplit=1)[0].strip().lower()
        text = r.price.replace(",", "")
        if not model or not re.fullmatch(r"\s*[+-]?[0-9]+(\.[0-9]*)?\s*", text):
            continue
        key = (model, r.layout, r.fetched_at.date())
        low, n = want.get(key, (float("inf"), 0))
        want[key] = (min(low, float(text)), n + 1)
    got = {(r.model, r.layout, r.day): (r.min_price, r.n_listings)
           for r in RC.price_history_per_model(spark, sf001).collect()}
    assert got == want and len(got) > 0
