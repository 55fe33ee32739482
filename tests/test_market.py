"""Catalogue and brand report against SQL that compares every row; fair prices against one dense least-squares fit."""

from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import pytest

from frames import assert_same
from shelfscan.operators import market as M
from shelfscan.plans import market as P

LISTINGS = ("url string, slot int, layout string, name string, model string, price double, rating double, "
            "ram_gb double, storage_gb double")


def by_sql(sql, listings):
    con = duckdb.connect()
    con.register("listings", listings.toPandas())
    return con.execute(sql).df()


def made_up(spark, count, seed=3):
    """Made-up listings with a hot title, few sizes, missing values and names of odd white space."""
    rng = random.Random(seed)
    names = ["Okapi M1 (red)"] * 5 + ["okapi  M2", " Tapir X", "Tapir X", "ÉLAN 5", "Lone", "", None]
    rows = []
    for i in range(count):
        name = rng.choice(names)
        model = name and name.split("(")[0].strip().lower()
        rows.append((f"u{i // 7}", i % 7, rng.choice("ab"), name, model, rng.choice([None, 0.0, 9999.0, 10000.0, 25000.5, 40000.0]),
                     rng.choice([None, 3.5, 4.2]), rng.choice([None, 4.0, 6.0, 8.0]), rng.choice([None, 64.0, 128.0])))
    return spark.createDataFrame(rows, LISTINGS)


def dense_fit(rows):
    """Expected prices by one dummy column per brand, RAM and storage value."""
    keys = [[("b", r.brand), ("r", r.ram_gb), ("s", r.storage_gb)] for r in rows]
    columns = sorted({k for row in keys for k in row})
    x = np.array([[c in row for c in columns] for row in keys], dtype=float)
    y = np.log([r.price for r in rows])
    return np.exp(x @ np.linalg.lstsq(x, y)[0])


def check_fair_prices(listings):
    rows = listings.where("price > 0").dropna(subset=["ram_gb", "storage_gb"]).withColumn("brand", M.brand()).collect()
    want = {(r.url, r.slot): (r.brand, r.price, e) for r, e in zip(rows, dense_fit(rows), strict=True)}
    got = M.fair_prices(listings).collect()
    assert len(got) == len(want) > 0
    for r in got:
        name, price, expected = want[r.url, r.slot]
        assert (r.brand, r.price) == (name, price) and r.expected_price == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    listings = P.listings_on_sale(spark, tables).cache()
    assert_same(P.phone_catalogue(spark, tables), by_sql(P.CATALOGUE_SQL, listings))
    assert_same(P.brand_market_report(spark, tables), by_sql(P.BRAND_REPORT_SQL, listings))
    check_fair_prices(listings)


@pytest.mark.parametrize("count", [9, 60, 900])
def test_made_up_listings(spark, count):
    listings = made_up(spark, count).cache()
    assert_same(M.catalogue(listings), by_sql(P.CATALOGUE_SQL, listings))
    assert_same(M.brand_report(listings), by_sql(P.BRAND_REPORT_SQL, listings))
    check_fair_prices(listings)


def test_a_brand_of_its_own_keeps_its_price(spark):
    rows = [("u", 0, "a", "Solo 1", "solo 1", 7000.0, None, 3.0, 32.0), ("u", 1, "a", "Duo 1", "duo 1", 9000.0, None, 4.0, 64.0),
            ("u", 2, "a", "Duo 2", "duo 2", 4000.0, None, 4.0, 64.0)]
    got = {r.slot: r.expected_price for r in M.fair_prices(spark.createDataFrame(rows, LISTINGS)).collect()}
    assert got == {0: pytest.approx(7000), 1: pytest.approx(6000), 2: pytest.approx(6000)}


def test_fair_prices_are_sent_to_the_listings(spark, scratch):
    made_up(spark, 900).write.parquet(f"{scratch}/listings")
    plan = M.fair_prices(spark.read.parquet(f"{scratch}/listings"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Join \[brand#\d+, .*BuildLeft", plan)


def test_nothing_on_sale(spark):
    empty = spark.createDataFrame([], LISTINGS)
    assert M.catalogue(empty).count() == M.brand_report(empty).count() == M.fair_prices(empty).count() == 0
