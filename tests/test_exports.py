"""Traced prices, recovered specs and misplaced prices of exported listings."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from frames import assert_same, duckdb_frame
from shelfscan.plans import exports as X
from shelfscan.plans.recrawl import harvest_with_time, parsed_price
from shelfscan.functions.text import parse_price
from shelfscan.sources.tables import read_export, read_search_pages, read_selectors


def traced_by_sql(export, listings):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("exported", export.select("*", parse_price("prices").alias("price")).toPandas())
    con.register("sightings", listings.withColumn("price", parsed_price()).toPandas())
    return con.execute(X.LAST_PAGE_BEFORE_EXPORT_SQL).df()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_traced_prices_match_sql(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    listings = harvest_with_time(read_search_pages(spark, tables), read_selectors(spark, tables))
    assert_same(X.trace_export_prices(spark, tables), traced_by_sql(read_export(spark, tables), listings))


def test_traced_prices_over_many_exports(spark):
    # Made-up rows: several exports within an hour, pages fetched at the very moment of an export, one frequent title.
    rng = random.Random(4)
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    moments = [start + dt.timedelta(minutes=rng.choice([1, 20, 61]) * k) for k in range(40)]
    names = ["hot"] * 6 + ["b", "c ", "c", None]
    export = spark.createDataFrame([(i, rng.choice(moments), rng.choice(names), rng.choice(["1,000", "900", "x", None])) for i in range(600)],
                                   "row_id long, exported_at timestamp, mobile_name string, prices string")
    pages = [(p, rng.choice(moments[3:]) + dt.timedelta(seconds=rng.choice([0, 0, 7]))) for p in range(80)]
    listings = spark.createDataFrame([(p, slot, t, rng.choice(names), rng.choice(["1,000", "900", None])) for p, t in pages for slot in range(3)],
                                     "page_id long, slot int, fetched_at timestamp, name string, price string")
    assert_same(X.trace_prices(export, listings), traced_by_sql(export, listings))


@pytest.mark.parametrize("query,sql", [(X.recover_missing_specs, X.RECOVERED_SPECS_SQL), (X.misplaced_listings, X.MISPLACED_LISTINGS_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    assert_same(query(spark, tables), duckdb_frame(tables, sql))


def test_specs_come_from_the_first_source_that_has_them(spark):
    rows = [(1, "P (6GB RAM, 64GB Storage)", "8", None), (2, "P (6GB RAM, 64GB Storage)", "0", " 128 "), (3, "Q GB RAM 4GB RAM", "NA", None),
            (4, "Q GB RAM 4GB RAM", "12", None), (5, "Q GB RAM 4GB RAM", "3", None), (6, None, None, "x"), (7, "R 99999999999GB RAM", None, None)]
    got = X.recover_specs(spark.createDataFrame(rows, "row_id long, mobile_name string, ram_spec string, storage_spec string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 8, "own", 64, "title"), (2, 6, "title", 128, "own"), (3, 3, "peers", None, "none"), (4, 12, "own", None, "none"),
        (5, 3, "own", None, "none"), (6, None, "none", None, "none"), (7, None, "none", None, "none")]
