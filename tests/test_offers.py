"""Recommendations and best-value phones against SQL that compares every pair."""

from __future__ import annotations

import random

import duckdb
import pytest

from frames import assert_same
from shelfscan.operators import offers as O
from shelfscan.plans import offers as P
from shelfscan.plans.listings import parse_requests


def by_sql(sql, **frames):
    con = duckdb.connect()
    for name, df in frames.items():
        con.register(name, df.toPandas())
    return con.execute(sql).df()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    offers = P.offers_on_sale(spark, tables).cache()
    assert_same(P.recommend_phones(spark, tables), by_sql(P.BEST_FIVE_OFFERS_SQL, offers=offers, requests=parse_requests(spark, tables).drop("requested_at")))
    assert_same(P.best_value_phones(spark, tables), by_sql(P.UNBEATEN_OFFERS_SQL, offers=offers))


def test_many_ties(spark):
    # Made-up offers with few different values, so that names, prices and ratings tie all the time.
    rng = random.Random(6)
    rows = [(f"u{rng.randrange(40)}é"[: rng.choice([2, 3, 4])], slot, rng.choice("abcdefgh"), float(rng.randrange(1, 12)), rng.randrange(30, 50) / 10,
             float(rng.choice([4, 6, 8])), float(rng.choice([64, 128]))) for slot in range(700)]
    offers = spark.createDataFrame(rows, "url string, slot int, name string, price double, rating double, ram_gb double, storage_gb double").repartition(5)
    asked = [(i, rng.choice([None, 0.5, *map(float, range(1, 13))]), rng.choice([0.0, 4.0, 5.0, 8.0, 9.0]), rng.choice([64.0, 100.0, 128.0])) for i in range(300)]
    requests = spark.createDataFrame(asked, "request_id long, price double, ram_gb double, storage_gb double")
    assert_same(O.recommend(offers, requests), by_sql(P.BEST_FIVE_OFFERS_SQL, offers=offers, requests=requests))
    assert_same(O.best_value(offers), by_sql(P.UNBEATEN_OFFERS_SQL, offers=offers))


def test_nothing_on_sale(spark):
    offers = spark.createDataFrame([], "url string, slot int, name string, price double, rating double, ram_gb double, storage_gb double")
    requests = spark.createDataFrame([(1, 9.0, 4.0, 64.0)], "request_id long, price double, ram_gb double, storage_gb double")
    assert O.recommend(offers, requests).count() == 0 and O.best_value(offers).count() == 0
