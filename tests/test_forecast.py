"""Backtests use earlier weeks only; predicted segments beat the commonest one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscan.operators import clean as CL
from shelfscan.operators import model as MD
from shelfscan.plans import listings as LS
from shelfscan.plans import rating as R
from shelfscan.plans import recrawl as RC
from shelfscan.sources.tables import read_search_pages, read_selectors

LISTINGS = "row_id long, name string, price double, rating double, ram_gb int, storage_gb int"


def test_backtest_of_stored_pages(spark, sf001):
    rows = R.backtest_rating_model(spark, sf001).collect()
    harvested = RC.harvest_with_time(read_search_pages(spark, sf001), read_selectors(spark, sf001))
    assert sum(r.n_test for r in rows) == CL.trainable(CL.clean_listings(R.harvest_as_export(harvested))).count()
    seen = 0
    for r in sorted(rows, key=lambda r: r.week):
        assert r.week.weekday() == 0 and r.n_train == seen and (r.rmse is None) == (r.mean_rmse is None) == (seen == 0)
        assert r.rmse is None or r.n_train < 500 or r.n_test < 100 or r.rmse < r.mean_rmse
        seen += r.n_test


def test_a_week_is_predicted_from_earlier_rows_alone(spark):
    # Made-up ratings: always 3 in the first week, 5 in the second and 4 in the third.
    weeks = {dt.date(2026, 6, 1): 3.0, dt.date(2026, 6, 8): 5.0, dt.date(2026, 6, 15): 4.0}
    rows = [(100 * w + i, week, 5000.0 + i, 4, 64, stars) for w, (week, stars) in enumerate(weeks.items()) for i in range(40)]
    found = MD.backtest(spark.createDataFrame(rows, "row_id long, week date, price double, ram_gb int, storage_gb int, rating double"))
    first, second, third = sorted(map(tuple, found.collect()))
    assert first == (dt.date(2026, 6, 1), 0, 40, None, None)
    assert second == (dt.date(2026, 6, 8), 40, 40, 2.0, 2.0)
    assert third[1:3] == (80, 40) and third[4] == pytest.approx(0) and third[3] > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predicted_segments_of_stored_exports(spark, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    rows = MD.train_test_split(LS.cleaned(spark, tables).where("name IS NOT NULL")).withColumn(
        "real", F.when(F.col("price").isNotNull(), CL.segment_name())).cache()
    found = R.predict_price_segments(spark, tables)
    both = rows.where("split = 'test' OR real IS NULL").join(found, "row_id", "full")
    train = {r["real"]: r["count"] for r in rows.where("split = 'train' AND real IS NOT NULL").groupBy("real").count().collect()}
    assert both.where("name IS NULL OR predicted IS NULL OR NOT (real <=> segment)").count() == 0
    assert {r.predicted for r in found.select("predicted").distinct().collect()} <= set(train)
    assert both.groupBy("name", "rating", "ram_gb", "storage_gb").agg(F.count_distinct("predicted").alias("n")).where("n > 1").count() == 0
    if sum(train.values()) >= 500:
        commonest = max(train, key=train.get)
        right, usual = found.where("segment IS NOT NULL").agg(F.count_if(F.expr("segment = predicted")), F.count_if(F.col("segment") == commonest)).first()
        assert right > usual


def test_a_single_segment_and_no_segment(spark, scratch):
    rows = [(i, name, price, None, 4, None) for i, (name, price) in enumerate([("", 50.0), ("Okapi M1", 60.0), ("x", None), ("Okapi", 70.0)] * 9)]
    found = R.predict_segments(spark.createDataFrame(rows, LISTINGS), f"{scratch}/one")
    assert {r.predicted for r in found.collect()} == {"budget"}
    with pytest.raises(ValueError, match="no training rows"):
        R.predict_segments(spark.createDataFrame([(1, "x", None, None, 4, None)], LISTINGS), f"{scratch}/none")
