"""The rating model: split, features, fit, metrics and scoring."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from shelfscan.operators import clean as CL
from shelfscan.operators import model as MD
from shelfscan.plans import listings as LS
from shelfscan.plans import rating as R
from shelfscan.streaming.jobs import stream_score_requests


def test_split_is_disjoint_complete_and_partition_free(spark, sf001):
    rows = CL.trainable(LS.cleaned(spark, sf001))
    a = MD.train_test_split(rows.repartition(2)).select("row_id", "split")
    b = MD.train_test_split(rows.repartition(13)).select("row_id", "split")
    assert a.count() == rows.count() == a.select("row_id").distinct().count()
    assert a.exceptAll(b).count() == 0
    share = a.filter(F.col("split") == "train").count() / a.count()
    assert 0.6 < share < 0.8


def test_dedup_is_idempotent(spark, sf001):
    once = LS.cleaned(spark, sf001)
    twice = CL.dedup_listings(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_report_beats_the_mean_and_is_repeatable(spark, sf001, scratch):
    export = os.path.join(sf001, "listing_export.parquet")
    first = R.run_rating_report(spark, export, os.path.join(scratch, "one")).first()
    again = R.run_rating_report(spark, export, os.path.join(scratch, "two")).first()
    assert first == again
    scored = spark.read.parquet(os.path.join(R.latest_report(spark, os.path.join(scratch, "one")), "predictions"))
    train = scored.filter(F.col("split") == "train")
    test = scored.filter(F.col("split") == "test")
    mean = train.agg(F.avg("rating")).first()[0]
    lo, hi = train.agg(F.min("rating"), F.max("rating")).first()
    baseline = math.sqrt(test.agg(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).first()[0])
    assert first.n_train >= 500 and first.rmse < baseline and first.r2 > 0
    assert test.filter((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    rmse = RegressionEvaluator(labelCol="rating", metricName="rmse").evaluate(test)
    r2 = RegressionEvaluator(labelCol="rating", metricName="r2").evaluate(test)
    assert math.isclose(first.rmse, rmse, rel_tol=1e-9) and math.isclose(first.r2, r2, rel_tol=1e-9)


def test_importances_sum_to_one(spark, sf001):
    got = {r.feature: r.importance for r in R.forest_fit(spark, sf001).collect()}
    assert set(got) == {"price", "ram_gb", "storage_gb"}
    assert all(v >= 0 for v in got.values()) and math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_scoring_loads_the_saved_model_and_is_consistent(spark, sf001):
    scores = R.score_requests(spark, sf001)
    parsed = LS.parse_requests(spark, sf001).filter(
        F.col("price").isNotNull() & F.col("ram_gb").isNotNull() & F.col("storage_gb").isNotNull())
    assert scores.count() == parsed.count()
    per_input = scores.groupBy("price", "ram_gb", "storage_gb").agg(F.countDistinct("prediction").alias("k"))
    assert per_input.filter(F.col("k") > 1).count() == 0


def test_segment_scores(spark, sf001):
    got = R.score_requests_by_segment(spark, sf001)
    assert got.filter((F.col("segment") == "none") & F.col("prediction").isNotNull()).count() == 0
    assert got.filter((F.col("segment") != "none") & F.col("prediction").isNull()).count() == 0


def test_empty_fit_is_an_error(spark):
    empty = spark.createDataFrame([], "row_id long, price double, ram_gb int, storage_gb int, rating double")
    with pytest.raises(ValueError):
        MD.forest_fit(empty)


def test_constant_label_has_null_r2(spark):
    preds = spark.createDataFrame([(1, 4.0, 3.9), (2, 4.0, 4.2)], "row_id long, rating double, prediction double")
    assert MD.eval_r2(preds).first().r2 is None
    assert MD.eval_rmse(spark.createDataFrame([], "rating double, prediction double")).first().rmse is None


def test_cv_tuning_chooses_one_point(spark, sf0001):
    got = R.forest_cv_tuning(spark, sf0001).collect()
    assert len(got) == 4 and sum(r.chosen for r in got) == 1
    best = min(got, key=lambda r: (r.mean_rmse, r.num_trees, r.max_depth))
    assert best.chosen


def test_unbagged_deep_forest_predicts_each_configurations_training_mean(spark, sf001):
    """With no bootstrap, every feature tried and enough depth, each leaf holds one (RAM,
    storage) combination, so predictions equal that combination's mean training rating."""
    rows = LS.split_rows(spark, sf001)
    train = rows.filter(F.col("split") == "train")
    model = MD.forest_fit(train, ("ram_gb", "storage_gb"), numTrees=3, maxDepth=10,
                          bootstrap=False, featureSubsetStrategy="all")
    got = {(r.ram_gb, r.storage_gb): r.prediction for r in
           model.transform(train).select("ram_gb", "storage_gb", "prediction").distinct().collect()}
    want = {(r.ram_gb, r.storage_gb): r.mean_rating for r in LS.spec_rating_means(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_predictions_follow_a_changed_export(spark, sf0001, scratch):
    path = f"{scratch}/listing_export.parquet"
    export = spark.read.parquet(f"{sf0001}/listing_export.parquet")
    export.write.parquet(path)
    before = R.forest_predict(spark, scratch).count()
    export.where("row_id % 2 = 0").write.mode("overwrite").parquet(path)
    assert 0 < R.forest_predict(spark, scratch).count() < before


def test_models_are_compared_on_the_same_test_rows_and_the_best_is_saved(spark, sf001):
    got = {r.model: r for r in R.compare_rating_models(spark, sf001).collect()}
    rows = LS.split_rows(spark, sf001)
    ratings = {s: np.array([r.rating for r in rows.where(F.col("split") == s).collect()]) for s in ("train", "test")}
    assert set(got) == {"mean", "linear", "forest", "boosted"} and {r.n_test for r in got.values()} == {len(ratings["test"])}
    assert math.isclose(got["mean"].rmse, np.sqrt(((ratings["test"] - ratings["train"].mean()) ** 2).mean()), rel_tol=1e-9)
    assert math.isclose(got["forest"].rmse, R.eval_rmse(spark, sf001).first().rmse, rel_tol=1e-9)
    data = {s: np.array([(1, r.price, r.ram_gb, r.storage_gb) for r in rows.where(F.col("split") == s).collect()], dtype=float) for s in ratings}
    weights = np.linalg.lstsq(data["train"], ratings["train"], rcond=None)[0]
    assert math.isclose(got["linear"].rmse, np.sqrt(((data["test"] @ weights - ratings["test"]) ** 2).mean()), rel_tol=1e-6)
    assert max(got["forest"].rmse, got["boosted"].rmse) < got["mean"].rmse
    assert [m for m, r in got.items() if r.chosen] == [min(got, key=lambda m: (got[m].rmse, m))]
    scored = R.load_chosen_model(spark, sf001).transform(rows.where("split = 'test'"))
    assert math.isclose(MD.eval_rmse(scored).first().rmse, min(r.rmse for r in got.values()), rel_tol=1e-9)


def test_without_test_rows_the_forest_is_chosen(spark):
    rows = spark.createDataFrame([(i, 100.0 * i, 4, 64, 4.0 + i % 2) for i in range(20)], "row_id long, price double, ram_gb int, storage_gb int, rating double")
    compared = MD.compare_models(MD.fit_candidates(rows, MD.forest_fit(rows)), rows.limit(0)).collect()
    assert [(r.model, r.rmse, r.r2) for r in compared if r.chosen] == [("forest", None, None)]


def test_training_partitions_follow_the_rows(spark):
    assert MD.train_partitions(spark.range(1000)) == 16
    assert MD.train_partitions(spark.range(5_000_001)) == 21


def test_streamed_scores_follow_a_changed_export(spark, sf0001, scratch):
    export = spark.read.parquet(f"{sf0001}/listing_export.parquet")
    spark.read.parquet(f"{sf0001}/rating_requests.parquet").write.parquet(f"{scratch}/rating_requests.parquet")
    for rows in (export, export.where("row_id % 2 = 0")):
        rows.write.mode("overwrite").parquet(f"{scratch}/listing_export.parquet")
        assert sorted(stream_score_requests(spark, scratch).collect()) == sorted(R.score_requests(spark, scratch).collect())
