"""Train, evaluate, save and apply the rating forest.

A report job fits on the train split, saves the fitted pipeline (assembler and
forest together, so scoring can never feed features in the wrong order), then
scores the split rows once and computes sizes, RMSE and R squared in a single
aggregate.  Scoring jobs load the saved pipeline instead of retraining.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.operators import clean as CL
from shelfscan.operators import model as MD
from shelfscan.plans import harvest as H
from shelfscan.plans import listings as LS
from shelfscan.plans import recrawl as RC
from shelfscan.schemas import LISTING_EXPORT
from shelfscan.sources import snapshots
from shelfscan.sources.tables import read_requests, read_search_pages, read_selectors

REPORT_COLUMNS = ["n_train", "n_test", "rmse", "r2"]


def report_metrics(scored: DataFrame) -> DataFrame:
    """n_train, n_test, and the test RMSE and R squared, from split rows with predictions."""
    is_test = F.col("split") == "test"
    err = F.when(is_test, F.pow(F.col(MD.LABEL) - F.col("prediction"), 2))
    stats = scored.agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(is_test).cast("bigint").alias("n_test"),
        F.sqrt(F.avg(err)).alias("rmse"),
        F.sum(err).alias("sse"),
        F.var_pop(F.when(is_test, F.col(MD.LABEL))).alias("var_test"),
    )
    sst = F.col("var_test") * F.col("n_test")
    return stats.select(
        "n_train", "n_test", "rmse",
        F.when((F.col("n_test") > 0) & (sst > 0), F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )


# A report version is finished once its metrics are written (the last step).
REPORT_MARKER = "metrics/_SUCCESS"
# A choice between models is finished once its comparison is written.
CHOICE_MARKER = "comparison/_SUCCESS"


def _write_report(spark: SparkSession, listings: DataFrame, path: str, segment: str, features) -> None:
    rows_path = os.path.join(path, "split_rows")
    MD.train_test_split(CL.trainable(listings, segment)).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    model = MD.forest_fit(rows.filter(F.col("split") == "train"), features)
    model.save(os.path.join(path, "model"))
    scored_path = os.path.join(path, "predictions")
    model.transform(rows).select("row_id", "split", MD.LABEL, "prediction").write.parquet(scored_path)
    report_metrics(spark.read.parquet(scored_path)).write.parquet(os.path.join(path, "metrics"))


def train_and_report(spark: SparkSession, listings: DataFrame, output_dir: str,
                     segment: str = "budget", features=MD.FEATURES) -> DataFrame:
    """Fit on the segment's train split and publish a new report version under
    ``output_dir``: split rows, the saved model, predictions and the metrics row.
    Returns the metrics row."""
    path = snapshots.write_attempt(
        spark, output_dir, snapshots.next_version(spark, output_dir),
        lambda p: _write_report(spark, listings, p, segment, features), marker=REPORT_MARKER,
    )
    return spark.read.parquet(os.path.join(path, "metrics")).select(*REPORT_COLUMNS)


def latest_report(spark: SparkSession, output_dir: str) -> str:
    """The folder of the newest finished report under ``output_dir``."""
    return snapshots.latest_path(spark, output_dir, marker=REPORT_MARKER)


def run_rating_report(spark: SparkSession, export_path: str, output_dir: str,
                      segment: str = "budget", features=MD.FEATURES) -> DataFrame:
    """From an export location to a saved model and a metrics row under ``output_dir``."""
    raw = spark.read.schema(LISTING_EXPORT).parquet(export_path)
    return train_and_report(spark, CL.clean_listings(raw), output_dir, segment, features)


def export_state(spark: SparkSession, tables_dir: str) -> str:
    """Changes with the export's files.  It is part of the names of what is made from a model, so that nothing of an older one is taken up."""
    return snapshots.files_digest(spark, os.path.join(tables_dir, "listing_export.parquet"))


def _report_dir(spark, tables_dir, segment, features=MD.FEATURES) -> str:
    tag = "" if tuple(features) == tuple(MD.FEATURES) else "_label_feature"
    return workspace.job_dir(spark, tables_dir, f"{segment}_rating_report{tag}-{export_state(spark, tables_dir)}")


def _ensure_report(spark, tables_dir, segment="budget", features=MD.FEATURES) -> str:
    """The newest finished report of a segment, produced first if there is none yet."""
    out = _report_dir(spark, tables_dir, segment, features)
    if snapshots.latest(spark, out, marker=REPORT_MARKER) is None:
        run_rating_report(spark, os.path.join(tables_dir, "listing_export.parquet"), out,
                          segment, features)
    return latest_report(spark, out)


def load_model(spark: SparkSession, tables_dir: str, segment: str = "budget") -> PipelineModel:
    """The saved model of a segment, trained first if this dataset has none yet."""
    return PipelineModel.load(os.path.join(_ensure_report(spark, tables_dir, segment), "model"))


# -- entry points -----------------------------------------------------------------

def rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and evaluate the budget model from exported listings: sizes, RMSE, R squared."""
    return run_rating_report(spark, os.path.join(tables_dir, "listing_export.parquet"),
                             _report_dir(spark, tables_dir, "budget"))


def rating_report_label_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant with the rating label also among the features: a label leak, kept only so older
    reports built that way can be compared."""
    return run_rating_report(spark, os.path.join(tables_dir, "listing_export.parquet"),
                             _report_dir(spark, tables_dir, "budget", MD.FEATURES_WITH_LABEL),
                             "budget", MD.FEATURES_WITH_LABEL)


def mid_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same model and metrics on the mid price segment (its model is saved too)."""
    return run_rating_report(spark, os.path.join(tables_dir, "listing_export.parquet"),
                             _report_dir(spark, tables_dir, "mid"), "mid")


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit (and save) the budget forest; one row per feature with its importance."""
    out = _report_dir(spark, tables_dir, "budget")
    run_rating_report(spark, os.path.join(tables_dir, "listing_export.parquet"), out)
    model = PipelineModel.load(os.path.join(latest_report(spark, out), "model"))
    return MD.feature_importances(spark, model)


def forest_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the saved budget model for the held-out budget listings."""
    report = _ensure_report(spark, tables_dir, "budget")
    return spark.read.parquet(os.path.join(report, "predictions")).filter(
        F.col("split") == "test").select("row_id", MD.LABEL, "prediction")


def eval_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the budget model on its held-out listings."""
    return MD.eval_rmse(forest_predict(spark, tables_dir))


def eval_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of determination of the budget model on its held-out listings."""
    return MD.eval_r2(forest_predict(spark, tables_dir))


def score_frame(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Requests with all three inputs parsed, scored by ``model``."""
    return MD.score(model, LS.parse_requests_frame(requests)).select(
        "request_id", "price", "ram_gb", "storage_gb", "prediction"
    )


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every parseable request with the saved budget model; scores are written."""
    model = load_model(spark, tables_dir, "budget")
    out = workspace.job_dir(spark, tables_dir, "request_scores")
    return snapshots.publish(score_frame(model, read_requests(spark, tables_dir)), out)


def score_by_segment_frame(budget: PipelineModel, mid: PipelineModel, requests: DataFrame) -> DataFrame:
    """Requests scored by the model of their own price segment; 'none' gets null."""
    parsed = LS.parse_requests_frame(requests).filter(
        F.col("price").isNotNull() & F.col("ram_gb").isNotNull() & F.col("storage_gb").isNotNull()
    ).withColumn("segment", CL.segment_name(F.col("price")))
    cols = ["request_id", "segment", "prediction"]
    return (
        MD.score(budget, parsed.filter(F.col("segment") == "budget")).select(*cols)
        .unionByName(MD.score(mid, parsed.filter(F.col("segment") == "mid")).select(*cols))
        .unionByName(parsed.filter(F.col("segment") == "none").select(
            "request_id", "segment", F.lit(None).cast("double").alias("prediction")))
    )


def score_requests_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests with the saved model of their price segment; scores are published."""
    budget = load_model(spark, tables_dir, "budget")
    mid = load_model(spark, tables_dir, "mid")
    out = workspace.job_dir(spark, tables_dir, "request_scores_by_segment")
    return snapshots.publish(score_by_segment_frame(budget, mid, read_requests(spark, tables_dir)), out)


def forest_cv_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold cross-validation of tree count and depth on the budget train split."""
    train = LS.split_rows(spark, tables_dir).filter(F.col("split") == "train")
    results = MD.cv_tuning(train)
    best = min(results, key=lambda r: (r[1], r[0][0], r[0][1]))
    rows = [(int(t), int(d), float(m), (t, d) == best[0]) for (t, d), m in results]
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, mean_rmse double, chosen boolean"
    )


def _choose_model(spark: SparkSession, report: str, path: str) -> None:
    rows = spark.read.parquet(os.path.join(report, "split_rows"))
    models = MD.fit_candidates(rows.filter(F.col("split") == "train"), PipelineModel.load(os.path.join(report, "model")))
    compared = MD.compare_models(models, rows.filter(F.col("split") == "test"))
    models[compared.filter("chosen").first()["model"]].save(os.path.join(path, "model"))
    compared.write.parquet(os.path.join(path, "comparison"))


def compare_rating_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the budget forest with boosted trees, least squares and the plain mean on the same
    split, and save the best one for scoring jobs (``load_chosen_model``)."""
    report, root = _ensure_report(spark, tables_dir, "budget"), _choice_dir(spark, tables_dir)
    path = snapshots.write_attempt(spark, root, snapshots.next_version(spark, root),
                                   lambda p: _choose_model(spark, report, p), marker=CHOICE_MARKER)
    return spark.read.parquet(os.path.join(path, "comparison"))


def load_chosen_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The model that the latest comparison for this export chose."""
    return PipelineModel.load(os.path.join(snapshots.latest_path(spark, _choice_dir(spark, tables_dir), marker=CHOICE_MARKER), "model"))


def _choice_dir(spark: SparkSession, tables_dir: str) -> str:
    return workspace.job_dir(spark, tables_dir, f"rating_model_choice-{export_state(spark, tables_dir)}")


def harvest_as_export(harvest: DataFrame) -> DataFrame:
    """Harvested rows in the export's shape: row_id = page_id * 1000 + slot."""
    return harvest.select(
        (F.col("page_id") * 1000 + F.col("slot")).cast("bigint").alias("row_id"),
        F.col("name").alias("mobile_name"),
        F.col("price").alias("prices"),
        F.col("rating").alias("reviews"),
        F.col("ram_gb").alias("ram_spec"),
        F.col("storage_gb").alias("storage_spec"),
    )


def run_pages_to_rating_report(spark: SparkSession, pages_path: str, selectors_path: str,
                               output_dir: str) -> DataFrame:
    """Stored pages -> harvested listings -> cleaned listings -> model and metrics."""
    harvest = H.run_harvest(spark, pages_path, selectors_path, os.path.join(output_dir, "harvest"))
    cleaned = snapshots.publish(CL.clean_listings(harvest_as_export(harvest)),
                                os.path.join(output_dir, "cleaned"))
    return train_and_report(spark, cleaned, os.path.join(output_dir, "report"))


def pages_to_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow from stored pages to model metrics."""
    return run_pages_to_rating_report(
        spark, os.path.join(tables_dir, "search_pages.parquet"),
        os.path.join(tables_dir, "shop_selectors.parquet"),
        workspace.job_dir(spark, tables_dir, "pages_to_rating_report"),
    )


# -- predictions over time, and of segments ---------------------------------------------

def rows_by_week(listings: DataFrame) -> DataFrame:
    """Harvested rows cleaned like exported ones, those the budget model can train on, with the Monday (UTC) of their page's week."""
    fetched = listings.select((F.col("page_id") * 1000 + F.col("slot")).alias("row_id"), F.trunc(RC.utc_day(), "week").alias("week"))
    cleaned = CL.trainable(CL.clean_listings(harvest_as_export(listings)))
    return cleaned.join(fetched.distinct(), "row_id")


def backtest_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the budget model would have predicted each week's new listings from the weeks before."""
    pages, root = read_search_pages(spark, tables_dir), workspace.job_dir(spark, tables_dir, "backtest")
    listings = snapshots.publish(RC.harvest_with_time(pages, read_selectors(spark, tables_dir)), os.path.join(root, "listings"))
    return MD.backtest(snapshots.publish(rows_by_week(listings), os.path.join(root, "rows")))


# A segment prediction is finished once its predictions are written.
PREDICTED_MARKER = "predictions/_SUCCESS"


def _predict_segments(rows: DataFrame, path: str) -> None:
    model = MD.fit_segments(rows.where("split = 'train' AND segment IS NOT NULL"))
    model.save(os.path.join(path, "model"))
    asked = rows.where("split = 'test' OR segment IS NULL")
    model.transform(asked).select("row_id", "segment", "predicted").write.parquet(os.path.join(path, "predictions"))


def predict_segments(listings: DataFrame, output_dir: str) -> DataFrame:
    """Segments of cleaned listings without a price, and of the held-out priced ones to judge them by.

    The classifier and its predictions are published as a new version under ``output_dir``.
    """
    spark = listings.sparkSession
    segment = F.when(F.col("price").isNotNull(), CL.segment_name())
    rows = MD.train_test_split(listings.where("name IS NOT NULL").withColumn("segment", segment)).drop("price")
    path = snapshots.write_attempt(spark, output_dir, snapshots.next_version(spark, output_dir),
                                   lambda p: _predict_segments(rows, p), marker=PREDICTED_MARKER)
    return spark.read.parquet(os.path.join(path, "predictions"))


def predict_price_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the price segment of exported listings without a readable price."""
    listings = snapshots.publish(LS.cleaned(spark, tables_dir), workspace.job_dir(spark, tables_dir, "segment_listings"))
    return predict_segments(listings, workspace.job_dir(spark, tables_dir, "price_segment_predictions"))
