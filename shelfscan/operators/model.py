"""The rating model: split, features, forest, metrics, scoring, tuning.

The split is a hash of the row key, so it is the same on any engine and any
partitioning.  A seeded Spark forest still depends on how its input is
partitioned (bootstrap samples are drawn per partition), so training input is
hash-partitioned by ``row_id`` into partitions that follow the row count, and sorted
within them first: the same rows always give the same model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.text import md5_bucket

FEATURES = ("price", "ram_gb", "storage_gb")
FEATURES_WITH_LABEL = ("price", "rating", "ram_gb", "storage_gb")
LABEL = "rating"
SPLIT_SEED = 42
TRAIN_PERCENT = 70

# The forest's settings: library defaults with a fixed seed.
FOREST_PARAMS = dict(
    numTrees=20,
    maxDepth=5,
    maxBins=32,
    impurity="variance",
    bootstrap=True,
    featureSubsetStrategy="onethird",
    subsamplingRate=1.0,
    seed=42,
)
# Training input is laid out in partitions of about this many rows, and in no fewer than
# the least number.  So training spreads as the data grows, and the model depends on the
# rows alone, not on the cluster's size.  The session setting below fixes another number.
ROWS_PER_PARTITION, LEAST_PARTITIONS = 250_000, 16
TRAIN_PARTITIONS_SETTING = "spark.shelfscan.trainPartitions"


def split_column(key: str = "row_id", seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT):
    return F.when(md5_bucket(key, seed, 100) < F.lit(train_percent), F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test_split(rows: DataFrame, key: str = "row_id") -> DataFrame:
    """Adds ``split`` = 'train' or 'test' (about 70/30) from a hash of ``key``."""
    return rows.withColumn("split", split_column(key))


def fold_column(key: str = "row_id", folds: int = 3, seed: int = SPLIT_SEED):
    return md5_bucket(key, seed, folds)


def assemble_features(rows: DataFrame, cols=FEATURES) -> DataFrame:
    """features = [cols...] as doubles next to the label; rows with a null or NaN input skipped."""
    cond = F.lit(True)
    for c in (*cols, LABEL):
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return rows.filter(cond).select(
        "row_id",
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
        F.col(LABEL).cast("double").alias("label"),
    )


def train_partitions(rows: DataFrame) -> int:
    """How many partitions these training rows are laid out in."""
    fixed = rows.sparkSession.conf.get(TRAIN_PARTITIONS_SETTING, None)
    return int(fixed) if fixed else max(LEAST_PARTITIONS, -(-rows.count() // ROWS_PER_PARTITION))


def training_input(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows laid out the same way whatever their source partitioning."""
    partitions = partitions or train_partitions(rows)
    return rows.repartition(partitions, "row_id").sortWithinPartitions("row_id")


def forest_pipeline(features=FEATURES, **overrides) -> Pipeline:
    params = {**FOREST_PARAMS, **overrides}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip")
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, **params)
    return Pipeline(stages=[assembler, forest])


def forest_fit(train_rows: DataFrame, features=FEATURES, partitions: int | None = None,
               **overrides) -> PipelineModel:
    """Fit the forest pipeline; fitting no rows is an error."""
    columns = list(dict.fromkeys(["row_id", *features, LABEL]))
    data = training_input(train_rows.select(*columns), partitions)
    if data.isEmpty():
        raise ValueError("no training rows: the forest cannot be fitted on an empty set")
    return forest_pipeline(features, **overrides).fit(data)


def fit_candidates(train_rows: DataFrame, forest: PipelineModel) -> dict[str, PipelineModel]:
    """Rating models to choose from, all with the same inputs: the given forest, boosted trees, least squares and the plain mean."""
    data = training_input(train_rows.select("row_id", *FEATURES, LABEL))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="skip")
    learners = {
        "boosted": GBTRegressor(labelCol=LABEL, lossType="squared", maxDepth=4, maxIter=20, seed=SPLIT_SEED),
        "linear": LinearRegression(labelCol=LABEL, regParam=0.0, fitIntercept=True),
        "mean": DecisionTreeRegressor(labelCol=LABEL, maxDepth=0),  # a tree of one leaf predicts the mean
    }
    return {"forest": forest} | {name: Pipeline(stages=[assembler, learner]).fit(data) for name, learner in learners.items()}


def compare_models(models: dict[str, PipelineModel], test_rows: DataFrame) -> DataFrame:
    """Per model the test rows, RMSE, R squared, and whether it is chosen: the lowest RMSE (ties: by name), without test rows the forest."""
    scored = test_rows.select(*FEATURES, LABEL)
    for name, model in models.items():
        scored = model.transform(scored).drop("features").withColumnRenamed("prediction", name)
    errors = {name: F.pow(F.col(LABEL) - F.col(name), 2) for name in models}
    found = scored.agg(F.count("*").alias("n"), (F.var_pop(LABEL) * F.count("*")).alias("sst"), *(F.sum(e).alias(name) for name, e in errors.items())).first()
    rows = []
    for name in sorted(models):
        rmse = (found[name] / found.n) ** 0.5 if found.n else None
        rows.append((name, found.n, rmse, 1 - found[name] / found.sst if found.sst else None))
    chosen = min(rows, key=lambda row: row[2])[0] if found.n else "forest"
    return test_rows.sparkSession.createDataFrame([(*row, row[0] == chosen) for row in rows], "model string, n_test long, rmse double, r2 double, chosen boolean")


def feature_importances(spark: SparkSession, model: PipelineModel, features=FEATURES) -> DataFrame:
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(f, float(v)) for f, v in zip(features, values)], "feature string, importance double"
    )


def forest_predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("row_id", LABEL, "prediction")


def eval_rmse(predictions: DataFrame) -> DataFrame:
    err = F.pow(F.col(LABEL) - F.col("prediction"), 2)
    return predictions.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse")
    )


def _r2_column(n, sse, sst):
    return F.when((n > 0) & (sst > 0), F.lit(1.0) - sse / sst)


def eval_r2(predictions: DataFrame) -> DataFrame:
    err = F.pow(F.col(LABEL) - F.col("prediction"), 2)
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err).alias("sse"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("sst"),
    )
    return stats.select("n", _r2_column(F.col("n"), F.col("sse"), F.col("sst")).alias("r2"))


def score(model: PipelineModel, requests: DataFrame, features=FEATURES) -> DataFrame:
    """Predictions for requests whose features are all present."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return model.transform(requests.filter(cond)).drop("features")


def cv_tuning(train_rows: DataFrame, num_trees=(20, 50), max_depths=(5, 8), folds: int = 3,
              partitions: int | None = None, parallelism: int = 4):
    """k-fold cross-validation over tree count and depth with hash-assigned folds.

    Returns (grid, mean_rmse) pairs in grid order; folds come from the row key,
    so they are reproducible anywhere.
    """
    data = training_input(
        train_rows.select("row_id", *FEATURES, LABEL).withColumn("fold", fold_column("row_id", folds)),
        partitions,
    )
    pipeline = forest_pipeline()
    forest = pipeline.getStages()[-1]
    grid = (
        ParamGridBuilder().addGrid(forest.numTrees, list(num_trees))
        .addGrid(forest.maxDepth, list(max_depths)).build()
    )
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", parallelism=parallelism, seed=SPLIT_SEED)
    fitted = cv.fit(data)
    points = [(pm[forest.numTrees], pm[forest.maxDepth]) for pm in grid]
    return list(zip(points, fitted.avgMetrics))


def backtest(rows: DataFrame, fit=forest_fit) -> DataFrame:
    """Per ``week`` of rows: how well a model trained on all earlier weeks predicts its ratings, and how well their mean does.

    One model a week is fitted, in order, so ``rows`` should be saved ones.  Without earlier
    rows both errors are null.
    """
    weeks = rows.groupBy("week").agg(F.count("*").alias("n"), F.sum(LABEL).alias("stars")).orderBy("week").collect()
    results, n_train, stars = [], 0, 0.0
    for week in weeks:
        errors = (None, None)
        if n_train:
            scored = fit(rows.where(F.col("week") < week.week)).transform(rows.where(F.col("week") == week.week))
            errors = scored.agg(*(F.sqrt(F.avg(F.pow(F.col(LABEL) - guess, 2))) for guess in (F.col("prediction"), F.lit(stars / n_train)))).first()
        results.append((week.week, n_train, week.n, *errors))
        n_train, stars = n_train + week.n, stars + week.stars
    return rows.sparkSession.createDataFrame(results, "week date, n_train long, n_test long, rmse double, mean_rmse double")


# What the segment classifier reads: the title's words and word pairs, and the other inputs as words of their own.
SEGMENT_CLUES = r"""
SELECT *, concat(words, zip_with(words, slice(words, 2, size(words)), (a, b) -> coalesce(a || ' ' || b, '')),
  array('rating=' || coalesce(string(rating), ''), 'ram=' || coalesce(string(ram_gb), ''), 'storage=' || coalesce(string(storage_gb), ''))) AS clues
FROM (SELECT *, split(lower(name), '[^\\p{L}\\p{N}+]+') AS words FROM __THIS__)
"""


def fit_segments(priced: DataFrame) -> PipelineModel:
    """A classifier of price segments by name, rating, ``ram_gb`` and ``storage_gb``; fitting no rows is an error.

    Naive Bayes over hashed clues: one pass over the rows, however many there are.
    """
    data = priced.select("segment", "name", "rating", "ram_gb", "storage_gb")
    if data.isEmpty():
        raise ValueError("no training rows: the segment classifier cannot be fitted on an empty set")
    segments = StringIndexer(inputCol="segment", outputCol="label").fit(data)
    stages = [SQLTransformer(statement=SEGMENT_CLUES), HashingTF(inputCol="clues", outputCol="features", numFeatures=1 << 18, binary=True),
              NaiveBayes(), IndexToString(inputCol="prediction", outputCol="predicted", labels=segments.labels)]
    return Pipeline(stages=stages).fit(segments.transform(data))
