"""Reports over listings: profiles, per-configuration summaries, top-k, sketches, samples.

Every report is a hash aggregate (partial aggregation before the shuffle) or a
bounded top-k; none collects a group or a column to one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.functions import text as T
from shelfscan.operators.clean import EXPORT_TEXTS, MODEL_INPUTS, filter_budget

SPLITS = ("train", "test")
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def describe_splits(spark: SparkSession, split_rows: DataFrame, cols=MODEL_INPUTS) -> DataFrame:
    """count, mean, sample stddev, min, max per split and column; all rows appear."""
    stacked = split_rows.select(
        "split",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                for c in cols
            ])
        ).alias("s"),
    ).select("split", "s.column_name", "s.v")
    stats = stacked.groupBy("split", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    keys = spark.range(1).select(
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("split"), F.lit(c).alias("column_name")) for s in SPLITS for c in cols
        ])).alias("k")
    ).select("k.split", "k.column_name")
    return keys.join(stats, ["split", "column_name"], "left").select(
        "split",
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("mean").cast("double"),
        F.when(F.col("n") >= 2, F.col("stddev")).cast("double").alias("stddev"),
        F.col("min").cast("double"),
        F.col("max").cast("double"),
    )


def preview(df: DataFrame, n: int = 20, order_by: str = "row_id") -> DataFrame:
    """The first ``n`` rows by ``order_by``: a bounded top-k, stable on every run."""
    return df.orderBy(order_by).limit(n)


def spec_config_counts(listings: DataFrame) -> DataFrame:
    return listings.groupBy("ram_gb", "storage_gb").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("n_priced"),
        F.avg("price").alias("avg_price"),
        F.avg("rating").alias("avg_rating"),
    )


def cheapest_per_spec(listings: DataFrame) -> DataFrame:
    """Lowest-priced row per (ram_gb, storage_gb); ties to the smallest row_id."""
    best = (
        listings.filter(F.col("price").isNotNull() & F.col("ram_gb").isNotNull()
                        & F.col("storage_gb").isNotNull())
        .groupBy("ram_gb", "storage_gb")
        .agg(F.min(F.struct("price", "row_id", "name")).alias("b"))
    )
    return best.select("ram_gb", "storage_gb", "b.row_id", "b.name", "b.price")


def top_rated_budget(listings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best-rated budget rows, cheapest first among equals, ranked 1..n."""
    order = [F.col("rating").desc(), F.col("price").asc(), F.col("row_id").asc()]
    top = filter_budget(listings).filter(F.col("rating").isNotNull()).orderBy(*order).limit(n)
    # At most n rows reach this window, so one partition is fine.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "row_id", "name", "price", "rating",
    )


def price_band_counts(listings: DataFrame, width: int = 5000) -> DataFrame:
    band = (F.floor(F.col("price") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (
        listings.filter(F.col("price").isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    )


def rating_distribution(listings: DataFrame) -> DataFrame:
    return listings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def model_listing_counts(export: DataFrame) -> DataFrame:
    """Rows, export runs and first export time per exact title (null titles together)."""
    return export.groupBy("mobile_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("export_id").alias("n_exports"),
        F.min("exported_at").alias("first_exported_at"),
    )


def export_quality_summary(export: DataFrame) -> DataFrame:
    """Per export run: rows, padding, unpriced, unparseable prices and repeats.

    A repeat is a row whose five texts equal those of a row with a smaller
    row_id.  Each distinct listing's first row is found by one aggregate over
    the five texts, so repeats = rows - first rows per export, with no join back
    to a possibly hot listing.
    """
    prices = F.col("prices")
    per_export = export.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("mobile_name").isNull() & prices.isNull()).alias("n_padding"),
        F.count_if(T.is_blank(prices)).alias("n_no_price"),
        F.count_if(~T.is_blank(prices) & T.parse_price(prices).isNull()).alias("n_bad_price"),
    )
    firsts = (
        export.groupBy(*EXPORT_TEXTS)
        .agg(F.min(F.struct("row_id", "export_id")).alias("first"))
        .groupBy(F.col("first.export_id").alias("export_id"))
        .agg(F.count(F.lit(1)).alias("n_first"))
    )
    return per_export.join(firsts, "export_id", "left").select(
        "export_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "n_padding", "n_no_price", "n_bad_price")],
        (F.col("n_rows") - F.coalesce("n_first", F.lit(0))).cast("bigint").alias("n_repeat"),
    )


def listing_presence(export: DataFrame) -> DataFrame:
    """Per distinct listing (five texts, nulls equal): first and last export run it is in,
    how many runs and rows carry it, and its first row.  One aggregate, combined map-side."""
    return export.groupBy(*EXPORT_TEXTS).agg(
        F.min("row_id").alias("first_row_id"),
        F.min("export_id").alias("first_export_id"),
        F.max("export_id").alias("last_export_id"),
        F.countDistinct("export_id").alias("n_exports"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("first_row_id", *EXPORT_TEXTS, "first_export_id", "last_export_id", "n_exports", "n_rows")


def approx_distinct_titles(export: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null titles per export run."""
    return export.groupBy("export_id").agg(
        F.approx_count_distinct("mobile_name", rsd).cast("double").alias("approx_titles")
    )


def approx_price_quantiles(listings: DataFrame, probabilities=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketch of non-null prices, one row per probability."""
    qs = F.percentile_approx("price", list(probabilities), accuracy)
    return listings.agg(qs.alias("prices")).select(
        F.posexplode(F.col("prices")).alias("i", "price")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in probabilities]), F.col("i") + 1).alias("q"),
        F.col("price").cast("double"),
    ).unionByName(
        # percentile_approx returns null (no array) when there are no prices.
        listings.agg(F.count("price").alias("n")).filter(F.col("n") == 0).select(
            F.explode(F.array(*[F.lit(float(q)) for q in probabilities])).alias("q"),
            F.lit(None).cast("double").alias("price"),
        )
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the key, so it repeats on every run and every
    partitioning, and hot values are kept in proportion to their share.
    """
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.filter(bucket < F.lit(int(round(fraction * scale))))


def spec_rating_means(train_rows: DataFrame) -> DataFrame:
    return train_rows.groupBy("ram_gb", "storage_gb").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
