"""Typing, repairing, deduplicating and segmenting exported listing rows.

All of it is projection, filter and hash aggregation.  Deduplication groups by
the five listing values and keeps ``min(row_id)``; the partial (map-side)
aggregate collapses a hot listing to one row per task before the shuffle, so a
title holding a large share of all rows does not overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import text as T

EXPORT_TEXTS = ["mobile_name", "prices", "reviews", "ram_spec", "storage_spec"]
LISTING_VALUES = ["name", "price", "rating", "ram_gb", "storage_gb"]
LISTING_COLUMNS = ["row_id", *LISTING_VALUES]
MODEL_INPUTS = ["price", "rating", "ram_gb", "storage_gb"]

BUDGET_UPPER = 10_000.0
MID_UPPER = 40_000.0


def type_listings(export: DataFrame) -> DataFrame:
    """Export texts to typed listing columns, one row per input row."""
    return export.select(
        "row_id",
        F.col("mobile_name").alias("name"),
        T.parse_price("prices").alias("price"),
        T.repair_rating("reviews").alias("rating"),
        T.fill_ram("ram_spec").alias("ram_gb"),
        T.parse_whole("storage_spec", "int").alias("storage_gb"),
    )


def dedup_listings(listings: DataFrame, values=LISTING_VALUES) -> DataFrame:
    """One row per distinct combination of ``values`` (null equals null), smallest row_id."""
    return listings.groupBy(*values).agg(F.min("row_id").alias("row_id")).select(
        "row_id", *values
    )


def clean_listings(export: DataFrame, literal: bool = False) -> DataFrame:
    """Typed, filled, repaired listings; deduplicated unless ``literal``."""
    typed = type_listings(export)
    return typed if literal else dedup_listings(typed)


def dedup_export(export: DataFrame) -> DataFrame:
    """Distinct raw listings: the five texts, their smallest row_id and the group size."""
    return export.groupBy(*EXPORT_TEXTS).agg(
        F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("n")
    ).select("row_id", *EXPORT_TEXTS, "n")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def budget_filter(price="price", upper: float = BUDGET_UPPER):
    return _col(price) < F.lit(upper)


def mid_filter(price="price", lower: float = BUDGET_UPPER, upper: float = MID_UPPER):
    price = _col(price)
    return (price >= F.lit(lower)) & (price < F.lit(upper))


def filter_budget(listings: DataFrame, upper: float = BUDGET_UPPER) -> DataFrame:
    return listings.filter(budget_filter("price", upper))


def filter_mid(listings: DataFrame, lower: float = BUDGET_UPPER, upper: float = MID_UPPER) -> DataFrame:
    return listings.filter(mid_filter("price", lower, upper))


def complete(cols=MODEL_INPUTS):
    """No null and no NaN in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def drop_nulls(listings: DataFrame, cols=MODEL_INPUTS) -> DataFrame:
    return listings.filter(complete(cols))


def trainable(listings: DataFrame, segment: str = "budget") -> DataFrame:
    """Rows of a price segment that the model can use."""
    seg = budget_filter() if segment == "budget" else mid_filter()
    return listings.filter(seg & complete())


def segment_name(price="price"):
    return (
        F.when(budget_filter(price), F.lit("budget"))
        .when(mid_filter(price), F.lit("mid"))
        .otherwise(F.lit("none"))
    )


def project_model_columns(listings: DataFrame) -> DataFrame:
    return listings.select("row_id", "price", "ram_gb", "storage_gb", "rating")


def segment_counts(listings: DataFrame) -> DataFrame:
    """Rows per segment (budget, mid) and trainable budget rows, in one pass."""
    counts = listings.agg(
        F.count_if(budget_filter()).alias("budget"),
        F.count_if(mid_filter()).alias("mid"),
        F.count_if(budget_filter() & complete()).alias("trainable"),
    )
    return counts.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(s).alias("segment"), F.col(s).cast("bigint").alias("n"))
                for s in ("budget", "mid", "trainable")
            ])
        ).alias("c")
    ).select("c.segment", "c.n")


def segments(listings: DataFrame) -> DataFrame:
    """Budget and mid rows with their segment name; rows in neither are left out."""
    return listings.withColumn("segment", segment_name()).filter(F.col("segment") != "none").select(
        "row_id", "segment", *LISTING_VALUES
    )


def validate_export(export: DataFrame) -> DataFrame:
    """Each export row failing a check, with its sorted list of issues."""
    name, prices, reviews = F.col("mobile_name"), F.col("prices"), F.col("reviews")
    ram, storage = F.col("ram_spec"), F.col("storage_spec")
    price_value = T.parse_price(prices)
    rating_value = T.parse_number(reviews)
    checks = [
        ("name_missing", T.is_blank(name)),
        ("price_missing", T.is_blank(prices)),
        ("price_invalid", ~T.is_blank(prices) & price_value.isNull()),
        ("rating_missing", T.is_blank(reviews)),
        ("rating_invalid", ~T.is_blank(reviews) & rating_value.isNull()),
        ("rating_above_5", rating_value > F.lit(5.0)),
        ("ram_invalid", ~T.is_blank(ram) & ~ram.rlike(T.WHOLE_PATTERN)),
        ("storage_missing", T.is_blank(storage)),
        ("storage_invalid", ~T.is_blank(storage) & ~storage.rlike(T.WHOLE_PATTERN)),
    ]
    issues = F.array_sort(
        F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in checks]),
            lambda x: x.isNotNull(),
        )
    )
    return export.select("row_id", issues.alias("issues")).filter(F.size("issues") > 0)
