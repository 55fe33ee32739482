"""How far new values lie from the values a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values per stretch of the running totals: a task sorts the different values of one stretch, never all.
STRETCH = 1000


def with_running_total(counts: DataFrame, keys: list[str], value: str, n: str, total: str) -> DataFrame:
    """Adds the sum of ``n`` over the rows of the same keys with no greater ``value`` (distinct values per key)."""
    stretch = F.floor(F.col(value) / STRETCH)
    whole = counts.groupBy(*keys, stretch.alias("_stretch")).agg(F.sum(n).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_stretch")
    whole = whole.select(*keys, "_stretch", (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    within = Window.partitionBy(*keys, "_stretch").orderBy(value)
    return counts.withColumn("_stretch", stretch).join(whole, [*keys, "_stretch"]).withColumn(
        total, F.col("_before") + F.sum(n).over(within)).drop("_stretch", "_before")


def _by_feature(rows: DataFrame, features: tuple[str, ...], *keys: str) -> DataFrame:
    """How many rows hold each value of each feature, nulls included."""
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features)))
    return rows.select(*keys, pairs.alias("pair")).groupBy(*keys, "pair.feature", "pair.value").agg(F.count("*").alias("n"))


def daily_distance(rows: DataFrame, trained: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Per ``day`` and feature: the values, those outside the trained range, and the greatest distance between the two distributions.

    Both distributions are steps, and the day's is level between two of its values.  So the
    distance is greatest at one of the day's values or right before it: only there the share
    of trained values is looked up.
    """
    days = _by_feature(rows, features, "day")
    known = days.where("value IS NOT NULL")
    base = _by_feature(trained, features)
    points = base.unionByName(known.select("feature", "value").distinct().withColumn("n", F.lit(0).cast("long"))).groupBy("feature", "value").agg(
        F.sum("n").alias("n_trained"))
    points = with_running_total(points, ["feature"], "value", "n_trained", "trained_up_to")
    limits = base.groupBy("feature").agg(F.sum("n").alias("trained_all"), F.min("value").alias("least"), F.max("value").alias("most"))
    of_day = known.groupBy("day", "feature").agg(F.sum("n").alias("day_all"))
    met = (with_running_total(known, ["day", "feature"], "value", "n", "up_to").join(points, ["feature", "value"])
           .join(F.broadcast(limits), "feature").join(of_day, ["day", "feature"]))

    def gap(own: Column, other: Column) -> Column:
        return F.abs(own / F.col("day_all") - other / F.col("trained_all"))

    outside = (F.col("value") < F.col("least")) | (F.col("value") > F.col("most"))
    measured = met.groupBy("day", "feature").agg(
        F.sum("n").alias("n"), F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("n_outside"),
        F.max(F.greatest(gap(F.col("up_to"), F.col("trained_up_to")),
                         gap(F.col("up_to") - F.col("n"), F.col("trained_up_to") - F.col("n_trained")))).alias("distance"))
    return days.select("day", "feature").distinct().join(measured, ["day", "feature"], "left").select(
        "day", "feature", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_outside", F.lit(0)).alias("n_outside"), "distance")
