"""The market as it stands: one entry per phone, the spread over brands and segments, and fair prices.

All jobs take current listings with their numbers read (``url, slot, layout, name, price,
rating, ram_gb, storage_gb``).  Rows are combined per phone, brand or configuration within each
task first, so a phone that fills a large share of all pages doesn't fill one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.operators.clean import segment_name


def brand(name: str = "name") -> Column:
    """The first word of a title, lower-cased; '' if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(name, r"[^\s\p{Z}]+", 0), F.lit("")))


# -- catalogue -----------------------------------------------------------------------

def catalogue(listings: DataFrame) -> DataFrame:
    """One row per phone (``model``, RAM and storage found together on some row) with its offers summed up.

    A row that lacks RAM or storage counts for the only phone of its model that agrees with
    what it has.  With none or several such phones it counts for none.
    """
    workspace.shared_dir(listings.sparkSession)
    spec = ["model", "ram_gb", "storage_gb"]
    found = listings.where("length(model) > 0").groupBy(*spec).agg(
        F.count("*").alias("n"), F.collect_set("layout").alias("layouts"),
        F.min(F.when(F.col("price").isNotNull(), F.struct("price", "url", "slot"))).alias("cheapest"),
        F.sum("rating").alias("stars"), F.count("rating").alias("n_rated")).checkpoint()  # read twice below
    phones = found.dropna(subset=spec).select(*spec)
    # Everything a row of a phone can say about it: both sizes, one of them, or neither.
    none = F.lit(None).cast("double")
    said = F.array(*(F.struct(r.alias("said_ram"), s.alias("said_storage"))
                     for r in (F.col("ram_gb"), none) for s in (F.col("storage_gb"), none)))
    meant = phones.select(*spec, F.inline(said)).groupBy("model", "said_ram", "said_storage").agg(
        F.count("*").alias("phones"), F.first(F.struct("ram_gb", "storage_gb")).alias("phone")).where("phones = 1")
    rows = found.withColumnsRenamed({"ram_gb": "own_ram", "storage_gb": "own_storage", "model": "own_model"})
    agree = [F.col("own_model") == F.col("model"), F.col("own_ram").eqNullSafe(F.col("said_ram")), F.col("own_storage").eqNullSafe(F.col("said_storage"))]
    return rows.join(meant, agree).groupBy("model", "phone").agg(
        F.sum("n").alias("n_listings"), F.size(F.array_distinct(F.flatten(F.collect_list("layouts")))).cast("long").alias("n_layouts"),
        F.min("cheapest").alias("cheapest"), (F.sum("stars") / F.nullif(F.sum("n_rated"), F.lit(0))).alias("avg_rating"),
    ).select("model", "phone.*", "n_listings", "n_layouts", F.col("cheapest.price").alias("min_price"), "cheapest.url", "cheapest.slot", "avg_rating")


# -- brands --------------------------------------------------------------------------

def brand_report(listings: DataFrame) -> DataFrame:
    """Priced listings per shop layout, brand and price segment with all subtotals (null: summed over), and each brand's share."""
    sides = ["layout", "brand", "segment"]
    priced = listings.where("price IS NOT NULL").select("layout", brand().alias("brand"), segment_name().alias("segment"), "name", "price")
    counted = priced.groupBy(*sides, "name", "price").agg(F.count("*").alias("n"))
    prices = counted.cube(*sides).agg(F.sum("n").alias("n_listings"), F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"))
    names = counted.select(*sides, "name").distinct().cube(*sides).agg(F.count_distinct("name").alias("n_names"))
    # All three columns are always filled, so null stands for a subtotal alone.
    report = prices.join(names.withColumnsRenamed({c: f"of_{c}" for c in sides}), [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in sides])
    whole = prices.where("brand IS NULL").select(F.col("layout").alias("in_layout"), F.col("segment").alias("in_segment"), F.col("n_listings").alias("whole"))
    share = F.col("n_listings") / F.col("whole")
    # A row per layout and segment: a dozen.
    return report.join(F.broadcast(whole), [F.col(c).eqNullSafe(F.col(f"in_{c}")) for c in ("layout", "segment")]).select(
        *sides, "n_listings", "n_names", "median_price", share.alias("brand_share"))


# -- fair prices ---------------------------------------------------------------------

def _size_effects(spec: DataFrame) -> list[tuple[str, float, float]]:
    """Least-squares effects of each RAM and storage size (size, value, effect) on log prices, with brands taken out.

    Subtracting every brand's mean leaves equations in the sizes alone.  There are as many as
    different sizes, however many brands and listings there are, so they are solved here.
    """
    by_brand = spec.groupBy("brand", "size").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    brands = spec.where("size.kind = 'ram_gb'").groupBy("brand").agg(F.sum("n").alias("of"), F.sum("total").alias("of_total"))
    shares = by_brand.join(brands, "brand")
    sides = shares.groupBy("size").agg(F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("of_total") / F.col("of")).alias("side")).collect()
    other = by_brand.select("brand", F.col("size").alias("other"), F.col("n").alias("n_other"))
    between = shares.join(other, "brand").groupBy("size", "other").agg(F.sum(F.col("n") * F.col("n_other") / F.col("of")).alias("x")).collect()
    together = spec.groupBy("size", "other").agg(F.sum("n").alias("x")).collect()
    place = {row["size"]: i for i, row in enumerate(sides)}
    matrix = np.diag([float(row["n"]) for row in sides]) if sides else np.empty((0, 0))
    for sign, cells in ((1, together), (-1, between)):
        for row in cells:
            matrix[place[row["size"]], place[row["other"]]] += sign * row["x"]
    scale = np.sqrt([float(row["n"]) for row in sides])
    effects = np.linalg.lstsq(matrix / np.outer(scale, scale), np.array([row["side"] for row in sides]) / scale)[0] / scale if sides else []
    return [(row["size"]["kind"], row["size"]["value"], float(e)) for row, e in zip(sides, effects, strict=True)]


def fair_prices(listings: DataFrame) -> DataFrame:
    """What each listing should cost by its brand, RAM and storage: a least-squares fit of log prices as a sum of three effects."""
    sizes = ["ram_gb", "storage_gb"]
    rows = listings.where("price > 0").dropna(subset=sizes).select("url", "slot", "name", brand().alias("brand"), "price", *sizes)
    cells = rows.groupBy("brand", *sizes).agg(F.count("*").alias("n"), F.sum(F.log("price")).alias("total")).persist()
    ram, storage = (F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in sizes)
    both_ways = F.array(F.struct(ram.alias("size"), storage.alias("other")), F.struct(storage.alias("size"), ram.alias("other")))
    effects = listings.sparkSession.createDataFrame(_size_effects(cells.select("brand", "n", "total", F.inline(both_ways))), "kind string, value double, effect double")
    for c in sizes:
        of_size = effects.where(F.col("kind") == c).select(F.col("value").alias(c), F.col("effect").alias(f"{c}_effect"))
        cells = cells.join(F.broadcast(of_size), c)
    by_size = F.col("ram_gb_effect") + F.col("storage_gb_effect")
    brands = cells.groupBy("brand").agg((F.sum(F.col("total") - F.col("n") * by_size) / F.sum("n")).alias("brand_effect"))
    expected = cells.join(brands, "brand").select("brand", *sizes, F.exp(F.col("brand_effect") + by_size).alias("expected_price"))
    # Every row has its cell, so nothing is added; as the left side, the listings are never sent to all tasks.
    return rows.join(expected, ["brand", *sizes], "left").select("url", "slot", "name", "brand", "price", "expected_price")
