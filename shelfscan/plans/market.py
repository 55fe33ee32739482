"""Reports on the phones now on sale in both shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan import workspace
from shelfscan.functions import text as T
from shelfscan.operators import market as M
from shelfscan.operators.offers import VALUES
from shelfscan.plans.recrawl import current_listings, model_key
from shelfscan.sources import snapshots
from shelfscan.sources.tables import read_search_pages, read_selectors


def listings_on_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings (latest usable fetch per url) with their numbers read, null where unreadable."""
    listings = current_listings(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))
    return listings.select("url", "slot", "layout", "name", model_key().alias("model"), *(T.parse_price(c).alias(c) for c in VALUES))


def phone_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per phone model and configuration: lowest price, where to find it, average rating; the catalogue is published."""
    return snapshots.publish(M.catalogue(listings_on_sale(spark, tables_dir)), workspace.job_dir(spark, tables_dir, "phone_catalogue"))


def brand_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the phones on sale spread over shops, brands and price segments, with all subtotals."""
    listings = snapshots.publish(listings_on_sale(spark, tables_dir), workspace.job_dir(spark, tables_dir, "brand_market_listings"))
    return M.brand_report(listings)


def fair_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each phone on sale should cost given its brand, RAM and storage, to find bargains and overpriced offers."""
    listings = snapshots.publish(listings_on_sale(spark, tables_dir), workspace.job_dir(spark, tables_dir, "fair_price_listings"))
    return M.fair_prices(listings)


CATALOGUE_SQL = """
WITH phones AS (SELECT DISTINCT model, ram_gb, storage_gb FROM listings WHERE model <> '' AND ram_gb IS NOT NULL AND storage_gb IS NOT NULL),
placed AS (
  SELECT l.* EXCLUDE (ram_gb, storage_gb), p.ram_gb, p.storage_gb, count(*) OVER (PARTITION BY l.url, l.slot) AS fitting
  FROM listings l JOIN phones p ON p.model = l.model
    AND (l.ram_gb IS NULL OR l.ram_gb = p.ram_gb) AND (l.storage_gb IS NULL OR l.storage_gb = p.storage_gb))
SELECT model, ram_gb, storage_gb, count(*) AS n_listings, count(DISTINCT layout) AS n_layouts, min(price) AS min_price,
  arg_min(url, (price, url, slot)) FILTER (price IS NOT NULL) AS url, arg_min(slot, (price, url, slot)) FILTER (price IS NOT NULL) AS slot,
  avg(rating) AS avg_rating
FROM placed WHERE fitting = 1 GROUP BY model, ram_gb, storage_gb
"""

BRAND_REPORT_SQL = r"""
WITH priced AS (
  SELECT layout, lower(coalesce(regexp_extract(name, '[^\s\p{Z}]+'), '')) AS brand, name, price,
    CASE WHEN price < 10000 THEN 'budget' WHEN price < 40000 THEN 'mid' ELSE 'none' END AS segment
  FROM listings WHERE price IS NOT NULL),
report AS (
  SELECT layout, brand, segment, count(*) AS n_listings, count(DISTINCT name) AS n_names, median(price) AS median_price
  FROM priced GROUP BY CUBE (layout, brand, segment) HAVING count(*) > 0)
SELECT r.*, r.n_listings / w.n_listings AS brand_share
FROM report r JOIN report w ON w.brand IS NULL AND w.layout IS NOT DISTINCT FROM r.layout AND w.segment IS NOT DISTINCT FROM r.segment
"""
