"""What to buy: recommendations and best-value lists from the listings now on sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan import workspace
from shelfscan.functions import text as T
from shelfscan.operators import offers as O
from shelfscan.plans.listings import parse_requests_frame
from shelfscan.plans.recrawl import current_listings
from shelfscan.sources import snapshots
from shelfscan.sources.tables import read_requests, read_search_pages, read_selectors


def offers_on_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current listings (latest usable fetch per url) with all four numbers readable."""
    listings = current_listings(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))
    return listings.select("url", "slot", "name", *(T.parse_price(c).alias(c) for c in O.VALUES)).dropna(subset=O.VALUES)


def recommend_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-rated phones on sale that fit each rating request; the recommendations are published."""
    found = O.recommend(offers_on_sale(spark, tables_dir), parse_requests_frame(read_requests(spark, tables_dir)))
    return snapshots.publish(found, workspace.job_dir(spark, tables_dir, "recommendations"))


def best_value_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phones on sale that no other beats on price, rating, RAM and storage together."""
    return O.best_value(offers_on_sale(spark, tables_dir))


BEST_FIVE_OFFERS_SQL = """
WITH fitting AS (
  SELECT r.request_id, o.url, o.slot, o.name, o.price, o.rating
  FROM requests r JOIN offers o ON o.price <= r.price AND o.ram_gb >= r.ram_gb AND o.storage_gb >= r.storage_gb
  QUALIFY row_number() OVER (PARTITION BY r.request_id, o.name ORDER BY o.rating DESC, o.price, o.url, o.slot) = 1)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY rating DESC, price, url, slot) AS rank,
  url, slot, name, price, rating
FROM fitting QUALIFY rank <= 5
"""

UNBEATEN_OFFERS_SQL = """
SELECT arg_min(url, (url, slot)) AS url, arg_min(slot, (url, slot)) AS slot, name, price, rating, ram_gb, storage_gb, count(*) AS n_listings
FROM offers o
WHERE NOT EXISTS (
  SELECT 1 FROM offers b
  WHERE b.price <= o.price AND b.rating >= o.rating AND b.ram_gb >= o.ram_gb AND b.storage_gb >= o.storage_gb
    AND (b.price < o.price OR b.rating > o.rating OR b.ram_gb > o.ram_gb OR b.storage_gb > o.storage_gb))
GROUP BY name, price, rating, ram_gb, storage_gb
"""
