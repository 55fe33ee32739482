"""Checks and repairs of exported listings: their source pages, missing specs, prices out of place.

One title can hold a large share of all rows.  So each job first reduces the rows to few
per title (combined within each task), and only then looks at a title as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.functions import text as T
from shelfscan.operators.clean import segment_name
from shelfscan.plans import listings as LS
from shelfscan.plans.recrawl import harvest_with_time
from shelfscan.sources.tables import read_export, read_search_pages, read_selectors


# -- where an exported price came from ---------------------------------------------

def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def last_seen_before(probes: DataFrame, sightings: DataFrame, key: str, time: str, seen: str, best: str) -> DataFrame:
    """For each distinct ``key`` and ``time`` of ``probes``: the greatest ``best`` of that key's sightings seen at or before that time.

    ``best`` is a struct that begins with ``seen``.  Time is cut at the probes' own times, which
    are few.  Of a key's sightings within one such slice only the greatest matters, so
    the window behind holds at most one row a slice.
    """
    times = probes.select(time, _hour(time).alias("hour")).distinct().groupBy("hour").agg(F.collect_list(time).alias("times"))

    def sliced(rows: DataFrame, at: str) -> DataFrame:
        earlier = F.size(F.filter("times", lambda t: t < F.col(at)))
        return rows.withColumn("hour", _hour(at)).join(times, "hour", "left").withColumn("part", F.when(F.col("times").isNull(), 0).otherwise(earlier))

    last = sliced(sightings, seen).groupBy(key, "hour", "part").agg(F.max(best).alias("best"))
    asked = sliced(probes.select(key, time).distinct(), time).select(key, "hour", "part", time)
    up_to = Window.partitionBy(key).orderBy("hour", "part")
    both = last.withColumn(time, F.lit(None).cast("timestamp")).unionByName(asked.withColumn("best", F.lit(None).cast(last.schema["best"].dataType)))
    return both.withColumn("best", F.max("best").over(up_to)).where(F.col(time).isNotNull()).select(key, time, "best")


def trace_prices(export: DataFrame, listings: DataFrame) -> DataFrame:
    """Per exported row with a name: the latest earlier page row with exactly that name, and whether the prices agree."""
    named = export.where("mobile_name IS NOT NULL")
    source = F.struct("fetched_at", "page_id", (-F.col("slot")).alias("back"), T.parse_price("price").alias("price"))
    sightings = listings.where("name IS NOT NULL").select(F.col("name").alias("mobile_name"), "fetched_at", source.alias("source"))
    found = last_seen_before(named, sightings, "mobile_name", "exported_at", "fetched_at", "source")
    traced = named.join(found, ["mobile_name", "exported_at"], "left").select(
        "row_id", "best.page_id", (-F.col("best.back")).alias("slot"), "best.fetched_at",
        T.parse_price("prices").alias("export_price"), F.col("best.price").alias("page_price"))
    return traced.withColumn("same_price", F.col("export_price") == F.col("page_price"))


def trace_export_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check exported prices against the last stored page that showed the same title before the export."""
    listings = harvest_with_time(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))
    return trace_prices(read_export(spark, tables_dir), listings)


# -- missing specs -------------------------------------------------------------------

def _number_before(phrase: str) -> Column:
    """The digits right before the first ``phrase`` of a title as a number; null for none or 0."""
    before = F.when(F.contains("mobile_name", F.lit(phrase)), F.substring_index("mobile_name", phrase, 1))
    return F.nullif(F.regexp_extract(before, r"([0-9]+)\z", 1).try_cast("int"), F.lit(0))


def recover_specs(export: DataFrame) -> DataFrame:
    """RAM and storage of each row: its own, else its title's, else what most rows of the same title say (ties: the smaller)."""
    specs = {"ram": ("ram_spec", "GB RAM"), "storage": ("storage_spec", "GB Storage")}
    rows = export.select("row_id", "mobile_name", *(F.nullif(T.parse_whole(c), F.lit(0)).alias(s) for s, (c, _) in specs.items()))
    votes = rows.where("mobile_name IS NOT NULL").select(
        "mobile_name", F.explode(F.array(*(F.struct(F.lit(s).alias("spec"), F.col(s).alias("value")) for s in specs))).alias("vote"))
    counted = votes.where("vote.value IS NOT NULL").groupBy("mobile_name", "vote").agg(F.count("*").alias("n"))
    ballot = F.struct("n", (-F.col("vote.value")).alias("low"))
    peers = counted.groupBy("mobile_name").agg(
        *((-F.max(F.when(F.col("vote.spec") == s, ballot))["low"]).alias(f"{s}_peers") for s in specs))
    columns = []
    for s, (_, phrase) in specs.items():
        sources = {"own": F.col(s), "title": _number_before(phrase), "peers": F.col(f"{s}_peers")}
        name = F.coalesce(*(F.when(value.isNotNull(), F.lit(source)) for source, value in sources.items()), F.lit("none"))
        columns += [F.coalesce(*sources.values()).alias(f"{s}_gb"), name.alias(f"{s}_source")]
    return rows.join(peers, "mobile_name", "left").select("row_id", *columns)


def recover_missing_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing RAM and storage of exported listings from titles and other rows of the same title."""
    return recover_specs(read_export(spark, tables_dir))


# -- prices out of place -------------------------------------------------------------

def median_prices(listings: DataFrame) -> DataFrame:
    """Each distinct ``name`` and ``price`` with the exact median of that name's prices (``usual_price``), from counts per price."""
    counts = listings.where("name IS NOT NULL AND price IS NOT NULL").groupBy("name", "price").agg(F.count("*").alias("n"))
    by_name = Window.partitionBy("name")
    ranked = counts.select("name", "price", F.sum("n").over(by_name.orderBy("price")).alias("up_to"), F.sum("n").over(by_name).alias("all"))
    middle = [F.min(F.when(F.col("up_to") * 2 >= F.col("all") + more, F.col("price"))).over(by_name) for more in (0, 1)]
    return ranked.select("name", "price", ((middle[0] + middle[1]) / 2).alias("usual_price"))


def misplaced(listings: DataFrame) -> DataFrame:
    """Listings whose price lies in another segment than the median price of their name."""
    prices = median_prices(listings).select(
        "*", segment_name("price").alias("segment"), segment_name("usual_price").alias("usual_segment"))
    return listings.join(prices.where("segment <> usual_segment"), ["name", "price"]).select(
        "row_id", "name", "price", "usual_price", "segment", "usual_segment")


def misplaced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings whose price puts them in another segment than their phone's usual price."""
    return misplaced(LS.cleaned(spark, tables_dir))


LAST_PAGE_BEFORE_EXPORT_SQL = """
SELECT e.row_id, s.page_id, s.slot, s.fetched_at, e.price AS export_price, s.price AS page_price, e.price = s.price AS same_price
FROM exported e LEFT JOIN sightings s ON s.name = e.mobile_name AND s.fetched_at <= e.exported_at
WHERE e.mobile_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.row_id ORDER BY s.fetched_at DESC NULLS LAST, s.page_id DESC, s.slot) = 1
"""

RECOVERED_SPECS_SQL = r"""
WITH own AS (
  SELECT row_id, mobile_name,
    nullif(CASE WHEN regexp_matches(ram_spec, '^\s*[0-9]+\s*$') THEN try_cast(trim(ram_spec, E' \t\n\r\f\x0b') AS INTEGER) END, 0) AS ram,
    nullif(CASE WHEN regexp_matches(storage_spec, '^\s*[0-9]+\s*$') THEN try_cast(trim(storage_spec, E' \t\n\r\f\x0b') AS INTEGER) END, 0) AS storage,
    nullif(try_cast(regexp_extract(CASE WHEN contains(mobile_name, 'GB RAM') THEN split_part(mobile_name, 'GB RAM', 1) END, '([0-9]+)$', 1) AS INTEGER), 0) AS title_ram,
    nullif(try_cast(regexp_extract(CASE WHEN contains(mobile_name, 'GB Storage') THEN split_part(mobile_name, 'GB Storage', 1) END, '([0-9]+)$', 1) AS INTEGER), 0) AS title_storage
  FROM listing_export),
ram_votes AS (
  SELECT mobile_name, ram FROM own WHERE ram IS NOT NULL AND mobile_name IS NOT NULL GROUP BY mobile_name, ram
  QUALIFY row_number() OVER (PARTITION BY mobile_name ORDER BY count(*) DESC, ram) = 1),
storage_votes AS (
  SELECT mobile_name, storage FROM own WHERE storage IS NOT NULL AND mobile_name IS NOT NULL GROUP BY mobile_name, storage
  QUALIFY row_number() OVER (PARTITION BY mobile_name ORDER BY count(*) DESC, storage) = 1)
SELECT row_id, coalesce(own.ram, title_ram, r.ram) AS ram_gb,
  CASE WHEN own.ram IS NOT NULL THEN 'own' WHEN title_ram IS NOT NULL THEN 'title' WHEN r.ram IS NOT NULL THEN 'peers' ELSE 'none' END AS ram_source,
  coalesce(own.storage, title_storage, s.storage) AS storage_gb,
  CASE WHEN own.storage IS NOT NULL THEN 'own' WHEN title_storage IS NOT NULL THEN 'title' WHEN s.storage IS NOT NULL THEN 'peers' ELSE 'none' END AS storage_source
FROM own LEFT JOIN ram_votes r USING (mobile_name) LEFT JOIN storage_votes s USING (mobile_name)
"""

MISPLACED_LISTINGS_SQL = f"""
WITH cleaned AS ({LS.CLEANED_LISTINGS_SQL}),
priced AS (
  SELECT row_id, name, price, median(price) OVER (PARTITION BY name) AS usual_price
  FROM cleaned WHERE name IS NOT NULL AND price IS NOT NULL),
placed AS (
  SELECT *, CASE WHEN price < 10000 THEN 'budget' WHEN price < 40000 THEN 'mid' ELSE 'none' END AS segment,
    CASE WHEN usual_price < 10000 THEN 'budget' WHEN usual_price < 40000 THEN 'mid' ELSE 'none' END AS usual_segment
  FROM priced)
SELECT * FROM placed WHERE segment <> usual_segment
"""
