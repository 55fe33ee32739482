"""Watches over the shops' pages and the model's inputs, to notice when something has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.functions import text as T
from shelfscan.operators import crawl as C
from shelfscan.operators import markup as M
from shelfscan.operators import model as MD
from shelfscan.operators.drift import daily_distance
from shelfscan.plans import listings as LS
from shelfscan.plans.harvest import harvest_rows
from shelfscan.plans.recrawl import harvest_with_time, model_key, utc_day
from shelfscan.sources.tables import read_export, read_requests, read_search_pages, read_selectors


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how far scoring requests lie from the data that the budget model was trained on."""
    trained = LS.split_rows(spark, tables_dir).where("split = 'train'")
    if trained.isEmpty():
        raise ValueError("no training rows: there is nothing to compare requests with")
    requests = LS.parse_requests_frame(read_requests(spark, tables_dir)).withColumn("day", utc_day("requested_at"))
    return daily_distance(requests, trained, MD.FEATURES)


def daily_selector_matches(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Per selector and day with usable pages of its layout: those pages, the ones it matches, its matches, and whether it has stopped matching."""
    fetched = C.fetch_meta(pages).where("usable").groupBy("layout", utc_day().alias("day")).agg(F.count("*").alias("n_pages"))
    calendar = fetched.join(M.broadcast_if_small(selectors.select("selector_id", "layout"), selectors), "layout")
    on_page = M.page_elements(pages, selectors, ()).groupBy("selector_id", "page_id", utc_day().alias("day")).agg(F.count("*").alias("n"))
    matched = on_page.groupBy("selector_id", "day").agg(F.count("*").alias("n_matched"), F.sum("n").alias("n_elements"))
    counts = calendar.join(matched, ["selector_id", "day"], "left").fillna(0, ["n_matched", "n_elements"])
    so_far = Window.partitionBy("selector_id").orderBy("day")
    stopped = (F.col("n_matched") == 0) & (F.max("n_matched").over(so_far) > 0)
    return counts.select("selector_id", "day", "n_pages", "n_matched", "n_elements", stopped.alias("stopped"))


def selector_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, on how many pages each selector still matches."""
    return daily_selector_matches(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))


def new_names_per_page(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Per url (its latest usable fetch): the names on it, and those on no page of the same crawl target with a smaller number."""
    chosen = C.newest_usable(pages, "target_id", "page_no")
    names = harvest_rows(C.pages_by_id(pages, chosen), selectors).where("name IS NOT NULL").select("page_id", "name").distinct()
    placed = names.join(chosen, "page_id")
    first = F.min("page_no").over(Window.partitionBy("target_id", "name"))
    counts = placed.withColumn("first", first).groupBy("page_id").agg(
        F.count("*").alias("n_names"), F.count_if(F.col("page_no") == F.col("first")).alias("n_new"))
    return chosen.join(counts, "page_id", "left").fillna(0, ["n_names", "n_new"]).select("url", "target_id", "page_no", "n_names", "n_new")


def page_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many new phones each result page adds to the earlier pages of its crawl target."""
    return new_names_per_page(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))


def price_index(listings: DataFrame) -> DataFrame:
    """Per shop layout and day: how prices moved since its previous day with listings, over the names priced on both days, and the chained index (first day: 100).

    Names that come or go don't move the index.  Prices are averaged as logarithms, per name first.
    """
    workspace.shared_dir(listings.sparkSession)
    price = T.parse_price("price")
    daily = listings.where(price > 0).groupBy("layout", "name", utc_day().alias("day")).agg(F.avg(F.log(price)).alias("level")).checkpoint()  # read several times below
    following = F.lead("day").over(Window.partitionBy("layout").orderBy("day"))
    days = daily.select("layout", "day").distinct().select("layout", "day", following.alias("next"))
    before = daily.join(F.broadcast(days), ["layout", "day"]).select("layout", "name", F.col("next").alias("day"), F.col("level").alias("before"))
    moves = daily.join(before, ["layout", "name", "day"], "left").groupBy("layout", "day").agg(
        F.count("*").alias("n_names"), F.count("before").alias("n_matched"), F.coalesce(F.avg(F.col("level") - F.col("before")), F.lit(0.0)).alias("move"))
    so_far = F.sum("move").over(Window.partitionBy("layout").orderBy("day"))
    return moves.select("layout", "day", "n_names", "n_matched", F.exp("move").alias("change"), (100 * F.exp(so_far)).alias("price_index"))


def shop_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's price level from day to day, undistorted by which phones come and go."""
    return price_index(harvest_with_time(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir)))


#: A price as shops write it: perhaps a currency sign, then digits with commas.
PRICE_TEXT = (rf"^[\s\p{{Z}}]*(?:{T.RUPEE}|{T.RUPEE_GARBLED}|Rs\.)?[\s\p{{Z}}]*"
              r"(?:[0-9]+,|,+[0-9])[0-9,]*[\s\p{Z}]*\z")


def element_kinds(pages: DataFrame, names: DataFrame) -> DataFrame:
    """Kinds of elements (layout, tag, class) that hold titles of known phone models or prices, on pages of any layout.

    ``names`` has the known titles in a column ``name``.  Only elements without others inside count as titles or prices.
    """
    known = names.select(model_key().alias("model")).where("length(model) > 0").distinct()
    texts = M.page_kinds(pages)
    titles = texts.where("text IS NOT NULL").withColumn("model", model_key("text")).join(known, "model", "left_semi").select(
        "page_id", "layout", "tag", "class_attr", F.lit(0).cast("long").alias("n_elements"), F.col("n").alias("n_titles"), F.lit(0).cast("long").alias("n_prices"))
    prices = texts.select("page_id", "layout", "tag", "class_attr", F.col("n").alias("n_elements"), F.lit(0).cast("long").alias("n_titles"),
                          F.when(F.col("text").rlike(PRICE_TEXT), F.col("n")).otherwise(0).alias("n_prices"))
    counts = [F.sum(c).alias(c) for c in ("n_elements", "n_titles", "n_prices")]
    kind = ["layout", "tag", "class_attr"]
    per_page = titles.unionByName(prices).groupBy("page_id", *kind).agg(*counts)
    found = per_page.groupBy(*kind).agg(*counts, F.count_if((F.col("n_titles") > 0) | (F.col("n_prices") > 0)).alias("n_pages"))
    return found.where("n_pages > 0")


def find_selectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page elements hold phone titles and prices, to write selectors for a new shop or a changed one."""
    return element_kinds(read_search_pages(spark, tables_dir), read_export(spark, tables_dir).select(F.col("mobile_name").alias("name")))
