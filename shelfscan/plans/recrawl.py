"""Refetched pages: keep listings current, resume harvests, track price moves, compare shops.

Refetches of a URL are separate stored fetches; the latest usable one (by
``fetched_at``, then ``page_id``) is the page's current state, whatever order
the rows were stored in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.functions import text as T
from shelfscan.operators import align as A
from shelfscan.operators import crawl as C
from shelfscan.operators import markup as M
from shelfscan.operators.clean import segment_name
from shelfscan.plans import harvest as H
from shelfscan.sources import snapshots
from shelfscan.sources.tables import read_search_pages, read_selectors

CURRENT_COLUMNS = ["url", "slot", "page_id", "fetched_at", "layout", *A.LISTING_TEXT_COLUMNS]
SEGMENTS = ("budget", "mid", "none")
LAYOUTS = ("a", "b")


def _harvest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.harvest_rows(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))


def harvest_with_time(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Harvest rows plus the fetch time of their page."""
    return H.anchored_rows(pages, selectors, carry=("layout", "url", "fetched_at"))


def usable_fetches(pages: DataFrame) -> DataFrame:
    """(url, page_id, fetched_at) of distinct usable fetches."""
    return C.fetch_meta(pages).filter("usable").select("url", "page_id", "fetched_at")


def merge_latest(state: DataFrame | None, current: DataFrame | None,
                 fetches: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply new usable ``fetches`` and their harvest ``rows`` to a listings table.

    ``state`` holds each url's latest applied fetch (url, page_id, fetched_at);
    ``current`` the table's rows.  A url moves to a new fetch only when it is
    newer (fetched_at, then page_id), so late-arriving old fetches change
    nothing, slots the newer fetch lacks disappear, and applying the same
    fetches twice is a no-op.  Returns (new state, new table).
    """
    candidates = fetches.select("url", "page_id", "fetched_at")
    if state is not None:
        candidates = candidates.unionByName(state.select("url", "page_id", "fetched_at"))
    new_state = candidates.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("w")
    ).select("url", F.col("w.page_id").alias("page_id"), F.col("w.fetched_at").alias("fetched_at"))
    pool = rows.select(*CURRENT_COLUMNS)
    if current is not None:
        pool = pool.unionByName(current.select(*CURRENT_COLUMNS))
    table = pool.join(new_state.select("url", "page_id"), ["url", "page_id"], "left_semi").dropDuplicates(
        ["url", "slot"])
    return new_state, table.select(*CURRENT_COLUMNS)


def newer_fetches(fetches: DataFrame, pages: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable fetches newer than their url's applied one, and only their pages.

    Older fetches can never replace what a url holds, so they are neither parsed
    nor merged; the comparison runs on the narrow fetch rows.
    """
    applied = state.select("url", F.struct("fetched_at", "page_id").alias("applied"))
    newer = fetches.join(applied, "url", "left").filter(
        F.col("applied").isNull() | (F.struct("fetched_at", "page_id") > F.col("applied"))
    ).select("url", "page_id", "fetched_at")
    return newer, C.pages_by_id(pages, newer)


def current_listings(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """The listings of each url's latest usable fetch.  Older fetches aren't parsed."""
    return harvest_with_time(C.pages_by_id(pages, C.newest_usable(pages)), selectors).select(*CURRENT_COLUMNS)


def run_merge_recrawl(spark: SparkSession, pages: DataFrame, selectors: DataFrame, table_root: str) -> DataFrame:
    """Upsert the listings of ``pages`` into the versioned table at ``table_root``.

    A version's listings are written before its state, so a finished state
    version always has finished listings; a new run takes a version number
    no earlier attempt has used.
    """
    state_root, listings_root = os.path.join(table_root, "state"), os.path.join(table_root, "listings")
    base = snapshots.latest(spark, state_root)
    state = current = None
    fetches = C.newest_usable(pages)
    if base is not None:
        state = snapshots.read_version(spark, state_root, base)
        current = snapshots.read_version(spark, listings_root, base)
        fetches, pages = newer_fetches(fetches, pages, state)
    else:
        pages = C.pages_by_id(pages, fetches)
    new_state, table = merge_latest(state, current, fetches, harvest_with_time(pages, selectors))
    version = max(snapshots.next_version(spark, state_root), snapshots.next_version(spark, listings_root))
    snapshots.write_version(table, listings_root, version)
    snapshots.write_version(new_state, state_root, version)
    return snapshots.read_version(spark, listings_root, version)


def merge_recrawl_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page url holds the listings of its latest usable fetch (an upserted table)."""
    root = workspace.job_dir(spark, tables_dir, "current_listings")
    return run_merge_recrawl(spark, read_search_pages(spark, tables_dir),
                             read_selectors(spark, tables_dir), root).select(*CURRENT_COLUMNS)


# -- resumable harvest -------------------------------------------------------------

def harvest_increment(spark: SparkSession, pages: DataFrame, selectors: DataFrame, runs_root: str,
                      version: int) -> None:
    """Harvest the pages that no committed earlier version has done into ``version``.

    The version holds the listing rows plus one marker row per harvested page
    (slot -1), written in one commit: a page is either done with all its rows or
    not done at all, and a page seen again later (a stored copy, a rerun) is
    skipped.  Rewriting the same version (a retry) replaces it.
    """
    todo = pages.filter(F.col("layout").isin(*LAYOUTS))
    earlier = [path for v, path in snapshots.committed_paths(spark, runs_root).items() if v < version]
    if earlier:
        done = spark.read.parquet(*earlier).filter(
            F.col("slot") < 0).select("page_id")
        # Pages still to do are found on ids alone; when they are few (the usual
        # rerun) they are broadcast, so page bodies are not shuffled for the filter.
        todo_ids = todo.select("page_id").join(done, "page_id", "left_anti").distinct()
        if todo_ids.count() <= M.MAX_BROADCAST_PAGE_IDS:
            todo = todo.join(F.broadcast(todo_ids), "page_id", "left_semi")
        else:
            todo = todo.dropDuplicates(["page_id"]).join(done, "page_id", "left_anti")
    rows = H.harvest_rows(todo, selectors)
    markers = M.usable(todo).select("page_id").distinct().select(
        "page_id", F.lit(-1).cast("int").alias("slot"),
        *[F.lit(None).cast("string").alias(c) for c in ["layout", "url", *A.LISTING_TEXT_COLUMNS]],
    )
    snapshots.write_version(rows.unionByName(markers), runs_root, version)


def harvested_rows(spark: SparkSession, runs_root: str) -> DataFrame:
    """All listing rows of the committed versions under ``runs_root``."""
    finished = snapshots.committed_paths(spark, runs_root).values()
    if not finished:
        return spark.createDataFrame([], H.harvest_schema())
    return spark.read.parquet(*finished).filter(
        F.col("slot") >= 0).select(*H.LISTING_ROW_COLUMNS)


def run_resumable_harvest(spark: SparkSession, pages: DataFrame, selectors: DataFrame, root: str) -> DataFrame:
    """Harvest only pages no finished run has done; a run that stopped before finishing
    counts for nothing.  Returns all harvested rows so far."""
    runs_root = os.path.join(root, "runs")
    harvest_increment(spark, pages, selectors, runs_root, snapshots.next_version(spark, runs_root))
    return harvested_rows(spark, runs_root)


def resume_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest stored pages restartably: a rerun finishes the work without losing or repeating rows."""
    root = workspace.job_dir(spark, tables_dir, "resumable_harvest")
    return run_resumable_harvest(spark, read_search_pages(spark, tables_dir),
                                 read_selectors(spark, tables_dir), root)


# -- reports over harvested rows ---------------------------------------------------

def parsed_price(c="price"):
    """A harvested price text as a number (commas removed)."""
    return T.parse_price(c)


def price_changes(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Listings whose price differs between a url's two latest usable fetches.

    The two latest fetches per url come from a top-2 window (cut map-side before
    the shuffle), and only their pages are parsed; both fetches' rows then meet in one
    aggregate per (url, name).  A url fetched once has no change to show and isn't parsed.
    """
    order = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    ranked = usable_fetches(pages).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= 2)
    ranked = ranked.withColumn("n", F.count("*").over(Window.partitionBy("url"))).filter(F.col("n") == 2)
    rows = H.harvest_rows(C.pages_by_id(pages, ranked), selectors).filter(F.col("name").isNotNull())
    per_name = rows.groupBy("page_id", "name").agg(F.min_by("price", "slot").alias("price"))
    tagged = per_name.join(ranked.select("page_id", "url", "rank"), "page_id")
    newer, older = F.col("rank") == 1, F.col("rank") == 2
    pairs = tagged.groupBy("url", "name").agg(
        F.max(F.when(older, F.col("page_id"))).alias("old_page_id"),
        F.max(F.when(newer, F.col("page_id"))).alias("new_page_id"),
        F.max(F.when(older, parsed_price())).alias("old_price"),
        F.max(F.when(newer, parsed_price())).alias("new_price"),
    )
    return pairs.filter(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
        & (F.col("old_price") != F.col("new_price"))
    ).select("url", "name", "old_page_id", "new_page_id", "old_price", "new_price")


def price_changes_on_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose price differs between a page's two latest usable fetches."""
    return price_changes(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))


def layout_segment_counts(rows: DataFrame) -> DataFrame:
    """Harvested rows per layout and price segment: all six combinations, 0 allowed."""
    rows = rows.withColumn("segment", segment_name(parsed_price()))
    combos = [(lay, seg) for lay in LAYOUTS for seg in SEGMENTS]
    counts = rows.agg(*[
        F.count_if((F.col("layout") == lay) & (F.col("segment") == seg)).alias(f"{lay}_{seg}")
        for lay, seg in combos
    ])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(lay).alias("layout"), F.lit(seg).alias("segment"),
                 F.col(f"{lay}_{seg}").cast("bigint").alias("n"))
        for lay, seg in combos
    ])).alias("c")).select("c.layout", "c.segment", "c.n")


def segment_counts_by_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested listings per shop layout and price segment."""
    return layout_segment_counts(_harvest_rows(spark, tables_dir))


def model_key(name="name"):
    """The phone model a title names: text before the first '(' or '|', trimmed, lower-cased."""
    head = F.regexp_extract(F.col(name), r"^([^(|]*)", 1)
    return F.lower(F.regexp_replace(head, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def compare_shop_prices(rows: DataFrame) -> DataFrame:
    """Per phone model seen in both layouts: each shop's lowest price, row counts, the cheaper shop."""
    priced = rows.select(
        "layout", model_key().alias("model"), parsed_price().alias("price")
    ).filter(F.col("price").isNotNull() & (F.length("model") > 0))
    per_model = priced.groupBy("model").agg(
        F.min(F.when(F.col("layout") == "a", F.col("price"))).alias("min_price_a"),
        F.min(F.when(F.col("layout") == "b", F.col("price"))).alias("min_price_b"),
        F.count_if(F.col("layout") == "a").cast("bigint").alias("n_a"),
        F.count_if(F.col("layout") == "b").cast("bigint").alias("n_b"),
    ).filter((F.col("n_a") > 0) & (F.col("n_b") > 0))
    cheaper = (
        F.when(F.col("min_price_a") < F.col("min_price_b"), F.lit("a"))
        .when(F.col("min_price_b") < F.col("min_price_a"), F.lit("b"))
        .otherwise(F.lit("same"))
    )
    return per_model.select("model", "min_price_a", "min_price_b", "n_a", "n_b", cheaper.alias("cheaper"))


def shop_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two shops' lowest prices for the same phone model, and which is cheaper."""
    return compare_shop_prices(_harvest_rows(spark, tables_dir))


def utc_day(ts: str = "fetched_at"):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def model_price_history(rows: DataFrame) -> DataFrame:
    """Per phone model, shop layout and UTC fetch day: the lowest price and the priced rows."""
    priced = rows.select(
        model_key().alias("model"), "layout", utc_day().alias("day"), parsed_price().alias("price")
    ).filter(F.col("price").isNotNull() & (F.length("model") > 0))
    return priced.groupBy("model", "layout", "day").agg(
        F.min("price").alias("min_price"), F.count(F.lit(1)).alias("n_listings")
    )


def price_history_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lowest harvested price of each phone model in each shop, from every usable fetch."""
    pages = read_search_pages(spark, tables_dir)
    return model_price_history(harvest_with_time(pages, read_selectors(spark, tables_dir)))
