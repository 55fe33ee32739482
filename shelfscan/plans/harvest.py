"""Stored search pages -> matched elements -> field values -> listing rows (and CSV).

Each entry point reads ``search_pages`` and ``shop_selectors`` from a tables
folder with fixed schemas; when only one shop layout is needed the layout
filter reaches the parquet scan.  Pages are parsed once per job, and one shuffle
by page clusters everything that follows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.functions import text as T
from shelfscan.operators import align as A
from shelfscan.operators import crawl as C
from shelfscan.operators import layouts as L
from shelfscan.operators import markup as M
from shelfscan.schemas import SEARCH_PAGES, SHOP_SELECTORS
from shelfscan.sources import csvfiles, snapshots
from shelfscan.sources.tables import read_search_pages, read_selectors

LISTING_ROW_COLUMNS = ["page_id", "slot", "layout", "url", *A.LISTING_TEXT_COLUMNS]


def harvest_schema() -> str:
    """Schema of harvested listing rows, for empty results."""
    texts = ", ".join(f"{c} string" for c in A.LISTING_TEXT_COLUMNS)
    return f"page_id long, slot int, layout string, url string, {texts}"


def _pages(spark: SparkSession, tables_dir: str, layouts=None) -> DataFrame:
    pages = read_search_pages(spark, tables_dir)
    if layouts is not None:
        pages = pages.filter(F.col("layout").isin(list(layouts)))
    return pages


def elements(spark: SparkSession, tables_dir: str, layouts=None, text_fields=None) -> DataFrame:
    """Selector matches on the usable pages of ``layouts`` (all when None), one per element."""
    return M.page_elements(_pages(spark, tables_dir, layouts), read_selectors(spark, tables_dir),
                           text_fields)


def fields(spark: SparkSession, tables_dir: str, layouts=("a", "b"), mode: str = L.INTENDED) -> DataFrame:
    """Field values of the usable pages of ``layouts`` under one rule set."""
    return L.extract_fields(elements(spark, tables_dir, layouts, L.TEXT_FIELDS), layouts, mode)


def harvest_rows(pages: DataFrame, selectors: DataFrame, literal: bool = False) -> DataFrame:
    """Listing texts from pages: anchor pairing, or global positional pairing when literal."""
    if literal:
        el = M.page_elements(pages.filter(F.col("layout").isin("a", "b")), selectors, L.TEXT_FIELDS)
        return A.align_by_position(L.extract_fields(el, ("a", "b"), L.LITERAL))
    return anchored_rows(pages, selectors)


def anchored_rows(pages: DataFrame, selectors: DataFrame, carry=("layout", "url")) -> DataFrame:
    """Listing rows by anchor pairing, with the page's ``carry`` columns."""
    slots = M.page_slots(pages.filter(F.col("layout").isin("a", "b")), selectors, L.TEXT_FIELDS)
    return A.align_by_anchor(L.slot_fields(slots), carry)


def run_harvest(spark: SparkSession, pages_path: str, selectors_path: str, output_dir: str,
                literal: bool = False) -> DataFrame:
    """Harvest stored pages into ``output_dir``: ``table`` (parquet) and ``csv`` (the export).

    Each run publishes a new version of both, which replaces the previous one for
    readers (``snapshots.read_latest``); nothing is deleted.  Returns the table.
    """
    pages = spark.read.schema(SEARCH_PAGES).parquet(pages_path)
    selectors = spark.read.schema(SHOP_SELECTORS).parquet(selectors_path)
    written = snapshots.publish(harvest_rows(pages, selectors, literal), os.path.join(output_dir, "table"))
    csv_root = os.path.join(output_dir, "csv")
    if literal:
        export, headers = written.orderBy("row_id"), csvfiles.CSV_HEADERS
    else:
        export, headers = written, None
    snapshots.write_attempt(spark, csv_root, snapshots.next_version(spark, csv_root),
                            lambda path: csvfiles.csv_sink(export, path, headers))
    return written


# -- entry points taking (spark, tables_dir) -------------------------------------

def harvest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages of both shops -> one listings table, also saved as CSV."""
    out = workspace.job_dir(spark, tables_dir, "harvest_listings")
    return run_harvest(spark, os.path.join(tables_dir, "search_pages.parquet"),
                       os.path.join(tables_dir, "shop_selectors.parquet"), out).select(
        *LISTING_ROW_COLUMNS)


def harvest_listings_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compatibility table: literal field rules and global positional pairing."""
    out = workspace.job_dir(spark, tables_dir, "harvest_listings_literal")
    return run_harvest(spark, os.path.join(tables_dir, "search_pages.parquet"),
                       os.path.join(tables_dir, "shop_selectors.parquet"), out, literal=True).select(
        "row_id", *A.LISTING_TEXT_COLUMNS)


def html_select_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every selector match on every usable page: page, selector, field and position."""
    return M.html_select_all(elements(spark, tables_dir, text_fields=()))


def html_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded text of every selector match (comments, scripts and styles left out)."""
    return M.html_text(elements(spark, tables_dir))


def html_select_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each selector's first match per usable page (null when none) and its match count."""
    return M.html_select_first(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))


def join_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable layout a page: its title texts in document order joined by single spaces."""
    return M.join_fragments(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir), "a", "name")


def fields_layout_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout a values (name, price, rating, RAM, storage) under the intended rules."""
    return L.fields_output(fields(spark, tables_dir, ("a",), L.INTENDED))


def fields_layout_a_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout a values under the compatibility rules (digit-only ratings, page-wide specs)."""
    return L.fields_output(fields(spark, tables_dir, ("a",), L.LITERAL))


def fields_layout_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout b values under the intended rules (both rupee-sign forms, specs from bullets)."""
    return L.fields_output(fields(spark, tables_dir, ("b",), L.INTENDED))


def fields_layout_b_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout b values under the compatibility rules (garbled-sign prices, no RAM)."""
    return L.fields_output(fields(spark, tables_dir, ("b",), L.LITERAL))


def fields_layout_b_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout b values the diagnostic way: verbatim texts, RAM and storage for every bullet."""
    return L.fields_output(fields(spark, tables_dir, ("b",), L.RAW))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both shops' values in one table (one parse pass over both layouts)."""
    return L.fields_output(fields(spark, tables_dir, ("a", "b"), L.INTENDED))


def field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values per field over both shops, with the shortfall against the longest field."""
    return A.field_counts(fields(spark, tables_dir, ("a", "b"), L.INTENDED))


def layout_b_extraction_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw per-field value counts over layout b pages, with the shortfall against the longest."""
    return A.field_counts(fields(spark, tables_dir, ("b",), L.RAW))


def align_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows by global position, as padded per-field lists pair them."""
    return A.align_by_position(fields(spark, tables_dir, ("a", "b"), L.INTENDED))


def align_by_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows by attaching each value to the product name it follows on its page."""
    return anchored_rows(read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir))


def extract_specs_spaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAM and storage (with fallbacks) from every layout b spec bullet."""
    specs = T.extract_specs_spaced(F.col("text"))
    return L.element_values(elements(spark, tables_dir, ["b"], ("specs",)), "b", "specs", specs, "s").select(
        "page_id", "pos", "s.ram_gb", "s.storage_gb"
    )


def extract_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decimal star rating of every layout a rating element ('8' when none)."""
    return L.element_values(elements(spark, tables_dir, ["a"], ("rating",)), "a", "rating",
                            T.extract_rating(F.col("text")), "rating")


def extract_rating_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digit run before the star phrase of every layout a rating element ('8' when none)."""
    return L.element_values(elements(spark, tables_dir, ["a"], ("rating",)), "a", "rating",
                            T.extract_rating(F.col("text"), literal=True), "rating")


def extract_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rupee amount of every layout b price element, either sign form ('8000' when none)."""
    return L.element_values(elements(spark, tables_dir, ["b"], ("price",)), "b", "price",
                            T.extract_price(F.col("text")), "price")


def extract_price_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rupee amount after the garbled sign only, for every layout b price element."""
    return L.element_values(elements(spark, tables_dir, ["b"], ("price",)), "b", "price",
                            T.extract_price(F.col("text"), literal=True), "price")


def quarantine_pages(spark: SparkSession, pages: DataFrame, selectors: DataFrame,
                     quarantine_path: str, passed_path: str, anchor: str = "name") -> DataFrame:
    """Split stored fetches: failing ones (one row per distinct fetch, with its first failing
    check) to ``quarantine_path``, the rest to ``passed_path`` for harvesting (stored copies
    are left for the harvest to collapse).  Returns the quarantined table."""
    meta = C.fetch_meta(pages)
    name_counts = (
        M.page_elements(pages, selectors, ())
        .filter(F.col("field") == anchor)
        .groupBy("page_id").agg(F.count(F.lit(1)).alias("n_names"))
    )
    reasons = C.quarantine_reasons(meta, selectors, name_counts, anchor)
    quarantined = snapshots.publish(reasons.filter(F.col("reason").isNotNull()), quarantine_path)
    # Every check but 'no_listings' looks at the fetch row alone, so passing pages
    # are a filter on the scan; only the (usually few) pages without listings are
    # removed by an anti-join, and page bodies are never shuffled for it.
    known = selectors.select("layout").distinct()
    known = M.broadcast_if_small(known, selectors)
    no_listings = quarantined.filter(F.col("reason") == "no_listings").select("page_id")
    passed = M.usable(pages).join(known, "layout", "left_semi")
    if no_listings.count() <= M.MAX_BROADCAST_PAGE_IDS:
        passed = passed.join(F.broadcast(no_listings), "page_id", "left_anti")
    else:
        passed = passed.dropDuplicates(["page_id"]).join(no_listings, "page_id", "left_anti")
    snapshots.publish(passed, passed_path)
    return quarantined


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fetches that cannot yield listings, each with its first failing check."""
    out = workspace.job_dir(spark, tables_dir, "quarantine_bad_pages")
    return quarantine_pages(
        spark, read_search_pages(spark, tables_dir), read_selectors(spark, tables_dir),
        os.path.join(out, "quarantined"), os.path.join(out, "passed"),
    ).select("page_id", "url", "layout", "http_status", "reason")
