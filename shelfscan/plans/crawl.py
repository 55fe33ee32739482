"""Crawl plans: which pages to fetch, which stored fetches count, what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators import crawl as C
from shelfscan.sources.tables import read_search_pages, read_targets


def page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search-page URL each crawl target asks for, one per page number."""
    return C.page_manifest(read_targets(spark, tables_dir))


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored fetches of the URLs the manifest lists, whatever their status."""
    return C.page_scan(read_search_pages(spark, tables_dir), page_manifest(spark, tables_dir))


def latest_page_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page url with a usable fetch: the latest one (fetched_at, then page_id) and fetch counts."""
    return C.latest_page_fetch(C.fetch_meta(read_search_pages(spark, tables_dir)))


def crawl_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest pages still lacking a usable fetch, with failed-fetch count and last status, for retries."""
    return C.crawl_gaps(page_manifest(spark, tables_dir),
                        C.fetch_meta(read_search_pages(spark, tables_dir)))


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl health per layout and HTTP status: fetches, distinct urls, empty bodies, time span."""
    return C.fetch_status_summary(C.fetch_meta(read_search_pages(spark, tables_dir)))


def crawl_target_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each crawl target is: pages asked for, fetched, usable, missing, share done."""
    targets = read_targets(spark, tables_dir)
    return C.crawl_target_progress(targets, C.page_manifest(targets),
                                   C.fetch_meta(read_search_pages(spark, tables_dir)))


_USABLE = "http_status = 200 AND length(html) > 0"

MANIFEST_SQL = """
SELECT target_id, layout, p AS page_no, base_url || CAST(p AS VARCHAR) AS url
FROM crawl_targets, range(first_page, stop_page) t(p)
WHERE stop_page IS NOT NULL AND stop_page > first_page"""

MANIFEST_FETCHES_SQL = f"""
WITH manifest AS ({MANIFEST_SQL}),
fetches AS (SELECT DISTINCT page_id, layout, page_no, url, fetched_at, http_status, html FROM search_pages)
SELECT * FROM fetches WHERE url IN (SELECT url FROM manifest)"""

LATEST_USABLE_FETCH_SQL = f"""
WITH fetches AS (SELECT DISTINCT * FROM search_pages),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM fetches WHERE {_USABLE}),
counts AS (
  SELECT url, count(*) AS n_fetches, count(*) FILTER (WHERE {_USABLE}) AS n_usable
  FROM fetches GROUP BY url)
SELECT r.url, r.page_id, r.layout, r.page_no, r.fetched_at, c.n_fetches, c.n_usable
FROM ranked r JOIN counts c USING (url) WHERE r.rn = 1"""

CRAWL_GAPS_SQL = f"""
WITH manifest AS ({MANIFEST_SQL}),
fetches AS (SELECT DISTINCT * FROM search_pages),
ranked AS (
  SELECT url, http_status, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM fetches),
counts AS (
  SELECT url, count(*) AS n_fetches, count(*) FILTER (WHERE {_USABLE}) AS n_usable
  FROM fetches GROUP BY url)
SELECT m.target_id, m.page_no, m.url, COALESCE(c.n_fetches, 0) AS n_failed, r.http_status AS last_status
FROM manifest m LEFT JOIN counts c USING (url) LEFT JOIN ranked r ON r.url = m.url AND r.rn = 1
WHERE COALESCE(c.n_usable, 0) = 0"""

FETCH_STATUS_SUMMARY_SQL = """
WITH fetches AS (SELECT DISTINCT * FROM search_pages)
SELECT layout, http_status, count(*) AS n_fetches, count(DISTINCT url) AS n_urls,
       count(*) FILTER (WHERE html IS NULL OR html = '') AS n_empty,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM fetches GROUP BY layout, http_status"""

TARGET_PROGRESS_SQL = f"""
WITH manifest AS ({MANIFEST_SQL}),
fetches AS (SELECT DISTINCT * FROM search_pages),
per_url AS (SELECT url, count(*) FILTER (WHERE {_USABLE}) AS n_usable FROM fetches GROUP BY url),
pages AS (
  SELECT m.target_id, count(*) AS n_pages, count(p.url) AS n_fetched,
         count(*) FILTER (WHERE p.n_usable > 0) AS n_done
  FROM manifest m LEFT JOIN per_url p USING (url) GROUP BY m.target_id)
SELECT t.target_id, t.layout, COALESCE(n_pages, 0) AS n_pages, COALESCE(n_fetched, 0) AS n_fetched,
       COALESCE(n_done, 0) AS n_usable, COALESCE(n_pages, 0) - COALESCE(n_done, 0) AS n_missing,
       CASE WHEN n_pages > 0 THEN n_done / n_pages END AS done_share
FROM crawl_targets t LEFT JOIN pages USING (target_id)"""
