"""Crawl bookkeeping: page manifest, stored fetches, latest usable fetch, gaps, health.

Stored fetches may repeat (a row stored twice is identical in every column, so
equal page_ids are copies).  The reports only need a few small columns per
fetch, so copies are removed on that narrow projection and the body contributes
a computed ``usable`` flag only; ``page_scan``, which returns the bodies,
shuffles them once, by page id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.operators import markup as M

FETCH_COLUMNS = ["page_id", "layout", "page_no", "url", "fetched_at", "http_status", "html"]


def page_manifest(targets: DataFrame) -> DataFrame:
    """One row per target and page number first_page <= p < stop_page; url = base_url + p."""
    valid = targets.filter(
        F.col("stop_page").isNotNull() & (F.col("stop_page") > F.col("first_page"))
    )
    return valid.select(
        "target_id",
        "layout",
        "base_url",
        F.explode(F.sequence(F.col("first_page"), F.col("stop_page") - 1)).alias("page_no"),
    ).select(
        "target_id",
        "layout",
        F.col("page_no").cast("bigint").alias("page_no"),
        F.concat(F.col("base_url"), F.col("page_no").cast("string")).alias("url"),
    )


def manifest_for(spark, layout: str, base_url: str, first_page: int, stop_page: int,
                 target_id: int = 0) -> DataFrame:
    """The manifest of one listing given by hand: pages first_page <= p < stop_page."""
    target = spark.createDataFrame(
        [(target_id, layout, base_url, first_page, stop_page)],
        "target_id long, layout string, base_url string, first_page long, stop_page long",
    )
    return page_manifest(target)


def page_scan(pages: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Distinct stored fetches, restricted to manifest URLs when a manifest is given.

    Stored copies are removed first: the aggregate combines copies within each
    task before the shuffle (by hash, without sorting page bodies), so even a page stored very many times reaches one
    reducer only once per task.  The URL test runs on a narrow (page_id, url)
    projection and joins on the page partitioning the dedup already made.
    """
    fetches = pages.select(*FETCH_COLUMNS).distinct()  # copies are equal in every column
    if manifest is not None:
        wanted = (
            pages.select("page_id", "url")
            .join(manifest.select("url").distinct(), "url", "left_semi")
            .select("page_id")
            .distinct()
        )
        fetches = fetches.join(wanted, "page_id", "left_semi")
    return fetches.select(*FETCH_COLUMNS)


def usable_flag():
    return (F.col("http_status") == 200) & F.coalesce(F.length("html") > 0, F.lit(False))


def fetch_meta(pages: DataFrame) -> DataFrame:
    """One narrow row per distinct fetch: keys, status, emptiness and usability."""
    return (
        pages.select(
            "page_id", "layout", "page_no", "url", "fetched_at", "http_status",
            usable_flag().alias("usable"),
            (F.col("html").isNull() | (F.length("html") == 0)).alias("empty"),
        )
        .dropDuplicates(["page_id"])
    )


def pages_by_id(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored fetches with the given distinct ``page_id``s.

    Few ids are broadcast, so that page bodies stay where they are; beyond that, copies go
    first and the rest meets its ids in a join by page id.
    """
    ids = ids.select("page_id")
    if ids.count() <= M.MAX_BROADCAST_PAGE_IDS:
        return pages.join(F.broadcast(ids), "page_id", "left_semi")
    return pages.dropDuplicates(["page_id"]).join(ids, "page_id", "left_semi")


def newest_usable(pages: DataFrame, *columns: str) -> DataFrame:
    """Per url with a usable fetch: ``page_id`` and ``fetched_at`` of the latest one (by time, then id), and ``columns`` of it."""
    latest = F.max(F.struct("fetched_at", "page_id", *columns)).alias("latest")
    return M.usable(pages).groupBy("url").agg(latest).select("url", *(F.col(f"latest.{c}") for c in ("page_id", "fetched_at", *columns)))


def latest_page_fetch(meta: DataFrame) -> DataFrame:
    """Per url with a usable fetch: the latest usable one (fetched_at, then page_id) and counts."""
    latest = F.max(F.when(F.col("usable"), F.struct("fetched_at", "page_id", "layout", "page_no")))
    return (
        meta.groupBy("url")
        .agg(
            latest.alias("latest"),
            F.count(F.lit(1)).alias("n_fetches"),
            F.count_if("usable").alias("n_usable"),
        )
        .filter(F.col("n_usable") > 0)
        .select(
            "url",
            F.col("latest.page_id").alias("page_id"),
            F.col("latest.layout").alias("layout"),
            F.col("latest.page_no").alias("page_no"),
            F.col("latest.fetched_at").alias("fetched_at"),
            F.col("n_fetches").cast("bigint"),
            F.col("n_usable").cast("bigint"),
        )
    )


def crawl_gaps(manifest: DataFrame, meta: DataFrame) -> DataFrame:
    """Manifest pages whose url has no usable fetch, with failed-fetch count and last status."""
    per_url = meta.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count_if("usable").alias("n_usable"),
        F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"),
    )
    return (
        manifest.join(per_url, "url", "left")
        .filter(F.coalesce(F.col("n_usable"), F.lit(0)) == 0)
        .select(
            "target_id",
            "page_no",
            "url",
            F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
            F.col("last.http_status").alias("last_status"),
        )
    )


def fetch_status_summary(meta: DataFrame) -> DataFrame:
    return meta.groupBy("layout", "http_status").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.countDistinct("url").alias("n_urls"),
        F.count_if("empty").alias("n_empty"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def quarantine_reasons(meta: DataFrame, selectors: DataFrame, name_counts: DataFrame,
                       anchor: str = "name") -> DataFrame:
    """Every distinct fetch with the first failing check, or null when it passes.

    ``name_counts`` holds (page_id, n_names) for usable pages of known layouts.
    """
    layouts = selectors.select("layout").distinct().withColumn("known", F.lit(True))
    layouts = M.broadcast_if_small(layouts, selectors)
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.lit("http_error"))
        .when(F.col("empty"), F.lit("empty"))
        .when(F.col("known").isNull(), F.lit("unknown_layout"))
        .when(F.coalesce(F.col("n_names"), F.lit(0)) == 0, F.lit("no_listings"))
    )
    return (
        meta.join(layouts, "layout", "left")
        .join(name_counts, "page_id", "left")
        .select("page_id", "url", "layout", "http_status", reason.alias("reason"))
    )


def crawl_target_progress(targets: DataFrame, manifest: DataFrame, meta: DataFrame) -> DataFrame:
    """Per crawl target: pages asked for, pages fetched at all, pages with a usable fetch,
    pages still missing one, and the share done (null for an empty range)."""
    per_url = meta.groupBy("url").agg(F.count_if("usable").alias("n_usable"))
    pages = manifest.join(per_url, "url", "left").groupBy("target_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count("n_usable").alias("n_fetched"),
        F.count_if(F.col("n_usable") > 0).alias("n_done"),
    )
    return targets.select("target_id", "layout").join(pages, "target_id", "left").select(
        "target_id",
        "layout",
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
        F.coalesce("n_fetched", F.lit(0)).cast("bigint").alias("n_fetched"),
        F.coalesce("n_done", F.lit(0)).cast("bigint").alias("n_usable"),
        (F.coalesce("n_pages", F.lit(0)) - F.coalesce("n_done", F.lit(0))).cast("bigint").alias("n_missing"),
        F.when(F.col("n_pages") > 0, F.col("n_done") / F.col("n_pages")).alias("done_share"),
    )
