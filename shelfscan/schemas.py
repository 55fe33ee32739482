"""Explicit schemas of the input tables, so no job pays for (or depends on) inference."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOP_SELECTORS = _schema(
    ("selector_id", LongType()),
    ("layout", StringType()),
    ("field", StringType()),
    ("tag", StringType()),
    ("class_attr", StringType()),
)

CRAWL_TARGETS = _schema(
    ("target_id", LongType()),
    ("layout", StringType()),
    ("base_url", StringType()),
    ("first_page", LongType()),
    ("stop_page", LongType()),
)

SEARCH_PAGES = _schema(
    ("page_id", LongType()),
    ("target_id", LongType()),
    ("layout", StringType()),
    ("page_no", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("html", StringType()),
)

LISTING_EXPORT = _schema(
    ("row_id", LongType()),
    ("export_id", LongType()),
    ("exported_at", TimestampType()),
    ("mobile_name", StringType()),
    ("prices", StringType()),
    ("reviews", StringType()),
    ("ram_spec", StringType()),
    ("storage_spec", StringType()),
)

RATING_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("price", StringType()),
    ("ram_gb", StringType()),
    ("storage_gb", StringType()),
)

TABLES = {
    "shop_selectors": SHOP_SELECTORS,
    "crawl_targets": CRAWL_TARGETS,
    "search_pages": SEARCH_PAGES,
    "listing_export": LISTING_EXPORT,
    "rating_requests": RATING_REQUESTS,
}
