"""Results do not depend on how Spark partitions the work (the model included)."""

from __future__ import annotations

import pytest

from frames import rows, values_close
from shelfscan.plans import crawl, harvest, listings, rating, recrawl

QUERIES = [
    listings.clean_listings, listings.describe_listings, listings.export_quality_summary,
    listings.cheapest_per_spec, listings.top_rated_budget, listings.sample_listings,
    crawl.latest_page_fetch, crawl.crawl_gaps, harvest.align_by_anchor, harvest.align_by_position,
    recrawl.price_changes_on_refetch, rating.rating_report,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_with_other_shuffle_partitions(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        first = query(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        second = query(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    a, b = rows(first, list(first.columns)), rows(second, list(second.columns))
    assert len(a) == len(b) and all(values_close(x, y) for x, y in zip(a, b))
