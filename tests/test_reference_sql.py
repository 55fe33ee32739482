"""Each SQL-expressible query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from frames import assert_same, duckdb_frame
from shelfscan.plans import crawl, listings

CASES = [
    (crawl.page_manifest, crawl.MANIFEST_SQL),
    (crawl.page_scan, crawl.MANIFEST_FETCHES_SQL),
    (crawl.latest_page_fetch, crawl.LATEST_USABLE_FETCH_SQL),
    (crawl.crawl_gaps, crawl.CRAWL_GAPS_SQL),
    (crawl.fetch_status_summary, crawl.FETCH_STATUS_SUMMARY_SQL),
    (crawl.crawl_target_progress, crawl.TARGET_PROGRESS_SQL),
    (listings.parse_price, listings.PARSED_PRICES_SQL),
    (listings.repair_rating, listings.REPAIRED_RATINGS_SQL),
    (listings.fill_ram, listings.FILLED_RAM_SQL),
    (listings.extract_specs_compact, listings.COMPACT_SPECS_SQL),
    (listings.parse_requests, listings.PARSED_REQUESTS_SQL),
    (listings.clean_listings, listings.CLEANED_LISTINGS_SQL),
    (listings.clean_listings_literal, listings.LITERAL_CLEANED_LISTINGS_SQL),
    (listings.dedup_listings, listings.DISTINCT_EXPORT_ROWS_SQL),
    (listings.filter_budget, listings.BUDGET_LISTINGS_SQL),
    (listings.filter_mid, listings.MID_LISTINGS_SQL),
    (listings.drop_nulls, listings.COMPLETE_LISTINGS_SQL),
    (listings.project_model_columns, listings.BUDGET_MODEL_COLUMNS_SQL),
    (listings.segment_counts, listings.SEGMENT_COUNTS_SQL),
    (listings.write_price_segments, listings.PRICE_SEGMENTS_SQL),
    (listings.train_test_split, listings.SPLIT_ASSIGNMENT_SQL),
    (listings.describe_listings, listings.SPLIT_PROFILE_SQL),
    (listings.preview_listings, listings.FIRST_TWENTY_LISTINGS_SQL),
    (listings.assemble_features, listings.BUDGET_FEATURES_SQL),
    (listings.spec_rating_means, listings.TRAIN_SPEC_RATING_MEANS_SQL),
    (listings.spec_config_counts, listings.SPEC_CONFIG_COUNTS_SQL),
    (listings.cheapest_per_spec, listings.CHEAPEST_PER_SPEC_SQL),
    (listings.top_rated_budget, listings.TOP_RATED_BUDGET_SQL),
    (listings.price_band_counts, listings.PRICE_BANDS_SQL),
    (listings.rating_distribution, listings.RATING_DISTRIBUTION_SQL),
    (listings.model_listing_counts, listings.TITLE_COUNTS_SQL),
    (listings.export_quality_summary, listings.EXPORT_QUALITY_SQL),
    (listings.listing_export_presence, listings.LISTING_PRESENCE_SQL),
    (listings.validate_listing_rows, listings.LISTING_ISSUES_SQL),
    (listings.listings_csv_roundtrip, listings.CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale, sf001, odd):
    tables = sf001 if scale == "sf0.01" else odd
    assert_same(query(spark, tables), duckdb_frame(tables, sql))
