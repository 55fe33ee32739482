"""Exported listing rows -> cleaned listings -> segments, profiles and reports.

Entry points take ``(spark, tables_dir)`` and read ``listing_export`` (and
``rating_requests``) with fixed schemas.  Jobs that publish something write it
under the dataset's folder in the shared checkpoint location and return the
written table.

The ``*_SQL`` constants state the same results in plain SQL over the input
tables (DuckDB dialect); tests compare each entry point with its SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.functions import text as T
from shelfscan.operators import clean as CL
from shelfscan.operators import model as MD
from shelfscan.operators import profile as P
from shelfscan.schemas import LISTING_EXPORT
from shelfscan.sources import csvfiles, snapshots
from shelfscan.sources.tables import read_export, read_requests

# -- reusable building blocks ---------------------------------------------------


def export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported listing rows."""
    return read_export(spark, tables_dir)


def cleaned(spark: SparkSession, tables_dir: str, literal: bool = False) -> DataFrame:
    """Exported rows typed, filled, repaired and (unless literal) deduplicated."""
    return CL.clean_listings(read_export(spark, tables_dir), literal)


def split_rows(spark: SparkSession, tables_dir: str, segment: str = "budget") -> DataFrame:
    """Trainable rows of a segment with their train/test split."""
    return MD.train_test_split(CL.trainable(cleaned(spark, tables_dir), segment))


def run_clean_listings(spark: SparkSession, export_path: str, output_path: str,
                       literal: bool = False) -> DataFrame:
    """Clean the export at ``export_path`` into the table at ``output_path``; each run
    publishes a new version that replaces the previous one for readers."""
    raw = spark.read.schema(LISTING_EXPORT).parquet(export_path)
    return snapshots.publish(CL.clean_listings(raw, literal), output_path)


# -- entry points: parsing single columns ---------------------------------------

def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported price texts as numbers: commas removed, anything else not a number is null."""
    return export(spark, tables_dir).select("row_id", T.parse_price("prices").alias("price"))


def repair_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported ratings as numbers, with values above five pulled back by four once."""
    return export(spark, tables_dir).select("row_id", T.repair_rating("reviews").alias("rating"))


def fill_ram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported RAM as whole gigabytes, missing or malformed values filled with 4."""
    return export(spark, tables_dir).select("row_id", T.fill_ram("ram_spec").alias("ram_gb"))


def extract_specs_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAM and storage read from each exported title ('6GB RAM, 128GB Storage'), with fallbacks."""
    specs = T.extract_specs_compact(F.col("mobile_name"))
    return export(spark, tables_dir).select("row_id", specs.alias("s")).select(
        "row_id", "s.ram_gb", "s.storage_gb"
    )


def parse_requests_frame(requests: DataFrame) -> DataFrame:
    """Scoring requests with price, RAM and storage parsed to numbers (bad text to null)."""
    return requests.select(
        "request_id",
        "requested_at",
        T.parse_number("price").alias("price"),
        T.parse_number("ram_gb").alias("ram_gb"),
        T.parse_number("storage_gb").alias("storage_gb"),
    )


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating requests table typed for scoring."""
    return parse_requests_frame(read_requests(spark, tables_dir))


# -- entry points: cleaning and segments ----------------------------------------

def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, deduplicated listings, published as a table."""
    out = workspace.job_dir(spark, tables_dir, "clean_listings", "listings")
    return run_clean_listings(spark, os.path.join(tables_dir, "listing_export.parquet"), out).select(
        *CL.LISTING_COLUMNS)


def clean_listings_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported row typed, filled and repaired, repeats kept."""
    return cleaned(spark, tables_dir, literal=True)


def dedup_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct exported listing (five texts), with its first row id and size."""
    return CL.dedup_export(export(spark, tables_dir))


def filter_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings priced below 10,000."""
    return CL.filter_budget(cleaned(spark, tables_dir))


def filter_mid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings priced from 10,000 up to but excluding 40,000."""
    return CL.filter_mid(cleaned(spark, tables_dir))


def drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned listings whose model inputs and label are all present."""
    return CL.drop_nulls(cleaned(spark, tables_dir))


def project_model_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget listings narrowed to the model's features and label."""
    return CL.project_model_columns(CL.filter_budget(cleaned(spark, tables_dir)))


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cleaned listings per segment and trainable budget rows (three rows)."""
    return CL.segment_counts(cleaned(spark, tables_dir))


def write_segments(listings: DataFrame, output_dir: str) -> str:
    """A new version of ``output_dir`` with one folder per segment (``segment=budget``,
    ``segment=mid``), each readable alone.  Returns the version's folder."""
    spark = listings.sparkSession
    return snapshots.write_attempt(
        spark, output_dir, snapshots.next_version(spark, output_dir),
        lambda path: CL.segments(listings).write.partitionBy("segment").parquet(path),
    )


def write_price_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget and mid listings published with one readable folder per segment."""
    listings = cleaned(spark, tables_dir)
    out = write_segments(listings, workspace.job_dir(spark, tables_dir, "price_segments"))
    # With no row in either segment there is no file to read a schema from.
    return spark.read.schema(CL.segments(listings).schema).parquet(out).select("row_id", "segment", *CL.LISTING_VALUES)


def validate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows failing a check, with their issues; written to a quarantine table."""
    out = workspace.job_dir(spark, tables_dir, "listing_quarantine")
    return snapshots.publish(CL.validate_export(export(spark, tables_dir)), out)


# -- entry points: profiles and reports -----------------------------------------

def describe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each model column per split."""
    return P.describe_splits(spark, split_rows(spark, tables_dir))


def preview_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty cleaned listings with the smallest row ids."""
    return P.preview(cleaned(spark, tables_dir), 20)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeatable 70/30 split of trainable budget listings."""
    return split_rows(spark, tables_dir).select("row_id", "split")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget listings as [price, RAM, storage] feature lists next to the rating label."""
    return MD.assemble_features(CL.filter_budget(cleaned(spark, tables_dir)))


def spec_rating_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min and max training rating per RAM and storage combination."""
    return P.spec_rating_means(split_rows(spark, tables_dir).filter(F.col("split") == "train"))


def spec_config_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, priced listings, average price and rating per RAM and storage configuration."""
    return P.spec_config_counts(cleaned(spark, tables_dir))


def cheapest_per_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest cleaned listing per RAM and storage configuration."""
    return P.cheapest_per_spec(cleaned(spark, tables_dir))


def top_rated_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best-rated budget phones, cheapest first among equals."""
    return P.top_rated_budget(cleaned(spark, tables_dir), 20)


def price_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and average rating per 5,000-rupee price band."""
    return P.price_band_counts(cleaned(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per repaired rating value, exposing leftover fallbacks."""
    return P.rating_distribution(cleaned(spark, tables_dir))


def model_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, export runs and first export time per exact listing title."""
    return P.model_listing_counts(export(spark, tables_dir))


def export_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export run: rows, padding, unpriced, unparseable prices and repeats."""
    return P.export_quality_summary(export(spark, tables_dir))


def listing_export_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which export runs each distinct listing appears in: first, last, how many."""
    return P.listing_presence(export(spark, tables_dir))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per export run (HyperLogLog++)."""
    return P.approx_distinct_titles(export(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated price quartiles and upper percentiles of cleaned listings."""
    return P.approx_price_quantiles(cleaned(spark, tables_dir))


def sample_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-percent sample of exported rows for manual review."""
    return P.sample_rows(export(spark, tables_dir), 0.01, 42)


# -- entry points: the CSV dialect ----------------------------------------------

CSV_SCHEMA = "row_id long, mobile_name string, prices string, reviews string, ram_spec string, storage_spec string"


def write_export_csv(spark: SparkSession, tables_dir: str, root: str) -> str:
    """A new version of the raw listing rows as a CSV folder under ``root``; returns its folder."""
    rows = export(spark, tables_dir).select("row_id", *CL.EXPORT_TEXTS)
    return snapshots.write_attempt(spark, root, snapshots.next_version(spark, root),
                                   lambda path: csvfiles.csv_sink(rows, path, csvfiles.CSV_HEADERS))


def listings_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw listing rows as a CSV folder in the listing CSV format and read them back."""
    path = write_export_csv(spark, tables_dir, workspace.job_dir(spark, tables_dir, "listings_csv"))
    return csvfiles.csv_scan(spark, path, CSV_SCHEMA)


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing CSV read back with column types inferred by the reader."""
    path = write_export_csv(spark, tables_dir, workspace.job_dir(spark, tables_dir, "listings_csv"))
    return csvfiles.csv_scan(spark, path, None)


# -- reference SQL ----------------------------------------------------------------

_NUMBER = r"'^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$'"
_WHOLE = r"'^\s*[0-9]+\s*$'"
_BLANK = r"'^\s*$'"

# Cleaned listings in SQL: typed, filled, repaired, deduplicated keeping min(row_id).
CLEANED_LISTINGS_CTE = f"""
typed AS (
  SELECT row_id, mobile_name AS name,
         CASE WHEN regexp_matches(replace(prices, ',', ''), {_NUMBER})
              THEN TRY_CAST(replace(prices, ',', '') AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(reviews, {_NUMBER}) THEN TRY_CAST(reviews AS DOUBLE) END AS r,
         COALESCE(CASE WHEN regexp_matches(ram_spec, {_WHOLE}) THEN TRY_CAST(ram_spec AS INTEGER) END, 4) AS ram_gb,
         CASE WHEN regexp_matches(storage_spec, {_WHOLE}) THEN TRY_CAST(storage_spec AS INTEGER) END AS storage_gb
  FROM listing_export),
repaired AS (
  SELECT row_id, name, price, CASE WHEN r > 5.0 THEN r - 4 ELSE r END AS rating, ram_gb, storage_gb
  FROM typed),
clean AS (
  SELECT min(row_id) AS row_id, name, price, rating, ram_gb, storage_gb
  FROM repaired GROUP BY name, price, rating, ram_gb, storage_gb),
trainable AS (
  SELECT * FROM clean
  WHERE price < 10000 AND price IS NOT NULL AND rating IS NOT NULL
    AND ram_gb IS NOT NULL AND storage_gb IS NOT NULL AND NOT isnan(price) AND NOT isnan(rating)),
splits AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
                 THEN 'train' ELSE 'test' END AS split
  FROM trainable)
"""

PARSED_PRICES_SQL = f"""
SELECT row_id, CASE WHEN regexp_matches(replace(prices, ',', ''), {_NUMBER})
                    THEN TRY_CAST(replace(prices, ',', '') AS DOUBLE) END AS price
FROM listing_export"""

REPAIRED_RATINGS_SQL = f"""
WITH p AS (SELECT row_id, CASE WHEN regexp_matches(reviews, {_NUMBER}) THEN TRY_CAST(reviews AS DOUBLE) END AS r
           FROM listing_export)
SELECT row_id, CASE WHEN r > 5.0 THEN r - 4 ELSE r END AS rating FROM p"""

FILLED_RAM_SQL = f"""
SELECT row_id, COALESCE(CASE WHEN regexp_matches(ram_spec, {_WHOLE}) THEN TRY_CAST(ram_spec AS INTEGER) END, 4) AS ram_gb
FROM listing_export"""

COMPACT_SPECS_SQL = """
SELECT row_id,
       COALESCE(NULLIF(regexp_extract(mobile_name, '([0-9]+)GB RAM', 1), ''), '8') AS ram_gb,
       COALESCE(NULLIF(regexp_extract(mobile_name, '([0-9]+)GB Storage', 1), ''), '64') AS storage_gb
FROM listing_export"""

PARSED_REQUESTS_SQL = f"""
SELECT request_id, requested_at,
       CASE WHEN regexp_matches(price, {_NUMBER}) THEN TRY_CAST(price AS DOUBLE) END AS price,
       CASE WHEN regexp_matches(ram_gb, {_NUMBER}) THEN TRY_CAST(ram_gb AS DOUBLE) END AS ram_gb,
       CASE WHEN regexp_matches(storage_gb, {_NUMBER}) THEN TRY_CAST(storage_gb AS DOUBLE) END AS storage_gb
FROM rating_requests"""

CLEANED_LISTINGS_SQL = f"WITH {CLEANED_LISTINGS_CTE} SELECT * FROM clean"

LITERAL_CLEANED_LISTINGS_SQL = f"WITH {CLEANED_LISTINGS_CTE} SELECT * FROM repaired"

DISTINCT_EXPORT_ROWS_SQL = """
SELECT min(row_id) AS row_id, mobile_name, prices, reviews, ram_spec, storage_spec, count(*) AS n
FROM listing_export GROUP BY mobile_name, prices, reviews, ram_spec, storage_spec"""

BUDGET_LISTINGS_SQL = f"WITH {CLEANED_LISTINGS_CTE} SELECT * FROM clean WHERE price < 10000"

MID_LISTINGS_SQL = f"WITH {CLEANED_LISTINGS_CTE} SELECT * FROM clean WHERE price >= 10000 AND price < 40000"

COMPLETE_LISTINGS_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT * FROM clean WHERE price IS NOT NULL AND rating IS NOT NULL AND ram_gb IS NOT NULL
  AND storage_gb IS NOT NULL AND NOT isnan(price) AND NOT isnan(rating)"""

BUDGET_MODEL_COLUMNS_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT row_id, price, ram_gb, storage_gb, rating FROM clean WHERE price < 10000"""

SEGMENT_COUNTS_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT 'budget' AS segment, (SELECT count(*) FROM clean WHERE price < 10000) AS n
UNION ALL SELECT 'mid', (SELECT count(*) FROM clean WHERE price >= 10000 AND price < 40000)
UNION ALL SELECT 'trainable', (SELECT count(*) FROM trainable)"""

PRICE_SEGMENTS_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT row_id, CASE WHEN price < 10000 THEN 'budget' ELSE 'mid' END AS segment,
       name, price, rating, ram_gb, storage_gb
FROM clean WHERE price < 40000"""

SPLIT_ASSIGNMENT_SQL = f"WITH {CLEANED_LISTINGS_CTE} SELECT row_id, split FROM splits"

SPLIT_PROFILE_SQL = f"""WITH {CLEANED_LISTINGS_CTE},
stacked AS (
  SELECT split, 'price' AS column_name, price AS v FROM splits
  UNION ALL SELECT split, 'rating', rating FROM splits
  UNION ALL SELECT split, 'ram_gb', CAST(ram_gb AS DOUBLE) FROM splits
  UNION ALL SELECT split, 'storage_gb', CAST(storage_gb AS DOUBLE) FROM splits),
keys AS (
  SELECT s.split, c.column_name
  FROM (VALUES ('train'), ('test')) s(split),
       (VALUES ('price'), ('rating'), ('ram_gb'), ('storage_gb')) c(column_name))
SELECT k.split, k.column_name, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM keys k LEFT JOIN stacked s ON s.split = k.split AND s.column_name = k.column_name
GROUP BY k.split, k.column_name"""

FIRST_TWENTY_LISTINGS_SQL = f"WITH {CLEANED_LISTINGS_CTE} SELECT * FROM clean ORDER BY row_id LIMIT 20"

BUDGET_FEATURES_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT row_id, [price, CAST(ram_gb AS DOUBLE), CAST(storage_gb AS DOUBLE)] AS features, rating AS label
FROM trainable"""

TRAIN_SPEC_RATING_MEANS_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT ram_gb, storage_gb, count(*) AS n, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM splits WHERE split = 'train' GROUP BY ram_gb, storage_gb"""

SPEC_CONFIG_COUNTS_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT ram_gb, storage_gb, count(*) AS n, count(price) AS n_priced,
       avg(price) AS avg_price, avg(rating) AS avg_rating
FROM clean GROUP BY ram_gb, storage_gb"""

CHEAPEST_PER_SPEC_SQL = f"""WITH {CLEANED_LISTINGS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ram_gb, storage_gb ORDER BY price, row_id) AS rn
  FROM clean WHERE price IS NOT NULL AND ram_gb IS NOT NULL AND storage_gb IS NOT NULL)
SELECT ram_gb, storage_gb, row_id, name, price FROM ranked WHERE rn = 1"""

TOP_RATED_BUDGET_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY rating DESC, price, row_id) AS INTEGER) AS rank,
       row_id, name, price, rating
FROM clean WHERE price < 10000 AND rating IS NOT NULL
ORDER BY rating DESC, price, row_id LIMIT 20"""

PRICE_BANDS_SQL = f"""WITH {CLEANED_LISTINGS_CTE}
SELECT CAST(floor(price / 5000) * 5000 AS BIGINT) AS band_start, count(*) AS n, avg(rating) AS avg_rating
FROM clean WHERE price IS NOT NULL GROUP BY 1"""

RATING_DISTRIBUTION_SQL = f"WITH {CLEANED_LISTINGS_CTE} SELECT rating, count(*) AS n FROM clean GROUP BY rating"

TITLE_COUNTS_SQL = """
SELECT mobile_name, count(*) AS n_rows, count(DISTINCT export_id) AS n_exports,
       min(exported_at) AS first_exported_at
FROM listing_export GROUP BY mobile_name"""

EXPORT_QUALITY_SQL = f"""
WITH firsts AS (
  SELECT min(row_id) AS row_id FROM listing_export
  GROUP BY mobile_name, prices, reviews, ram_spec, storage_spec)
SELECT e.export_id, count(*) AS n_rows,
       count(*) FILTER (WHERE mobile_name IS NULL AND prices IS NULL) AS n_padding,
       count(*) FILTER (WHERE prices IS NULL OR regexp_matches(prices, {_BLANK})) AS n_no_price,
       count(*) FILTER (WHERE prices IS NOT NULL AND NOT regexp_matches(prices, {_BLANK})
                        AND NOT regexp_matches(replace(prices, ',', ''), {_NUMBER})) AS n_bad_price,
       count(*) FILTER (WHERE f.row_id IS NULL) AS n_repeat
FROM listing_export e LEFT JOIN firsts f ON e.row_id = f.row_id
GROUP BY e.export_id"""

LISTING_ISSUES_SQL = f"""
WITH checks AS (
  SELECT row_id,
    [CASE WHEN mobile_name IS NULL OR regexp_matches(mobile_name, {_BLANK}) THEN 'name_missing' END,
     CASE WHEN prices IS NULL OR regexp_matches(prices, {_BLANK}) THEN 'price_missing' END,
     CASE WHEN prices IS NOT NULL AND NOT regexp_matches(prices, {_BLANK})
               AND NOT regexp_matches(replace(prices, ',', ''), {_NUMBER}) THEN 'price_invalid' END,
     CASE WHEN reviews IS NULL OR regexp_matches(reviews, {_BLANK}) THEN 'rating_missing' END,
     CASE WHEN reviews IS NOT NULL AND NOT regexp_matches(reviews, {_BLANK})
               AND NOT regexp_matches(reviews, {_NUMBER}) THEN 'rating_invalid' END,
     CASE WHEN regexp_matches(reviews, {_NUMBER}) AND TRY_CAST(reviews AS DOUBLE) > 5.0 THEN 'rating_above_5' END,
     CASE WHEN ram_spec IS NOT NULL AND NOT regexp_matches(ram_spec, {_BLANK})
               AND NOT regexp_matches(ram_spec, {_WHOLE}) THEN 'ram_invalid' END,
     CASE WHEN storage_spec IS NULL OR regexp_matches(storage_spec, {_BLANK}) THEN 'storage_missing' END,
     CASE WHEN storage_spec IS NOT NULL AND NOT regexp_matches(storage_spec, {_BLANK})
               AND NOT regexp_matches(storage_spec, {_WHOLE}) THEN 'storage_invalid' END] AS a
  FROM listing_export)
SELECT row_id, list_sort(list_filter(a, lambda x: x IS NOT NULL)) AS issues
FROM checks WHERE len(list_filter(a, lambda x: x IS NOT NULL)) > 0"""

CSV_ROUNDTRIP_SQL = """
SELECT row_id, NULLIF(mobile_name, '') AS mobile_name, NULLIF(prices, '') AS prices,
       NULLIF(reviews, '') AS reviews, NULLIF(ram_spec, '') AS ram_spec, NULLIF(storage_spec, '') AS storage_spec
FROM listing_export"""

LISTING_PRESENCE_SQL = """
SELECT min(row_id) AS first_row_id, mobile_name, prices, reviews, ram_spec, storage_spec,
       min(export_id) AS first_export_id, max(export_id) AS last_export_id,
       count(DISTINCT export_id) AS n_exports, count(*) AS n_rows
FROM listing_export GROUP BY mobile_name, prices, reviews, ram_spec, storage_spec"""
