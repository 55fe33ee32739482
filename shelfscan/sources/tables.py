"""Read the input tables with explicit schemas (no inference pass, stable types)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfscan import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known input tables, read from ``<tables_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_pages")


def read_selectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_selectors")


def read_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_targets")


def read_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_export")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_requests")
