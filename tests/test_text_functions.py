"""Scalar column functions on small rows built here, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfscan.functions import text as T
from shelfscan.operators import clean as CL

GARBLED = "â‚¹"


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_extract_specs_spaced(spark):
    values = ["4 GB RAM | 128 GB ROM", "4GB RAM", "32 MB RAM | 32 MB ROM", "1 TB ROM", "", None,
              "1.5 GB RAM", "6 GB RAM"]
    got = one_column(spark, values, lambda c: T.extract_specs_spaced(c))
    assert [(r.ram_gb, r.storage_gb) for r in got] == [
        ("4", "128"), ("8", "64"), ("8", "64"), ("8", "64"), ("8", "64"), ("8", "64"),
        ("5", "64"), ("8", "64")]


def test_extract_specs_compact(spark):
    values = ["X (6GB RAM, 128GB Storage)", "4GB RAM, up to 12GB RAM", "6 GB RAM", "6gb ram",
              "1TB Storage", None]
    got = one_column(spark, values, lambda c: T.extract_specs_compact(c))
    assert [(r.ram_gb, r.storage_gb) for r in got] == [
        ("6", "128"), ("4", "64"), ("8", "64"), ("8", "64"), ("8", "64"), ("8", "64")]


def test_extract_rating_intended_and_literal(spark):
    values = ["4 out of 5 stars", "4.3 out of 5 stars", "5.0 out of 5 stars", "4 Stars & Up", None]
    assert one_column(spark, values, lambda c: T.extract_rating(c)) == ["4", "4.3", "5.0", "8", "8"]
    assert one_column(spark, values, lambda c: T.extract_rating(c, literal=True)) == ["4", "3", "0", "8", "8"]


def test_extract_price_intended_and_literal(spark):
    values = ["₹12,999", GARBLED + " 1,29,999", "12,999", "₹ 5,499", None, "₹"]
    assert one_column(spark, values, lambda c: T.extract_price(c)) == [
        "12999", "129999", "8000", "5499", "8000", "8000"]
    assert one_column(spark, values, lambda c: T.extract_price(c, literal=True)) == [
        "8000", "129999", "8000", "8000", "8000", "8000"]


def test_parse_price(spark):
    values = ["1,29,999", "129,999", "12,999.", " 12,999 ", "₹12,999", "", None, "-5", "1,2.5", "12d"]
    assert one_column(spark, values, T.parse_price) == [
        129999.0, 129999.0, 12999.0, 12999.0, None, None, None, -5.0, 12.5, None]


def test_repair_rating_is_not_a_clamp(spark):
    values = ["5.0", "6", "8", "9", "10", None, " 4.3 ", "x"]
    assert one_column(spark, values, T.repair_rating) == [5.0, 2.0, 4.0, 5.0, 6.0, None, 4.3, None]


def test_fill_ram(spark):
    values = [None, "0", "NA", "", " 6 ", "6GB"]
    assert one_column(spark, values, T.fill_ram) == [4, 0, 4, 4, 6, 4]


def test_price_segments_at_the_boundaries(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([9999.0, 10000.0, 39999.0, 40000.0, None, -1.0])],
                               "row_id long, price double")
    assert [r.row_id for r in CL.filter_budget(df).orderBy("row_id").collect()] == [0, 5]
    assert [r.row_id for r in CL.filter_mid(df).orderBy("row_id").collect()] == [1, 2]


def test_md5_split_bucket_matches_known_value(spark):
    df = spark.createDataFrame([(7,)], "row_id long")
    assert df.select(T.md5_bucket("row_id")).first()[0] == 7
