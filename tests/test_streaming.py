"""Streams, fed in several micro-batches, end equal to the batch jobs; reruns change nothing."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import assert_same
from shelfscan.operators import clean as CL
from shelfscan.operators import crawl as C
from shelfscan.plans import harvest as H
from shelfscan.plans import listings as LS
from shelfscan.plans import recrawl as RC
from shelfscan.functions.text import parse_price
from shelfscan.schemas import TABLES
from shelfscan.streaming import jobs as J


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    monkeypatch.setattr(J, "BATCH_BYTES", 1)


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The sf0.01 tables with each streamed table split into several files (in storage order)."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name, schema in TABLES.items():
        df = spark.read.schema(schema).parquet(os.path.join(sf001, f"{name}.parquet"))
        target = os.path.join(out, f"{name}.parquet")
        if name not in ("search_pages", "listing_export", "rating_requests"):
            df.write.parquet(target)
            continue
        # Consecutive chunks of the stored order, written one after another so
        # the stream picks them up in that order.
        ordered = df.coalesce(1).withColumn("_order", F.monotonically_increasing_id())
        total = ordered.count()
        for i in range(4):
            lo, hi = i * total // 4, (i + 1) * total // 4
            ordered.filter((F.col("_order") >= lo) & (F.col("_order") < hi)).drop("_order") \
                .coalesce(1).write.mode("append").parquet(target)
    return out


def test_stream_harvest_equals_batch_harvest(spark, split_tables, scratch):
    got = J.run_stream_harvest(spark, split_tables, scratch)
    want = H.harvest_rows(H.read_search_pages(spark, split_tables), H.read_selectors(spark, split_tables))
    assert_same(got, want.toPandas())
    again = J.run_stream_harvest(spark, split_tables, scratch)
    assert again.count() == got.count()


def test_stream_upsert_equals_batch_merge(spark, split_tables, scratch):
    got = J.run_stream_latest_upsert(spark, split_tables, os.path.join(scratch, "stream"))
    pages = H.read_search_pages(spark, split_tables)
    selectors = H.read_selectors(spark, split_tables)
    want = RC.run_merge_recrawl(spark, pages, selectors, os.path.join(scratch, "batch"))
    assert_same(got, want.toPandas())


@pytest.mark.parametrize("run", [
    J.run_stream_harvest, J.run_stream_hourly_fetch_counts, J.run_stream_record_lows,
    J.run_stream_latest_upsert, J.run_stream_request_volume, J.run_stream_clean_exports])
def test_small_files_share_a_batch(spark, split_tables, scratch, monkeypatch, run):
    monkeypatch.setattr(J, "BATCH_BYTES", 1 << 30)
    run(spark, split_tables, scratch)
    assert [f for f in os.listdir(os.path.join(scratch, "checkpoint", "commits")) if f.isdigit()] == ["0"]


def record_lows_by_sql(spark, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    offers = RC.harvest_with_time(H.read_search_pages(spark, tables), H.read_selectors(spark, tables))
    con.register("offers", offers.select("name", "fetched_at", parse_price("price").alias("price"), "page_id", "slot").toPandas())
    return con.execute(J.RECORD_LOWS_SQL).df()


def test_stream_record_lows_equal_sql_over_all_pages(spark, split_tables, scratch, odd, monkeypatch):
    want = record_lows_by_sql(spark, split_tables)
    assert len(want) > 0
    assert_same(J.run_stream_record_lows(spark, split_tables, f"{scratch}/a"), want)
    monkeypatch.setattr(J, "WHOLE_EVERY", 2)
    assert_same(J.run_stream_record_lows(spark, split_tables, f"{scratch}/b"), want)
    assert_same(J.run_stream_record_lows(spark, odd, f"{scratch}/c"), record_lows_by_sql(spark, odd))


def test_late_offers_change_the_steps(spark):
    # Made-up offers: a late one takes a record away, an equal price is none.
    import datetime as dt
    day = lambda d: dt.datetime(2026, 6, d)
    offers = [("p", day(5), (90.0, 5, 0)), ("p", day(7), (80.0, 7, 1)), ("p", day(7), (80.0, 7, 0)), ("p", day(8), (80.0, 8, 0)), ("q", day(1), (5.0, 1, 0))]
    schema = f"name string, fetched_at timestamp, offer {J.OFFER}"
    steps = J.falling_steps(spark.createDataFrame(offers, schema))
    assert sorted((r.name, r.fetched_at.day, r.offer.slot) for r in steps.collect()) == [("p", 5, 0), ("p", 7, 0), ("q", 1, 0)]
    late = J.falling_steps(steps.unionByName(spark.createDataFrame([("p", day(6), (70.0, 6, 0))], schema)))
    assert sorted((r.name, r.fetched_at.day) for r in late.collect()) == [("p", 5), ("p", 6), ("q", 1)]


def test_upserted_rows_are_the_newest_of_each_key(spark, scratch, monkeypatch):
    monkeypatch.setattr(J, "WHOLE_EVERY", 3)
    schema, want = "k string, v int", {}
    for batch in range(8):
        rows = {k: batch for k in ("a", None, f"k{batch}", f"k{batch - 2}")} | {"gone": None}
        want |= rows
        J.upsert_batch(spark, scratch, spark.createDataFrame(list(rows.items()), schema), batch, ["k"], schema)
        assert dict(map(tuple, J.upserted_rows(spark, scratch, ["k"], schema).collect())) == want


def test_stream_hourly_counts_equal_batch_counts(spark, split_tables, scratch):
    got = J.run_stream_hourly_fetch_counts(spark, split_tables, scratch)
    meta = C.fetch_meta(H.read_search_pages(spark, split_tables))
    want = meta.groupBy("layout", F.date_trunc("hour", "fetched_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_if("usable").alias("n_usable"))
    assert_same(got, want.toPandas())


def test_stream_clean_equals_batch_clean(spark, split_tables, scratch):
    got = J.run_stream_clean_exports(spark, split_tables, scratch)
    assert_same(got, LS.cleaned(spark, split_tables).select(*CL.LISTING_COLUMNS).toPandas())


def test_stream_request_volume_equals_batch_count(spark, split_tables, scratch):
    got = J.run_stream_request_volume(spark, split_tables, scratch)
    parsed = LS.parse_requests(spark, split_tables)
    scorable = F.col("price").isNotNull() & F.col("ram_gb").isNotNull() & F.col("storage_gb").isNotNull()
    want = parsed.groupBy(F.window("requested_at", "15 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(scorable).alias("n_scorable"))
    assert_same(got, want.toPandas())


def test_stream_scores_equal_batch_scores(spark, split_tables, scratch):
    got = J.run_stream_score_requests(spark, split_tables, scratch)
    from shelfscan.plans import rating as R
    want = R.score_frame(R.load_model(spark, split_tables), LS.read_requests(spark, split_tables))
    assert_same(got, want.toPandas())


def _write_chunks(spark, source, target, parts, part_range):
    ordered = spark.read.parquet(source).coalesce(1).withColumn("_order", F.monotonically_increasing_id())
    total = ordered.count()
    for i in part_range:
        lo, hi = i * total // parts, (i + 1) * total // parts
        ordered.filter((F.col("_order") >= lo) & (F.col("_order") < hi)).drop("_order") \
            .coalesce(1).write.mode("append").parquet(target)


def test_streams_resume_after_a_stop_and_take_new_input(spark, sf001, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "jobs")
    for name in ("shop_selectors",):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(tables, f"{name}.parquet"))
    for name in ("search_pages", "listing_export"):
        _write_chunks(spark, os.path.join(sf001, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"), 4, range(2))
    J.run_stream_harvest(spark, tables, os.path.join(root, "harvest"))
    J.run_stream_clean_exports(spark, tables, os.path.join(root, "clean"))
    # More input arrives while the jobs are stopped.
    for name in ("search_pages", "listing_export"):
        _write_chunks(spark, os.path.join(sf001, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"), 4, range(2, 4))
    harvested = J.run_stream_harvest(spark, tables, os.path.join(root, "harvest"))
    cleaned = J.run_stream_clean_exports(spark, tables, os.path.join(root, "clean"))
    assert_same(harvested, H.harvest_rows(H.read_search_pages(spark, sf001), H.read_selectors(spark, sf001)).toPandas())
    assert_same(cleaned, LS.cleaned(spark, sf001).select(*CL.LISTING_COLUMNS).toPandas())


def test_rows_three_days_late_are_still_counted(spark, tmp_path):
    # Fetch rows made up for the test: a later file holds a fetch three days older than the
    # newest one already streamed.
    import datetime as dt

    from shelfscan.schemas import SEARCH_PAGES

    tables = str(tmp_path / "tables")
    t = dt.datetime(2026, 6, 20, 12, 30)
    first = [(1, 1, "a", 2, "u2", t - dt.timedelta(days=5), 200, "<p>x</p>"),
             (2, 1, "a", 3, "u3", t, 200, "<p>x</p>")]
    late = [(3, 1, "a", 4, "u4", t - dt.timedelta(days=3), 503, "busy"),
            (2, 1, "a", 3, "u3", t, 200, "<p>x</p>")]  # a stored copy, arriving later
    pages = os.path.join(tables, "search_pages.parquet")
    spark.createDataFrame(first, SEARCH_PAGES).coalesce(1).write.parquet(pages)
    J.run_stream_hourly_fetch_counts(spark, tables, str(tmp_path / "job"))
    spark.createDataFrame(late, SEARCH_PAGES).coalesce(1).write.mode("append").parquet(pages)
    got = J.run_stream_hourly_fetch_counts(spark, tables, str(tmp_path / "job"))
    counts = sorted((r.hour_start.isoformat(), r.n_fetches, r.n_usable) for r in got.collect())
    hour = lambda d: (t - dt.timedelta(days=d)).replace(minute=0).isoformat()
    assert counts == sorted([(hour(5), 1, 1), (hour(0), 1, 1), (hour(3), 1, 0)])


def test_pages_of_any_age_are_harvested(spark, scratch, odd):
    pages = spark.read.parquet(f"{odd}/search_pages.parquet").orderBy("page_id")
    for name in ("shop_selectors", "crawl_targets"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    pages.repartitionByRange(4, F.desc("fetched_at")).write.parquet(f"{scratch}/in/search_pages.parquet")
    streamed = J.run_stream_harvest(spark, f"{scratch}/in", f"{scratch}/out")
    assert streamed.count() == H.harvest_listings(spark, odd).count() > 0
