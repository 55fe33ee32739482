"""Structured Streaming versions of the harvest, upsert, scoring and count jobs.

Each job reads its input table as a stream (files in storage order), keeps its
progress in a checkpoint under the shared folder, and runs with an
``availableNow`` trigger: it drains what is there and stops; rerunning resumes
from the checkpoint.  Sinks are written so a replayed micro-batch changes
nothing:

* append sinks write batch ``n`` as version ``n`` (a replay of a finished batch
  is skipped; a batch whose write failed is written again as a new attempt), or
  use Spark's exactly-once file sink;
* upsert sinks write the rows that a batch changes as the batch's own version; readers
  take the newest row of each key.

Stateful operators (deduplication, windowed counts, per-listing minimum) keep
their state in the checkpoint; a state store such as RocksDB
(``spark.sql.streaming.stateStore.providerClass``) keeps it off the heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.functions import text as T
from shelfscan.operators import clean as CL
from shelfscan.operators import crawl as C
from shelfscan.operators import markup as M
from shelfscan.plans import harvest as H
from shelfscan.plans import rating as R
from shelfscan.plans import recrawl as RC
from shelfscan.schemas import TABLES
from shelfscan.sources import snapshots
from shelfscan.sources.tables import read_selectors, table_path

# How late a fetch or request may arrive, relative to the newest one seen.  Counts
# keep their state (one row per window, one id per fetch), so no row is ever too late.
FETCH_LATENESS = REQUEST_LATENESS = "36500 days"
# An upserted table is written as changes, and as a whole once in so many batches.
WHOLE_EVERY = 20
# Files that a micro-batch takes together, in bytes (one file at least).  Every batch has its own cost for
# state and commits, so the number of batches must follow the amount of data, not the number of files.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table read as a stream of its files, in storage order, with its fixed schema.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder, filtered to that file.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if snapshots.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def drain(writer, checkpoint: str) -> None:
    """Run a stream until the input available now is processed, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upserted_rows(spark: SparkSession, root: str, keys, schema: str, before: int | None = None) -> DataFrame:
    """The table that ``upsert_batch`` keeps at ``root`` (below version ``before``): per ``keys`` its newest row."""
    columns = spark.createDataFrame([], schema).columns
    versions = {v: path for v, path in snapshots.committed_paths(spark, root).items() if before is None or v < before}
    if not versions:
        return spark.createDataFrame([], schema)
    whole = max((v for v in versions if v % WHOLE_EVERY == 0), default=0)
    changes = spark.read.schema(f"{schema}, version long").parquet(*[path for v, path in versions.items() if v >= whole])
    values = [c for c in columns if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"row.{c}").alias(c) for c in columns])


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, keys, schema: str) -> None:
    """Replace the rows of ``keys`` found in ``batch`` (once each) in the table at ``root``.

    Only the changed rows are written.  Every ``WHOLE_EVERY``-th version holds the whole table, so that
    readers have few versions to put together.
    """
    version = batch_id + 1
    rows = batch.withColumn("version", F.lit(version).cast("long"))
    if version % WHOLE_EVERY == 0:
        kept = upserted_rows(spark, root, keys, schema, before=version)
        same = [kept[k].eqNullSafe(batch[k]) for k in keys]
        rows = rows.unionByName(kept.join(batch, same, "left_anti").withColumn("version", F.lit(version).cast("long")))
    snapshots.write_version(rows, root, version)


def drain_upserts(spark: SparkSession, rows: DataFrame, root: str, table: str, keys, schema: str) -> DataFrame:
    """Run a stream of changed rows into the upserted table ``table`` under ``root``; returns the table."""
    table_root = os.path.join(root, table)
    drain(rows.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_batch(spark, table_root, batch, batch_id, keys, schema)), os.path.join(root, "checkpoint"))
    return upserted_rows(spark, table_root, keys, schema)


# -- harvest as pages arrive ----------------------------------------------------------

def run_stream_harvest(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Harvest pages as they arrive into versioned batches under ``root``; returns all rows.

    A stored copy of a page is dropped by the stream's own deduplication state
    (every page id seen, kept in the checkpoint), so a page may arrive at any time
    and each batch costs only its own size; batch ``n`` is written as version ``n``, so a
    replayed batch is skipped rather than written twice.
    """
    selectors = read_selectors(spark, tables_dir)
    runs_root = os.path.join(root, "runs")
    # Only what can hold listings goes through the shuffle by page id.
    pages = M.usable(read_stream(spark, tables_dir, "search_pages")).dropDuplicates(["page_id"])

    def harvest_batch(batch: DataFrame, batch_id: int) -> None:
        snapshots.write_version(H.harvest_rows(batch, selectors), runs_root, batch_id + 1)

    drain(pages.writeStream.foreachBatch(harvest_batch), os.path.join(root, "checkpoint"))
    return RC.harvested_rows(spark, runs_root)


def stream_harvest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings harvested continuously from arriving pages; restarts resume, nothing repeats."""
    return run_stream_harvest(spark, tables_dir, workspace.job_dir(spark, tables_dir, "stream_harvest"))


# -- latest listings per url as pages arrive -----------------------------------------

def run_stream_latest_upsert(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Keep each url's latest usable listings from the page stream; returns the table."""
    selectors, table_root = read_selectors(spark, tables_dir), os.path.join(root, "pages")
    fetch = "url string, page_id long, fetched_at timestamp"
    listing = "slot: int, layout: string, name: string, price: string, rating: string, ram_gb: string, storage_gb: string"
    schema = f"{fetch}, listings array<struct<{listing}>>"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        known = upserted_rows(spark, table_root, ["url"], fetch, before=batch_id + 1)
        newest = C.newest_usable(batch).persist()  # read several times below
        newer, pages = RC.newer_fetches(newest, batch, known)
        columns = [c for c in RC.CURRENT_COLUMNS if c not in ("url", "page_id", "fetched_at")]
        found = RC.harvest_with_time(pages, selectors).groupBy("page_id").agg(F.collect_list(F.struct(*columns)).alias("listings"))
        upsert_batch(spark, table_root, newer.join(found, "page_id", "left").select("url", "page_id", "fetched_at", "listings"), batch_id, ["url"], schema)
        newest.unpersist()

    drain(read_stream(spark, tables_dir, "search_pages").writeStream.foreachBatch(apply_batch),
          os.path.join(root, "checkpoint"))
    pages = upserted_rows(spark, table_root, ["url"], schema)
    return pages.select("url", "page_id", "fetched_at", F.inline("listings")).select(*RC.CURRENT_COLUMNS)


def stream_latest_page_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page url's listings from its latest usable fetch, maintained from the page stream."""
    return run_stream_latest_upsert(spark, tables_dir,
                                    workspace.job_dir(spark, tables_dir, "stream_latest_listings"))


# -- record lows as pages arrive -------------------------------------------------------

OFFER = "struct<price: double, page_id: bigint, slot: int>"


def falling_steps(offers: DataFrame) -> DataFrame:
    """Of offers (name, fetched_at, offer) those cheaper than every earlier one of their name; of one moment the least counts.

    The others never matter again, whatever arrives later.  A frequent name's offers are cut down
    day by day before they meet.
    """
    steps = offers.groupBy("name", "fetched_at").agg(F.min("offer").alias("offer"))
    for group in (["name", RC.utc_day()], ["name"]):
        earlier = Window.partitionBy(*group).orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
        steps = steps.withColumn("low", F.min("offer.price").over(earlier))
        steps = steps.where(F.col("low").isNull() | (F.col("offer.price") < F.col("low"))).drop("low")
    return steps


def run_stream_record_lows(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Keep each name's falling prices from the page stream; returns the record lows.

    Late pages take their place by ``fetched_at``.  A batch reads and writes only the names on its pages.
    """
    selectors, table_root = read_selectors(spark, tables_dir), os.path.join(root, "steps")
    schema = f"name string, steps array<struct<fetched_at: timestamp, offer: {OFFER}>>"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        offers = RC.harvest_with_time(batch, selectors).select(
            "name", "fetched_at", F.struct(T.parse_price("price").alias("price"), "page_id", "slot").cast(OFFER).alias("offer"))
        new = falling_steps(offers.where("name IS NOT NULL AND offer.price IS NOT NULL")).persist()
        known = upserted_rows(spark, table_root, ["name"], schema, before=batch_id + 1).join(new.select("name").distinct(), "name", "left_semi")
        steps = falling_steps(new.unionByName(known.select("name", F.inline("steps"))))
        changed = steps.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("fetched_at", "offer"))).alias("steps"))
        upsert_batch(spark, table_root, changed, batch_id, ["name"], schema)
        new.unpersist()

    drain(read_stream(spark, tables_dir, "search_pages").writeStream.foreachBatch(apply_batch), os.path.join(root, "checkpoint"))
    # A name's first offer is no record; each later step is one, over the step before it.
    lows = F.arrays_zip(F.slice("steps", 2, F.size("steps")).alias("low"), F.slice("steps", 1, F.size("steps") - 1).alias("before"))
    found = upserted_rows(spark, table_root, ["name"], schema).where(F.size("steps") > 1).select("name", F.inline(lows))
    return found.select("name", "low.fetched_at", "low.offer.price", F.col("before.offer.price").alias("previous_low"), "low.offer.page_id", "low.offer.slot")


def stream_record_lows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time a phone was offered cheaper than ever before in either shop, kept current as pages arrive."""
    return run_stream_record_lows(spark, tables_dir, workspace.job_dir(spark, tables_dir, "stream_record_lows"))


RECORD_LOWS_SQL = """
WITH lowest AS (
  SELECT name, fetched_at, min(price) AS price, arg_min(page_id, (price, page_id, slot)) AS page_id, arg_min(slot, (price, page_id, slot)) AS slot
  FROM offers WHERE name IS NOT NULL AND price IS NOT NULL GROUP BY name, fetched_at),
compared AS (
  SELECT *, min(price) OVER (PARTITION BY name ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low FROM lowest)
SELECT * FROM compared WHERE price < previous_low
"""


# -- windowed counts -------------------------------------------------------------------

def run_stream_hourly_fetch_counts(spark: SparkSession, tables_dir: str, root: str,
                                   lateness: str = FETCH_LATENESS) -> DataFrame:
    """Fetch counts per layout and hour from the page stream; returns the table."""
    pages = read_stream(spark, tables_dir, "search_pages").withWatermark("fetched_at", lateness)
    fetches = pages.select("page_id", "layout", "fetched_at", C.usable_flag().alias("usable")) \
        .dropDuplicatesWithinWatermark(["page_id"])
    counts = fetches.groupBy("layout", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_if("usable").alias("n_usable")
    ).select("layout", F.col("w.start").alias("hour_start"),
             F.col("n_fetches").cast("bigint"), F.col("n_usable").cast("bigint"))
    return drain_upserts(spark, counts, root, "counts", ["layout", "hour_start"],
                         "layout string, hour_start timestamp, n_fetches long, n_usable long")


def stream_hourly_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches and usable fetches per layout and UTC hour, late rows counted in their own hour."""
    return run_stream_hourly_fetch_counts(spark, tables_dir,
                                          workspace.job_dir(spark, tables_dir, "stream_hourly_fetches"))


def run_stream_request_volume(spark: SparkSession, tables_dir: str, root: str,
                              lateness: str = REQUEST_LATENESS) -> DataFrame:
    """Request counts per quarter hour from the request stream; returns the table."""
    requests = read_stream(spark, tables_dir, "rating_requests").withWatermark("requested_at", lateness)
    scorable = (
        T.parse_number("price").isNotNull() & T.parse_number("ram_gb").isNotNull()
        & T.parse_number("storage_gb").isNotNull()
    )
    counts = requests.groupBy(F.window("requested_at", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(scorable).alias("n_scorable")
    ).select(F.col("w.start").alias("window_start"), F.col("n").cast("bigint"),
             F.col("n_scorable").cast("bigint"))
    return drain_upserts(spark, counts, root, "counts", ["window_start"], "window_start timestamp, n long, n_scorable long")


def stream_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests per UTC quarter hour and how many can be scored."""
    return run_stream_request_volume(spark, tables_dir,
                                     workspace.job_dir(spark, tables_dir, "stream_request_volume"))


# -- scoring and cleaning -----------------------------------------------------------------

def run_stream_score_requests(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Score arriving requests with the saved budget model; returns the scores."""
    model = R.load_model(spark, tables_dir, "budget")
    scores = R.score_frame(model, read_stream(spark, tables_dir, "rating_requests"))
    sink = os.path.join(root, "scores")
    drain(scores.writeStream.format("parquet").option("path", sink), os.path.join(root, "checkpoint"))
    return spark.read.schema(scores.schema).parquet(sink)


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests scored on arrival with the saved budget model (Spark's exactly-once file sink).

    A new export means a new model: the stream then starts over, so that all scores are one model's.
    """
    state = R.export_state(spark, tables_dir)
    return run_stream_score_requests(spark, tables_dir,
                                     workspace.job_dir(spark, tables_dir, f"stream_request_scores-{state}"))


def run_stream_clean_exports(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Cleaned, deduplicated listings from the export stream; returns the table."""
    typed = CL.type_listings(read_stream(spark, tables_dir, "listing_export"))
    firsts = typed.groupBy(*CL.LISTING_VALUES).agg(F.min("row_id").alias("row_id"))
    schema = "row_id long, name string, price double, rating double, ram_gb int, storage_gb int"
    return drain_upserts(spark, firsts, root, "listings", CL.LISTING_VALUES, schema)


def stream_clean_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, deduplicated listings maintained as export runs arrive."""
    return run_stream_clean_exports(spark, tables_dir,
                                    workspace.job_dir(spark, tables_dir, "stream_clean_exports"))

