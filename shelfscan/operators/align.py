"""Field values to listing rows: positional pairing, anchor pairing, field counts.

``align_by_anchor`` is the intended pairing: each value belongs to the product
name it follows on its page.  The page scan already cuts each page into such slots,
so pages need no sorting; one shuffle by page brings copies together.

``align_by_position`` pairs values the way padded per-field lists do: row n
holds the n-th value of every field in one global order.  A global row number
would put all values in one task; instead values are counted per page, the
page counts get an exclusive running sum in two levels (ranges of pages, then pages
within a range), and each value's row is its page offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscan import workspace
from shelfscan.operators.layouts import FIELDS

LISTING_TEXT_COLUMNS = ["name", "price", "rating", "ram_gb", "storage_gb"]


def union_sources(*field_tables: DataFrame) -> DataFrame:
    """All shops' values in one table; duplicates are kept."""
    out = field_tables[0]
    for other in field_tables[1:]:
        out = out.unionByName(other)
    return out


def field_counts(fields: DataFrame) -> DataFrame:
    """Values per field (all five, 0 allowed), the largest count and each shortfall."""
    counts = fields.agg(
        *[F.count_if(F.col("field") == f).alias(f) for f in FIELDS]
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("n")) for f in FIELDS])
        ).alias("c"),
        F.greatest(*[F.col(f) for f in FIELDS]).alias("max_n"),
    )
    return stacked.select(
        F.col("c.field").alias("field"),
        F.col("c.n").cast("bigint").alias("n"),
        F.col("max_n").cast("bigint").alias("max_n"),
        (F.col("max_n") - F.col("c.n")).cast("bigint").alias("padding"),
    )


def align_by_anchor(slots: DataFrame, carry=("layout", "url")) -> DataFrame:
    """One row per slot, with the first value of each field in it.

    ``carry`` names page-level columns copied to each row.  Copies of a page give equal rows, of which one stays.
    """
    def first(field: str):
        return F.get(F.filter("values", lambda v: v["field"] == field), F.lit(0))["value"].alias(field)

    # A row of its own: filters on its values then don't repeat the field rules further down.
    row = F.inline(F.array(F.struct(*map(first, LISTING_TEXT_COLUMNS))))
    return slots.select("page_id", "slot", *carry, row).distinct()


def _page_offsets(fields: DataFrame) -> DataFrame:
    """Exclusive running count of each field's values before each page, in global order."""
    per_page = fields.groupBy("field", "layout", "page_id").agg(F.count(F.lit(1)).alias("n"))
    # Ranges of pages hold about as many rows each, whatever the ids look like.  Their borders
    # come from a sample, so the ranges are fixed before they are used twice.
    per_page = per_page.repartitionByRange("layout", "page_id").withColumn("block", F.spark_partition_id()).checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    blocks = per_page.groupBy("field", "block").agg(F.sum("n").alias("block_n"))
    block_start = F.sum("block_n").over(Window.partitionBy("field").orderBy("block").rowsBetween(*earlier))
    page_start = F.sum("n").over(Window.partitionBy("field", "block").orderBy("layout", "page_id").rowsBetween(*earlier))
    starts = blocks.select("field", "block", F.coalesce(block_start, F.lit(0)).alias("block_start"))
    return per_page.withColumn("page_start", F.coalesce(page_start, F.lit(0))).join(starts, ["field", "block"]).select(
        "field", "layout", "page_id", (F.col("block_start") + F.col("page_start")).alias("offset")
    )


def align_by_position(fields: DataFrame) -> DataFrame:
    """Row n holds the n-th value of each field (layout order, then page_id, then pos).

    The values are read twice (counts, then numbering), so they are first
    checkpointed to the shared checkpoint folder instead of being recomputed.
    """
    workspace.shared_dir(fields.sparkSession)
    fields = fields.select("field", "layout", "page_id", "pos", "value").checkpoint()
    offsets = _page_offsets(fields)
    numbered = fields.join(offsets, ["field", "layout", "page_id"]).select(
        (F.col("offset") + F.col("pos")).cast("bigint").alias("row_id"), "field", "value"
    )
    picks = [F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in LISTING_TEXT_COLUMNS]
    return numbered.groupBy("row_id").agg(*picks).select("row_id", *LISTING_TEXT_COLUMNS)
