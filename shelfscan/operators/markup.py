"""Selector matching over a pages table, as Spark jobs.

Each page is parsed exactly once, in a ``mapInArrow`` task, for all selectors of
its layout.  Pages are never shuffled: selectors are joined to pages with a
broadcast of the (size-checked) selector table, parsing is narrow, and only the
small match rows are shuffled afterwards, by ``page_id``, which also removes the
copies of pages stored twice.  Every later step of the harvest (field rules,
positions, alignment) reuses that one partitioning.
"""

from __future__ import annotations

import functools
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions import markup as markup_helper
from shelfscan.functions.markup import PageReader, Selector, count_kinds

# Python workers need not have this package installed: the page parser and the
# batch function travel with the task, pickled by value.
cloudpickle.register_pickle_by_value(markup_helper)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The selector table is configuration (a few rows per shop) and is broadcast up to
# this many rows; a larger one is joined by shuffling.
MAX_BROADCAST_SELECTORS = 10_000
# Page ids (8 bytes each) are broadcast only up to this many.
MAX_BROADCAST_PAGE_IDS = 2_000_000
# HTML that a Python worker holds as objects at once.  A single longer page is still taken whole.
PIECE_BYTES = 1 << 20
# Partitions that the finds of one parsing task are shuffled into, by page, when the session's usual number is lower.
PARTITIONS_PER_TASK = 4

ELEMENT_SCHEMA = (
    "page_id long, layout string, url string, fetched_at timestamp, selector_id long, "
    "field string, pos int, elem_pos int, text string"
)


def usable(pages: DataFrame) -> DataFrame:
    """Fetches that can hold listings: status 200 and a non-empty body."""
    return pages.filter((F.col("http_status") == 200) & (F.length("html") > 0))


def broadcast_if_small(derived: DataFrame, selectors: DataFrame) -> DataFrame:
    """A table derived from the selectors, marked for broadcasting unless there are very many."""
    return F.broadcast(derived) if selectors.count() <= MAX_BROADCAST_SELECTORS else derived


def selectors_by_layout(selectors: DataFrame) -> DataFrame:
    """One row per layout with its selectors as an array, broadcast unless there are very many."""
    grouped = (
        selectors.filter(F.col("layout").isNotNull() & F.col("tag").isNotNull())
        .groupBy("layout")
        .agg(
            F.collect_list(F.struct("selector_id", "field", "tag", "class_attr")).alias("selectors")
        )
    )
    return broadcast_if_small(grouped, selectors)


def _reader(listed, text_fields, first_only=False) -> PageReader:
    selectors = [Selector(int(s["selector_id"]), s["field"], s["tag"], s["class_attr"] or "") for s in listed.as_py() or ()]
    return PageReader(selectors, text_fields, first_only)


def _pieces(batches):
    """Cut Arrow batches of pages so that each piece has about ``PIECE_BYTES`` of HTML, or one page."""
    for batch in batches:
        start = size = 0
        for i, length in enumerate(pc.binary_length(batch.column("html")).to_pylist()):
            if i > start and size + (length or 0) > PIECE_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)
        del batch  # else it stays until the next one has been read


def _scan_batches(batches, text_fields=None, first_only=False):
    """Arrow batches of pages -> Arrow batches of matches.

    Page columns are carried over by row index (``take``), so only the HTML and
    the match values pass through Python objects.  A page id already read in
    this task is a stored copy (copies are identical) and is skipped, so a page
    stored many times is parsed and emitted at most once per task.
    """
    seen: set[int] = set()
    readers: dict[str, PageReader] = {}
    for batch in _pieces(batches):
        page_ids = batch.column("page_id").to_pylist()
        layouts = batch.column("layout").to_pylist()
        htmls = batch.column("html").to_pylist()
        selector_lists = batch.column("selectors")
        string_type = batch.schema.field("layout").type
        rows, sids, fields, positions, elems, texts = [], [], [], [], [], []
        for i, (page_id, layout, html) in enumerate(zip(page_ids, layouts, htmls)):
            if page_id in seen:
                continue
            seen.add(page_id)
            if layout not in readers:
                readers[layout] = _reader(selector_lists[i], text_fields, first_only)
            for m in readers[layout].matches(html):
                rows.append(i)
                sids.append(m.selector_id)
                fields.append(m.field)
                positions.append(m.pos)
                elems.append(m.elem_pos)
                texts.append(m.text)
        index = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page_id").take(index),
                batch.column("layout").take(index),
                batch.column("url").take(index),
                batch.column("fetched_at").take(index),
                pa.array(sids, pa.int64()),
                pa.array(fields, string_type),
                pa.array(positions, pa.int32()),
                pa.array(elems, pa.int32()),
                pa.array(texts, string_type),
            ],
            names=ELEMENT_SCHEMA_COLUMNS,
        )


ELEMENT_SCHEMA_COLUMNS = [part.split()[0] for part in ELEMENT_SCHEMA.split(", ")]


def spread(df: DataFrame) -> tuple[DataFrame, int]:
    """Give parsing at least one task per core; returns the pages and the number of tasks.

    A large input already arrives in many splits and is left alone (page bodies
    are not shuffled); a table stored as a few large row groups is spread
    round-robin so parsing still uses the whole cluster.
    """
    cores, tasks = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if tasks < cores:
        return df.repartition(cores), cores
    return df, tasks


def by_page(found: DataFrame, tasks: int) -> DataFrame:
    """Bring together what ``tasks`` parsing tasks have found on each page.

    A larger table is parsed in more tasks and so gets more partitions: what one task sorts and
    compares afterwards doesn't grow with the table.
    """
    partitions = PARTITIONS_PER_TASK * tasks
    if partitions > int(found.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return found.repartition(partitions, "page_id")
    return found.repartition("page_id")


def _selected_pages(pages: DataFrame, selectors: DataFrame) -> tuple[DataFrame, int]:
    """Usable pages with their layout's selectors, and the number of tasks; pages of layouts without any are dropped."""
    candidates, tasks = spread(usable(pages).select("page_id", "layout", "url", "fetched_at", "html"))
    return candidates.join(selectors_by_layout(selectors), "layout").select(
        "page_id", "layout", "url", "fetched_at", "html", "selectors"), tasks


def _scanned(pages: DataFrame, selectors: DataFrame, text_fields, first_only: bool) -> tuple[DataFrame, int]:
    wanted = None if text_fields is None else tuple(text_fields)
    candidates, tasks = _selected_pages(pages, selectors)
    return candidates.mapInArrow(functools.partial(_scan_batches, text_fields=wanted, first_only=first_only), ELEMENT_SCHEMA), tasks


def scan_elements(pages: DataFrame, selectors: DataFrame, text_fields=None,
                  first_only: bool = False) -> DataFrame:
    """Every selector match on every usable page (copies of a page not yet removed).

    Pages of layouts without selectors are dropped by the join, before parsing.
    ``text`` is filled for the fields in ``text_fields`` (all when None), and with
    ``first_only`` only for each selector's first match on a page.
    """
    return _scanned(pages, selectors, text_fields, first_only)[0]


def page_elements(pages: DataFrame, selectors: DataFrame, text_fields=None,
                  first_only: bool = False) -> DataFrame:
    """Matches keyed by (page_id, selector_id, pos), one per element, clustered by page.

    The single shuffle by ``page_id`` both removes stored copies of a page and
    serves every per-page window and aggregate downstream.  Copies of a page are
    identical in every column, so they yield identical match rows and a
    whole-row ``distinct`` (a hash aggregate on the page partitioning) removes
    exactly them.
    """
    return by_page(*_scanned(pages, selectors, text_fields, first_only)).distinct()


def _slot_batches(batches, text_fields, anchor):
    """Arrow batches of pages -> one row per ``anchor`` match, with the matches up to the next one."""
    seen: set[int] = set()
    readers: dict[str, PageReader] = {}
    for batch in _pieces(batches):
        string_type = batch.schema.field("layout").type
        rows, slots, starts, fields, texts = [], [], [], [], []
        for i, (page_id, layout) in enumerate(zip(batch.column("page_id").to_pylist(), batch.column("layout").to_pylist(), strict=True)):
            if page_id in seen:  # a stored copy
                continue
            seen.add(page_id)
            if layout not in readers:
                readers[layout] = _reader(batch.column("selectors")[i], text_fields)
            slot = -1
            matches = readers[layout].matches(batch.column("html")[i].as_py())
            # An element that is an anchor and more begins its own slot.
            for m in sorted(matches, key=lambda m: (m.elem_pos, m.field != anchor, m.pos)):
                if m.field == anchor:
                    slot += 1
                    rows.append(i)
                    slots.append(slot)
                    starts.append(len(fields))
                if slot >= 0 and m.field in text_fields:
                    fields.append(m.field)
                    texts.append(m.text)
        found = pa.StructArray.from_arrays([pa.array(fields, string_type), pa.array(texts, string_type)], names=["field", "text"])
        index = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(index) for c in ("page_id", "layout", "url", "fetched_at")), pa.array(slots, pa.int32()),
             pa.ListArray.from_arrays(pa.array([*starts, len(fields)], pa.int32()), found)],
            names=["page_id", "layout", "url", "fetched_at", "slot", "elements"])


def page_slots(pages: DataFrame, selectors: DataFrame, text_fields, anchor: str = "name") -> DataFrame:
    """One row per ``anchor`` element of every usable page: ``slot`` (its number on the page) and the
    ``elements`` of ``text_fields`` from it up to the next anchor, in document order.

    A page is cut into slots where it is parsed, so no page has to be put together and sorted again.
    Copies of a page that different tasks have read meet here, but are not yet removed.  A job that
    needs the slots twice shares this shuffle, and so reads the pages once.
    """
    candidates, tasks = _selected_pages(pages, selectors)
    return by_page(candidates.mapInArrow(
        functools.partial(_slot_batches, text_fields=tuple(text_fields), anchor=anchor),
        "page_id long, layout string, url string, fetched_at timestamp, slot int, elements array<struct<field: string, text: string>>"), tasks)


def _kind_batches(batches):
    """Arrow batches of pages -> one row per page, tag, class value and text."""
    for batch in _pieces(batches):
        found = [(page_id, layout, *kind, n) for page_id, layout, html in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                 for kind, n in count_kinds(html).items()]
        columns = list(zip(*found, strict=True)) or [()] * 6
        types = [pa.int64(), *[batch.schema.field("layout").type] * 4, pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         names=["page_id", "layout", "tag", "class_attr", "text", "n"])


def page_kinds(pages: DataFrame) -> DataFrame:
    """All elements of all usable pages, selected or not, counted by page, tag, class value and text (null if elements are inside)."""
    candidates, tasks = spread(usable(pages).select("page_id", "layout", "html"))
    scanned = candidates.mapInArrow(
        _kind_batches, "page_id long, layout string, tag string, class_attr string, text string, n long")
    return by_page(scanned, tasks).distinct()


def html_select_all(elements: DataFrame) -> DataFrame:
    return elements.select("page_id", "selector_id", "field", "pos")


def html_text(elements: DataFrame) -> DataFrame:
    return elements.select("page_id", "selector_id", "pos", "text")


_PAGE_MATCHES = pa.list_(pa.struct([("selector_id", pa.int64()), ("text", pa.string())]))


def _page_batches(batches, text_fields, first_only):
    """Arrow batches of pages -> one row per page with its layout's selectors and all matches in document order."""
    readers: dict[str, PageReader] = {}
    for batch in _pieces(batches):
        matches = []
        for i, (layout, html) in enumerate(zip(batch.column("layout").to_pylist(), batch.column("html").to_pylist(), strict=True)):
            if layout not in readers:
                readers[layout] = _reader(batch.column("selectors")[i], text_fields, first_only)
            matches.append([{"selector_id": m.selector_id, "text": m.text} for m in readers[layout].matches(html)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), pa.array([[s.selector_id for s in readers[layout].selectors] for layout in batch.column("layout").to_pylist()], pa.list_(pa.int64())),
             pa.array(matches, _PAGE_MATCHES)], names=["page_id", "selector_ids", "matches"])


def page_matches(pages: DataFrame, selectors: DataFrame, text_fields=None, first_only: bool = False) -> DataFrame:
    """One row per distinct usable page, also without matches: ``selector_ids`` of its layout and ``matches`` (selector and text)."""
    candidates, tasks = spread(usable(pages).select("page_id", "layout", "html"))
    joined = candidates.join(selectors_by_layout(selectors), "layout", "left").select("page_id", "layout", "html", "selectors")
    return by_page(joined.mapInArrow(
        functools.partial(_page_batches, text_fields=text_fields, first_only=first_only),
        "page_id long, selector_ids array<long>, matches array<struct<selector_id:long,text:string>>"), tasks).distinct()


def html_select_first(pages: DataFrame, selectors: DataFrame) -> DataFrame:
    """Each selector's first match per usable page (null text when none) and the match count."""
    pairs = page_matches(pages, selectors, first_only=True).select("page_id", "matches", F.explode("selector_ids").alias("selector_id"))
    own = F.filter("matches", lambda m: m["selector_id"] == F.col("selector_id"))
    return pairs.withColumn("own", own).select(
        "page_id", "selector_id", F.get("own", F.lit(0))["text"].alias("first_text"), F.size("own").cast("bigint").alias("n_matches"))


def join_fragments(pages: DataFrame, selectors: DataFrame, layout: str = "a", field: str = "name") -> DataFrame:
    """Per usable page of ``layout``: the ``field`` texts in document order joined by one space."""
    found = page_matches(pages.filter(F.col("layout") == layout), selectors.filter(F.col("field") == field))
    return found.select("page_id", F.array_join("matches.text", " ").alias("joined"), F.size("matches").alias("n_parts"))
