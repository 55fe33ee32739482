"""From matched elements to field values, per shop layout.

Selectors (which element holds which field) come from the ``shop_selectors``
table; the rules here say what value each field's element yields.  Three rule
sets exist:

* ``intended``: what the extraction means.  Misses emit nothing, ratings keep
  decimals, both forms of the rupee sign are read, specs come from each title.
* ``literal``: the compatibility rules, quirks included: digit-only
  ratings with fallback '8', prices only after the mis-decoded rupee sign (else
  '8000'), page-wide layout-a specs, no layout-b RAM, one storage per bullet.
* ``raw``: the layout-b diagnostic: texts verbatim and a RAM and storage value,
  with fallbacks, for every spec bullet.

Each element yields zero or more (field, value) pairs through one projection
and one ``explode``; ``pos`` is then renumbered per page and field with a
window over the page partitioning the element scan already produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions import text as T

FIELDS = ("name", "price", "rating", "ram_gb", "storage_gb")
FIELD_COLUMNS = ["page_id", "layout", "field", "pos", "elem_pos", "value"]

INTENDED, LITERAL, RAW = "intended", "literal", "raw"

# Selector fields whose element text the field rules read; containers such as
# the results box or a spec block are matched but their text is never needed.
TEXT_FIELDS = ("name", "price", "rating", "specs")


def _pair(field: str, value: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), value.alias("value"))


def _layout_a_pairs(mode: str, kind: Column, text: Column) -> list[Column]:
    if mode == LITERAL:
        rating = T.extract_rating(text, literal=True)
        ram = F.coalesce(F.col("_page_ram"), F.lit(T.DEFAULT_RAM))
        storage = F.coalesce(F.col("_page_storage"), F.lit(T.DEFAULT_STORAGE))
    else:
        rating = T.extract_rating(text, default=None)
        ram = T.first_match(text, T.RAM_COMPACT_PATTERN)
        storage = T.first_match(text, T.STORAGE_COMPACT_PATTERN)
    return [
        F.when(kind == "name", _pair("name", text)),
        F.when(kind == "price", _pair("price", text)),
        F.when(kind == "rating", _pair("rating", rating)),
        F.when(kind == "name", _pair("ram_gb", ram)),
        F.when(kind == "name", _pair("storage_gb", storage)),
    ]


def _layout_b_pairs(mode: str, kind: Column, text: Column) -> list[Column]:
    if mode == LITERAL:
        price = T.extract_price(text, literal=True)
        ram = None
        storage = T.first_match(text, T.STORAGE_SPACED_PATTERN, T.DEFAULT_STORAGE)
    elif mode == RAW:
        price = text
        ram = T.first_match(text, T.RAM_SPACED_PATTERN, T.DEFAULT_RAM)
        storage = T.first_match(text, T.STORAGE_SPACED_PATTERN, T.DEFAULT_STORAGE)
    else:
        price = T.extract_price(text, default=None)
        ram = T.first_match(text, T.RAM_SPACED_PATTERN)
        storage = T.first_match(text, T.STORAGE_SPACED_PATTERN)
    pairs = [
        F.when(kind == "name", _pair("name", text)),
        F.when(kind == "price", _pair("price", price)),
        F.when(kind == "rating", _pair("rating", text)),
        F.when(kind == "specs", _pair("storage_gb", storage)),
    ]
    if ram is not None:
        pairs.append(F.when(kind == "specs", _pair("ram_gb", ram)))
    return pairs


def _with_page_specs(elements: DataFrame) -> DataFrame:
    """Literal layout a: the first RAM and storage found in any title of the page."""
    page = Window.partitionBy("page_id").orderBy("elem_pos").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_name = F.col("field") == "name"
    ram = F.when(is_name, T.first_match("text", T.RAM_COMPACT_PATTERN))
    storage = F.when(is_name, T.first_match("text", T.STORAGE_COMPACT_PATTERN))
    return elements.withColumn("_page_ram", F.first(ram, ignorenulls=True).over(page)).withColumn(
        "_page_storage", F.first(storage, ignorenulls=True).over(page)
    )


def _emitted(layouts, mode: str, kind: Column, text: Column) -> Column:
    """The (field, value) pairs that an element of selector field ``kind`` yields."""
    rules = {"a": _layout_a_pairs, "b": _layout_b_pairs}
    pairs = [F.when(F.col("layout") == layout, pair) for layout in rules if layout in layouts for pair in rules[layout](mode, kind, text)]
    return F.filter(F.array(*pairs), lambda p: p.isNotNull() & p["value"].isNotNull())


def slot_fields(slots: DataFrame, layouts=("a", "b")) -> DataFrame:
    """Slots with the field ``values`` (field, value) of their elements under the intended rules, in document order."""
    values = F.flatten(F.transform("elements", lambda e: _emitted(layouts, INTENDED, e["field"], e["text"])))
    return slots.filter(F.col("layout").isin(list(layouts))).withColumn("values", values).drop("elements")


def extract_fields(elements: DataFrame, layouts=("a", "b"), mode: str = INTENDED) -> DataFrame:
    """Field values of the given layouts: page_id, layout, url, field, pos, elem_pos, value."""
    elements = elements.filter(F.col("layout").isin(list(layouts)))
    if mode == LITERAL and "a" in layouts:
        elements = _with_page_specs(elements)
    exploded = elements.select(
        "page_id", "layout", "url", "fetched_at", "elem_pos",
        F.col("pos").alias("_elem_order"), F.explode(_emitted(layouts, mode, F.col("field"), F.col("text"))).alias("p"),
    ).select(
        "page_id", "layout", "url", "fetched_at", "elem_pos", "_elem_order",
        F.col("p.field").alias("field"), F.col("p.value").alias("value"),
    )
    order = Window.partitionBy("page_id", "field").orderBy("elem_pos", "_elem_order")
    return exploded.withColumn("pos", (F.row_number().over(order) - 1).cast("int")).select(
        "page_id", "layout", "url", "fetched_at", "field", "pos", "elem_pos", "value"
    )


def fields_output(fields: DataFrame) -> DataFrame:
    """The public columns of a field table."""
    return fields.select(*FIELD_COLUMNS)


def element_values(elements: DataFrame, layout: str, field: str, value: Column, name: str) -> DataFrame:
    """One row per element of ``field`` on ``layout`` pages: page_id, pos, and ``value`` as ``name``."""
    return elements.filter((F.col("layout") == layout) & (F.col("field") == field)).select(
        "page_id", "pos", value.alias(name)
    )
