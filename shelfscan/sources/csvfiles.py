"""The listing CSV format: header row, leading index column, quotes doubled, null as an empty field.

A field is quoted when it holds a comma, a double quote, a line break, or
leading or trailing white space, and an empty text is written as ``""`` so it
stays apart from null (an empty unquoted field).  Lines are built with Spark
expressions and written as text; each part file (one per task) starts with the
header row, so every file of the folder reads on its own.  Reading uses the
same quote and escape character, so a title like ``6.5" HD, Blue`` or one with
surrounding spaces survives the round trip.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The header-prepending function runs on executors that need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Column headers of the listing CSV format; the first (index) column has an
# empty name.
CSV_HEADERS = ["", "Mobile Name", "Prices", "Reviews", "RAM Specifications", "Storage Specifications"]

_NEEDS_QUOTES = r'[",\r\n]|^\s|\s$'


def csv_field(c: Column) -> Column:
    """One value as a CSV field: quoted (inner quotes doubled) when needed, null as nothing."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return (
        F.when(text.isNull(), F.lit(""))
        .when((text == "") | text.rlike(_NEEDS_QUOTES), quoted)
        .otherwise(text)
    )


def _header_first(header: str):
    def run(batches):
        batches = iter(batches)
        first = next(batches, None)
        schema = first.schema if first is not None else pa.schema([("value", pa.string())])
        yield pa.RecordBatch.from_arrays([pa.array([header], schema.field(0).type)], schema=schema)
        if first is not None:
            yield first
            yield from batches

    return run


def csv_sink(df: DataFrame, path: str, headers: list[str] | None = None) -> None:
    """Write ``df`` as a new CSV folder at ``path``; ``headers`` renames the columns in order.

    The folder must not exist yet (jobs write each run to a fresh version folder).
    """
    names = headers if headers is not None else df.columns
    header = ",".join(_header_name(n) for n in names)
    lines = df.select(F.concat_ws(",", *[csv_field(F.col(f"`{c}`")) for c in df.columns]).alias("value"))
    lines.mapInArrow(_header_first(header), "value string").write.text(path)


def _header_name(name: str) -> str:
    """A column name as a header field (an empty name stays an empty, unquoted field)."""
    if re.search(_NEEDS_QUOTES, name):
        return '"' + name.replace('"', '""') + '"'
    return name


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read a listing CSV folder: with ``schema`` applied by position, or with inferred types."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", True).csv(path)
