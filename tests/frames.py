"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["shop_selectors", "crawl_targets", "search_pages", "listing_export", "rating_requests"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _sort_key(row):
    return tuple(
        (x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    out = [tuple(_norm_value(v) for v in rec) for rec in frame.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def values_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(got.columns) == list(spark_df.columns)
    got_rows, want_rows = rows(got, columns), rows(expected, columns)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows, expected {len(want_rows)}"
    for a, b in zip(got_rows, want_rows):
        assert values_close(a, b), f"{a} != {b}"
