"""Column functions agree with plain-Python versions of the same rules on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfscan.functions import text as T

# Characters the rules care about, plus some that they must ignore.
ALPHABET = list("0123456789.,+- GBRAMSTOrageoutf5sx\t") + ["₹", "â‚¹", " ", "١", "\n"]
PIECES = ["GB RAM", " GB ROM", "GB Storage", " out of 5 stars", "₹", "â‚¹", "1,29,999", "4.3", " "]
texts = st.lists(st.one_of(st.sampled_from(ALPHABET), st.sampled_from(PIECES)), max_size=12).map("".join)


def py_number(s):
    if s is None or not re.fullmatch(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+(\.[0-9]*)?[ \t\n\x0b\f\r]*", s):
        return None
    return float(s.strip(" \t\n\x0b\f\r"))


def py_first(s, pattern, default):
    m = re.search(pattern, s) if s is not None else None
    return m.group(1) if m else default


def py_price(s, literal):
    sign = "â‚¹" if literal else "(?:₹|â‚¹)"
    m = re.search(sign + r"[\s]*([0-9,]+)", s) if s is not None else None
    return m.group(1).replace(",", "") if m else "8000"


def run(spark, values, exprs):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [tuple(r) for r in df.select(*[e(F.col("s")) for e in exprs]).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_functions_match_python_rules(spark, values):
    got = run(spark, values, [
        T.parse_number,
        T.parse_price,
        lambda c: T.extract_rating(c),
        lambda c: T.extract_rating(c, literal=True),
        lambda c: T.extract_price(c),
        lambda c: T.extract_price(c, literal=True),
        lambda c: T.extract_specs_spaced(c)["ram_gb"],
        lambda c: T.extract_specs_compact(c)["storage_gb"],
    ])
    for value, row in zip(values, got):
        want = (
            py_number(value),
            py_number(value.replace(",", "")),
            py_first(value, r"([0-9]+(?:\.[0-9]+)?) out of 5 stars", "8"),
            py_first(value, r"([0-9]+) out of 5 stars", "8"),
            py_price(value, False),
            py_price(value, True),
            py_first(value, r"([0-9]+) GB RAM", "8"),
            py_first(value, r"([0-9]+)GB Storage", "64"),
        )
        assert row == want, (value, row, want)
