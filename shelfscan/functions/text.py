"""Column -> Column functions for the scraped texts.

Everything here is a native Spark expression (regexes run in the JVM inside
whole-stage codegen); no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the exports write it: optional white space around an optional
# sign, ASCII digits, and optionally '.' followed by zero or more digits.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"
# A whole number of gigabytes: ASCII digits with optional white space around.
WHOLE_PATTERN = r"^\s*[0-9]+\s*$"
# Null, empty, or white space only.
BLANK_PATTERN = r"^\s*$"

# Patterns of the extractors, each capturing the value in group 1.
# Rating before the star phrase; the literal form keeps only the digit run
# right before it, so '4.3 out of 5 stars' gives '3'.
RATING_PATTERN = r"([0-9]+(?:\.[0-9]+)?) out of 5 stars"
RATING_PATTERN_LITERAL = r"([0-9]+) out of 5 stars"
# Layout a titles: '6GB RAM, 128GB Storage' (no space before GB).
RAM_COMPACT_PATTERN = r"([0-9]+)GB RAM"
STORAGE_COMPACT_PATTERN = r"([0-9]+)GB Storage"
# Layout b spec bullets: '6 GB RAM | 128 GB ROM' (one ASCII space before GB).
RAM_SPACED_PATTERN = r"([0-9]+) GB RAM"
STORAGE_SPACED_PATTERN = r"([0-9]+) GB ROM"
# The rupee sign, and the same sign mis-decoded as Windows-1252
# (U+00E2 U+201A U+00B9), then optional white space and digits with commas.
RUPEE = "₹"
RUPEE_GARBLED = "â‚¹"
PRICE_PATTERN = "(?:" + RUPEE + "|" + RUPEE_GARBLED + r")[\s\p{Z}]*([0-9,]+)"
PRICE_PATTERN_LITERAL = RUPEE_GARBLED + r"[\s\p{Z}]*([0-9,]+)"

# Fallback values the compatibility rules emit when a pattern misses.
DEFAULT_RAM = "8"
DEFAULT_STORAGE = "64"
DEFAULT_RATING = "8"
DEFAULT_PRICE = "8000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text to double when it is a plain number, else null (never an error)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_whole(c, dtype: str = "int") -> Column:
    """Text to a whole number when it is ASCII digits (white space aside), else null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_PATTERN), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast(dtype))


def is_blank(c) -> Column:
    """Null, empty, or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def first_match(c, pattern: str, default: str | None = None) -> Column:
    """Group 1 of the leftmost match of ``pattern``; ``default`` (or null) on a miss."""
    c = _col(c)
    # Every capture group here matches at least one character, so '' means a miss.
    hit = F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))
    if default is None:
        return hit
    return F.coalesce(hit, F.lit(default))


def parse_price(c) -> Column:
    """Remove every comma, then parse as a number: '1,29,999' -> 129999.0."""
    return parse_number(F.regexp_replace(_col(c), ",", ""))


def repair_rating(c, ceiling: float = 5.0, shift: float = 4.0) -> Column:
    """Parse a rating; above ``ceiling`` subtract ``shift`` once (10 -> 6, not a clamp)."""
    r = parse_number(c)
    return F.when(r > F.lit(ceiling), r - F.lit(shift)).otherwise(r)


def fill_ram(c, value: int = 4) -> Column:
    """RAM text to whole GB; missing or malformed becomes ``value``."""
    return F.coalesce(parse_whole(c, "int"), F.lit(value))


def extract_rating(c, literal: bool = False, default: str | None = DEFAULT_RATING) -> Column:
    return first_match(c, RATING_PATTERN_LITERAL if literal else RATING_PATTERN, default)


def extract_price(c, literal: bool = False, default: str | None = DEFAULT_PRICE) -> Column:
    """Digits after the rupee sign, commas removed; ``default`` when none follow."""
    hit = first_match(c, PRICE_PATTERN_LITERAL if literal else PRICE_PATTERN, None)
    hit = F.regexp_replace(hit, ",", "")
    return hit if default is None else F.coalesce(hit, F.lit(default))


def extract_specs_compact(c, defaults=(DEFAULT_RAM, DEFAULT_STORAGE)) -> Column:
    """struct(ram_gb, storage_gb) from a title like 'X (6GB RAM, 128GB Storage)'."""
    ram_default, storage_default = defaults
    return F.struct(
        first_match(c, RAM_COMPACT_PATTERN, ram_default).alias("ram_gb"),
        first_match(c, STORAGE_COMPACT_PATTERN, storage_default).alias("storage_gb"),
    )


def extract_specs_spaced(c, defaults=(DEFAULT_RAM, DEFAULT_STORAGE)) -> Column:
    """struct(ram_gb, storage_gb) from a bullet like '6 GB RAM | 128 GB ROM'."""
    ram_default, storage_default = defaults
    return F.struct(
        first_match(c, RAM_SPACED_PATTERN, ram_default).alias("ram_gb"),
        first_match(c, STORAGE_SPACED_PATTERN, storage_default).alias("storage_gb"),
    )


def md5_bucket(key, seed: int = 42, buckets: int = 100) -> Column:
    """Portable hash bucket: first 8 hex digits of md5('<seed>:<key>') mod ``buckets``.

    The same number is easy to compute in any engine, so a split made here can be
    reproduced elsewhere, and it depends on nothing but the key.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
