"""Cleaning expressions for vendor values: money text, cut timestamps, ids, dates.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so cleaning stays inside whole-stage code generation.  Dirty
input never raises: unparseable values become null (ANSI-safe ``try_*``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.util import as_col


def parse_money(c, dtype: str = "decimal(12,2)") -> Column:
    """``$1,234.50`` -> 1234.50; ``-$5.00`` -> -5.00; empty or junk -> null."""
    return F.translate(as_col(c), "$,", "").try_cast(dtype)


def cut_timestamp(c) -> Column:
    """Keep the first 19 characters as a wall-clock time; zone text is dropped, not converted.

    ``2024-02-14T19:00:00.123-05:00`` -> ``2024-02-14 19:00:00``; a bare date is
    midnight; null or unparseable text is null.
    """
    return F.substring(as_col(c), 1, 19).try_cast("timestamp_ntz")


def to_wall_clock(c) -> Column:
    """Parse ISO-like text as a timestamp without zone (null when unparseable)."""
    return as_col(c).try_cast("timestamp_ntz")


def blank_to_null(c, whitespace: bool = False) -> Column:
    """Empty string -> null; with ``whitespace`` also values made only of white space."""
    col = as_col(c)
    if whitespace:
        return F.when(~col.rlike(r"^\s*\z"), col)
    return F.nullif(col, F.lit(""))


def sanitize_birth_date(c) -> Column:
    """Keep a birth date text only when it is a real ``yyyy-M-d`` date in 1900 or later."""
    col = as_col(c)
    parsed = F.try_to_date(col, "yyyy-M-d")
    ok = col.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z") & (F.year(parsed) >= 1900)
    return F.when(ok, col)


# Identifier replacing anything that is not plain ASCII digits.
ID_SENTINEL = "999"


def digits_or_sentinel(c, sentinel: str = ID_SENTINEL) -> Column:
    """Ids of ASCII digits stay (leading zeros kept); anything else becomes the sentinel."""
    col = as_col(c)
    return F.when(col.rlike(r"^[0-9]+\z"), col).otherwise(F.lit(sentinel))


def null_marker(c, marker: str = "#N/A") -> Column:
    """Text form of a value, with null replaced by ``marker``."""
    return F.coalesce(as_col(c).cast("string"), F.lit(marker))


def sha256_hex(c) -> Column:
    """Lower-case hex SHA-256 of the value's UTF-8 text as stored; null stays null."""
    col = as_col(c)
    return F.when(col.isNotNull(), F.sha2(col.cast("string"), 256))


def matching_email(c) -> Column:
    """An e-mail address as it is compared: lower case, without surrounding white space; null without an ``@``."""
    text = F.lower(F.regexp_replace(as_col(c), r"^\s+|\s+$", ""))
    return F.when(text.contains("@"), text)
