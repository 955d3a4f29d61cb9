"""Whole-frame shaping for loads and exports: load stamps, time formats, null markers, hashes, nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions.clean import null_marker, sha256_hex
from gatehouse.functions.clock import iso_micros, us_12_hour
from gatehouse.functions.util import quote


def stamp_processed_date(df: DataFrame, run_time, zone: str | None = None, name: str = "processed_date"
                         ) -> DataFrame:
    """Add one load time to every row, as the last column.

    Without ``zone`` the stamp is an instant (``timestamp``); with a zone it is
    that zone's wall-clock time (``timestamp_ntz``).
    """
    instant = F.lit(run_time).cast("timestamp")
    if zone is None:
        return df.withColumn(name, instant)
    wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    return df.withColumn(name, wall)


def format_timestamps(df: DataFrame, style: str = "iso") -> DataFrame:
    """Every datetime column as text: ``iso`` (microseconds, ``+0000`` on instants) or ``us`` 12-hour."""
    out = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        zoned = isinstance(f.dataType, T.TimestampType)
        if zoned or isinstance(f.dataType, T.TimestampNTZType):
            c = iso_micros(c, zoned) if style == "iso" else us_12_hour(c, zoned)
        out.append(c.alias(f.name))
    return df.select(*out)


def mark_nulls(df: DataFrame, marker: str = "#N/A") -> DataFrame:
    """Every value as text with null replaced by ``marker`` (format times first)."""
    return df.select(*[null_marker(F.col(quote(c)), marker).alias(c) for c in df.columns])


def hash_columns(df: DataFrame, columns) -> DataFrame:
    """SHA-256 hex of each listed column's text as stored (no trimming or case change); null stays null.

    Only text and integer columns are accepted, since other types have no
    single agreed text form to hash.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in columns:
        if not isinstance(types[c], (T.StringType, T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            raise TypeError(f"format {c} as text before hashing it")
    wanted = set(columns)
    return df.select(*[sha256_hex(F.col(quote(c))).alias(c) if c in wanted else F.col(quote(c)) for c in df.columns])


def nest_fields(df: DataFrame, fields: dict, name: str) -> DataFrame:
    """Move flat columns into one struct column ``name`` with renamed fields; the flat columns go."""
    nested = F.struct(*[F.col(quote(src)).alias(dst) for dst, src in fields.items()])
    return df.withColumn(name, nested).drop(*fields.values())
