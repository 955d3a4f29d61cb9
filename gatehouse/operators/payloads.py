"""Outbound payloads: rows -> request bodies for marketing, ads, CRM and the game-day app.

Each builder is a pure transform from rows to a table of payloads
(``batch_seq, n_rows, payload``); sending is a separate step
(:mod:`gatehouse.operators.delivery`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clean import null_marker, sha256_hex
from gatehouse.functions.clock import iso_micros
from gatehouse.operators.batches import assign_batches, collect_batches, session_sequence, split_parts

KEEP_NULLS = {"ignoreNullFields": "false"}


def csv_field(c: Column) -> Column:
    """A CSV field: quoted (inner quotes doubled) only when it holds a comma, quote or line break."""
    return F.when(c.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(c)


def csv_line(cols) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def bulk_csv_rows(df: DataFrame, key: str, fields, zoned=(), naive=(), threshold: int = 300_000,
                  parts: int = 6) -> DataFrame:
    """CRM bulk rows ``(part, key, line)``: times as ISO micros, nulls as ``#N/A``, split into parts."""
    values = []
    for f in fields:
        c = F.col(f)
        if f in zoned:
            c = iso_micros(c, zoned=True)
        elif f in naive:
            c = iso_micros(c, zoned=False)
        values.append(null_marker(c))
    split = split_parts(df.select(*set([key, *fields])), key, threshold, parts)
    return split.select("part", key, csv_line(values).alias("line"))


def json_item_batches(df: DataFrame, key: str, fields, size: int, zoned=()) -> DataFrame:
    """``{"items": [...]}`` per ``size`` rows ordered by ``key``; null fields are written as null."""
    cols = [iso_micros(F.col(f), zoned=True).alias(f) if f in zoned else F.col(f) for f in fields]
    batched = assign_batches(df, size, key)
    out = collect_batches(batched, F.struct(*cols))
    return out.select("batch_seq", "n_rows", F.to_json(F.struct(F.col("items").alias("items")), KEEP_NULLS)
                      .alias("payload"))


def audience_batches(df: DataFrame, key: str, identifiers, size: int, session_id) -> DataFrame:
    """Ad audience session: identifiers SHA-256 hashed, ``{"schema": [...], "data": [[...]]}`` per batch."""
    hashed = F.array(*[sha256_hex(F.col(c)) for c in identifiers])
    batched = assign_batches(df, size, key)
    out = collect_batches(batched, hashed)
    payload = F.to_json(F.struct(F.array(*[F.lit(c.upper()) for c in identifiers]).alias("schema"),
                                 F.col("items").alias("data")), KEEP_NULLS)
    return session_sequence(out.select("batch_seq", "n_rows", payload.alias("payload")), session_id) \
        .select("session_id", "batch_seq", "is_last", "n_rows", "payload")


def member_batches(df: DataFrame, key: str, fields, rep_fields: dict, rep_name: str, size: int) -> DataFrame:
    """``{"members": [...]}`` per ``size`` rows; the flat rep columns nested as one object."""
    rep = F.struct(*[F.col(src).alias(dst) for dst, src in rep_fields.items()]).alias(rep_name)
    batched = assign_batches(df, size, key)
    out = collect_batches(batched, F.struct(*[F.col(f) for f in fields], rep))
    return out.select("batch_seq", "n_rows",
                      F.to_json(F.struct(F.col("items").alias("members")), KEEP_NULLS).alias("payload"))


def group_batches(df: DataFrame, key: str, group: str, value: str, size: int) -> DataFrame:
    """``{"groupName", "emailAddresses"}`` per ``size`` values of each group, ordered by ``key``."""
    batched = assign_batches(df, size, key, partition_by=(group,))
    out = collect_batches(batched, F.col(value), group=(group, "batch_seq"))
    payload = F.to_json(F.struct(F.col(group).alias("groupName"), F.col("items").alias("emailAddresses")),
                        KEEP_NULLS)
    return out.select(F.col(group).alias("group_name"), "batch_seq", "n_rows", payload.alias("payload"))
