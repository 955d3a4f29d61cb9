"""Incremental loads from a saved position: keep only records past the last loaded id or time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def since_mark(records: DataFrame, loaded: DataFrame, position: str, keys=(), loaded_position: str | None = None
               ) -> DataFrame:
    """Records whose ``position`` is past the greatest position already loaded.

    Without ``keys`` there is one mark for the whole table (a single
    aggregate).  With ``keys`` each key has its own mark, computed as a
    partial aggregation of the loaded table and joined on the keys; records
    of a key with no mark are all new.
    """
    lp = loaded_position or position
    if not keys:
        mark = loaded.agg(F.max(lp).alias("m")).first()["m"]
        return records if mark is None else records.where(F.col(position) > F.lit(mark))
    marks = loaded.groupBy(*keys).agg(F.max(lp).alias("__mark"))
    joined = records.join(marks, list(keys), "left")
    return joined.where(F.col("__mark").isNull() | (F.col(position) > F.col("__mark"))).drop("__mark")
