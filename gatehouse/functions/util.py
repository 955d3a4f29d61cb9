"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """Back-quote a column name for SQL text and ``F.col`` (dots and spaces kept literal)."""
    return "`" + name.replace("`", "``") + "`"
