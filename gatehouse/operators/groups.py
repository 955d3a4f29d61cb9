"""Group values on every row, and connected groups, however many rows share one key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.tables import materialize

# Rows from which a group is broadcast instead of shuffled: one in 100,000 rows is broadcast at most.
FREQUENT = 100_000
# Files that hold fewer links than that.
FILES_OF_FEW = 8


def with_group(rows: DataFrame, key: str, *values: Column, frequent: int = FREQUENT) -> DataFrame:
    """Add aggregates of its ``key`` group to every row with a non-null key.

    Unlike a window, this never brings a frequent group into one task: its
    values are broadcast to its rows where they are.
    """
    groups = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*values, F.count(F.lit(1)).alias("__rows"))
    large = F.broadcast(groups.where(F.col("__rows") >= frequent).drop("__rows"))
    small = groups.where(F.col("__rows") < frequent).drop("__rows")
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key))


def connected_components(pairs: DataFrame, a: str = "a", b: str = "b", frequent: int = FREQUENT) -> DataFrame:
    """Rows (id, component): every id of the pairs with the smallest id it is connected to.

    Pairs with a null or two equal ends are left out.  Each step hangs the
    larger neighbours of an id, then its smaller ones, on the smallest of
    them; the number of steps grows with the logarithm of the longest path.
    With fewer links than ``frequent`` no id can have that many, and a step
    needs no separate way for frequent ones.
    """
    x, y = F.col(a), F.col(b)
    state = lambda links: links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = materialize(pairs.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    before = state(edges)
    while True:
        few = before[0] < frequent
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _with_least(both, few, frequent).withColumn("m", F.least("a", "m"))
        larger = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        near = _with_least(larger if few else larger.distinct(), few, frequent)
        smaller = near.select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        edges = materialize(smaller.distinct().coalesce(FILES_OF_FEW) if few else smaller.distinct(), "links")
        now = state(edges)
        if now == before:
            roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        before = now


def _with_least(links: DataFrame, few: bool, frequent: int) -> DataFrame:
    """Add ``m``, the smallest ``b`` of the same ``a``, to every link: in one shuffle where the links are few."""
    if few:
        return links.withColumn("m", F.min("b").over(Window.partitionBy("a")))
    return with_group(links, "a", F.min("b").alias("m"), frequent=frequent)
