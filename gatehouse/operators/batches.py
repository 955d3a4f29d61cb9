"""Exact consecutive numbering and batching of rows at scale.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted once and written with their position in their
partition; a row's number is that position plus the rows of all earlier
partitions.  The result equals a global ``row_number()``.  Rows with equal
order keys stay in one partition, so give a tiebreak where a key may be hot.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.tables import materialize


def sorted_positions(df: DataFrame, *order: Column, name: str = "rn") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order of all rows."""
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    placed = materialize(placed, "positions")
    # One count a partition reaches the driver.
    parts, sizes = zip(*sorted(map(tuple, placed.groupBy("__part").count().collect()))) if placed.head(1) else ((), ())
    offsets = df.sparkSession.createDataFrame(list(zip(parts, accumulate(sizes, initial=0))), "__part int, __off long")
    return (placed.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__off") + F.col("__pos") + 1).drop("__part", "__pos", "__off"))


def row_numbers(df: DataFrame, order_by: str, partition_by=(), tiebreak=(), name: str = "rn") -> DataFrame:
    """Add ``name``: 1-based position of each row ordered by ``order_by`` (then ``tiebreak``), per group.

    Null keys sort first; rows whose group is null form a group of their own.
    """
    parts = list(partition_by)
    numbered = sorted_positions(df, *[F.col(c).asc_nulls_first() for c in [*parts, order_by, *tiebreak]], name=name)
    if not parts:
        return numbered
    firsts = numbered.groupBy(*[F.col(c).alias(f"__{c}") for c in parts]).agg(F.min(name).alias("__first"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in parts]
    return (numbered.join(firsts, same).withColumn(name, F.col(name) - F.col("__first") + 1)
            .drop("__first", *[f"__{c}" for c in parts]))


def assign_batches(df: DataFrame, size: int, order_by: str, partition_by=(), tiebreak=()) -> DataFrame:
    """Add ``rn`` and ``batch_seq`` (from 1): consecutive batches of ``size`` rows, the last may be short."""
    numbered = row_numbers(df, order_by, partition_by, tiebreak)
    return numbered.withColumn("batch_seq", (F.floor((F.col("rn") - 1) / size) + 1).cast("int"))


def split_parts(df: DataFrame, order_by: str, threshold: int = 300_000, parts: int = 6, tiebreak=()) -> DataFrame:
    """Add ``part`` (from 0): above ``threshold`` rows, ``parts`` parts of ``n div parts`` consecutive rows
    with the remainder in the last part; otherwise one part."""
    numbered = row_numbers(df, order_by, tiebreak=tiebreak)
    n = numbered.count()
    if n <= threshold:
        return numbered.withColumn("part", F.lit(0))
    per = n // parts
    return numbered.withColumn("part", F.least(F.floor((F.col("rn") - 1) / per), F.lit(parts - 1)).cast("int"))


def collect_batches(batched: DataFrame, item: Column, group=("batch_seq",)) -> DataFrame:
    """One row per batch: ``n_rows`` and ``items``, the batch's items in row order.

    Batches are bounded by their size, so collecting one is bounded too.
    """
    return (batched.groupBy(*group)
            .agg(F.count(F.lit(1)).cast("int").alias("n_rows"),
                 F.array_sort(F.collect_list(F.struct(F.col("rn").alias("rn"), item.alias("item")))).alias("__it"))
            .select(*group, "n_rows", F.transform("__it", lambda x: x["item"]).alias("items")))


def session_sequence(batches: DataFrame, session_id, seq: str = "batch_seq") -> DataFrame:
    """Add the shared ``session_id`` and ``is_last`` (true only on the greatest sequence number)."""
    last = batches.agg(F.max(seq).alias("m")).first()["m"]
    return batches.select(F.lit(session_id).cast("bigint").alias("session_id"), "*",
                          (F.col(seq) == F.lit(last)).alias("is_last"))
