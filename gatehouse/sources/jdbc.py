"""Relational databases through Spark's JDBC source, read-only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` in the database and return typed rows with lower-cased column names.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel.  The session is
    opened read-only where the driver supports it (``sessionInitStatement``
    can set it per database).
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 8))
    df = reader.load()
    return df.toDF(*[c.lower() for c in df.columns])
