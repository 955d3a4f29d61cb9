"""Shared plumbing for the jobs: reading landed tables and the fixed run time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Load stamp used by the ready-made jobs, so that repeated runs give equal tables.
RUN_TIME = datetime(2025, 7, 1, 12, 0, 0, tzinfo=timezone.utc)


def landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def landed_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"
