"""File export and object jobs over the landed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.contracts import Contract
from gatehouse.operators.tables import shared_folder
from gatehouse.plans.common import RUN_TIME, landed
from gatehouse.sources import files

PARQUET_CHUNK_ROWS = 500_000


def _export_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/exports/{uuid.uuid4().hex}"


def parquet_chunk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales exported as zstd Parquet chunks of at most 500,000 rows, read back."""
    folder = files.write_parquet_chunks(landed(spark, data_dir, "ticket_sales"), _export_root(spark) + "/sales",
                                        PARQUET_CHUNK_ROWS)
    return spark.read.parquet(folder)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load results exported as a stamped, date-prefixed CSV file set, read back with the input's types."""
    results = landed(spark, data_dir, "ingest_results")
    folder = files.export_csv(results, _export_root(spark), "ingest_results", run_time=RUN_TIME)
    contract = Contract.from_schema(results.schema).with_column("processed_date", "timestamp")
    return files.read_csv(spark, folder, contract)


def xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game schedule exported as stamped XML rows under one root element, read back."""
    schedule = landed(spark, data_dir, "game_schedule")
    folder = files.export_xml(schedule, _export_root(spark) + "/schedule", run_time=RUN_TIME)
    contract = Contract.from_schema(schedule.schema).with_column("processed_date", "timestamp")
    return files.read_xml(spark, folder, "row", contract)


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of the landed folder as rows of path, name, size and bytes, large files in parts."""
    return files.read_objects(spark, data_dir)


PARQUET_CHUNK_EXPORT_SQL = "SELECT * FROM ticket_sales"
CSV_EXPORT_SQL = """
SELECT job_id, part_no, nullif(result_state, '') AS result_state, nullif(error, '') AS error,
       nullif(external_id, '') AS external_id, nullif(email, '') AS email, nullif(first_name, '') AS first_name,
       nullif(last_name, '') AS last_name, reported_at, TIMESTAMPTZ '2025-07-01 12:00:00+00' AS processed_date
FROM ingest_results
"""
XML_EXPORT_SQL = "SELECT *, TIMESTAMPTZ '2025-07-01 12:00:00+00' AS processed_date FROM game_schedule"
