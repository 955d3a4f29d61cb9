"""Streaming jobs over the landed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.tables import Warehouse, shared_folder
from gatehouse.plans.common import RUN_TIME, landed_path
from gatehouse.streaming.cursor_stream import run_until_done, sales_stream


def ticket_cursor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after streaming every landed sales page through the per-batch upsert."""
    wh = Warehouse.open(spark)
    wh.attach("ticket_sales", landed_path(data_dir, "ticket_sales"))
    checkpoint = f"{shared_folder(spark)}/streams/{uuid.uuid4().hex}"
    path = landed_path(data_dir, "raw_pages")
    # As a pattern, the path may be one file or a folder of files.
    q = sales_stream(spark, wh, f"{path[:-1]}[{path[-1]}]", checkpoint, clock=lambda: RUN_TIME)
    run_until_done(q)
    return wh.table("ticket_sales")
