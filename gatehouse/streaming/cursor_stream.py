"""The ticketing sales sync as a restartable stream.

Landed pages are read with Spark's file stream source; each micro-batch is
cleaned, reduced to the latest record per sale id and upserted into the
sales table (VOID records are tombstones), exactly as the batch sync does.

A positions table keeps the newest landed page applied per sale id, so a
file that lands late (older pages in a later micro-batch) cannot replace
newer versions.

Exactly-once effect on top of at-least-once ``foreachBatch``: every applied
batch writes its key ``<checkpoint>#<batch id>`` into the audit record, and a
replayed batch whose key is already logged is skipped.  The stream's
checkpoint advances only after ``foreachBatch`` returns, i.e. after the new
table has been written and swapped in.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gatehouse.feeds.ticketing import SALES_FEED
from gatehouse.operators.tables import Warehouse
from gatehouse.plans.ticketing import sync_ticket_sales

RAW_PAGES_SCHEMA = ("feed string, request_key string, page_no int, status int, headers map<string,string>, "
                    "body string, elapsed_s double, fetched_at timestamp")


def batch_key(checkpoint: str, batch_id: int) -> str:
    """Idempotency key of a micro-batch; the checkpoint names the stream across restarts."""
    return f"stream batch {checkpoint}#{batch_id}"


def applied(wh: Warehouse, key: str) -> bool:
    if not wh.exists(wh.LOG_TABLE):
        return False
    return not wh.log.frame().where(F.col("is_successful") & F.col("sql_query").contains(key)).isEmpty()


def sales_stream(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str, table: str = "ticket_sales",
                 clock=lambda: datetime.now(timezone.utc), max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> StreamingQuery:
    """Start the stream over the landed pages under ``source``; runs until the available files are done."""
    reader = spark.readStream.schema(RAW_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    pages = reader.parquet(source).where(F.col("feed") == SALES_FEED)

    def apply(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(checkpoint, batch_id)
        if applied(wh, key):
            return
        sync_ticket_sales(wh, batch, clock(), table=table, tag=key, positions=f"{table}_positions")

    return (pages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_until_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
