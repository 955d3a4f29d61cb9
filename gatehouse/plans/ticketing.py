"""Ticketing jobs: incremental sales sync, plain upsert and append, reports on sales."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds.ticketing import (
    SALES_FEED, TICKET_SALES, TICKET_SALES_OPEN, as_table_rows, latest_versions, sales_records,
)
from gatehouse.operators.audit import AuditRecord
from gatehouse.operators.chains import cursor_chains
from gatehouse.operators.contracts import ContractViolation
from gatehouse.operators.pages import distinct_pages, page_failures
from gatehouse.operators.tables import Warehouse, materialize, upsert
from gatehouse.plans.common import RUN_TIME, landed, landed_path

QUARANTINE = "ticket_sales_quarantine"


@dataclass
class SyncResult:
    table: DataFrame
    record: AuditRecord


def quarantine_failed_pages(wh: Warehouse, pages: DataFrame, feeds: str | list[str], table: str) -> None:
    """Append the failed pages of one or several feeds to a quarantine table instead of stopping at the first."""
    failed = page_failures(pages.where(F.col("feed").isin(feeds)))
    failed.write.mode("append").format("parquet").saveAsTable(wh.name(table))


def validated(staged: DataFrame, contract) -> DataFrame:
    """Fail before any table change when staged rows break the contract."""
    bad = {k: v for k, v in contract.failure_counts(staged).items() if v}
    if bad:
        raise ContractViolation(f"staged rows violate the table contract: {bad}", bad)
    return staged


def sync_ticket_sales(wh: Warehouse, pages: DataFrame, run_time, table: str = "ticket_sales",
                      tag: str | None = None, positions: str | None = None) -> SyncResult:
    """Incremental sales sync: landed pages upserted into ``table``; VOID records are tombstones.

    Staged records keep only their latest version per sale id.  Every target
    row whose sale id is staged is removed; staged rows are added except
    those whose status is exactly ``VOID``.  Failed pages go to a quarantine
    table; staged rows are validated before the new table is written and
    swapped in; one audit record is appended.

    With ``positions`` (a table of the newest landed page applied per sale
    id) records from pages older than an already applied page are ignored,
    so increments that arrive out of fetch order cannot undo newer versions.
    The positions are written before the upsert; a replayed increment passes
    the ``>=`` test again and re-applies the same rows.
    """
    quarantine_failed_pages(wh, pages, SALES_FEED, QUARANTINE)
    pages = pages.where(F.col("feed") == SALES_FEED)
    recs = latest_versions(sales_records(pages), keep_position=positions is not None)
    if positions is not None and wh.exists(positions):
        seen = wh.table(positions).withColumnRenamed("page_pos", "__seen")
        recs = (recs.join(seen, "sale_id", "left")
                .where(F.col("__seen").isNull() | (F.col("page_pos") >= F.col("__seen"))).drop("__seen"))
    # The increment is written once: validation, positions and upsert all read it, and swapping the
    # positions table would invalidate a cache that depends on it.
    recs = materialize(recs, "staged-sales")
    staged = as_table_rows(recs, run_time)
    with wh.logged_failure("write", table):
        validated(staged, TICKET_SALES)
    if positions is not None:
        applied = recs.where(F.col("sale_id").isNotNull()).select("sale_id", "page_pos")
        if wh.exists(positions):
            applied = applied.unionByName(wh.table(positions))
        wh.replace(positions, applied.groupBy("sale_id").agg(F.max("page_pos").alias("page_pos")), audit=False)
    new = upsert(wh.table(table), staged, "sale_id", drop_where=F.col("status") == F.lit("VOID"))
    sql = f"UPSERT INTO {wh.schema}.{table} KEY (sale_id) DELETE STAGED WHERE status = 'VOID'"
    rec = wh.replace(table, new, operation="write", sql=f"{sql} -- {tag}" if tag else sql)
    return SyncResult(wh.table(table), rec)


def upsert_ticket_sales(wh: Warehouse, pages: DataFrame, run_time, table: str = "ticket_sales") -> SyncResult:
    """Plain keyed upsert: every record of usable sales pages (replays included) replaces target rows."""
    staged = as_table_rows(sales_records(distinct_pages(pages)).drop("fetched_at", "page_no"), run_time)
    new = upsert(wh.table(table), TICKET_SALES_OPEN.coerce(staged), "sale_id")
    rec = wh.replace(table, new, operation="write", sql=f"UPSERT INTO {wh.schema}.{table} KEY (sale_id)")
    return SyncResult(wh.table(table), rec)


def append_ticket_sales(wh: Warehouse, pages: DataFrame, run_time, table: str = "ticket_sales") -> SyncResult:
    """Append every staged sales record (replays and VOIDs included) to ``table``."""
    staged = as_table_rows(sales_records(distinct_pages(pages)).drop("fetched_at", "page_no"), run_time)
    with wh.logged_failure("append", table):
        staged = validated(TICKET_SALES_OPEN.coerce(staged), TICKET_SALES_OPEN)
    rec = wh.append(table, staged)
    return SyncResult(wh.table(table), rec)


# ------------------------------------------------------------------ jobs
def _warehouse_with_sales(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = Warehouse.open(spark)
    wh.attach("ticket_sales", landed_path(data_dir, "ticket_sales"))
    return wh


def ticket_sales_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table after an incremental sync of the landed sales pages."""
    wh = _warehouse_with_sales(spark, data_dir)
    return sync_ticket_sales(wh, landed(spark, data_dir, "raw_pages"), RUN_TIME).table


def ticket_revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and whole cents of ``total_price`` per stored status after the sync.

    Status values are not folded: ``SOLD``, ``sold`` and `` SOLD`` are separate
    groups and null is its own group.
    """
    synced = ticket_sales_sync(spark, data_dir)
    return revenue_by_status(synced)


def revenue_by_status(sales: DataFrame) -> DataFrame:
    return sales.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("total_price") * 100).cast("bigint").alias("cents"),
    )


def ticket_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse_with_sales(spark, data_dir)
    return upsert_ticket_sales(wh, landed(spark, data_dir, "raw_pages"), RUN_TIME).table


def ticket_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table loaded into the warehouse, with the staged sales records appended."""
    wh = Warehouse.open(spark)
    wh.replace("ticket_sales", landed(spark, data_dir, "ticket_sales"))
    return append_ticket_sales(wh, landed(spark, data_dir, "raw_pages"), RUN_TIME).table


# ---------------------------------------------------------- reference SQL
# DuckDB statements stating the results of the jobs above over the landed
# tables (registered as views under their names); the tests compare them.

_STAGED_SALES_SQL = """
WITH pages AS (
    SELECT * FROM raw_pages
    WHERE feed = 'ticketing.sales' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), recs AS (
    SELECT fetched_at, page_no, unnest(from_json(json_extract(body, '$.data'), '["JSON"]')) AS r FROM pages
), clean AS (
    SELECT
        nullif(r->>'_id', '') AS sale_id,
        nullif(r->>'status', '') AS status,
        try_cast(substr(nullif(r->>'transaction_date', ''), 1, 19) AS TIMESTAMP) AS transaction_date,
        nullif(r->>'event_code', '') AS event_code,
        try_cast(nullif(r->>'client_id', '') AS BIGINT) AS client_id,
        nullif(r->>'section', '') AS section,
        nullif(r->>'row', '') AS row_name,
        nullif(r->>'seat', '') AS seat,
        try_cast(nullif(r->>'quantity', '') AS INTEGER) AS quantity,
        nullif(r->>'price_code', '') AS price_code,
        try_cast(replace(replace(nullif(r->>'list_price', ''), '$', ''), ',', '') AS DECIMAL(10, 2)) AS list_price,
        try_cast(replace(replace(nullif(r->>'total_price', ''), '$', ''), ',', '') AS DECIMAL(12, 2)) AS total_price,
        nullif(coalesce(r->>'channel', r->>'"channel"'), '') AS channel,
        fetched_at, page_no
    FROM recs
)
"""

TICKET_SALES_SYNC_SQL = _STAGED_SALES_SQL + """
, ranked AS (
    SELECT *, rank() OVER (PARTITION BY sale_id ORDER BY fetched_at DESC, page_no DESC) AS rk FROM clean
), staged AS (
    SELECT DISTINCT sale_id, status, transaction_date, event_code, client_id, section, row_name, seat, quantity,
           price_code, list_price, total_price, channel
    FROM ranked WHERE rk = 1 OR sale_id IS NULL
)
SELECT t.* FROM ticket_sales t
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.sale_id = t.sale_id)
UNION ALL
SELECT sale_id, status, transaction_date, event_code, client_id, section, row_name, seat, quantity, price_code,
       list_price, total_price, channel, CAST(NULL AS VARCHAR) AS order_note,
       TIMESTAMPTZ '2025-07-01 12:00:00+00' AS processed_date
FROM staged WHERE status IS DISTINCT FROM 'VOID'
"""

TICKET_REVENUE_BY_STATUS_SQL = f"""
SELECT status, count(*) AS rows, CAST(sum(total_price * 100) AS BIGINT) AS cents
FROM ({TICKET_SALES_SYNC_SQL}) synced GROUP BY status
"""

_DISTINCT_PAGES_SQL = "(SELECT DISTINCT * FROM raw_pages)"

TICKET_SALES_UPSERT_SQL = _STAGED_SALES_SQL.replace("SELECT * FROM raw_pages", f"SELECT * FROM {_DISTINCT_PAGES_SQL}") + """
SELECT t.* FROM ticket_sales t
WHERE NOT EXISTS (SELECT 1 FROM clean s WHERE s.sale_id = t.sale_id)
UNION ALL
SELECT sale_id, status, transaction_date, event_code, client_id, section, row_name, seat, quantity, price_code,
       list_price, total_price, channel, CAST(NULL AS VARCHAR) AS order_note,
       TIMESTAMPTZ '2025-07-01 12:00:00+00' AS processed_date
FROM clean
"""

TICKET_SALES_APPEND_SQL = _STAGED_SALES_SQL.replace("SELECT * FROM raw_pages", f"SELECT * FROM {_DISTINCT_PAGES_SQL}") + """
SELECT * FROM ticket_sales
UNION ALL
SELECT sale_id, status, transaction_date, event_code, client_id, section, row_name, seat, quantity, price_code,
       list_price, total_price, channel, CAST(NULL AS VARCHAR) AS order_note,
       TIMESTAMPTZ '2025-07-01 12:00:00+00' AS processed_date
FROM clean
"""


def cursor_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed sales sync run followed through its cursors: length, last cursor, completeness."""
    return cursor_chains(landed(spark, data_dir, "raw_pages"), SALES_FEED)


CURSOR_CHAIN_CHECK_SQL = """
WITH RECURSIVE p AS (
    SELECT request_key, body, min(fetched_at) AS fetched_at FROM raw_pages
    WHERE feed = 'ticketing.sales' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    GROUP BY request_key, body
), parsed AS (
    SELECT request_key, fetched_at, json_extract_string(body, '$.cursor') AS cursor,
           json_extract(body, '$.has_more')::VARCHAR AS more
    FROM p
), nodes AS (
    SELECT request_key, arg_min(cursor, fetched_at) AS cursor, arg_min(more, fetched_at) AS more
    FROM parsed GROUP BY request_key
), chain(sid, start_fetched_at, pages, last_cursor, cursor, more, seen) AS (
    SELECT row_number() OVER (), fetched_at, 1, request_key, cursor, more, [request_key]
    FROM parsed WHERE request_key = 'start'
    UNION ALL
    SELECT c.sid, c.start_fetched_at, c.pages + 1, n.request_key, n.cursor, n.more,
           list_append(c.seen, n.request_key)
    FROM chain c JOIN nodes n ON n.request_key = c.cursor
    WHERE c.more = 'true' AND c.cursor IS NOT NULL AND NOT list_contains(c.seen, c.cursor)
)
SELECT start_fetched_at, CAST(max(pages) AS BIGINT) AS pages, arg_max(last_cursor, pages) AS last_cursor,
       coalesce(arg_max(more, pages) = 'false', false) AS complete
FROM chain GROUP BY sid, start_fetched_at
"""
