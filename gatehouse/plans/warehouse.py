"""Warehouse jobs: checked table writes, audit records, first fills, deletes, unloads and layouts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.util import quote
from gatehouse.operators.contracts import Contract, blank_to_null
from gatehouse.operators.tables import Layout, Warehouse, shared_folder
from gatehouse.plans.common import RUN_TIME, landed, landed_path


def load_table(wh: Warehouse, table: str, df: DataFrame, contract: Contract, run_time) -> DataFrame:
    """Checked load: names and contract first, blanks to null, load stamp last, then replace.

    A bad name or a contract violation fails before the stored table is
    touched; the failure is logged.  Columns that ``df`` lacks are skipped,
    unless the contract requires a value in them.
    """
    with wh.logged_failure("write", table):
        typed = contract.enforce(df).select(*[quote(c) for c in contract.names if c in df.columns])
    stamped = blank_to_null(typed).withColumn("processed_date", F.lit(run_time).cast("timestamp"))
    wh.replace(table, stamped, operation="write")
    return wh.table(table)


def _contacts_contract(spark, data_dir) -> Contract:
    return Contract.from_schema(landed(spark, data_dir, "fan_contacts").schema, not_null=("fan_id",))


def warehouse_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts loaded into the warehouse with checks, blank strings nulled and a load stamp."""
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    return load_table(wh, "fan_contacts", landed(spark, data_dir, "fan_contacts"),
                      _contacts_contract(spark, data_dir), RUN_TIME)


def audit_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operation-log record appended by the contacts load."""
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    load_table(wh, "fan_contacts", landed(spark, data_dir, "fan_contacts"), _contacts_contract(spark, data_dir),
               RUN_TIME)
    return wh.log.frame()


def _with_sales(spark, data_dir) -> Warehouse:
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    wh.attach("ticket_sales", landed_path(data_dir, "ticket_sales"))
    return wh


def first_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-event sales table recreated from the sales table's schema, filled by position."""
    wh = _with_sales(spark, data_dir)
    src = wh.table("ticket_sales").where(F.col("event_code") == "E24R001")
    query = src.toDF(*[f"c{i + 1}" for i in range(len(src.columns))])
    wh.first_fill("ticket_sales_e24r001", query, base_table="ticket_sales")
    return wh.table("ticket_sales_e24r001")


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table with VOID rows deleted (null status kept), rewritten and swapped."""
    wh = _with_sales(spark, data_dir)
    wh.delete_where("ticket_sales", "status = 'VOID'")
    return wh.table("ticket_sales")


EVENT_TOTALS_SQL = """
SELECT event_code, count(*) AS rows, sum(quantity) AS tickets, sum(total_price) AS revenue
FROM ticket_sales GROUP BY event_code
"""


def query_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event totals unloaded to a Parquet folder and read back."""
    wh = _with_sales(spark, data_dir)
    folder = f"{shared_folder(spark)}/unload/{uuid.uuid4().hex}"
    return wh.unload(EVENT_TOTALS_SQL, folder)


OPTED_IN_SQL = "SELECT fan_id, email, client_id FROM fan_contacts WHERE opt_in"
OPTED_IN = Contract.of("fan_id bigint, email string, client_id bigint", not_null=("fan_id",))


def sql_query_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    wh.attach("fan_contacts", landed_path(data_dir, "fan_contacts"))
    return wh.query(OPTED_IN_SQL, OPTED_IN)


def ticket_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales stored bucketed by event and sorted by transaction time within each file."""
    wh = _with_sales(spark, data_dir)
    wh.replace("ticket_sales_by_event", wh.table("ticket_sales"),
               layout=Layout(key="event_code", sort_key="transaction_date"))
    return wh.table("ticket_sales_by_event")


WAREHOUSE_WRITE_SQL = """
SELECT fan_id, nullif(email, '') AS email, nullif(phone, '') AS phone, nullif(first_name, '') AS first_name,
       nullif(last_name, '') AS last_name, nullif(birth_date, '') AS birth_date,
       nullif(postal_code, '') AS postal_code, client_id, nullif(service_rep_name, '') AS service_rep_name,
       nullif(service_rep_email, '') AS service_rep_email, nullif(service_rep_phone, '') AS service_rep_phone,
       opt_in, interests, member_since, updated_at, TIMESTAMPTZ '2025-07-01 12:00:00+00' AS processed_date
FROM fan_contacts
"""

FIRST_FILL_SQL = "SELECT * FROM ticket_sales WHERE event_code = 'E24R001'"
DELETE_WHERE_SQL = "SELECT * FROM ticket_sales WHERE status IS DISTINCT FROM 'VOID'"
QUERY_UNLOAD_SQL = EVENT_TOTALS_SQL
SQL_QUERY_LOGGED_SQL = OPTED_IN_SQL
TICKET_LAYOUT_WRITE_SQL = "SELECT * FROM ticket_sales"

