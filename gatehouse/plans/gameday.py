"""Game-day jobs: what each event sold and drew, and who never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds import access, pos
from gatehouse.operators.tables import Warehouse
from gatehouse.plans.common import RUN_TIME, landed
from gatehouse.plans.reports import sold, ticket_sales_latest
from gatehouse.plans.ticketing import quarantine_failed_pages


def access_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets per event and ticket type that were never scanned as valid at a gate."""
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    pages = landed(spark, data_dir, "vendor_pages")
    quarantine_failed_pages(wh, pages, access.TICKETS_FEED, "access_tickets_quarantine")
    return access.no_shows(access.tickets(pages), landed(spark, data_dir, "raw_pages"))


def game_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, revenue, valid scans and food-stand sales of every scheduled event.

    Each kind of fact is summed per event or day before it meets the
    schedule, so that none multiplies another.
    """
    schedule = landed(spark, data_dir, "game_schedule").select("event_code", F.to_date("event_datetime").alias("day"))
    raw = landed(spark, data_dir, "raw_pages")
    sales = sold(ticket_sales_latest(spark, data_dir)).groupBy("event_code").agg(
        F.sum("quantity").alias("tickets_sold"), F.sum("total_price").alias("ticket_revenue"))
    scans = access.scans(raw).where(F.col("scanResult") == "valid").groupBy(F.col("eventCode").alias("event_code")).agg(
        F.count(F.lit(1)).alias("valid_scans"))
    stands = pos.orders(raw).where(F.col("status") == "closed").groupBy(F.to_date("closed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stand_orders"), F.sum("total").alias("stand_total"))
    joined = schedule.join(sales, "event_code", "left").join(scans, "event_code", "left").join(stands, "day", "left")
    types = {"tickets_sold": "bigint", "ticket_revenue": "decimal(22,2)", "valid_scans": "bigint", "stand_orders": "bigint",
             "stand_total": "double"}
    return joined.select("event_code", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in types.items()])


ACCESS_NO_SHOWS_SQL = """
WITH t AS (SELECT DISTINCT r->>'ticketID' AS id, r->>'eventCode' AS e, r->>'fbMemberID' AS m, r->>'section' AS s, r->>'seat' AS n,
                  r->>'ticketType' AS ticket_type
           FROM (SELECT unnest(from_json(body->'data', '["JSON"]')) AS r FROM vendor_pages
                 WHERE feed = 'access.tickets' AND status = 200 AND json_valid(body)) WHERE r->>'eventCode' IS NOT NULL),
s AS (SELECT DISTINCT r->>'eventCode' AS e, r->>'fbMemberID' AS m, r->>'section' AS s, r->>'seat' AS n
      FROM (SELECT unnest(from_json(body->'data', '["JSON"]')) AS r FROM raw_pages
            WHERE feed = 'access.attendance' AND status = 200 AND json_valid(body))
      WHERE r->>'scanResult' = 'valid' AND regexp_full_match(r->>'fbMemberID', '[0-9]+')),
u AS (SELECT t.*, s.e IS NOT NULL AS used FROM t LEFT JOIN s USING (e, m, s, n))
SELECT e, ticket_type, count(*), count(*) FILTER (used), count(*) FILTER (NOT used) FROM u GROUP BY e, ticket_type
"""

GAME_DAY_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT * FROM raw_pages WHERE status = 200 AND json_valid(body)),
latest AS (SELECT DISTINCT ON (sale_id) * FROM ticket_sales
           ORDER BY sale_id, processed_date DESC, transaction_date DESC, status DESC NULLS LAST, event_code DESC,
                    client_id DESC NULLS LAST, section DESC NULLS LAST, row_name DESC NULLS LAST,
                    seat DESC NULLS LAST, quantity DESC NULLS LAST, price_code DESC NULLS LAST,
                    list_price DESC NULLS LAST, total_price DESC NULLS LAST),
t AS (SELECT event_code, sum(quantity) AS tickets, sum(total_price) AS revenue FROM latest
      WHERE upper(trim(status)) = 'SOLD' GROUP BY 1),
s AS (SELECT r->>'eventCode' AS event_code, count(*) AS scans
      FROM (SELECT unnest(from_json(body->'data', '["JSON"]')) AS r FROM u WHERE feed = 'access.attendance')
      WHERE r->>'scanResult' = 'valid' GROUP BY 1),
o AS (SELECT CAST(try_cast(r->>'closed_at' AS TIMESTAMP) AS DATE) AS day, count(*) AS orders, sum(CAST(r->>'total' AS DOUBLE)) AS total
      FROM (SELECT unnest(from_json(body->'results', '["JSON"]')) AS r FROM u
            WHERE feed = 'pos.sales' AND json_type(body->'results') = 'ARRAY') WHERE r->>'status' = 'closed' GROUP BY 1)
SELECT g.event_code, coalesce(tickets, 0), coalesce(revenue, 0), coalesce(scans, 0), coalesce(orders, 0), coalesce(total, 0)
FROM game_schedule g LEFT JOIN t USING (event_code) LEFT JOIN s USING (event_code)
LEFT JOIN o ON o.day = CAST(g.event_datetime AS DATE)
"""
