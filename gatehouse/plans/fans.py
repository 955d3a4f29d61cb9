"""Fan jobs: CRM profiles merged into the contacts, households, and what each fan bought and did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds import crm
from gatehouse.functions.clean import matching_email
from gatehouse.operators.groups import connected_components, with_group
from gatehouse.operators.tables import Warehouse, merge_fields
from gatehouse.plans.common import RUN_TIME, landed, landed_path
from gatehouse.plans.reports import sold, ticket_sales_latest
from gatehouse.plans.ticketing import quarantine_failed_pages


def fan_profiles_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contacts after a pull of CRM profiles: known fans updated field by field, new fans added.

    Failed pages are quarantined; the merged contacts are written to a new
    table, swapped in and logged.
    """
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    pages = landed(spark, data_dir, "vendor_pages")
    quarantine_failed_pages(wh, pages, crm.FANS_FEED, "fan_profiles_quarantine")
    contacts = wh.attach("fan_contacts", landed_path(data_dir, "fan_contacts"))
    merged = merge_fields(contacts, crm.profiles(pages, RUN_TIME), "fan_id", update=crm.PROFILE, insert=("member_since",))
    wh.replace("fan_contacts", merged)
    return wh.table("fan_contacts")


def households(contacts: DataFrame) -> DataFrame:
    """Contacts connected by a ticketing account or an e-mail address, directly or through others.

    Every contact is linked to the smallest fan of each value it shares, so
    that a value of many contacts costs one link a contact, not one a pair.
    """
    shared = contacts.select("fan_id", F.explode(F.array(
        F.concat(F.lit("account "), F.col("client_id").cast("string")),
        F.concat(F.lit("email "), matching_email("email")))).alias("value")).where(F.col("value").isNotNull())
    links = with_group(shared, "value", F.min("fan_id").alias("first"))
    groups = connected_components(links, "fan_id", "first")
    placed = (contacts.select("fan_id").join(groups, F.col("fan_id") == F.col("id"), "left")
              .select("fan_id", F.coalesce("component", "fan_id").alias("household_id")))
    return with_group(placed, "household_id", F.count(F.lit(1)).alias("members")).select("fan_id", "household_id", "members")


def fan_household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contact with its household, named by the smallest fan id in it, and the household's size."""
    return households(landed(spark, data_dir, "fan_contacts"))


def fan_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, spend and CRM activity of every contact.

    Purchases are summed per account and activities per fan before they meet
    the contacts, so that neither multiplies the other.
    """
    purchases = sold(ticket_sales_latest(spark, data_dir)).groupBy("client_id").agg(
        F.sum("quantity").alias("tickets"), F.sum("total_price").alias("spend"),
        F.max("transaction_date").alias("last_purchase"))
    activities = landed(spark, data_dir, "fan_activities").dropDuplicates().groupBy("fan_id").agg(
        F.count(F.lit(1)).alias("activities"), F.sum("points").alias("points"),
        F.max("activity_at").alias("last_activity"))
    fans = landed(spark, data_dir, "fan_contacts").select("fan_id", "client_id")
    joined = fans.join(purchases, "client_id", "left").join(activities, "fan_id", "left")
    zero = F.lit(0)
    return joined.select(
        "fan_id", F.coalesce("tickets", zero).alias("tickets"), F.coalesce("spend", zero).cast("decimal(22,2)").alias("spend"),
        "last_purchase", F.coalesce("activities", zero).alias("activities"), F.coalesce("points", zero).alias("points"),
        "last_activity")


_BIRTH_DATE = """
CASE WHEN regexp_full_match(r->>'birth_date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND year(try_strptime(r->>'birth_date', '%Y-%m-%d')) >= 1900 THEN r->>'birth_date' END
"""

FAN_PROFILES_SYNC_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM vendor_pages WHERE feed = 'crm.fans' AND status = 200 AND json_valid(body)),
r AS (SELECT fetched_at, page_no, unnest(from_json(body->'data', '["JSON"]')) AS r,
             generate_subscripts(from_json(body->'data', '["JSON"]'), 1) AS i FROM p),
s AS (SELECT CAST(r->>'fan_id' AS BIGINT) AS fan_id, arg_max(r, (fetched_at, page_no, i)) AS r FROM r
      WHERE r->>'fan_id' IS NOT NULL GROUP BY 1)
SELECT coalesce(t.fan_id, s.fan_id) AS fan_id,
       {', '.join(f"CASE WHEN s.fan_id IS NULL THEN t.{c} ELSE r->>'{c}' END AS {c}" for c in ("email", "phone", "first_name", "last_name"))},
       CASE WHEN s.fan_id IS NULL THEN t.birth_date ELSE {_BIRTH_DATE} END AS birth_date,
       CASE WHEN s.fan_id IS NULL THEN t.postal_code ELSE r->'address'->>'postal_code' END AS postal_code,
       client_id, service_rep_name, service_rep_email, service_rep_phone,
       CASE WHEN s.fan_id IS NULL THEN t.opt_in ELSE CAST(r->>'opt_in' AS BOOLEAN) END AS opt_in, interests,
       CASE WHEN t.fan_id IS NULL THEN CAST(r->>'created' AS TIMESTAMP) ELSE member_since END AS member_since,
       CASE WHEN s.fan_id IS NULL THEN updated_at ELSE TIMESTAMPTZ '2025-07-01 12:00:00+00' END AS updated_at
FROM fan_contacts t FULL JOIN s ON t.fan_id = s.fan_id
"""

FAN_VALUE_SUMMARY_SQL = """
WITH latest AS (SELECT DISTINCT ON (sale_id) * FROM ticket_sales
                ORDER BY sale_id, processed_date DESC, transaction_date DESC, status DESC NULLS LAST, event_code DESC,
                         client_id DESC NULLS LAST, section DESC NULLS LAST, row_name DESC NULLS LAST,
                         seat DESC NULLS LAST, quantity DESC NULLS LAST, price_code DESC NULLS LAST,
                         list_price DESC NULLS LAST, total_price DESC NULLS LAST),
p AS (SELECT client_id, sum(quantity) AS tickets, sum(total_price) AS spend, max(transaction_date) AS last_purchase
      FROM latest WHERE upper(trim(status)) = 'SOLD' GROUP BY client_id),
a AS (SELECT fan_id, count(*) AS activities, sum(points) AS points, max(activity_at) AS last_activity
      FROM (SELECT DISTINCT * FROM fan_activities) GROUP BY fan_id)
SELECT c.fan_id, coalesce(tickets, 0), coalesce(spend, 0), last_purchase, coalesce(activities, 0), coalesce(points, 0),
       last_activity
FROM fan_contacts c LEFT JOIN p ON c.client_id = p.client_id LEFT JOIN a ON c.fan_id = a.fan_id
"""
