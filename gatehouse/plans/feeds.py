"""Feed load jobs: landed vendor pages -> typed tables, with quarantine, validation and audit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds import access, bi, commerce, crm, forms, pos, social, ticketing, web
from gatehouse.functions.clock import plus_minutes
from gatehouse.operators.contracts import Contract, rejected_names_frame
from gatehouse.operators.marks import since_mark
from gatehouse.operators.pages import empty_answers
from gatehouse.operators.tables import Warehouse
from gatehouse.plans.common import landed
from gatehouse.plans.ticketing import quarantine_failed_pages, validated


def load_feed(wh: Warehouse, pages: DataFrame, feed: str, rows: DataFrame, table: str,
              contract: Contract | None = None, append: bool = False, quarantine: bool = True,
              record_path: str | None = None) -> DataFrame:
    """Quarantine failed pages, validate the rows, then replace (or append to) ``table``; audited.

    Rows are persisted between validation and the write so pages are parsed
    once.  ``quarantine=False`` is for callers that quarantine the failed
    pages of several feeds in one write.  With a ``record_path``, pages whose
    record list is empty go to ``<table>_no_data``, apart from failed ones.
    """
    if record_path is not None:
        wh.replace(f"{table}_no_data", empty_answers(pages, feed, record_path), audit=False)
    if quarantine:
        quarantine_failed_pages(wh, pages, feed, f"{table}_quarantine")
    if contract is not None:
        rows = contract.coerce(rows)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if contract is not None:
            with wh.logged_failure("append" if append else "write", table):
                validated(rows, contract)
        if append and wh.exists(table):
            wh.append(table, rows)
        else:
            wh.replace(table, rows, operation="append" if append else "write")
    finally:
        rows.unpersist()
    return wh.table(table)


def _pages(spark, data_dir):
    return landed(spark, data_dir, "raw_pages")


def ticket_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return load_feed(Warehouse.open(spark), pages, ticketing.PAYMENTS_FEED, ticketing.payments_records(pages),
                     "ticket_payments", ticketing.PAYMENTS)


def access_attendance_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return load_feed(Warehouse.open(spark), pages, access.FEED, access.scans(pages), "access_attendance",
                     access.SCANS)


def _valid_scans(spark, data_dir) -> DataFrame:
    return access.scans(_pages(spark, data_dir)).where(F.col("scanResult") == "valid")


def gate_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid scans per event split by the game clock: before doors, to puck drop, to last turnstile, after.

    The schedule side is one row per event; Spark broadcasts it when its
    measured size is under the broadcast threshold.  Counting is a partial
    aggregation, so an event holding a large share of scans stays cheap.
    """
    scans = _valid_scans(spark, data_dir)
    schedule = landed(spark, data_dir, "game_schedule").select("event_code", "event_datetime")
    j = scans.join(schedule, scans["eventCode"] == schedule["event_code"])
    t, s = F.col("event_datetime"), F.col("scanTime")
    doors, drop, last = plus_minutes(t, -45), plus_minutes(t, 15), plus_minutes(t, 105)
    return j.groupBy("event_code").agg(
        F.count_if(s < doors).alias("before_doors"),
        F.count_if((s >= doors) & (s < drop)).alias("doors_to_drop"),
        F.count_if((s >= drop) & (s < last)).alias("drop_to_last"),
        F.count_if(s >= last).alias("after_last"),
        F.count(F.lit(1)).alias("total"),
    )


def event_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members per event (HyperLogLog++, about 1% error), exact scan count."""
    scans = _valid_scans(spark, data_dir)
    member = F.when(F.col("fbMemberID") != "999", F.col("fbMemberID"))
    return scans.groupBy(F.col("eventCode").alias("event_code")).agg(
        F.approx_count_distinct(member, 0.01).alias("members"),
        F.count(F.lit(1)).alias("scans"),
    )


def social_audience_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return load_feed(Warehouse.open(spark), pages, social.AUDIENCES_FEED, social.audience_channels(pages),
                     "social_audiences", record_path="mediums")


def form_submissions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return load_feed(Warehouse.open(spark), pages, forms.FEED, forms.answers(pages), "form_answers",
                     forms.ANSWERS, append=True)


def form_answers_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.answers_wide(forms.answers(_pages(spark, data_dir)))


def bi_jobs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return load_feed(Warehouse.open(spark), pages, bi.JOBS_FEED, bi.jobs(pages), "bi_jobs")


def web_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return load_feed(Warehouse.open(spark), pages, web.FEED, web.report_rows(pages), "web_report")


def commerce_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return load_feed(Warehouse.open(spark), pages, commerce.ORDERS_FEED, commerce.orders(pages), "commerce_orders")


def order_products_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    return commerce.order_products(pages, commerce.orders(pages))


# Vendor-side filters of the point-of-sale pull.
POS_WINDOW = ("2024-01-01", "2024-03-31")
POS_STATUSES = ("closed",)
POS_PARTNERS = (1, 2, 3)


def pos_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = _pages(spark, data_dir)
    rows = pos.sales(pages, *POS_WINDOW, statuses=POS_STATUSES, partner_ids=POS_PARTNERS)
    return load_feed(Warehouse.open(spark), pages, pos.FEED, rows, "pos_sales", record_path="results")


CHECKED_TABLES = ("ticket_sales", "fan_contacts", "fan_activities", "game_schedule", "ingest_results",
                  "file_objects")


def check_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected column names of the landed tables and of the BI job records (flattened with ``_``).

    Record field names are found with a distributed ``distinct`` over all
    records; only the distinct names reach the driver.
    """
    tables = {t: landed(spark, data_dir, t).columns for t in CHECKED_TABLES}
    names = bi.record_field_names(bi.record_texts(_pages(spark, data_dir), bi.JOBS_FEED, carry=()))
    tables["bi_jobs"] = sorted(r["name"] for r in names.collect())
    return rejected_names_frame(spark, tables)


# ---------------------------------------------------------- reference SQL
_USABLE = "(SELECT DISTINCT * FROM raw_pages WHERE status = 200 AND body IS NOT NULL AND json_valid(body))"

TICKET_PAYMENTS_LOAD_SQL = f"""
WITH r AS (SELECT unnest(from_json(json_extract(body, '$.data'), '["JSON"]')) AS r FROM {_USABLE}
           WHERE feed = 'ticketing.payments')
SELECT r->>'_id' AS id, try_cast(r->>'client_id' AS BIGINT) AS client_id,
       try_cast(substr(r->>'event_datetime_utc', 1, 19) AS TIMESTAMP) AS event_datetime_utc,
       try_cast(substr(r->>'datetime_utc', 1, 19) AS TIMESTAMP) AS datetime_utc,
       try_cast(replace(replace(r->>'debit_amt', '$', ''), ',', '') AS DECIMAL(12, 2)) AS debit_amt,
       try_cast(replace(replace(r->>'credit_amt', '$', ''), ',', '') AS DECIMAL(12, 2)) AS credit_amt,
       try_cast(replace(replace(r->>'credit_applied_amnt', '$', ''), ',', '') AS DECIMAL(12, 2)) AS credit_applied_amnt,
       try_cast(replace(replace(r->>'debit_commissions_amount', '$', ''), ',', '') AS DECIMAL(12, 2))
           AS debit_commissions_amount,
       r->>'payment_type' AS payment_type
FROM r
"""

_SCANS_SQL = f"""
WITH p AS (SELECT * FROM {_USABLE} WHERE feed = 'access.attendance'),
first AS (
    SELECT request_key, arg_min(headers['Date'], (page_no, fetched_at)) AS d FROM p GROUP BY request_key),
r AS (SELECT request_key, unnest(from_json(json_extract(body, '$.data'), '["JSON"]')) AS r FROM p),
scans AS (
    SELECT r.request_key,
           CASE WHEN regexp_full_match(r->>'fbMemberID', '[0-9]+') THEN r->>'fbMemberID' ELSE '999' END
               AS fbMemberID,
           CASE WHEN regexp_full_match(r->>'accountID', '[0-9]+') THEN r->>'accountID' ELSE '999' END AS accountID,
           CASE WHEN regexp_full_match(r->>'seat', '[0-9]+') THEN r->>'seat' ELSE '999' END AS seat,
           r->>'section' AS section, r->>'gate' AS gate, try_cast(r->>'scanTime' AS TIMESTAMP) AS scanTime,
           r->>'eventCode' AS eventCode, r->>'scanResult' AS scanResult,
           timezone('America/New_York', strptime(first.d, '%a, %d %b %Y %H:%M:%S GMT')::TIMESTAMP
                    AT TIME ZONE 'UTC') AS response_datetime
    FROM r JOIN first USING (request_key))
"""

ACCESS_ATTENDANCE_LOAD_SQL = _SCANS_SQL + "SELECT * FROM scans"

GATE_ARRIVAL_PROFILE_SQL = _SCANS_SQL + """
SELECT g.event_code,
       count(*) FILTER (WHERE scanTime < event_datetime - INTERVAL 45 MINUTE) AS before_doors,
       count(*) FILTER (WHERE scanTime >= event_datetime - INTERVAL 45 MINUTE
                          AND scanTime < event_datetime + INTERVAL 15 MINUTE) AS doors_to_drop,
       count(*) FILTER (WHERE scanTime >= event_datetime + INTERVAL 15 MINUTE
                          AND scanTime < event_datetime + INTERVAL 105 MINUTE) AS drop_to_last,
       count(*) FILTER (WHERE scanTime >= event_datetime + INTERVAL 105 MINUTE) AS after_last,
       count(*) AS total
FROM scans JOIN game_schedule g ON scans.eventCode = g.event_code
WHERE scanResult = 'valid' GROUP BY g.event_code
"""

SOCIAL_AUDIENCE_LOAD_SQL = f"""
WITH p AS (SELECT body FROM {_USABLE} WHERE feed = 'social.audiences'
           AND json_type(json_extract(body, '$.mediums')) = 'ARRAY'),
m AS (SELECT body->>'day' AS day, unnest(from_json(json_extract(body, '$.mediums'), '["JSON"]')) AS m FROM p),
c AS (SELECT day, m->>'medium' AS medium, unnest(from_json(json_extract(m, '$.channels'), '["JSON"]')) AS c FROM m)
SELECT c->>'channel_id' AS channel_id, CAST(c->>'followers' AS BIGINT) AS followers,
       CAST(c->>'followers_gained' AS BIGINT) AS followers_gained, c->>'name' AS name, day,
       medium AS mediums_medium
FROM c
"""

FORM_SUBMISSIONS_LOAD_SQL = f"""
WITH p AS (SELECT request_key, body FROM {_USABLE} WHERE feed = 'forms.submissions'),
s AS (SELECT split_part(request_key, '|', 1) AS form_id,
             unnest(from_json(json_extract(body, '$.submissions'), '["JSON"]')) AS s FROM p),
a AS (SELECT s->>'id' AS submission_id, form_id, try_cast(s->>'timestamp' AS TIMESTAMP) AS submitted_at,
             unnest(json_keys(s->'data')) AS field_id, s->'data' AS d FROM s)
SELECT submission_id, form_id, submitted_at, field_id,
       json_extract_string(d, '$."' || field_id || '".field') AS field,
       json_extract_string(d, '$."' || field_id || '".value') AS value
FROM a
"""

WEB_REPORT_LOAD_SQL = f"""
WITH p AS (SELECT request_key, body FROM {_USABLE} WHERE feed = 'web.report'),
r AS (SELECT request_key, body, unnest(from_json(json_extract(body, '$.rows'), '["JSON"]')) AS r FROM p)
SELECT CAST(split_part(request_key, '|', 1) AS BIGINT) AS property_id,
       CAST(split_part(request_key, '|', 2) AS DATE) AS report_date, CAST(NULL AS VARCHAR) AS property_name,
       body->'dimension_headers'->0->>'name' AS dimension_name,
       r->'dimension_values'->0->>'value' AS dimension_value,
       {', '.join(f"r->'metric_values'->{i}->>'value' AS {m}" for i, m in enumerate(web.METRICS))}
FROM r
"""

COMMERCE_ORDERS_LOAD_SQL = f"""
WITH p AS (SELECT body FROM {_USABLE} WHERE feed = 'commerce.orders'),
r AS (SELECT unnest(from_json(CASE WHEN json_type(body) = 'ARRAY' THEN body ELSE json_extract(body, '$.data') END,
                              '["JSON"]')) AS r FROM p)
SELECT CAST(r->>'id' AS BIGINT) AS id, CAST(r->>'customer_id' AS BIGINT) AS customer_id, r->>'status' AS status,
       r->>'date_created' AS date_created, r->>'total_inc_tax' AS total_inc_tax,
       {{'city': r->'billing_address'->>'city', 'zip': r->'billing_address'->>'zip',
        'country': r->'billing_address'->>'country'}} AS billing_address
FROM r
"""

ORDER_PRODUCTS_LOAD_SQL = f"""
WITH o AS (
    SELECT DISTINCT CAST(r->>'id' AS BIGINT) AS id FROM (
        SELECT unnest(from_json(CASE WHEN json_type(body) = 'ARRAY' THEN body ELSE json_extract(body, '$.data') END,
                                '["JSON"]')) AS r
        FROM {_USABLE} WHERE feed = 'commerce.orders')),
p AS (SELECT request_key, body FROM {_USABLE} WHERE feed = 'commerce.order_products' AND json_type(body) = 'ARRAY'
      AND request_key IN (SELECT CAST(id AS VARCHAR) FROM o)),
r AS (SELECT unnest(from_json(body, '["JSON"]')) AS r FROM p)
SELECT CAST(r->>'id' AS BIGINT) AS id, CAST(r->>'order_id' AS BIGINT) AS order_id, r->>'sku' AS sku,
       r->>'name' AS name, CAST(r->>'quantity' AS INTEGER) AS quantity, r->>'price_inc_tax' AS price_inc_tax
FROM r
"""

POS_SALES_LOAD_SQL = f"""
WITH p AS (SELECT body FROM {_USABLE} WHERE feed = 'pos.sales' AND json_type(json_extract(body, '$.results')) = 'ARRAY'),
r AS (SELECT unnest(from_json(json_extract(body, '$.results'), '["JSON"]')) AS r FROM p)
SELECT * FROM (
    SELECT r->>'order_id' AS order_id, CAST(r->>'venue_id' AS INTEGER) AS venue_id, r->>'stand' AS stand,
           try_cast(r->>'closed_at' AS TIMESTAMP) AS closed_at, r->>'status' AS status,
           CAST(r->>'partner_id' AS INTEGER) AS partner_id, CAST(r->>'total' AS DOUBLE) AS total,
           from_json(r->'lines', '[{{"sku": "VARCHAR", "qty": "INTEGER"}}]') AS lines
    FROM r)
WHERE closed_at >= TIMESTAMP '2024-01-01 00:00:00' AND closed_at < TIMESTAMP '2024-04-01 00:00:00'
  AND status IN ('closed') AND partner_id IN (1, 2, 3)
"""


def fan_crm_entities_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM activity records of the landed searches, flattened with ``.``; exact repeats once."""
    pages = _pages(spark, data_dir)
    return load_feed(Warehouse.open(spark), pages, crm.ACTIVITIES_FEED, crm.activities(pages).dropDuplicates(),
                     "crm_activities")


def fan_activities_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM activity records past the last activity id already in the activity log (the next increment)."""
    recs = crm.activities(_pages(spark, data_dir)).dropDuplicates()
    return since_mark(recs, landed(spark, data_dir, "fan_activities"), "activity_id")


_CRM_SQL = f"""
WITH p AS (SELECT body FROM {_USABLE} WHERE feed = 'crm.activities'),
r AS (SELECT unnest(from_json(json_extract(body, '$.data'), '["JSON"]')) AS r FROM p),
f AS (SELECT DISTINCT CAST(r->>'activity_id' AS BIGINT) AS activity_id, CAST(r->>'fan_id' AS BIGINT) AS fan_id,
             r->>'activity_type' AS activity_type, try_cast(r->>'created' AS TIMESTAMP) AS created,
             CAST(r->>'points' AS INTEGER) AS points,
             CASE WHEN regexp_full_match(r->'fan'->>'birth_date', '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                   AND year(try_strptime(r->'fan'->>'birth_date', '%Y-%m-%d')) >= 1900
                  THEN r->'fan'->>'birth_date' END AS "fan.birth_date",
             r->'fan'->>'city' AS "fan.city", r->'fan'->>'country' AS "fan.country"
      FROM r)
"""
FAN_CRM_ENTITIES_LOAD_SQL = _CRM_SQL + "SELECT * FROM f"
FAN_ACTIVITIES_SINCE_MARK_SQL = _CRM_SQL + """
SELECT * FROM f WHERE activity_id > (SELECT max(activity_id) FROM fan_activities)
"""
