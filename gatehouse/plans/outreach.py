"""People to reach: where each e-mail address is known, and the intake of ad leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds import forms, store
from gatehouse.functions.clean import matching_email
from gatehouse.operators.pages import answered_pages, explode_records, latest_records, parsed_pages
from gatehouse.operators.tables import Warehouse
from gatehouse.plans.common import RUN_TIME, landed
from gatehouse.plans.ticketing import quarantine_failed_pages

LEADS_FEED, LEAD_FORMS_FEED = "leads.submissions", "leads.forms"
LEAD = "id string, created_time string, field_data array<struct<name: string, `values`: array<string>>>"


def email_reach_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every e-mail address with the lists it occurs in, and the number of contacts that have it."""
    vendor, raw = landed(spark, data_dir, "vendor_pages"), landed(spark, data_dir, "raw_pages")

    def elements(feed: str, body: str, path: str) -> DataFrame:
        return explode_records(parsed_pages(answered_pages(vendor, feed), body), path, carry=())

    leads = elements(LEADS_FEED, f"data array<struct<{LEAD}>>", "data").select(F.explode("field_data").alias("f")).where("f.name = 'email'")
    lists = {
        "crm": landed(spark, data_dir, "fan_contacts").select("email"),
        "store": elements("store.customers", f"data array<struct<{store.LISTS['store.customers']}>>", "data").select("email"),
        "newsletter": elements("store.subscribers", f"data array<struct<{store.LISTS['store.subscribers']}>>", "data").select("email"),
        "wifi": elements("wifi.visitors", "data struct<visitors: array<struct<email: string>>>", "data.visitors").select("email"),
        "leads": leads.select(F.explode("f.values").alias("email")),
        "forms": forms.answers(raw).where("field = 'email'").select(F.col("value").alias("email")),
    }
    found = None
    for source, addresses in lists.items():
        rows = addresses.select(matching_email("email").alias("email"), F.lit(source).alias("source"))
        found = rows if found is None else found.unionByName(rows)
    return found.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.array_sort(F.collect_set("source")).alias("sources"), F.count_if(F.col("source") == "crm").alias("contacts"))


def lead_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad lead with its form, its answers and the first contact that has its e-mail address."""
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    pages = landed(spark, data_dir, "vendor_pages")
    quarantine_failed_pages(wh, pages, [LEADS_FEED, LEAD_FORMS_FEED], "leads_quarantine")
    known_forms = latest_records(pages, LEAD_FORMS_FEED, "id string, name string", "id").select(F.col("id").alias("form_id"), F.col("name").alias("form_name"))
    known_fans = (landed(spark, data_dir, "fan_contacts").select("fan_id", matching_email("email").alias("address"))
                  .where(F.col("address").isNotNull()).groupBy("address").agg(F.min("fan_id").alias("fan_id")))

    def answer(name: str):
        return F.get(F.get(F.filter("field_data", lambda f: f["name"] == name), 0)["values"], 0)

    leads = latest_records(pages, LEADS_FEED, LEAD, "id", carry=("request_key",)).select(
        F.col("id").alias("lead_id"), F.col("request_key").alias("form_id"), F.col("created_time").try_cast("timestamp").alias("created_at"),
        answer("full_name").alias("full_name"), answer("email").alias("email"), F.col("field_data").alias("answers"))
    return leads.withColumn("address", matching_email("email")).join(known_forms, "form_id", "left").join(known_fans, "address", "left").select(
        "lead_id", "form_id", "form_name", "created_at", "full_name", "email", "answers", "fan_id")


_GOOD = "status = 200 AND json_valid(body)"

EMAIL_REACH_MAP_SQL = f"""
WITH u AS (SELECT feed, body FROM vendor_pages WHERE {_GOOD}),
e AS (
    SELECT 'crm' AS source, email FROM fan_contacts
    UNION ALL SELECT CASE feed WHEN 'store.customers' THEN 'store' ELSE 'newsletter' END, r->>'email'
              FROM (SELECT feed, unnest(from_json(body->'data', '["JSON"]')) AS r FROM u WHERE feed IN ('store.customers', 'store.subscribers'))
    UNION ALL SELECT 'wifi', r->>'email' FROM (SELECT unnest(from_json(body->'data'->'visitors', '["JSON"]')) AS r FROM u WHERE feed = 'wifi.visitors')
    UNION ALL SELECT 'leads', unnest(from_json(f->'values', '["VARCHAR"]'))
              FROM (SELECT unnest(from_json(r->'field_data', '["JSON"]')) AS f
                    FROM (SELECT unnest(from_json(body->'data', '["JSON"]')) AS r FROM u WHERE feed = 'leads.submissions')) WHERE f->>'name' = 'email'
    UNION ALL SELECT 'forms', a->>'value'
              FROM (SELECT unnest(json_extract(s, '$.data.*')) AS a
                    FROM (SELECT unnest(from_json(body->'submissions', '["JSON"]')) AS s FROM raw_pages WHERE feed = 'forms.submissions' AND {_GOOD}))
              WHERE a->>'field' = 'email')
SELECT lower(trim(email)) AS email, list_sort(list(DISTINCT source)), count(*) FILTER (source = 'crm')
FROM e WHERE contains(email, '@') GROUP BY 1
"""

LEAD_INTAKE_SQL = f"""
WITH u AS (SELECT * FROM vendor_pages WHERE {_GOOD} AND feed IN ('leads.submissions', 'leads.forms')),
r AS (SELECT feed, request_key, fetched_at, page_no, unnest(from_json(body->'data', '["JSON"]')) AS r,
             generate_subscripts(from_json(body->'data', '["JSON"]'), 1) AS i FROM u),
l AS (SELECT feed, r->>'id' AS id, arg_max(row(request_key, r), (fetched_at, page_no, i)) AS l FROM r WHERE (r->>'id') IS NOT NULL GROUP BY ALL),
a AS (SELECT id, l[1] AS form_id, l[2] AS r, from_json(l[2]->'field_data', '[{{"name": "VARCHAR", "values": ["VARCHAR"]}}]') AS answers
      FROM l WHERE feed = 'leads.submissions'),
v AS (SELECT *, list_filter(answers, lambda x: x.name = 'full_name')[1].values[1] AS full_name,
             list_filter(answers, lambda x: x.name = 'email')[1].values[1] AS email FROM a)
SELECT v.id, form_id, f.l[2]->>'name', try_cast(r->>'created_time' AS TIMESTAMPTZ), full_name, email, answers,
       (SELECT min(fan_id) FROM fan_contacts c WHERE contains(c.email, '@') AND lower(trim(c.email)) = lower(trim(v.email)))
FROM v LEFT JOIN l f ON f.feed = 'leads.forms' AND f.id = form_id
"""
