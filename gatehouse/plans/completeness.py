"""What is still to fetch: landed pages that failed or never arrived, and forms with missing submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds import forms
from gatehouse.operators.pages import answered_pages, body_is_json, distinct_pages, explode_records, parsed_pages
from gatehouse.plans.common import landed

# Where vendors announce how many pages a request has.
PAGE_COUNTS = ("$.statistics.numberOfPages", "$.meta.pagination.total_pages", "$.totalPages", "$.pages")


def announced_pages() -> Column:
    """The greatest number of pages that a body announces; null without any."""
    def number(path: str) -> Column:
        text = F.get_json_object("body", path)
        return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))

    size = number("$.pagination.pageSize")
    by_size = F.when(size > 0, F.ceil(number("$.pagination.totalAvailable") / size))
    return F.greatest(*[number(p) for p in PAGE_COUNTS], by_size)


def missing_pages(pages: DataFrame) -> DataFrame:
    """Pages without a good answer that were tried, or that an answer of their request announced."""
    page = ["feed", "request_key", "page_no"]
    no_data = F.col("status") == 404
    tried = distinct_pages(pages).withColumn("good", no_data | ((F.col("status") == 200) & body_is_json()))
    states = tried.groupBy(*page).agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("status", F.struct("fetched_at", "status")).alias("last_status"),
        F.max("good").alias("arrived"))
    counts = tried.where("good").groupBy("feed", "request_key").agg(F.max(announced_pages()).alias("n")).where("n > 0")
    announced = counts.select("feed", "request_key", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("page_no"))
    return (states.join(announced, page, "full_outer").where(~F.coalesce("arrived", F.lit(False)))
            .select(*page, F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status"))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of all landed feeds to be requested again."""
    return missing_pages(landed(spark, data_dir, "raw_pages").unionByName(landed(spark, data_dir, "vendor_pages")))


def form_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions that the vendor reports per form against those landed, to find forms to pull again."""
    vendor = landed(spark, data_dir, "vendor_pages")

    def elements(feed: str, schema: str, path: str) -> DataFrame:
        return explode_records(parsed_pages(answered_pages(vendor, feed), f"{path} array<struct<{schema}>>"), path, carry=()).distinct()

    listed = elements("forms.forms", "id string, name string, folder string, submissions string", "forms")
    folders = elements("forms.folders", "id string, name string", "folders").select(F.col("id").alias("folder"), F.col("name").alias("folder_name"))
    sent = explode_records(parsed_pages(answered_pages(landed(spark, data_dir, "raw_pages"), forms.FEED), forms.BODY), "submissions", carry=())
    once = sent.groupBy(F.col("form").alias("id"), F.col("id").alias("submission")).agg(F.max(F.col("timestamp").try_cast("timestamp_ntz")).alias("at"))
    landed_forms = once.groupBy("id").agg(F.count("submission").alias("landed"), F.max("at").alias("last_submitted"))
    return listed.join(folders, "folder", "left").join(landed_forms, "id", "left").select(
        F.col("id").alias("form_id"), F.col("name").alias("form_name"), "folder_name", F.col("submissions").try_cast("bigint").alias("reported"),
        F.coalesce("landed", F.lit(0)).alias("landed"), "last_submitted")


PAGES_TO_REFETCH_SQL = """
WITH r AS (SELECT DISTINCT * FROM (SELECT * FROM raw_pages UNION ALL BY NAME SELECT * FROM vendor_pages)),
g AS (SELECT *, status = 404 OR (status = 200 AND body IS NOT NULL AND json_valid(body)) AS good FROM r),
j AS (SELECT feed, request_key, CASE WHEN json_valid(body) THEN body END AS b FROM g WHERE good),
a AS (SELECT feed, request_key, max(greatest(
        try_cast(b->'statistics'->>'numberOfPages' AS BIGINT), try_cast(b->'meta'->'pagination'->>'total_pages' AS BIGINT),
        try_cast(b->>'totalPages' AS BIGINT), try_cast(b->>'pages' AS BIGINT),
        CAST(ceil(try_cast(b->'pagination'->>'totalAvailable' AS BIGINT) / try_cast(b->'pagination'->>'pageSize' AS BIGINT)) AS BIGINT))) AS n
      FROM j GROUP BY ALL),
e AS (SELECT feed, request_key, unnest(range(1, n + 1)) AS page_no FROM a WHERE n > 0),
s AS (SELECT feed, request_key, page_no, count(*) AS attempts, arg_max(status, (fetched_at, status)) AS last_status, bool_or(good) AS good
      FROM g GROUP BY ALL)
SELECT feed, request_key, page_no, coalesce(attempts, 0), last_status
FROM s FULL JOIN e USING (feed, request_key, page_no) WHERE NOT coalesce(good, false)
"""

FORM_COVERAGE_SQL = """
WITH u AS (SELECT * FROM vendor_pages WHERE status = 200 AND json_valid(body)),
f AS (SELECT DISTINCT unnest(from_json(body->'forms', '[{"id": "VARCHAR", "name": "VARCHAR", "folder": "VARCHAR", "submissions": "VARCHAR"}]')) AS f
      FROM u WHERE feed = 'forms.forms'),
d AS (SELECT DISTINCT unnest(from_json(body->'folders', '[{"id": "VARCHAR", "name": "VARCHAR"}]')) AS d FROM u WHERE feed = 'forms.folders'),
s AS (SELECT s->>'form' AS form, count(DISTINCT s->>'id') AS n, max(try_cast(s->>'timestamp' AS TIMESTAMP)) AS last
      FROM (SELECT unnest(from_json(body->'submissions', '["JSON"]')) AS s FROM raw_pages
            WHERE feed = 'forms.submissions' AND status = 200 AND json_valid(body)) GROUP BY 1)
SELECT f.id, f.name, d.name, CAST(f.submissions AS BIGINT), coalesce(n, 0), last
FROM f LEFT JOIN d ON f.folder = d.id LEFT JOIN s ON s.form = f.id
"""
