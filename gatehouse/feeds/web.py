"""Web analytics: daily report pages pairing header names with row values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.pages import answered_pages, distinct_pages, parsed_pages

FEED = "web.report"
BODY = ("dimension_headers array<struct<name: string>>, metric_headers array<struct<name: string>>, "
        "rows array<struct<dimension_values: array<struct<value: string>>, "
        "metric_values: array<struct<value: string>>>>, row_count bigint")

# The ten metrics requested per report, in report order.
METRICS = ("sessions", "totalUsers", "newUsers", "screenPageViews", "engagedSessions", "eventCount",
           "conversions", "totalRevenue", "averageSessionDuration", "bounceRate")


def report_rows(pages: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per report row: property and date from the request key, dimension, metric texts.

    Each metric value is paired with the header at the same position
    (``map_from_arrays``) and lands in the column of that name; values stay
    text as the vendor sent them.  A row with fewer values than headers has
    null for the rest.
    """
    p = parsed_pages(answered_pages(distinct_pages(pages), FEED), BODY, name="b")
    parsed = p.select(F.split("request_key", r"\|").alias("k"), "b")
    rows = parsed.select(
        F.try_element_at("k", F.lit(1)).try_cast("bigint").alias("property_id"),
        F.try_element_at("k", F.lit(2)).try_cast("date").alias("report_date"),
        F.try_element_at(F.col("b.dimension_headers"), F.lit(1))["name"].alias("dimension_name"),
        F.col("b.metric_headers.name").alias("metric_names"),
        F.posexplode_outer("b.rows").alias("pos", "r"),
    ).where(F.col("pos").isNotNull())
    given = F.least(F.size("metric_names"), F.size("r.metric_values"))
    paired = rows.select(
        "property_id", "report_date", F.lit(None).cast("string").alias("property_name"), "dimension_name",
        F.try_element_at(F.col("r.dimension_values"), F.lit(1))["value"].alias("dimension_value"),
        F.map_from_arrays(F.slice("metric_names", F.lit(1), given), F.slice("r.metric_values.value", F.lit(1), given)).alias("m"),
    )
    return paired.select(
        "property_id", "report_date", "property_name", "dimension_name", "dimension_value",
        *[F.try_element_at("m", F.lit(name)).alias(name) for name in metrics],
    )
