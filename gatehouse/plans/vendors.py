"""Vendor loads with several endpoints: each endpoint's landed pages become one table.

The work shared by a vendor's endpoints runs once: failed pages go to one
quarantine table, the records of all endpoints are read out of their pages
and written in one pass, and their open schemas are inferred in one grouped
aggregate (one schema text per endpoint reaches the driver).  The tables made
from those records are logged together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds import generic
from gatehouse.functions.jsonpath import discovered_records
from gatehouse.functions.nested import flatten, rename_reserved
from gatehouse.operators.pages import distinct_pages, usable_pages
from gatehouse.operators.tables import Warehouse, materialize
from gatehouse.plans.common import RUN_TIME, landed
from gatehouse.plans.feeds import load_feed
from gatehouse.plans.ticketing import quarantine_failed_pages


@dataclass(frozen=True)
class Endpoint:
    """Where an endpoint's records are and how they are stored.

    ``path`` is the JSON path of the record list; without one it is the body
    itself or the first list in it.  ``parent`` names the column that takes
    the request key.  ``raw`` records stay unparsed.  ``day`` is the field that
    a date range is applied to.
    """

    feed: str
    path: str | None = None
    sep: str = "_"
    parent: str | None = None
    raw: bool = False
    day: str | None = None

    @property
    def table(self) -> str:
        return self.feed.replace(".", "_")

    def record_list(self) -> Column:
        body = F.col("body") if self.path is None else F.get_json_object("body", self.path)
        found = F.when(F.json_array_length(body).isNotNull(), F.from_json(body, "array<string>"))
        return found.otherwise(discovered_records(F.col("body"))) if self.path is None else found

    def within(self, days: tuple[str, str] | None) -> Column:
        """Whether a record lies in the range of whole days; records without a date do not."""
        if days is None or self.day is None:
            return F.lit(True)
        day = F.substring(F.get_json_object("record", f"$.{self.day}"), 1, 10)
        return F.coalesce(day.between(*map(F.lit, days)), F.lit(False))

    def rows(self, records: DataFrame, schema: str | None) -> DataFrame | None:
        """Typed rows of the endpoint's records, flattened, or raw ones; None when it has no records."""
        own = records.where(F.col("feed") == self.feed)
        if self.raw:
            return own.select("request_key", F.try_parse_json("record").alias("record"))
        if not (schema or "").startswith("OBJECT<"):
            return None
        parsed = own.select("request_key", F.from_json("record", generic.variant_schema_ddl(schema)).alias("r"))
        flat = rename_reserved(flatten(parsed.select(F.col("request_key").alias("__parent"), "r.*"), sep=self.sep))
        return flat.withColumnRenamed("__parent", self.parent) if self.parent and self.parent not in flat.columns else flat.drop("__parent")


def landed_records(pages: DataFrame, endpoints: list[Endpoint], days: tuple[str, str] | None = None) -> DataFrame:
    """Rows (feed, request_key, record): the JSON text of every record of the endpoints' usable pages."""
    feed = F.col("feed")
    lists, within = F.lit(None).cast("array<string>"), F.lit(True)
    for e in endpoints:
        lists = F.when(feed == e.feed, e.record_list()).otherwise(lists)
        within = F.when(feed == e.feed, e.within(days)).otherwise(within)
    found = usable_pages(distinct_pages(pages.where(feed.isin([e.feed for e in endpoints]))))
    return found.select("feed", "request_key", F.explode(lists).alias("record")).where(within)


def load_endpoints(wh: Warehouse, pages: DataFrame, vendor: str, endpoints: list[Endpoint],
                   days: tuple[str, str] | None = None) -> DataFrame:
    """Store each endpoint's records in a table of its own; returns (feed, table_name, num_rows) of each.

    An endpoint without landed records gets no table and 0 rows.
    """
    quarantine_failed_pages(wh, pages, [e.feed for e in endpoints], f"{vendor}_quarantine")
    records = materialize(landed_records(pages, endpoints, days), f"{vendor}-records")
    schemas = dict(records.groupBy("feed").agg(F.schema_of_variant_agg(F.try_parse_json("record"))).collect())
    frames = {e.table: e.rows(records, schemas.get(e.feed)) for e in endpoints if e.feed in schemas}
    written = {r.table_name: r.num_rows for r in wh.replace_all({t: df for t, df in frames.items() if df is not None})}
    return wh.spark.createDataFrame([(e.feed, e.table, written.get(e.table, 0)) for e in endpoints],
                                    "feed string, table_name string, num_rows long")


RAFFLE = [Endpoint("raffle.events", "$.items", day="startsAt"), Endpoint("raffle.sales", "$.items", day="soldAt"),
          Endpoint("raffle.locations", "$.items"), Endpoint("raffle.nonprofits", "$.items"), Endpoint("raffle.customers", "$.items")]
INVENTORY = [Endpoint(f"inventory.{name}") for name in ("items", "recipes", "recipetypes", "dimensions")]
VENUE_SERVICES = [Endpoint("parking.events", "$.events"), Endpoint("parking.lots", "$.lots"),
                  Endpoint("parking.customers", "$.customers", raw=True), Endpoint("wifi.visitors", "$.data.visitors", day="last_seen")]
RECRUITING = [*[Endpoint(f"recruiting.{name}", raw=True) for name in ("jobs", "candidates", "applications", "job_posts")],
              Endpoint("leads.forms", "$.data", raw=True), Endpoint("leads.submissions", "$.data", raw=True)]
BI_CATALOG = [*[Endpoint(f"bi.{name}") for name in ("schedules", "extract_refreshes", "workbooks", "projects", "views", "usage_stats", "users", "groups")],
              Endpoint("bi.workbook_permissions", parent="workbook_id"), Endpoint("bi.project_permissions", parent="project_id"),
              Endpoint("bi.group_users", parent="group_id")]
SOCIAL_ENTITIES = [Endpoint("social.posts", "$.posts"), Endpoint("social.venues", "$.venues"), Endpoint("social.brands", "$.brands"),
                   Endpoint("social.people", "$.people"), Endpoint("social.insights", "$.delivered_insights"),
                   Endpoint("social.demographics", raw=True)]
FAN_CRM = [Endpoint("crm.businesses", sep="."), Endpoint("crm.campaigns", "$.data", sep="."), Endpoint("crm.trackers", "$.data", sep=".", day="created"),
           Endpoint("crm.fans", "$.data", sep=".")]

# Days that the ready-made loads ask for: two seasons.
SEASONS = ("2023-07-01", "2025-06-30")


def _load(spark: SparkSession, data_dir: str, vendor: str, endpoints: list[Endpoint]) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    return wh, load_endpoints(wh, landed(spark, data_dir, "vendor_pages"), vendor, endpoints, SEASONS)


def raffle_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charity raffle events, sales, locations, nonprofits and customers stored; the sales are returned."""
    return _load(spark, data_dir, "raffle", RAFFLE)[0].table("raffle_sales")


def inventory_items_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food and beverage items, recipes, recipe types and dimensions stored; the items are returned."""
    return _load(spark, data_dir, "inventory", INVENTORY)[0].table("inventory_items")


def venue_visitors_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking events, lots and raw customers and Wi-Fi visitors stored; the visitors are returned."""
    return _load(spark, data_dir, "venue_services", VENUE_SERVICES)[0].table("wifi_visitors")


def recruiting_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recruiting records and ad leads stored raw, one table an endpoint; all are returned with their feed."""
    wh, loaded = _load(spark, data_dir, "recruiting", RECRUITING)
    found = [wh.table(r.table_name).select(F.lit(r.feed).alias("feed"), "request_key", F.to_json("record").alias("record"))
             for r in loaded.where("num_rows > 0").collect()]
    out = found[0]
    for frame in found[1:]:
        out = out.unionByName(frame)
    return out


def bi_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """BI server lists stored, those per workbook, project or group with its id; one row per list is returned."""
    return _load(spark, data_dir, "bi_catalog", BI_CATALOG)[1]


def social_posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social posts, entities, insights and raw demographic reports stored; the posts are returned."""
    return _load(spark, data_dir, "social", SOCIAL_ENTITIES)[0].table("social_posts")


def fan_crm_lists_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM businesses, campaigns, trackers and fans stored, flattened with ``.``; one row per list is returned."""
    return _load(spark, data_dir, "fan_crm", FAN_CRM)[1]


def _report(spark: SparkSession, data_dir: str, preset: generic.ReportPreset, table: str) -> DataFrame:
    pages = landed(spark, data_dir, "vendor_pages")
    return load_feed(Warehouse.open(spark), pages, preset.feed, preset.load(pages), table)


def social_engagement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily social engagement per medium, with the report's dates and whether there was a game."""
    return _report(spark, data_dir, generic.SOCIAL_ENGAGEMENT, "social_engagement")


def social_assets_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and media value per sponsored asset, with the report's entity and dates."""
    return _report(spark, data_dir, generic.SOCIAL_ASSETS, "social_assets")


_DISTINCT = "SELECT DISTINCT * FROM vendor_pages WHERE feed = '{0}' AND status = 200 AND json_valid(body)"

RAFFLE_SALES_LOAD_SQL = f"""
SELECT r->>'amount' AS amount, r->>'eventId' AS eventId, r->>'id' AS id, r->'payment'->>'type' AS payment_type,
       r->'seller'->>'id' AS seller_id, r->'seller'->>'name' AS seller_name, r->>'soldAt' AS soldAt, r->>'tickets' AS tickets
FROM (SELECT unnest(from_json(body->'items', '["JSON"]')) AS r FROM ({_DISTINCT.format('raffle.sales')}))
WHERE substr(r->>'soldAt', 1, 10) BETWEEN '2023-07-01' AND '2025-06-30'
"""

VENUE_VISITORS_LOAD_SQL = f"""
SELECT r->>'device' AS device, r->>'email' AS email, r->>'first_seen' AS first_seen, r->>'id' AS id,
       r->>'last_seen' AS last_seen, r->>'visits' AS visits
FROM (SELECT unnest(from_json(body->'data'->'visitors', '["JSON"]')) AS r FROM ({_DISTINCT.format('wifi.visitors')}))
WHERE substr(r->>'last_seen', 1, 10) BETWEEN '2023-07-01' AND '2025-06-30'
"""

SOCIAL_ENGAGEMENT_LOAD_SQL = f"""
WITH d AS (SELECT request_key, body->>'start_date' AS start_date, body->>'end_date' AS end_date,
                  unnest(from_json(body->'by_day', '["JSON"]')) AS d FROM ({_DISTINCT.format('social.engagement')})),
m AS (SELECT request_key, start_date, end_date, d->>'day' AS day, CAST(d->>'game_day' AS BOOLEAN) AS game_day,
             unnest(from_json(d->'by_medium', '["JSON"]')) AS m FROM d)
SELECT request_key, start_date, end_date, day, game_day, m->>'medium', CAST(m->>'posts' AS BIGINT), CAST(m->>'engagements' AS BIGINT),
       CAST(m->>'impressions' AS BIGINT) FROM m
"""

SOCIAL_ASSETS_LOAD_SQL = f"""
WITH a AS (SELECT request_key, body, unnest(from_json(body->'entity'->'by_asset', '["JSON"]')) AS a FROM ({_DISTINCT.format('social.assets')}))
SELECT request_key, CAST(body->>'entity_id' AS BIGINT), body->>'start_date', body->>'end_date', body->'entity'->>'entity_name',
       CAST(a->>'asset_id' AS BIGINT), a->>'asset_name', CAST(a->>'posts' AS BIGINT), CAST(a->>'media_value' AS DOUBLE) FROM a
"""
