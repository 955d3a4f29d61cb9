"""Who can read what on the BI server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.pages import usable_pages
from gatehouse.plans.common import landed

PERMISSIONS = ("permissions struct<owner: struct<id: string>, granteeCapabilities: array<struct<group: struct<id: string>, user: struct<id: string>, "
               "capabilities: struct<capability: array<struct<name: string, mode: string>>>>>>")
ITEM_FEEDS = {"bi.workbook_permissions": "workbook", "bi.project_permissions": "project"}


def bi_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who can or may not read each workbook and project: as owner, directly, or through which groups."""
    page = ["feed", "request_key", "page_no"]
    feeds = [*ITEM_FEEDS, "bi.group_users"]
    last = (usable_pages(landed(spark, data_dir, "vendor_pages")).where(F.col("feed").isin(feeds))
            .groupBy(*page).agg(F.max_by("body", "fetched_at").alias("body")))
    kind = F.create_map(*[F.lit(x) for pair in ITEM_FEEDS.items() for x in pair])
    items = last.where(F.col("feed").isin(list(ITEM_FEEDS))).select(
        kind[F.col("feed")].alias("item_type"), F.col("request_key").alias("item_id"), F.from_json("body", PERMISSIONS)["permissions"].alias("p"))
    item = ["item_type", "item_id"]
    grants = items.select(*item, F.explode("p.granteeCapabilities").alias("g")).select(
        *item, "g.group.id", F.col("g.user.id").alias("user_id"), F.explode("g.capabilities.capability").alias("c")).where("c.name = 'Read'")
    members = last.where("feed = 'bi.group_users'").select(
        F.col("request_key").alias("id"), F.explode(F.from_json("body", "users struct<user: array<struct<id: string>>>")["users"]["user"]).alias("u"))
    direct = grants.where(F.col("user_id").isNotNull()).select(*item, "user_id", F.col("user_id").alias("grantee"), "c.mode")
    through = grants.drop("user_id").join(members, "id").select(*item, F.col("u.id").alias("user_id"), F.col("id").alias("grantee"), "c.mode")
    owners = items.select(*item, F.col("p.owner.id").alias("user_id"), F.lit(None).cast("string").alias("grantee"), F.lit("owner").alias("mode"))
    by = lambda mode: F.array_sort(F.collect_set(F.when(F.col("mode") == mode, F.col("grantee"))))
    return owners.unionByName(direct).unionByName(through).where(F.col("user_id").isNotNull()).groupBy(*item, "user_id").agg(
        F.max(F.col("mode") == "owner").alias("is_owner"), by("Allow").alias("allowed_by"), by("Deny").alias("denied_by"))


BI_ACCESS_AUDIT_SQL = """
WITH p AS (SELECT feed, request_key, page_no, arg_max(body, fetched_at) AS body FROM vendor_pages
           WHERE feed IN ('bi.workbook_permissions', 'bi.project_permissions', 'bi.group_users') AND status = 200 AND json_valid(body) GROUP BY ALL),
i AS (SELECT CASE feed WHEN 'bi.workbook_permissions' THEN 'workbook' ELSE 'project' END AS kind, request_key AS item, body->'permissions' AS p
      FROM p WHERE feed != 'bi.group_users'),
g AS (SELECT kind, item, g->'group'->>'id' AS group_id, g->'user'->>'id' AS user_id, unnest(from_json(g->'capabilities'->'capability', '["JSON"]')) AS c
      FROM (SELECT kind, item, unnest(from_json(p->'granteeCapabilities', '["JSON"]')) AS g FROM i)),
m AS (SELECT request_key AS group_id, u->>'id' AS member
      FROM (SELECT request_key, unnest(from_json(body->'users'->'user', '["JSON"]')) AS u FROM p WHERE feed = 'bi.group_users')),
a AS (SELECT kind, item, p->'owner'->>'id' AS user_id, NULL AS grantee, 'owner' AS mode FROM i
      UNION ALL SELECT kind, item, user_id, user_id, c->>'mode' FROM g WHERE c->>'name' = 'Read'
      UNION ALL SELECT kind, item, member, group_id, c->>'mode' FROM g JOIN m USING (group_id) WHERE c->>'name' = 'Read')
SELECT kind, item, user_id, bool_or(mode = 'owner'), coalesce(list_sort(list(DISTINCT grantee) FILTER (mode = 'Allow')), []),
       coalesce(list_sort(list(DISTINCT grantee) FILTER (mode = 'Deny')), [])
FROM a WHERE user_id IS NOT NULL GROUP BY ALL
"""
