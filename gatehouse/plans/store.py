"""Online store jobs: the refreshed catalog and the settlement of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.feeds import commerce, store
from gatehouse.operators.tables import Warehouse
from gatehouse.plans.common import RUN_TIME, landed
from gatehouse.plans.ticketing import quarantine_failed_pages


def store_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, variants, categories, customers and subscribers stored, and the catalog returned per variant."""
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    pages = landed(spark, data_dir, "vendor_pages")
    quarantine_failed_pages(wh, pages, list(store.LISTS), "store_quarantine")
    for feed in store.LISTS:
        wh.replace(feed.replace(".", "_"), store.records(pages, feed))
    return store.catalog(wh.table("store_variants"), wh.table("store_products"), wh.table("store_categories"))


def store_order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's total against its coupons, payments and refunds; both kinds of children are stored."""
    wh = Warehouse.open(spark, clock=lambda: RUN_TIME)
    pages = landed(spark, data_dir, "vendor_pages")
    quarantine_failed_pages(wh, pages, [store.TRANSACTIONS_FEED, store.COUPONS_FEED], "store_orders_quarantine")
    wh.replace("store_order_transactions", store.transactions(pages))
    wh.replace("store_order_coupons", store.coupons(pages))
    return store.settlement(commerce.orders(landed(spark, data_dir, "raw_pages")), wh.table("store_order_transactions"),
                            wh.table("store_order_coupons"))


_LIST = """
SELECT arg_max(r, (fetched_at, page_no, i)) AS r
FROM (SELECT fetched_at, page_no, unnest(from_json(body->'data', '["JSON"]')) AS r,
             generate_subscripts(from_json(body->'data', '["JSON"]'), 1) AS i
      FROM vendor_pages WHERE feed = '{0}' AND status = 200 AND json_valid(body))
WHERE r->>'id' IS NOT NULL GROUP BY r->>'id'
"""

STORE_CATALOG_LOAD_SQL = f"""
WITH v AS ({_LIST.format('store.variants')}), p AS ({_LIST.format('store.products')}), c AS ({_LIST.format('store.categories')}),
n AS (SELECT p.r->>'id' AS id, list_sort(list(DISTINCT c.r->>'name')) AS names
      FROM (SELECT r, unnest(from_json(r->'categories', '["VARCHAR"]')) AS category FROM p) p
      JOIN c ON c.r->>'id' = category WHERE c.r->>'name' IS NOT NULL GROUP BY 1)
SELECT CAST(v.r->>'id' AS BIGINT) AS variant_id, CAST(v.r->>'product_id' AS BIGINT) AS product_id, v.r->>'sku' AS sku,
       p.r->>'name' AS product_name, CAST(coalesce(v.r->>'price', p.r->>'price') AS DOUBLE) AS price,
       CAST(v.r->>'inventory_level' AS BIGINT) AS inventory_level, coalesce(names, []) AS categories
FROM v LEFT JOIN p ON v.r->>'product_id' = p.r->>'id' LEFT JOIN n ON n.id = v.r->>'product_id'
"""

_CHILDREN = """
SELECT DISTINCT request_key, unnest(from_json({1}, '["JSON"]')) AS r
FROM vendor_pages WHERE feed = '{0}' AND status = 200 AND json_valid(body)
"""

STORE_ORDER_SETTLEMENT_SQL = f"""
WITH o AS (
    SELECT DISTINCT r->>'id' AS id, try_cast(r->>'total_inc_tax' AS DECIMAL(28, 4)) AS total FROM (
        SELECT unnest(from_json(CASE WHEN json_type(body) = 'ARRAY' THEN body ELSE json_extract(body, '$.data') END,
                                '["JSON"]')) AS r
        FROM raw_pages WHERE feed = 'commerce.orders' AND status = 200 AND json_valid(body)) WHERE r->>'id' IS NOT NULL),
t AS (SELECT request_key, r->>'event' AS event, CAST(r->>'amount' AS DECIMAL(28, 4)) AS amount
      FROM ({_CHILDREN.format('store.order_transactions', "body->'data'")}) WHERE r->>'status' = 'ok'),
c AS (SELECT request_key, CAST(r->>'discount' AS DECIMAL(28, 4)) AS discount FROM ({_CHILDREN.format('store.order_coupons', 'body')})),
s AS (SELECT id, total, (SELECT coalesce(sum(discount), 0) FROM c WHERE request_key = id) AS coupons,
             (SELECT coalesce(sum(amount), 0) FROM t WHERE request_key = id AND event = 'purchase') AS paid,
             (SELECT coalesce(sum(amount), 0) FROM t WHERE request_key = id AND event = 'refund') AS refunded FROM o)
SELECT CAST(id AS BIGINT), total, coupons, paid, refunded, total - paid + refunded FROM s
"""
