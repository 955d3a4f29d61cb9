"""Settlements of the venue's side businesses: charity raffles and food stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.feeds import pos
from gatehouse.operators.pages import latest_records, usable_pages
from gatehouse.plans.common import landed

MONEY, EXACT = "decimal(22,2)", "decimal(28,4)"


def raffle_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and money taken per raffle, with its jackpot and the nonprofit it supports.

    Sales of unknown raffles keep a row of their own, so that the amounts add
    up to those of all sales.
    """
    pages = landed(spark, data_dir, "vendor_pages")
    events = latest_records(pages, "raffle.events", "id bigint, event_code string, nonprofit struct<id: bigint>, jackpot string", "id", path="items")
    names = latest_records(pages, "raffle.nonprofits", "id bigint, name string", "id", path="items").select(F.col("id").alias("nonprofit_id"), F.col("name").alias("nonprofit_name"))
    sales = latest_records(pages, "raffle.sales", "id bigint, eventId bigint, amount string, tickets bigint, payment struct<type: string>", "id", path="items")
    amount = F.col("amount").try_cast(EXACT)
    totals = sales.groupBy(F.col("eventId").alias("sold_for")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("tickets").alias("tickets"), F.sum(amount).alias("amount"),
        F.sum(F.when(F.col("payment.type") == "cash", amount)).alias("cash_amount"))
    known = events.withColumn("nonprofit_id", F.col("nonprofit.id")).join(names, "nonprofit_id", "left")
    zero = F.lit(0)
    return known.join(totals, known["id"] == totals["sold_for"], "full_outer").select(
        F.coalesce("id", "sold_for").alias("raffle_id"), "event_code", "nonprofit_name", F.col("jackpot").try_cast(MONEY).alias("jackpot"),
        F.coalesce("sales", zero).alias("sales"), F.coalesce("tickets", zero).alias("tickets"),
        F.coalesce("amount", zero).cast(MONEY).alias("amount"), F.coalesce("cash_amount", zero).cast(MONEY).alias("cash_amount"))


def stand_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each food stand and day against the purchase cost of the goods sold.

    Orders and their lines are added up side by side, so that an order counts
    once however many lines it has.
    """
    item = "id bigint, sku string, active boolean, cost struct<last: string>"
    items = usable_pages(landed(spark, data_dir, "vendor_pages"), "inventory.items").where(F.json_array_length("body").isNotNull()).select(
        "fetched_at", F.inline(F.from_json("body", f"array<struct<{item}>>")))
    costs = items.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.max_by(F.col("cost.last").try_cast(EXACT), F.struct("active", "id", "fetched_at")).alias("unit_cost"))

    orders = pos.orders(landed(spark, data_dir, "raw_pages")).where(F.col("status") == "closed").withColumn("sale_date", F.to_date("closed_at"))
    lines = orders.select("stand", "sale_date", F.explode("lines").alias("line")).select("stand", "sale_date", "line.*").join(costs, "sku", "left")
    facts = orders.select("stand", "sale_date", F.lit(1).alias("orders"), F.col("total").cast(EXACT).alias("sales"),
                          F.lit(None).cast(EXACT).alias("goods_cost"), F.lit(0).alias("unpriced"))
    facts = facts.unionByName(lines.select("stand", "sale_date", F.lit(0).alias("orders"), F.lit(None).cast(EXACT).alias("sales"),
                                           (F.col("qty") * F.col("unit_cost")).cast(EXACT).alias("goods_cost"), F.col("unit_cost").isNull().cast("int").alias("unpriced")))
    return facts.groupBy("stand", "sale_date").agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("sales"), F.lit(0)).cast(EXACT).alias("sales"),
        F.coalesce(F.sum("goods_cost"), F.lit(0)).cast(EXACT).alias("goods_cost"), F.sum("unpriced").alias("unpriced_lines"))


_ITEMS = """
SELECT arg_max(r, (fetched_at, page_no, i)) AS r
FROM (SELECT fetched_at, page_no, unnest(from_json(body->'items', '["JSON"]')) AS r,
             generate_subscripts(from_json(body->'items', '["JSON"]'), 1) AS i
      FROM vendor_pages WHERE feed = '{0}' AND status = 200 AND json_valid(body))
WHERE (r->>'id') IS NOT NULL GROUP BY r->>'id'
"""

RAFFLE_SETTLEMENT_SQL = f"""
WITH e AS ({_ITEMS.format('raffle.events')}), n AS ({_ITEMS.format('raffle.nonprofits')}), s AS ({_ITEMS.format('raffle.sales')}),
t AS (SELECT r->>'eventId' AS id, count(*) AS sales, sum(CAST(r->>'tickets' AS BIGINT)) AS tickets, sum(CAST(r->>'amount' AS DECIMAL(28, 4))) AS amount,
             sum(CAST(r->>'amount' AS DECIMAL(28, 4))) FILTER ((r->'payment'->>'type') = 'cash') AS cash FROM s GROUP BY 1)
SELECT CAST(coalesce(e.r->>'id', t.id) AS BIGINT), e.r->>'event_code', n.r->>'name', CAST(e.r->>'jackpot' AS DECIMAL(22, 2)),
       coalesce(sales, 0), coalesce(tickets, 0), coalesce(amount, 0), coalesce(cash, 0)
FROM e FULL JOIN t ON (e.r->>'id') = t.id LEFT JOIN n ON (n.r->>'id') = (e.r->'nonprofit'->>'id')
"""

STAND_COST_REPORT_SQL = """
WITH o AS (SELECT r, r->>'stand' AS stand, CAST(try_cast(r->>'closed_at' AS TIMESTAMP) AS DATE) AS day
           FROM (SELECT unnest(from_json(body->'results', '["JSON"]')) AS r FROM (SELECT DISTINCT * FROM raw_pages)
                 WHERE feed = 'pos.sales' AND status = 200 AND json_valid(body) AND json_type(body->'results') = 'ARRAY') WHERE r->>'status' = 'closed'),
i AS (SELECT r->>'sku' AS sku, arg_max(row(CAST(r->'cost'->>'last' AS DECIMAL(28, 4))), (CAST(r->>'active' AS BOOLEAN), CAST(r->>'id' AS BIGINT), fetched_at))[1] AS cost
      FROM (SELECT fetched_at, unnest(from_json(body, '["JSON"]')) AS r FROM vendor_pages
            WHERE feed = 'inventory.items' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') GROUP BY 1),
l AS (SELECT stand, day, sum(qty * cost) AS cost, count(*) FILTER (cost IS NULL) AS unpriced
      FROM (SELECT stand, day, l->>'sku' AS sku, CAST(l->>'qty' AS INTEGER) AS qty FROM (SELECT stand, day, unnest(from_json(r->'lines', '["JSON"]')) AS l FROM o))
      LEFT JOIN i USING (sku) GROUP BY ALL),
s AS (SELECT stand, day, count(*) AS orders, sum(CAST(r->>'total' AS DECIMAL(28, 4))) AS total FROM o GROUP BY ALL)
SELECT s.stand, s.day, orders, coalesce(total, 0), coalesce(cost, 0), coalesce(unpriced, 0)
FROM s LEFT JOIN l ON s.stand IS NOT DISTINCT FROM l.stand AND s.day IS NOT DISTINCT FROM l.day
"""
