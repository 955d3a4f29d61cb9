"""Point of sale: result pages (``{results: [...] or null, end}``) filtered as the vendor would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.clean import to_wall_clock
from gatehouse.functions.clock import day_window
from gatehouse.operators.pages import answered_pages, distinct_pages, explode_records, parsed_pages

FEED = "pos.sales"
ORDER = ("order_id string, venue_id int, stand string, closed_at string, status string, partner_id int, "
         "total double, lines array<struct<sku: string, qty: int>>")


def orders(pages: DataFrame) -> DataFrame:
    """All landed orders; pages whose ``results`` is null are answers with no data, not failures."""
    p = parsed_pages(answered_pages(distinct_pages(pages), FEED), f"results array<struct<{ORDER}>>, end boolean")
    return explode_records(p, "results", carry=()).withColumn("closed_at", to_wall_clock("closed_at"))


def sales(pages: DataFrame, start_date: str, end_date: str, statuses=None, partner_ids=None,
          order_ids=None) -> DataFrame:
    """Orders closed in whole days ``[start, end + 1 day)`` with the given statuses, partners, ids.

    A null in any filtered field excludes the order.
    """
    cond = day_window("closed_at", start_date, end_date)
    if statuses is not None:
        cond = cond & F.col("status").isin(list(statuses))
    if partner_ids is not None:
        cond = cond & F.col("partner_id").isin(list(partner_ids))
    if order_ids is not None:
        cond = cond & F.col("order_id").isin(list(order_ids))
    return orders(pages).where(F.coalesce(cond, F.lit(False)))
