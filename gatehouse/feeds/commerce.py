"""Online store: orders from either API version and their line items per parent order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.jsonpath import array_or_field
from gatehouse.operators.pages import distinct_pages, usable_pages

ORDERS_FEED = "commerce.orders"
PRODUCTS_FEED = "commerce.order_products"

ORDER = ("id bigint, customer_id bigint, status string, date_created string, total_inc_tax string, "
         "billing_address struct<city: string, zip: string, country: string>")
ORDER_PRODUCT = "id bigint, order_id bigint, sku string, name string, quantity int, price_inc_tax string"


def orders(pages: DataFrame) -> DataFrame:
    """Orders in ``data`` (current API) or a bare array (older API), unioned by field name, not flattened."""
    p = usable_pages(distinct_pages(pages), ORDERS_FEED)
    return p.select(F.inline(F.from_json(array_or_field(F.col("body"), "data"), f"array<struct<{ORDER}>>")))


def order_products(pages: DataFrame, parents: DataFrame, parent_key: str = "id") -> DataFrame:
    """Line items of known parent orders; a parent that answered 404 or has no page gives no rows."""
    p = usable_pages(distinct_pages(pages), PRODUCTS_FEED).where(F.json_array_length("body").isNotNull())
    known = parents.select(F.col(parent_key).cast("string").alias("request_key")).distinct()
    p = p.join(known, "request_key", "left_semi")
    return p.select(F.inline(F.from_json("body", f"array<struct<{ORDER_PRODUCT}>>")))
