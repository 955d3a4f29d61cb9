"""Online store: catalog, customers and subscribers, and what was paid for each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.pages import latest_records, usable_pages

# Record fields of the list endpoints, by feed.
LISTS = {
    "store.products": "id bigint, name string, price double, is_visible boolean, categories array<bigint>",
    "store.variants": "id bigint, product_id bigint, sku string, price double, inventory_level bigint",
    "store.categories": "id bigint, parent_id bigint, name string",
    "store.customers": "id bigint, email string, first_name string, customer_group_id bigint",
    "store.subscribers": "id bigint, email string, source string",
}
TRANSACTIONS_FEED, COUPONS_FEED = "store.order_transactions", "store.order_coupons"
TRANSACTION = "id bigint, event string, status string, amount string, currency string"
COUPON = "id bigint, code string, discount string"
AMOUNT = "decimal(28,4)"


def records(pages: DataFrame, feed: str) -> DataFrame:
    """The last landed record of every id of a list endpoint, with its nested fields as they are."""
    return latest_records(pages, feed, LISTS[feed], "id")


def catalog(variants: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per variant with its product's name, price and category names.

    Names are gathered once per product, before the variants join, so that
    they don't grow with the number of variants.
    """
    listed = products.select("id", F.explode("categories").alias("category_id"))
    names = (listed.join(categories.select(F.col("id").alias("category_id"), "name"), "category_id")
             .groupBy("id").agg(F.array_sort(F.collect_set("name")).alias("names")))
    known = products.join(names, "id", "left").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.col("price").alias("product_price"), "names")
    return variants.join(known, "product_id", "left").select(
        F.col("id").alias("variant_id"), "product_id", "sku", "product_name", F.coalesce("price", "product_price").alias("price"),
        "inventory_level", F.coalesce("names", F.array().cast("array<string>")).alias("categories"))


def order_children(pages: DataFrame, feed: str, element: str, list_path: str) -> DataFrame:
    """Records landed per order id, identical ones of an order once; orders without any give no rows."""
    found = usable_pages(pages, feed).select(
        F.col("request_key").try_cast("bigint").alias("order_id"), "request_key",
        F.explode(F.from_json(F.get_json_object("body", list_path), f"array<struct<{element}>>")).alias("r"))
    return found.where(F.col("order_id").cast("string") == F.col("request_key")).select("order_id", "r.*").distinct()


def transactions(pages: DataFrame) -> DataFrame:
    return order_children(pages, TRANSACTIONS_FEED, TRANSACTION, "$.data").withColumn("amount", F.col("amount").try_cast(AMOUNT))


def coupons(pages: DataFrame) -> DataFrame:
    return order_children(pages, COUPONS_FEED, COUPON, "$").withColumn("discount", F.col("discount").try_cast(AMOUNT))


def settlement(orders: DataFrame, transactions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Each order's total beside its coupons, payments and refunds, and what is still to pay.

    Children are summed per order before they meet, so that coupons don't
    multiply payments.
    """
    total = F.col("total_inc_tax").try_cast(AMOUNT).alias("order_total")
    orders = orders.where(F.col("id").isNotNull()).select(F.col("id").alias("order_id"), total).distinct()
    amount = F.col("amount")
    money = transactions.groupBy("order_id").agg(
        F.sum(F.when((F.col("event") == "purchase") & (F.col("status") == "ok"), amount)).alias("paid"),
        F.sum(F.when((F.col("event") == "refund") & (F.col("status") == "ok"), amount)).alias("refunded"))
    off = coupons.groupBy("order_id").agg(F.sum("discount").alias("coupon_discount"))
    joined = orders.join(off, "order_id", "left").join(money, "order_id", "left")
    sums = joined.select("order_id", "order_total", *[F.coalesce(c, F.lit(0)).cast(AMOUNT).alias(c) for c in ("coupon_discount", "paid", "refunded")])
    return sums.withColumn("balance", (F.col("order_total") - F.col("paid") + F.col("refunded")).cast(AMOUNT))
