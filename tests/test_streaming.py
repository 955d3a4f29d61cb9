import os

from pyspark.sql import functions as F

from gatehouse.operators.tables import Warehouse
from gatehouse.plans import streams, ticketing
from gatehouse.plans.common import RUN_TIME
from gatehouse.streaming.cursor_stream import run_until_done, sales_stream
from oracle import assert_same, duck, spark_rows


def test_stream_equals_batch_sync(spark, sf001):
    assert_same(streams.ticket_cursor_stream(spark, sf001), duck(sf001), ticketing.TICKET_SALES_SYNC_SQL)


def test_stream_restart_loses_nothing_and_applies_once(spark, sf001, scratch):
    pages = spark.read.parquet(f"{sf001}/raw_pages.parquet").where(F.col("feed") == "ticketing.sales")
    cut = pages.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    src = os.path.join(scratch, "landing")
    pages.where(F.col("fetched_at") <= cut).coalesce(1).write.parquet(src + "/a")
    wh = Warehouse.open(spark)
    wh.attach("ticket_sales", f"{sf001}/ticket_sales.parquet")
    ckpt = os.path.join(scratch, "ckpt")
    run_until_done(sales_stream(spark, wh, src + "/*", ckpt, clock=lambda: RUN_TIME))
    first_batches = wh.log.frame().count()
    pages.where(F.col("fetched_at") > cut).coalesce(1).write.parquet(src + "/b")
    run_until_done(sales_stream(spark, wh, src + "/*", ckpt, clock=lambda: RUN_TIME))
    assert wh.log.frame().count() == first_batches + 1
    got = spark_rows(wh.table("ticket_sales"))
    batch = Warehouse.open(spark)
    batch.attach("ticket_sales", f"{sf001}/ticket_sales.parquet")
    want = spark_rows(ticketing.sync_ticket_sales(batch, pages, RUN_TIME).table)
    assert got == want


def test_stream_ignores_older_pages_arriving_late(spark, scratch):
    from datetime import datetime

    # made-up sales pages: the newer version of s1 lands before the older one
    schema = ("feed string, request_key string, page_no int, status int, headers map<string,string>, body string, "
              "elapsed_s double, fetched_at timestamp")
    rec = ('{"data": [{"_id": "%s", "status": "%s", "transaction_date": "2024-10-01T19:00:00Z", '
           '"event_code": "E1", "total_price": "$10.00"}], "has_more": false, "cursor": null}')
    newer = [("ticketing.sales", "start", 1, 200, {}, rec % ("s1", "RETURNED"), 1.0, datetime(2024, 10, 2))]
    older = [("ticketing.sales", "start", 1, 200, {}, rec % ("s1", "SOLD"), 1.0, datetime(2024, 10, 1)),
             ("ticketing.sales", "start", 2, 200, {}, rec % ("s2", "SOLD"), 1.0, datetime(2024, 10, 1))]
    src = os.path.join(scratch, "landing")
    spark.createDataFrame(newer, schema).coalesce(1).write.parquet(src + "/a")
    target = spark.createDataFrame([], "sale_id string, status string, transaction_date timestamp_ntz, "
                                       "event_code string, client_id bigint, section string, row_name string, "
                                       "seat string, quantity int, price_code string, list_price decimal(10,2), "
                                       "total_price decimal(12,2), channel string, order_note string, "
                                       "processed_date timestamp")
    wh = Warehouse.open(spark)
    wh.replace("ticket_sales", target)
    ckpt = os.path.join(scratch, "ckpt")
    run_until_done(sales_stream(spark, wh, src + "/*", ckpt, clock=lambda: RUN_TIME))
    spark.createDataFrame(older, schema).coalesce(1).write.parquet(src + "/b")
    run_until_done(sales_stream(spark, wh, src + "/*", ckpt, clock=lambda: RUN_TIME))
    got = sorted((r["sale_id"], r["status"]) for r in wh.table("ticket_sales").collect())
    assert got == [("s1", "RETURNED"), ("s2", "SOLD")]
