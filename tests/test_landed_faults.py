"""Landed data with a wrong value keeps everything else; pages and values are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.feeds import web
from gatehouse.operators import chains, enrich, pages
from gatehouse.operators.contracts import Contract, ContractViolation
from gatehouse.streaming.cursor_stream import RAW_PAGES_SCHEMA

AT = dt.datetime(2025, 1, 1)


def landed(spark, feed, *bodies, keys=None):
    keys = keys or ["k"] * len(bodies)
    return spark.createDataFrame([(feed, k, i, 200, {}, b, 0.1, AT) for i, (k, b) in enumerate(zip(keys, bodies))], RAW_PAGES_SCHEMA)


def test_a_wrong_type_costs_only_its_value(spark):
    body = '{"data": [{"id": "x", "n": 1}, {"id": "b", "n": "many"}], "more": "no"}'
    got = pages.records(landed(spark, "f", body, '{"data": [{"id": "c"', '{"data": [{"id": "d", "n": 4}], "data2": 1, "data2": 2}'), "data array<struct<id: string, n: int>>, more boolean", "data", ())
    assert sorted((r.id, r.n) for r in got.collect()) == [("b", None), ("d", 4), ("x", 1)]


def test_large_bodies_parse(spark):
    big = spark.range(1).select(F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 20_000_000), F.lit('"}')).alias("body"))
    assert big.where(pages.body_is_json()).count() == 1


def test_short_metric_row_has_nulls(spark):
    body = '{"dimension_headers": [{"name": "page"}], "metric_headers": [{"name": "sessions"}, {"name": "users"}], "rows": [{"dimension_values": [{"value": "/"}], "metric_values": [{"value": "3"}]}]}'
    row = web.report_rows(landed(spark, web.FEED, body, keys=["1|2025-01-01|page"]), ("sessions", "users")).first()
    assert (row.sessions, row.users) == ("3", None)


def test_missing_flag_does_not_end_a_chain(spark):
    found = chains.cursor_chains(landed(spark, "f", '{"cursor": "b"}', '{"has_more": false}', keys=["start", "b"]), "f").collect()
    assert [(r.pages, r.last_cursor, r.complete) for r in found] == [(2, "b", True)]


def test_flat_and_nested_answers_keep_all_pairs(spark):
    values = spark.createDataFrame([("a",), ("b",)], "t string")
    pairs = '{"label": "x", "score": 0.5}, {"label": "y", "score": 0.25}'
    for answer in (f"[{pairs}]", f"[[{pairs}]]"):
        assert [len(r.result) for r in enrich.model_scores(values, "t", lambda _, a=answer: a).collect()] == [2, 2]


def test_value_of_another_type_breaks_a_contract(spark):
    contract = Contract.of("id bigint, note string")
    with pytest.raises(ContractViolation):
        contract.enforce(spark.createDataFrame([("1", "a"), ("abc", "b")], "id string, note string"))


def test_stream_reads_a_folder_of_pages(spark, sf0001, scratch):
    from gatehouse.plans.streams import ticket_cursor_stream

    spark.read.parquet(f"{sf0001}/raw_pages.parquet").repartition(3).write.parquet(f"{scratch}/raw_pages.parquet")
    spark.read.parquet(f"{sf0001}/ticket_sales.parquet").write.parquet(f"{scratch}/ticket_sales.parquet")
    assert ticket_cursor_stream(spark, scratch).count() == ticket_cursor_stream(spark, sf0001).count()


def test_batches_are_sent_once(spark, scratch):
    import os
    import uuid

    from gatehouse.operators.delivery import deliver

    def send(seq, payload):
        open(os.path.join(scratch, uuid.uuid4().hex), "w").close()
        return 200, "ok"

    receipts = deliver(spark.createDataFrame([(1, "a"), (2, "b")], "batch_seq long, payload string"), send)
    receipts.count(), receipts.collect()
    assert len(os.listdir(scratch)) == 2


def test_a_broken_contract_is_logged_and_changes_nothing(spark):
    from gatehouse.operators.tables import Warehouse
    from gatehouse.plans.warehouse import load_table

    wh = Warehouse.open(spark)
    contract = Contract.of("id bigint, name string, city string", not_null=("id",))
    assert load_table(wh, "people", spark.createDataFrame([("1", "ann")], "id string, name string"), contract, AT).columns == ["id", "name", "processed_date"]
    for wrong in (spark.createDataFrame([("abc", "bob")], "id string, name string"), spark.createDataFrame([("bob",)], "name string")):
        with pytest.raises(ContractViolation):
            load_table(wh, "people", wrong, contract, AT)
    assert [r.name for r in wh.table("people").collect()] == ["ann"]
    assert sorted(r.status for r in wh.log.frame().collect()) == ["failure", "failure", "success"]
