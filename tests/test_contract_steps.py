"""Steps around a load: answers without data, payments without an id, late good answers, last batches, CSV headers."""

import datetime as dt
import os
import statistics

import pytest
from gatehouse.operators.contracts import Contract, ContractViolation
from gatehouse.operators.delivery import deliver_session
from gatehouse.operators.stats import exact_median
from gatehouse.operators.tables import Warehouse, materialize
from gatehouse.plans import feeds, landing

PAGE = "feed string, request_key string, page_no int, status int, headers map<string,string>, body string, elapsed_s double, fetched_at timestamp"


def page(feed, n, status, body, minute):
    return feed, "k", n, status, {"Date": "Tue, 05 Mar 2024 19:00:00 GMT"}, body, 0.1, dt.datetime(2024, 1, 1, 0, minute)


def test_pages_without_data_are_stored_apart_from_failed_ones(spark):
    pages = spark.createDataFrame([page("pos.sales", 1, 200, '{"results": null, "end": true}', 1), page("pos.sales", 2, 500, None, 2),
                                   page("pos.sales", 3, 200, '{"results": [{"order_id": "1"}]}', 3)], PAGE)
    wh = Warehouse.open(spark)
    feeds.load_feed(wh, pages, "pos.sales", spark.range(1), "made", record_path="results")
    assert [r.page_no for r in wh.table("made_no_data").collect()] == [1]
    assert [r.page_no for r in wh.table("made_quarantine").collect()] == [2]


def test_query_with_a_wrong_typed_value_fails(spark):
    wh = Warehouse.open(spark)
    with pytest.raises(ContractViolation):
        wh.query("SELECT 'twelve' AS n", Contract.of("n bigint"))


def test_paged_scan_takes_the_first_good_answer(spark, scratch):
    feed, body = "access.attendance", '{"statistics": {"numberOfPages": 3}, "data": []}'
    spark.createDataFrame([page(feed, 1, 200, body, 5), page(feed, 1, 200, body, 6), page(feed, 2, 429, None, 1), page(feed, 2, 200, body, 9),
                           page(feed, 2, 200, '{"data": [', 2)], PAGE).write.parquet(f"{scratch}/raw_pages.parquet")
    got = {r.page_no: (r.status, r.fetched_at and r.fetched_at.minute) for r in landing.paged_scan(spark, scratch).collect()}
    assert got == {1: (200, 5), 2: (200, 9), 3: (404, None)}


@pytest.mark.parametrize("refused,sent", [(None, 3), (1, 2)])
def test_last_batch_is_sent_only_after_all_others_succeeded(spark, refused, sent):
    batches = spark.createDataFrame([(1, "a", False), (2, "b", False), (3, "c", True)], "batch_seq int, payload string, is_last boolean")
    receipts = deliver_session(batches, lambda seq, payload: (500 if seq == refused else 200, payload), materialize).collect()
    assert sorted(r.batch_seq for r in receipts) == list(range(1, sent + 1))


def test_median_with_ties_and_missed_bracket(spark):
    groups = {"odd": [1.0, 5.0, 2.0], "even": [1.0, 2.0, 4.0, 9.0], "ties": [3.0] * 50_000 + [1.0] * 20_000 + [7.0], "split": [1.0] * 500 + [2.0] * 500}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [("odd", None)], "g string, v double")
    for accuracy in (10000, 100):
        assert {r.g: r["median"] for r in exact_median(rows, "v", "g", accuracy).collect()} == {g: statistics.median(v) for g, v in groups.items()}
