import json
from datetime import datetime
from itertools import groupby

from pyspark.sql import functions as F

from gatehouse.operators import delivery, enrich
from gatehouse.operators.chains import chain_pages
from gatehouse.plans import landing
from gatehouse.sources.http import RAW_PAGES
from oracle import duck, duck_rows, spark_rows


def test_paged_scan_relands_every_page(spark, sf001):
    got = landing.paged_scan(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/raw_pages.parquet").where(F.col("feed") == "access.attendance")
    want = (pages.groupBy("request_key", "page_no").agg(F.min_by("body", "fetched_at").alias("body")))
    assert spark_rows(got.select("request_key", "page_no", "body")) == spark_rows(want)


def test_paged_scan_counts_pages_after_a_failed_first_answer(spark, scratch):
    # Made-up pages: the first call failed, its repeat tells of three pages, the last of which was never landed.
    told = json.dumps({"statistics": {"numberOfPages": 3}})
    rows = [("access.attendance", "k", n, status, {}, body, 0.1, datetime(2024, 1, 1, 0, minute))
            for minute, (n, status, body) in enumerate([(1, 500, None), (1, 200, told), (2, 200, told)])]
    spark.createDataFrame(rows, RAW_PAGES).write.parquet(f"{scratch}/failed-first/raw_pages.parquet")
    got = landing.paged_scan(spark, f"{scratch}/failed-first").orderBy("page_no").collect()
    assert [(r["page_no"], r["status"]) for r in got] == [(1, 200), (2, 200), (3, 404)]


def test_chained_scan_follows_cursors(spark, sf001):
    rows = landing.chained_scan(spark, sf001).orderBy("start_fetched_at", "page_no").collect()
    sales = spark.read.parquet(f"{sf001}/raw_pages.parquet").where("feed = 'ticketing.sales' AND status = 200")
    answered = {r["request_key"] for r in sales.collect()}
    starts = sales.where("request_key = 'start'").select("body").distinct().count()
    chains = [list(g) for _, g in groupby(rows, key=lambda r: r["start_fetched_at"])]
    assert len(chains) == starts > 1
    for got in chains:
        assert got[0]["request_key"] == "start" and [r["page_no"] for r in got] == list(range(1, len(got) + 1))
        for a, b in zip(got, got[1:]):
            assert json.loads(a["body"])["cursor"] == b["request_key"]
        last = got[-1]
        if last["status"] == 200:
            doc = json.loads(last["body"])
            assert not doc.get("has_more") or not doc.get("cursor")
        else:
            assert last["request_key"] not in answered


def test_chain_pages_end_at_cycles_and_lasting_failures(spark):
    # Made-up pages: a chain that returns to its second page, and one whose second page is answered only with errors.
    def page(key, minute, cursor, status=200):
        body = json.dumps({"cursor": cursor, "has_more": True}) if status == 200 else None
        return ("f", key, 1, status, body, datetime(2024, 1, 1, 0, minute))

    rows = [page("start", 0, "a"), page("a", 1, None, 429), page("a", 2, "b"), page("b", 3, "c"), page("c", 4, "a"),
            page("start", 10, "x"), page("x", 11, None, 500), page("x", 12, None, 502),
            page("start", 20, "never landed")]
    pages = spark.createDataFrame(rows, "feed string, request_key string, page_no int, status int, body string, "
                                        "fetched_at timestamp")
    got = chain_pages(pages, "f").orderBy("start_fetched_at", "page_no").collect()
    assert [(r["request_key"], r["page_no"], r["status"]) for r in got] == [
        ("start", 1, 200), ("a", 2, 200), ("b", 3, 200), ("c", 4, 200), ("start", 1, 200), ("x", 2, 500),
        ("start", 1, 200), ("never landed", 2, 404)]


def test_generate_text_once_per_distinct_prompt(spark, sf001):
    calls = spark.sparkContext.accumulator(0)

    def model(prompt):
        calls.add(1)
        return json.dumps({"candidates": [{"content": {"parts": [{"text": "t:" + prompt}]}}]})

    got = landing.generate_text(spark, sf001, model=model)
    rows = got.collect()
    want = duck_rows(duck(sf001), landing.GENERATE_TEXT_PROMPTS_SQL)
    assert sorted((r["prompt"],) for r in rows) == want
    assert all(r["text"] == "t:" + r["prompt"] for r in rows)
    assert calls.value == len(want)


def test_model_failures_give_null_after_retries(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "prompt string")

    def model(prompt):
        if prompt == "b":
            raise RuntimeError("service unavailable")
        return json.dumps({"candidates": [{"content": {"parts": [{"text": "ok"}]}}]})

    got = {r["prompt"]: r["text"] for r in enrich.generate_text(df, model, first_delay=0.0).collect()}
    assert got == {"a": "ok", "b": None}


def test_retries_double_the_delay():
    waits = []
    state = {"n": 0}

    def flaky(v):
        state["n"] += 1
        if state["n"] < 4:
            raise RuntimeError("later")
        return v

    assert enrich.call_with_retries(flaky, "x", first_delay=1.0, sleep=waits.append) == "x"
    assert waits == [1.0, 2.0, 4.0]


def test_model_scores_parse_and_nulls(spark, sf001):
    got = landing.model_scores(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/ingest_results.parquet").where("error is not null").select("error").distinct()
    assert len(got) == n.count()
    assert all(r["result"] and r["result"][0]["label"] for r in got)
    bad = enrich.model_scores(spark.createDataFrame([("x",)], "error string"), "error", lambda p: "not json",
                              first_delay=0.0).collect()
    assert bad[0]["result"] is None


def test_deliver_reports_every_batch(spark, sf001):
    receipts = landing.deliver_batches(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/fan_contacts.parquet").count()
    assert len(receipts) == -(-n // 25) and all(r["status_code"] == 200 for r in receipts)


def test_deliver_stops_or_continues_after_failure(spark):
    payloads = spark.createDataFrame([(i, '{"members": [1]}') for i in range(1, 6)], "batch_seq int, payload string")
    sender = lambda seq, p: (500, "boom") if seq == 2 else (200, "ok")
    cont = {r["batch_seq"]: r["status_code"] for r in delivery.deliver(payloads.coalesce(1), sender).collect()}
    assert cont == {1: 200, 2: 500, 3: 200, 4: 200, 5: 200}
    stop = {r["batch_seq"]: r["status_code"] for r in
            delivery.deliver(payloads.coalesce(1), sender, stop_on_failure=True).collect()}
    assert stop == {1: 200, 2: 500, 3: None, 4: None, 5: None}
