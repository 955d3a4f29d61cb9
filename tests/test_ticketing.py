import pytest
from pyspark.sql import functions as F

from gatehouse.plans import ticketing as t
from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sync_matches_reference_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(t.ticket_sales_sync(spark, d), duck(d), t.TICKET_SALES_SYNC_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revenue_by_status(spark, request, folder):
    d = request.getfixturevalue(folder)
    df = t.ticket_revenue_by_status(spark, d)
    assert df.columns == ["status", "rows", "cents"]
    assert_same(df, duck(d), t.TICKET_REVENUE_BY_STATUS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_plain_upsert_and_append(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duck(d)
    assert_same(t.ticket_sales_upsert(spark, d), con, t.TICKET_SALES_UPSERT_SQL)
    assert_same(t.ticket_sales_append(spark, d), con, t.TICKET_SALES_APPEND_SQL)


def test_sync_writes_audit_and_quarantine(spark, sf001):
    from gatehouse.operators.tables import Warehouse
    from gatehouse.plans.common import RUN_TIME, landed, landed_path

    wh = Warehouse.open(spark)
    wh.attach("ticket_sales", landed_path(sf001, "ticket_sales"))
    res = t.sync_ticket_sales(wh, landed(spark, sf001, "raw_pages"), RUN_TIME)
    log = wh.log.frame().collect()
    assert len(log) == 1 and log[0]["is_successful"] and log[0]["num_rows"] == res.table.count()
    q = wh.table(t.QUARANTINE).collect()
    assert {r["reason"] for r in q} == {"http_error"}


def test_sync_is_idempotent_on_replay(spark, sf001):
    """Running the same sync twice leaves the same table (rows are keyed, VOIDs stay deleted)."""
    from gatehouse.operators.tables import Warehouse
    from gatehouse.plans.common import RUN_TIME, landed, landed_path

    wh = Warehouse.open(spark)
    wh.attach("ticket_sales", landed_path(sf001, "ticket_sales"))
    pages = landed(spark, sf001, "raw_pages")
    first = t.sync_ticket_sales(wh, pages, RUN_TIME).table.groupBy("status").count().collect()
    second = t.sync_ticket_sales(wh, pages, RUN_TIME).table.groupBy("status").count().collect()
    assert sorted(map(str, first)) == sorted(map(str, second))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cursor_chain_check(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same(t.cursor_chain_check(spark, d), duck(d), t.CURSOR_CHAIN_CHECK_SQL)


def test_cursor_chain_stops_on_repeat_and_missing_page(spark):
    from datetime import datetime

    # made-up sales pages: a loop back to "a", a cursor to a page never landed, a finished run
    rows = [
        ("ticketing.sales", "start", 1, 200, {}, '{"data": [], "has_more": true, "cursor": "a"}', 1.0, datetime(2024, 1, 1)),
        ("ticketing.sales", "a", 2, 200, {}, '{"data": [], "has_more": true, "cursor": "b"}', 1.0, datetime(2024, 1, 1, 0, 1)),
        ("ticketing.sales", "b", 3, 200, {}, '{"data": [], "has_more": true, "cursor": "a"}', 1.0, datetime(2024, 1, 1, 0, 2)),
        ("ticketing.sales", "start", 1, 200, {}, '{"data": [], "has_more": true, "cursor": "zz"}', 1.0, datetime(2024, 2, 1)),
        ("ticketing.sales", "start", 1, 200, {}, '{"data": [], "has_more": false, "cursor": null}', 1.0, datetime(2024, 3, 1)),
    ]
    pages = spark.createDataFrame(rows, "feed string, request_key string, page_no int, status int, "
                                        "headers map<string,string>, body string, elapsed_s double, fetched_at timestamp")
    from gatehouse.operators.chains import cursor_chains

    got = sorted((r["pages"], r["last_cursor"], r["complete"]) for r in cursor_chains(pages, "ticketing.sales").collect())
    assert got == [(1, "start", False), (1, "start", True), (3, "b", False)]


def test_cursor_chains_long_and_cyclic(spark):
    from datetime import datetime, timedelta

    from gatehouse.operators.chains import cursor_chains

    base = datetime(2024, 1, 1)
    rows = []
    # a 40-page chain ending complete, and a chain that loops back after 5 pages
    keys = ["start"] + [f"k{i}" for i in range(1, 40)]
    for i, k in enumerate(keys):
        nxt = keys[i + 1] if i + 1 < len(keys) else None
        body = '{"data": [], "has_more": %s, "cursor": %s}' % ("true" if nxt else "false",
                                                               f'"{nxt}"' if nxt else "null")
        rows.append(("ticketing.sales", k, i + 1, 200, {}, body, 1.0, base + timedelta(minutes=i)))
    loop = ["start", "c1", "c2", "c3", "c4"]
    for i, k in enumerate(loop):
        nxt = loop[i + 1] if i + 1 < len(loop) else "c2"
        rows.append(("ticketing.sales", k, i + 1, 200, {}, '{"data": [], "has_more": true, "cursor": "%s"}' % nxt,
                     1.0, base + timedelta(days=1, minutes=i)))
    pages = spark.createDataFrame(rows, "feed string, request_key string, page_no int, status int, "
                                        "headers map<string,string>, body string, elapsed_s double, fetched_at timestamp")
    got = sorted((r["pages"], r["last_cursor"], r["complete"]) for r in cursor_chains(pages, "ticketing.sales").collect())
    assert got == [(5, "c4", False), (40, "k39", True)]
