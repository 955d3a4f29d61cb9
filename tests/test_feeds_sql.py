"""Feed loads compared with their reference SQL over the landed pages (sf0.01 and the odd copy)."""

import pytest

from gatehouse.plans import feeds
from oracle import assert_same, duck

CASES = [
    (feeds.ticket_payments_load, feeds.TICKET_PAYMENTS_LOAD_SQL),
    (feeds.access_attendance_load, feeds.ACCESS_ATTENDANCE_LOAD_SQL),
    (feeds.gate_arrival_profile, feeds.GATE_ARRIVAL_PROFILE_SQL),
    (feeds.social_audience_load, feeds.SOCIAL_AUDIENCE_LOAD_SQL),
    (feeds.form_submissions_load, feeds.FORM_SUBMISSIONS_LOAD_SQL),
    (feeds.web_report_load, feeds.WEB_REPORT_LOAD_SQL),
    (feeds.commerce_orders_load, feeds.COMMERCE_ORDERS_LOAD_SQL),
    (feeds.order_products_load, feeds.ORDER_PRODUCTS_LOAD_SQL),
    (feeds.pos_sales_load, feeds.POS_SALES_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crm_activities_and_since_mark(spark, request, folder):
    d = request.getfixturevalue(folder)
    con = duck(d)
    assert_same(feeds.fan_crm_entities_load(spark, d), con, feeds.FAN_CRM_ENTITIES_LOAD_SQL)
    assert_same(feeds.fan_activities_since_mark(spark, d), con, feeds.FAN_ACTIVITIES_SINCE_MARK_SQL)


def test_since_mark_per_key(spark):
    from gatehouse.operators.marks import since_mark

    loaded = spark.createDataFrame([("a", 5), ("b", 2)], "k string, pos int")
    recs = spark.createDataFrame([("a", 4), ("a", 6), ("b", 3), ("c", 1)], "k string, pos int")
    got = sorted(map(tuple, since_mark(recs, loaded, "pos", keys=("k",)).collect()))
    assert got == [("a", 6), ("b", 3), ("c", 1)]
