"""Feed presets on small hand-made pages (all vendor content below is made up for the tests)."""

import json
from datetime import datetime

import pytest

from gatehouse.feeds import generic
from gatehouse.operators.tables import Warehouse
from gatehouse.plans import vendors
from oracle import assert_same, duck

SCHEMA = ("feed string, request_key string, page_no int, status int, headers map<string,string>, body string, "
          "elapsed_s double, fetched_at timestamp")


def pages(spark, feed, bodies, keys=None, status=200):
    rows = [(feed, (keys or [f"k{i}" for i in range(len(bodies))])[i], 1, status, {}, b, 0.1,
             datetime(2024, 1, 1, 0, i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def test_engagement_carries_end_date_and_game_day(spark):
    body = ('{"end_date": "2024-03-05", "by_day": [{"day": "2024-03-05", "game_day": true, "by_medium": '
            '[{"medium": "x", "engagements": 5}, {"medium": "tiktok", "engagements": 7}]}, '
            '{"game_day": false, "by_medium": []}]}')
    got = generic.SOCIAL_ENGAGEMENT.load(pages(spark, "social.engagement", [body])).collect()
    assert sorted((r["end_date"], r["by_day_game_day"], r["medium"], r["engagements"]) for r in got) == [
        ("2024-03-05", True, "tiktok", 7), ("2024-03-05", True, "x", 5)]


def test_assets_enter_struct_then_explode(spark):
    body = ('{"entity_id": 7, "start_date": "2024-01-01", "end_date": "2024-01-31", '
            '"entity": {"entity_name": "Team", "by_asset": [{"asset_id": 3, "asset_name": "jersey", "media_value": 1.5}]}}')
    got = generic.SOCIAL_ASSETS.load(pages(spark, "social.assets", [body])).collect()
    assert [(r["entity_id"], r["entity_entity_name"], r["asset_name"], r["media_value"]) for r in got] == [
        (7, "Team", "jersey", 1.5)]


def stored(spark, landed, *endpoints, days=None):
    wh = Warehouse.open(spark)
    loaded = vendors.load_endpoints(wh, landed, "made", list(endpoints), days)
    return wh, {r.feed: r.num_rows for r in loaded.collect()}


def test_endpoint_schema_covers_all_pages_and_is_flattened(spark):
    bodies = ['{"totalPages": 2, "items": [{"id": 1, "name": "a", "location": {"city": "x"}}]}',
              '{"totalPages": 2, "items": [{"id": "7", "price": 2.5}]}',
              '{"totalPages": 2, "items": []}']
    wh, rows = stored(spark, pages(spark, "raffle.sales", bodies), vendors.Endpoint("raffle.sales", "$.items"))
    got = wh.table("raffle_sales")
    assert rows == {"raffle.sales": 2} and set(got.columns) == {"id", "location_city", "name", "price"}
    assert sorted((r["id"], r["location_city"], r["price"]) for r in got.collect()) == [
        ("1", "x", None), ("7", None, "2.5")]


def test_bare_arrays_found_lists_parents_and_raw_records(spark):
    landed = (pages(spark, "inventory.items", ['[{"sku": "A", "dims": {"w": 1}}]'])
              .unionByName(pages(spark, "bi.group_users", ['{"pagination": {"pageNumber": "1"}, "users": {"user": [{"id": "u1", "role": "x"}]}}'], keys=["g-1"]))
              .unionByName(pages(spark, "leads.submissions", ['{"data": [{"a": 1}, {"b": [2]}], "paging": {}}'])))
    wh, rows = stored(spark, landed, vendors.Endpoint("inventory.items", sep="."), vendors.Endpoint("bi.group_users", parent="group_id"),
                      vendors.Endpoint("leads.submissions", "$.data", raw=True))
    assert rows == {"inventory.items": 1, "bi.group_users": 1, "leads.submissions": 2}
    assert [(r["sku"], r["dims.w"]) for r in wh.table("inventory_items").collect()] == [("A", "1")]
    assert [(r["id"], r["group_id"]) for r in wh.table("bi_group_users").collect()] == [("u1", "g-1")]
    assert wh.table("leads_submissions").schema["record"].dataType.typeName() == "variant"


def test_date_range_keeps_whole_days(spark):
    body = '{"items": [{"at": "2024-01-01T23:59:59Z"}, {"at": "2024-01-02T00:00:00Z"}, {"at": null}, {"at": "2024-01-03"}]}'
    wh, rows = stored(spark, pages(spark, "raffle.sales", [body]), vendors.Endpoint("raffle.sales", "$.items", day="at"),
                      days=("2024-01-02", "2024-01-03"))
    assert rows == {"raffle.sales": 2}


@pytest.mark.parametrize("schema,ddl", [
    ("OBJECT<id: VARIANT, loc: OBJECT<city: STRING>, price: DECIMAL(2,1), tags: ARRAY<STRING>>",
     "STRUCT<id: STRING, loc: STRUCT<city: STRING>, price: STRING, tags: ARRAY<STRING>>"),
])
def test_variant_schema_to_ddl(schema, ddl):
    assert generic.variant_schema_ddl(schema) == ddl


def test_vendor_load_reports_each_endpoint_and_logs_each_write(spark):
    landed = (pages(spark, "raffle.events", ['{"items": [{"id": "e1", "loc": {"id": 3}}, {"id": "e2"}], "next": null}'])
              .unionByName(pages(spark, "raffle.sales", ['{"items": [{"id": "s1", "buyer": {"id": 7}}]}',
                                                         '{"items": [{"id": "s2"}, {"id": "s2"}]}']))
              .unionByName(pages(spark, "raffle.sales", [None], keys=["k9"], status=429)))
    wh, rows = stored(spark, landed, *vendors.RAFFLE)
    assert rows == {"raffle.events": 2, "raffle.sales": 3, "raffle.locations": 0, "raffle.nonprofits": 0, "raffle.customers": 0}
    assert sorted(wh.table("raffle_events").columns) == ["id", "loc_id"]
    assert [r["feed"] for r in wh.table("made_quarantine").collect()] == ["raffle.sales"]
    assert sorted((r.table_name, r.num_rows) for r in wh.log.frame().collect()) == [("raffle_events", 2), ("raffle_sales", 3)]


def plain_records(folder, feed, *path):
    """Records of a feed read with plain Python: every element under the path of each distinct good page."""
    rows = duck(folder).execute("SELECT DISTINCT request_key, page_no, fetched_at, body FROM vendor_pages "
                                "WHERE feed = ? AND status = 200 AND json_valid(body)", [feed]).fetchall()
    for key, _, _, body in rows:
        found = json.loads(body)
        for step in path:
            found = found.get(step, [])
        yield from ((key, r) for r in found)


def flat(record, prefix=""):
    for name, value in record.items():
        if isinstance(value, dict):
            yield from flat(value, f"{prefix}{name}_")
        elif value is not None:
            yield prefix + name, json.dumps(value, ensure_ascii=False, separators=(",", ":")) if isinstance(value, (list, bool)) else str(value)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("load,feed,path", [
    (vendors.inventory_items_load, "inventory.items", ()), (vendors.social_posts_load, "social.posts", ("posts",))])
def test_stored_records_equal_a_plain_reading(spark, request, folder, load, feed, path):
    d = request.getfixturevalue(folder)
    text = lambda v: json.dumps(v, ensure_ascii=False, separators=(",", ":")) if isinstance(v, list) else str(v)
    got = sorted(sorted((k, text(v)) for k, v in r.asDict().items() if v is not None) for r in load(spark, d).collect())
    assert got == sorted(sorted(flat(r)) for _, r in plain_records(d, feed, *path) if r)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("load,sql", [
    (vendors.raffle_sales_load, vendors.RAFFLE_SALES_LOAD_SQL), (vendors.venue_visitors_load, vendors.VENUE_VISITORS_LOAD_SQL),
    (vendors.social_engagement_load, vendors.SOCIAL_ENGAGEMENT_LOAD_SQL), (vendors.social_assets_load, vendors.SOCIAL_ASSETS_LOAD_SQL)])
def test_load_matches_sql(spark, request, folder, load, sql):
    d = request.getfixturevalue(folder)
    assert_same(load(spark, d), duck(d), sql)


def test_raw_and_catalog_lists(spark, sf001):
    got = sorted((r.feed, r.request_key, json.dumps(json.loads(r.record), sort_keys=True)) for r in vendors.recruiting_records_load(spark, sf001).collect())
    feeds = [(e.feed, () if e.path is None else ("data",)) for e in vendors.RECRUITING]
    assert got == sorted((feed, key, json.dumps(r, sort_keys=True)) for feed, path in feeds for key, r in plain_records(sf001, feed, *path))
    for load in (vendors.bi_catalog_load, vendors.fan_crm_lists_load):
        assert all(r.num_rows > 0 or "permissions" in r.feed for r in load(spark, sf001).collect())
