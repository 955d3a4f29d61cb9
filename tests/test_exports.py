import json

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.batches import assign_batches, row_numbers, split_parts
from gatehouse.plans import exports
from oracle import assert_same, duck


@pytest.fixture()
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_equal_global_order_across_partitions(spark, many_partitions):
    # Text keys, nulls among them, one group with two thirds of the rows and one null group.
    rows = [(None if i % 100 == 0 else f"k{i * 7 % 10_007:05}", [None, "a", "b", "b", "b", "b"][i % 6], i) for i in range(10_000)]
    df = spark.createDataFrame(rows, "k string, g string, i long")
    order = lambda r: (r[0] is not None, r[0] or "", r[2])
    got = {r["i"]: r["rn"] for r in row_numbers(df, "k", tiebreak=("i",)).collect()}
    assert [got[r[2]] for r in sorted(rows, key=order)] == list(range(1, 10_001))
    got = {r["i"]: r["rn"] for r in row_numbers(df, "k", partition_by=("g",), tiebreak=("i",)).collect()}
    for g in (None, "a", "b"):
        members = sorted((r for r in rows if r[1] == g), key=order)
        assert [got[r[2]] for r in members] == list(range(1, len(members) + 1))


def test_row_numbers_of_no_rows(spark):
    assert row_numbers(spark.createDataFrame([], "k string, g string"), "k", partition_by=("g",)).count() == 0


def test_batches_cover_every_row_once_and_last_is_short(spark):
    df = spark.range(0, 19_001).withColumnRenamed("id", "k")
    b = assign_batches(df, 9_500, "k").groupBy("batch_seq").count().orderBy("batch_seq").collect()
    assert [(r["batch_seq"], r["count"]) for r in b] == [(1, 9500), (2, 9500), (3, 1)]


@pytest.mark.parametrize("n,expect", [(300_000, [300_000]), (300_005, [50_000] * 5 + [50_005])])
def test_split_parts_remainder_goes_last(spark, n, expect):
    df = spark.range(0, n).withColumnRenamed("id", "k")
    got = split_parts(df, "k").groupBy("part").count().orderBy("part").collect()
    assert [r["count"] for r in got] == expect


def test_crm_bulk_export_matches_sql(spark, sf001):
    assert_same(exports.crm_bulk_export(spark, sf001), duck(sf001), exports.CRM_BULK_EXPORT_SQL)


def _contacts(spark, d):
    return spark.read.parquet(f"{d}/fan_contacts.parquet").orderBy("fan_id").collect()


def test_marketing_items_payloads(spark, odd):
    out = exports.marketing_items_export(spark, odd).orderBy("batch_seq").collect()
    items = [it for r in out for it in json.loads(r["payload"])["items"]]
    want = [r for r in _contacts(spark, odd) if r["opt_in"]]
    assert [i["fan_id"] for i in items] == [r["fan_id"] for r in want]
    assert all(set(i) == {"fan_id", "email", "first_name", "last_name", "updated_at"} for i in items)
    assert [r["n_rows"] for r in out] == [len(json.loads(r["payload"])["items"]) for r in out]


def test_audience_payloads_hash_and_flag(spark, odd):
    import hashlib

    out = exports.audience_export(spark, odd).orderBy("batch_seq").collect()
    assert [r["is_last"] for r in out] == [False] * (len(out) - 1) + [True]
    data = [row for r in out for row in json.loads(r["payload"])["data"]]
    want = _contacts(spark, odd)
    h = lambda v: None if v is None else hashlib.sha256(v.encode("utf-8")).hexdigest()
    assert data == [[h(r["email"]), h(r["phone"])] for r in want]
    assert json.loads(out[0]["payload"])["schema"] == ["EMAIL", "PHONE"]


def test_member_payloads_nest_the_rep(spark, odd):
    out = exports.member_payloads(spark, odd).orderBy("batch_seq").collect()
    members = [m for r in out for m in json.loads(r["payload"])["members"]]
    want = _contacts(spark, odd)
    assert len(members) == len(want) and all(r["n_rows"] <= 25 for r in out)
    for m, r in zip(members, want):
        assert m["fan_id"] == r["fan_id"]
        assert m["serviceRepresentative"] == {"fullName": r["service_rep_name"],
                                              "emailAddress": r["service_rep_email"],
                                              "phoneNumber": r["service_rep_phone"]}


def test_group_payloads_brute_force(spark, odd):
    out = exports.group_payloads(spark, odd).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r["group_name"], r["batch_seq"])):
        p = json.loads(r["payload"])
        assert p["groupName"] == r["group_name"] and len(p["emailAddresses"]) == r["n_rows"] <= 99
        got.setdefault(r["group_name"], []).extend(p["emailAddresses"])
    want = {}
    for r in _contacts(spark, odd):
        if r["email"] is None or not r["interests"]:
            continue
        for g in dict.fromkeys(r["interests"]):
            want.setdefault(g, []).append(r["email"])
    assert got == want


def test_exact_median_matches_spark_median_on_skewed_groups(spark):
    from gatehouse.operators.stats import exact_median

    # one hot group with many repeated values, one even-sized group, one single-row group, nulls
    rows = [("hot", float(i % 97) + (0.5 if i % 7 == 0 else 0.0)) for i in range(20_001)]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 5.0), ("one", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", "g", accuracy=200).collect()}
    want = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect() if r["m"] is not None}
    assert got == want
