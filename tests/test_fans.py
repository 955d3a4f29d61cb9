"""Fan jobs against reference SQL, and households against a plain search of the links."""

import random

import pytest

from gatehouse.operators.groups import connected_components, with_group
from gatehouse.operators.tables import merge_fields
from gatehouse.plans import fans
from oracle import assert_same, duck
from pyspark.sql import functions as F


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(fans.fan_profiles_sync, fans.FAN_PROFILES_SYNC_SQL),
                                     (fans.fan_value_summary, fans.FAN_VALUE_SUMMARY_SQL)])
def test_job_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_merge_keeps_unsent_fields_and_takes_sent_nulls(spark):
    target = spark.createDataFrame([(1, "a", "x", 10), (1, "b", "y", 11), (2, "c", "z", 12), (None, "d", None, 13)],
                                   "k long, name string, note string, since int")
    staged = spark.createDataFrame([(1, None, 90), (3, "new", 91), (None, "nobody", 92)], "k long, name string, since int")
    got = merge_fields(target, staged, "k", update=("name",), insert=("since",)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, None, "x", 10), (1, None, "y", 11), (2, "c", "z", 12), (None, "d", None, 13), (3, "new", None, 91),
        (None, "nobody", None, 92)], key=str)


def plain_households(rows):
    holders, links = {}, {}
    for fan, client, email in rows:
        email = (email or "").strip().lower()
        for value in ([client] if client is not None else []) + ([email] if "@" in email else []):
            holders.setdefault(value, []).append(fan)
            links.setdefault(fan, []).append(value)
    found = {}
    for start in sorted(r[0] for r in rows):
        if start in found:
            continue
        group, todo = {start}, [start]
        while todo:
            for value in links.get(todo.pop(), ()):
                new = set(holders.pop(value, ())) - group
                group |= new
                todo += new
        found |= {fan: (start, len(group)) for fan in group}
    return found


def test_households_of_tables_chains_and_shared_values(spark, sf001, odd):
    # Made-up contacts: a chain of 200, 1,000 that share one account, addresses in different writing, and loners.
    rows = [(i, i // 2, f" P{(i + 1) // 2}@example.com\t" if i % 3 else f"p{(i + 1) // 2}@EXAMPLE.com") for i in range(200)]
    rows += [(1000 + i, 777, "n/a") for i in range(1000)] + [(3000 + i, None, [None, "", "n/a"][i % 3]) for i in range(30)]
    random.Random(1).shuffle(rows)
    made = spark.createDataFrame(rows, "fan_id long, client_id long, email string")
    for table in (made, spark.read.parquet(f"{sf001}/fan_contacts.parquet"), spark.read.parquet(f"{odd}/fan_contacts.parquet")):
        got = {r.fan_id: (r.household_id, r.members) for r in fans.households(table).collect()}
        assert got == plain_households([tuple(r) for r in table.select("fan_id", "client_id", "email").collect()])


def test_frequent_groups_are_broadcast_with_the_same_result(spark):
    rows = spark.range(1000).select((F.col("id") % 7 * (F.col("id") % 2)).alias("k"), "id")
    plain = sorted(map(tuple, with_group(rows, "k", F.max("id").alias("top")).collect()))
    assert plain == sorted(map(tuple, with_group(rows, "k", F.max("id").alias("top"), frequent=200).collect()))
    pairs = spark.range(1, 1000).select("id", F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("to"))
    got = {r.id: r.component for r in connected_components(pairs, "id", "to", frequent=100).collect()}
    assert got == {i: i % 2 for i in range(1000)}


def test_no_contacts(spark):
    assert fans.households(spark.createDataFrame([], "fan_id long, client_id long, email string")).count() == 0
