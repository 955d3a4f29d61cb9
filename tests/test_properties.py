"""Properties that must hold for any input: idempotent upserts, exact batch coverage, partition independence."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.operators.batches import assign_batches
from gatehouse.operators.tables import upsert

keys = st.integers(min_value=0, max_value=30)
rows = st.lists(st.tuples(keys, st.text(alphabet="abc", max_size=3)), max_size=40)
SETTINGS = settings(max_examples=12, deadline=None)


@SETTINGS
@given(target=rows, staged=rows)
def test_upsert_with_non_null_keys_is_idempotent(spark, target, staged):
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(staged, "k int, v string")
    once = upsert(t, s, "k")
    twice = upsert(once, s, "k")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    staged_keys = {k for k, _ in staged}
    assert sorted(map(tuple, once.collect())) == sorted([r for r in target if r[0] not in staged_keys] + staged)


@SETTINGS
@given(n=st.integers(min_value=0, max_value=300), size=st.integers(min_value=1, max_value=50),
       parts=st.integers(min_value=1, max_value=7))
def test_batches_cover_each_row_once_whatever_the_partitioning(spark, n, size, parts):
    df = spark.range(0, n).select((F.col("id") * 13 % 1009).alias("k")).repartition(parts)
    got = assign_batches(df, size, "k").select("k", "rn", "batch_seq").collect()
    assert sorted(r["rn"] for r in got) == list(range(1, n + 1))
    by_rank = sorted(got, key=lambda r: r["rn"])
    assert [r["k"] for r in by_rank] == sorted(r["k"] for r in got)
    assert all(r["batch_seq"] == (r["rn"] - 1) // size + 1 for r in got)
