"""Exact copies against a plain grouping of all texts."""

from pyspark.sql import functions as F

from gatehouse.llm import exact, queries
from oracle import assert_same, duck


def plain_groups(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    return sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)


def found(groups):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in groups.collect())


def test_frequent_texts_and_digests_shared_by_texts(spark):
    # A third of all rows is one text, others come once or a few times; null and empty texts are equal.
    rows = [(i, "same" if i % 3 == 0 else None if i % 50 == 1 else "" if i % 50 == 2 else f"text {i // 7}") for i in range(3000)]
    rows += [(3000, "x" * 2_000_000), (3001, "x" * 2_000_000), (3002, "Same"), (3003, "same ")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
    assert found(exact.exact_groups(table)) == plain_groups(rows)
    assert found(exact.exact_groups(table, share=10, least=50)) == plain_groups(rows)
    # Only the length as a digest: most texts share theirs with others, and must not be taken for copies.
    assert found(exact.exact_groups(table, digest=F.length, share=100, least=20)) == plain_groups(rows)


def test_no_rows_and_clashing_columns(spark):
    assert exact.exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    named = spark.createDataFrame([(1, "a", "p", 1), (2, "a", "q", 2), (None, "a", "q", 3)], "doc_id long, text string, digest string, members int")
    assert found(exact.exact_groups(named)) == [(1, 2, 2, False), (2, 2, 2, True)]
