"""Joins of similar texts against plain Python versions."""

import random
import re

import numpy as np
import pytest

from gatehouse.llm import decontamination, ngram_join
from gatehouse.operators import groups
from gatehouse.operators.groups import connected_components


def plain_classes(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    above = {i: i for i in sets}

    def root(x):
        while above[x] != x:
            x = above[x]
        return x

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                p, q = root(a), root(b)
                above[max(p, q)] = min(p, q)
    return {i: (len(sets[i]), root(i)) for i in sets}


def near_copies(seed, n):
    """Random word lists, each with some edited copies; made up for the test."""
    draw, rows = random.Random(seed), []
    while len(rows) < n:
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([3, 6, 9, 14, 25, 60, 200]))]
        for _ in range(draw.choice([1, 1, 2, 5, 12])):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                at = draw.randrange(len(copy))
                copy[at : at + 1] = draw.choice([[], ["new"], [copy[at], "more"]])
            rows.append(" ".join(copy))
    return list(enumerate(rows[:n])) + [(n, None), (n + 1, ""), (n + 2, " \n"), (n + 3, "One"), (n + 4, "one ")]


@pytest.mark.parametrize("size,percent,block", [(4, 85, 1500), (5, 80, 1500), (2, 80, 40)])
def test_classes_equal_comparison_of_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "PIVOTS", 3)
    rows = near_copies(size, 400)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component", "2 AS id")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_classes(docs, size, percent).collect()}
    assert got == plain_classes(rows, size, percent)


def test_one_large_group_of_near_copies_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 50)
    monkeypatch.setattr(ngram_join, "PIVOTS", 4)
    draw = random.Random(7)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(f"x{i}" if j in (i % 80, draw.randrange(80)) else w for j, w in enumerate(base))) for i in range(300)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_classes(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80).collect()}
    assert got == plain_classes(rows, 4, 80)


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_route_whatever_is_common(percent):
    draw = np.random.default_rng(percent)
    for n in [*range(1, 40), 100, 333, 1000]:
        for _ in range(6):
            base = draw.integers(0, 2**64, 2 * n + 2, dtype=np.uint64)
            cut = draw.integers(0, n + 1)
            one, two = base[:n], base[cut * (100 - percent) // 100 : n + (n - cut) * (100 - percent) // 100]
            if 100 * len(np.intersect1d(one, two)) < percent * len(np.union1d(one, two)):
                continue
            hashes = np.concatenate([np.sort(one), np.sort(two)])
            keys, owners = ngram_join.part_keys(hashes, np.array([0, len(one), len(hashes)]), percent, hashes % np.uint64(3) == 0)
            assert len(np.intersect1d(keys[owners == 0], keys[owners == 1]))


def test_no_documents(spark):
    assert ngram_join.similar_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 3), (9, 5), (None, 4), (200, 160)]
    got = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {i: 100 for i in [*range(100, 161), 200]} | {3: 3, 5: 3, 9: 3}


def test_components_of_few_links_take_no_extra_shuffles_for_frequent_ids(spark, monkeypatch):
    monkeypatch.setattr(groups, "with_group", None)
    pairs = [(i, 7) for i in range(8, 60)] + [(i, i + 1) for i in range(100, 130)] + [(59, 100)]
    got = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == dict.fromkeys([*range(7, 60), *range(100, 131)], 7)


def test_parts_of_a_benchmark_find_the_same_passages(spark, sf001, monkeypatch):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    found = lambda: sorted(map(tuple, decontamination.find_passages(docs, benchmark).collect()))
    whole = found()
    size = sum(len((r.text or "").encode()) for r in benchmark.collect())
    monkeypatch.setattr(decontamination, "INDEX_BYTES", size // 4)
    assert whole and found() == whole


def test_benchmark_passages(spark):
    draw = random.Random(3)
    words = lambda n: [f"v{draw.randint(0, 3000)}" for _ in range(n)]
    items = [words(n) for n in (15, 20, 40, 59, 59)] + [["only", "three", "words"]]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "")], "item_id long, text string")
    shown = [words(300) + [w.upper() + "," for w in item] + words(50) for item in items]
    edited = words(20) + items[3][:57] + words(30)
    half = words(20) + items[2][:20] + words(30)
    rows = [(i, " ".join(w)) for i, w in enumerate([*shown, edited, half, words(5000)])] + [(50, None), (51, ""), (52, "v1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS item_id")
    found = {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.similarity) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert {k: v for k, v in found.items() if k != (6, 3)} == {(i, i): (300, len(w), 1.0) for i, w in enumerate(items)}
    assert found[6, 3][2] >= 0.8
    assert decontamination.drop_contaminated(docs, benchmark).count() == 5
