"""Importance draw against a plain count of all word runs."""

import hashlib
import math
import re
import zlib
from collections import Counter

from gatehouse.llm import queries, resampling


def runs(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return [zlib.crc32(b" ".join(words[i : i + k])) % 10000 for i in range(len(words)) for k in (1, 2, 3) if i + k <= len(words)], len(words)


def plain_draw(docs, target):
    features = [(i, *runs(text)) for i, text in docs]
    s, t = Counter(), Counter()
    for _, found, _ in features:
        s.update(found)
    for text in target:
        t.update(runs(text)[0])
    big_s, big_t = s.total(), t.total()
    out, ranked = [], []
    for i, found, n_words in features:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, score, None])
        if n_words >= 20:
            ranked.append((-score, i, len(out) - 1))
    for place, (_, _, row) in enumerate(sorted(ranked)[: 5 * len(ranked) // 100], 1):
        out[row][4] = place
    return sorted(out, key=str)


def found(draw):
    return sorted([[r.doc_id, r.n_features, r.weight, r.score, r["rank"]] for r in draw.collect()], key=str)


def test_draw_from_tables_equals_plain_count(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        got = found(queries.benchmark_like_documents(spark, folder))
        assert got == plain_draw(docs, target) and any(r[4] for r in got)


def test_odd_texts(spark):
    texts = [None, "", " \n", "One", "ONE two", "a-b_c\x00d", "é È ß 中文 — x", "w" * 300_000, "v" * 95 + " " + "v" * 96 + " x " * 50, "it is " * 400]
    docs = list(enumerate(texts + ["a plain text of twenty words " * 4] * 30))
    table = spark.createDataFrame([(i, text, "x", i) for i, text in docs] + [(None, "left out", "", 0)], "doc_id long, text string, runs string, n_words int")
    target = spark.createDataFrame([("plain words",), (None,)], "text string")
    assert found(resampling.draw_like_target(table, target)) == plain_draw(docs, ["plain words", None])
    assert found(resampling.draw_like_target(table, target.limit(0))) == plain_draw(docs, [])
    assert found(resampling.draw_like_target(table.limit(0), target)) == []
