"""Language-model scores: base counts against a plain version, and a better fit to held-out texts."""

import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gatehouse.llm import language_model, queries


def test_scores(spark, odd):
    folder = os.path.join(os.path.dirname(odd), "sf0.1")
    words = lambda t: re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    for data in (odd, folder):
        texts = {r.doc_id: words(r.text) for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()}
        held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
        counts = Counter(w for i, t in texts.items() if i not in held for w in t)
        n, v = sum(counts.values()), len(counts)
        rows = queries.language_model_scores(spark, data).collect()
        assert len(rows) == len(texts)
        for r in rows:
            t = texts[r.doc_id]
            assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(t), sum(w in counts for w in t), n)
            assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
        unseen = [r for r in rows if r.held_out]
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_of_all_texts_add_up(spark):
    # Most texts end at once, so that nearly all probability lies on texts of up to five words; "new" stands for all unknown words.
    learned = [(i, w) for i, w in enumerate(["", None, "", "", "", "a", "", "b a", "", "c"] * 40)]
    texts = [" ".join(t) for n in range(6) for t in itertools.product(["a", "b", "c", "new"], repeat=n)]
    docs = spark.createDataFrame(learned + [(1000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    for range_bytes in (1 << 20, 2000):
        rows = language_model.score_documents(docs, F.col("doc_id") < 1000, range_bytes).collect()
        assert len(rows) == len(docs.collect())
        assert 0.99 < sum(10**r.score for r in rows if r.doc_id >= 1000) < 1 + 1e-6


def test_ranges_do_not_change_what_is_learned(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    learns = F.col("doc_id") % 5 != 0
    one, many = ({r.doc_id: r for r in language_model.score_documents(docs, learns, n).collect()} for n in (1 << 30, 1 << 14))
    assert one.keys() == many.keys()
    for i, r in one.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (many[i].n_tokens, many[i].n_known, many[i].train_tokens)
        assert math.isclose(r.base_score, many[i].base_score, rel_tol=1e-9)
        assert math.isclose(r.score, many[i].score, rel_tol=0.02, abs_tol=0.2)


def test_seats_follow_the_exact_distribution():
    # Three customers: one table (1-d)(2-d), two tables 3(1-d)w, three tables w^2, each beside the first table's weight.
    d, w = language_model.DISCOUNT, 0.7
    seats = language_model._seat(np.full(200_000, 3), w, d, np.random.default_rng(1))
    weights = np.array([(1 - d) * (2 - d), 3 * (1 - d) * w, w * w])
    assert np.allclose(np.bincount(seats.astype(int), minlength=4)[1:] / len(seats), weights / weights.sum(), atol=0.005)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(docs, F.lit(True)).collect() == []
