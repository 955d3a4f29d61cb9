"""License scan: word pairs of a text joined to template positions, votes counted by diagonal, spans verified by share.

A pair of words at place p of a text and place q of a template votes for the diagonal p - q. A phrase stands in the text
where all its pairs vote for one diagonal. Longer notices may have words more or less: neighbouring diagonals are merged,
and the span is verified by how many different places of the template it holds; a repeated pair counts once.
All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Short names of licenses, each with its label; every place counts.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]
#: Openings of license notices, each with its label; a share of 80 % of their word pairs is enough.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("licensed under the gnu general public license version 3", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
]
SHARE, DRIFT = 0.8, 2
NO_TEMPLATE = -1


def words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and characters beyond ASCII, A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pair_hashes(words: Column) -> Column:
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs), lambda a, b: F.xxhash64(a, b))


def templates(docs: DataFrame) -> DataFrame:
    """Rows (pair, template, place) of all templates, and one row that every document meets."""
    texts = [(i, text.split()) for i, (text, _) in enumerate(PHRASES + NOTICES)]
    known = docs.sparkSession.createDataFrame(texts, "template int, words array<string>")
    return known.select("template", F.posexplode(_pair_hashes(F.col("words"))).alias("place", "pair")).union(
        docs.sparkSession.createDataFrame([(NO_TEMPLATE, 0, 0)], "template int, place int, pair long"))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: n_words, n_base (places of the phrases), first_word and last_word (their smallest and largest
    start), base_labels, labels (also of notices; both sorted and comma-joined) and score, the best share of a template.

    Null and empty texts have no words and score 0. Rows with equal doc_id and text give one row.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words"))
    pairs = split.select("doc_id", "version", F.size("words").cast("long").alias("n_words"),
                         F.posexplode(F.array_append(_pair_hashes(F.col("words")), F.lit(0).cast("long"))).alias("at", "pair"))
    met = pairs.join(F.broadcast(templates(docs)), "pair")
    diagonal = F.when(F.col("template") >= 0, F.col("at") - F.col("place")).otherwise(0)
    voted = met.groupBy("doc_id", "version", "n_words", "template", diagonal.alias("start")).agg(F.collect_set("place").alias("places"))

    sizes = F.array(*[F.lit(len(t.split()) - 1) for t, _ in PHRASES + NOTICES])
    labels = F.array(*[F.lit(label) for _, label in PHRASES + NOTICES])
    near = Window.partitionBy("doc_id", "version", "template").orderBy("start").rangeBetween(-DRIFT, DRIFT)
    template = F.greatest("template", F.lit(0))
    share = F.least(F.lit(1.0), F.size(F.array_distinct(F.flatten(F.collect_list("places").over(near)))) / F.get(sizes, template))
    spans = voted.select("*", F.when(F.col("template") >= 0, share).otherwise(0.0).alias("share"), F.get(labels, template).alias("label"),
                         F.col("template").between(0, len(PHRASES) - 1).alias("phrase"), (F.size("places") == F.get(sizes, template)).alias("whole"))
    base = F.col("phrase") & F.col("whole")
    found = base | (~F.col("phrase") & (F.col("template") >= 0) & (F.col("share") >= SHARE))
    joined = lambda rule: F.array_join(F.array_sort(F.collect_set(F.when(rule, F.col("label")))), ",")
    return spans.groupBy("doc_id", "version", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), joined(base).alias("base_labels"), joined(found).alias("labels"),
        F.max(F.when(found | ~F.col("phrase"), F.col("share")).otherwise(0.0)).alias("score")).drop("version")
