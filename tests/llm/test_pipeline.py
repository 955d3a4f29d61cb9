"""The stages of the corpus pipeline on made-up documents with odd rows and clashing columns."""

import corpus_pipeline
from pyspark.sql import functions as F

CLEAN = "The game starts at seven and the doors open an hour earlier for everyone with a ticket number {}"
KIND = "doc_id long, text string, toxic string, found int, doc int, component_id int, n long, place string, ids string, decodes string"


def made(spark, texts):
    return spark.createDataFrame([(i, text, f"t{i}", i, i, i, i, "p", "i", "d") for i, text in texts], KIND)


def kept(result, kind=KIND):
    assert result.columns == [c.split()[0] for c in kind.split(", ")]
    rows = result.collect()
    assert all(r.toxic == f"t{r.doc_id}" and r.found == r.doc == r.n == r.doc_id for r in rows)
    return sorted((r.doc_id, r.text) for r in rows)


def test_stages_keep_odd_rows_and_other_columns(spark, sf0001):
    odd = [(1, None), (2, ""), (3, " \n"), (4, CLEAN.format(4)), (4, CLEAN.format(4)), (5, "é 中文 " * 30)]
    docs = made(spark, odd)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "near copies", "benchmark decontamination", "private data"):
        assert kept(stages[name](spark, docs, sf0001)) == sorted(odd, key=lambda r: (r[0], r[1] or "")), name
    tokens = {r.doc_id: r for r in stages["tokens"](spark, docs, sf0001).collect()}
    assert all(r.decodes and bool(r.ids) == bool(r.text) for r in tokens.values())


def test_stages_drop_what_they_are_for(spark, sf0001):
    stages = dict(corpus_pipeline.STAGES)
    insult = "you stupid idiot, you pathetic worthless moron"
    assert [i for i, _ in kept(stages["toxicity"](spark, made(spark, [(1, insult), (2, CLEAN)]), sf0001))] == [2]
    long = " ".join(f"word{i}" for i in range(200))
    assert [i for i, _ in kept(stages["near copies"](spark, made(spark, [(7, long + " end"), (3, long), (5, CLEAN)]), sf0001))] == [3, 5]
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first().text
    assert [i for i, _ in kept(stages["benchmark decontamination"](spark, made(spark, [(1, f"Before. {item} After."), (2, CLEAN)]), sf0001))] == [2]


def test_no_documents(spark, sf0001):
    docs = made(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0, name
