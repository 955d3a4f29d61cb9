"""From raw documents to training tokens: toxic documents, near copies and benchmark leaks go, private data is replaced.

Null and empty texts pass every stage as they are. Rows that repeat a doc_id are judged each on their own, but the
near-copies stage keeps them together: their document stays or goes. Columns other than doc_id and text are passed on.

Each stage is a function of (spark, docs, data_dir). `run` writes each result as Parquet under the session's shared
folder and reads it back as the next stage's documents, so that a lost executor never reaches back over a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import bpe, decontamination, ngram_join, private_data, toxicity
from gatehouse.llm.queries import SURROGATE_KEY, TOXIC_FROM, table, tokenizer_definition
from gatehouse.operators.tables import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3, by a lexicon learned from the labelled ones."""
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))
    found = docs.select(F.struct("*").alias("doc"), toxicity.toxic_terms(lexicon, "text").alias("found"))
    return found.where(toxicity.toxicity(lexicon, F.col("found")) < TOXIC_FROM).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class that shares 80 % of its 5-word shingles."""
    return ngram_join.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their private data replaced by surrogates."""
    return private_data.with_surrogates(docs, private_data.distinct_key(docs, SURROGATE_KEY))


def add_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids, and whether these decode to the same text."""
    return bpe.with_token_ids(docs, tokenizer_definition(), decodes="decodes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("private data", replace_private_data),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last result."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
