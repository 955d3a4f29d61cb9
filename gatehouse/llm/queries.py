"""Ready-made jobs over a folder of corpus tables (`<folder>/documents.parquet` and its neighbours).

Each takes (spark, data_dir), applies one operator to its whole table and returns the full result. Texts and token lists
are given as digests where the result is meant for comparison.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import bpe, decontamination, exact, language_model, licenses, ngram_join, private_data, resampling, toxicity, urls, vectors, whitening

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXIC_FROM = 0.3
#: Default key of surrogates; a deployment passes its own secret.
SURROGATE_KEY = "gatehouse"

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level BPE definition in a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document, by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: held_out rows were not learned from; predicted is 1 from a score of 0.3."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(False))
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    lexicon = toxicity.learn_lexicon(docs.join(labels, "doc_id"))
    found = docs.select("doc_id", toxicity.toxic_terms(lexicon, "text").alias("found"))
    scored = found.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(lexicon, F.col("found")).alias("score"), F.col("found.hits").alias("hits"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "hits")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digest of the ids, digest of the decoded text."""
    definition = tokenizer_definition()
    encoded = bpe.with_token_ids(table(spark, data_dir, "documents").select("doc_id", "text"), definition).select("doc_id", "ids")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(definition, "ids"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the documents: one row per document and item."""
    return decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 85 % of their 4-word shingles."""
    return ngram_join.similar_classes(table(spark, data_dir, "documents"), words=4, percent=85)


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its private data replaced, and the types of what was found."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return private_data.with_surrogates(docs, private_data.distinct_key(docs, SURROGATE_KEY), found="found")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by the character models."""
    return urls.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.license_scan(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of those that are not held out."""
    held_out = F.coalesce(fold_of(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = language_model.score_documents(table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", language_model.perplexity(F.col("score"), F.col("n_tokens")).alias("perplexity"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vectors(table(spark, data_dir, "embeddings"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest doc_id."""
    return exact.exact_groups(table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first 16 whitened components. A deviation too large for a 64-bit integer is null."""
    whitened = whitening.whiten(table(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark's texts, the drawn 5 % of them ranked."""
    return resampling.draw_like_target(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
