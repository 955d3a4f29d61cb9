"""Exact copies of texts, grouped without moving a frequent text into one task.

Rows with equal text are first combined inside their input partition, then across partitions. A text that makes up a
noticeable share of all rows is combined in salted groups before their winners meet. Every step groups by digest and
full text, so that two texts with one digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.graph import cut_lineage

#: A text is frequent from one row in 10,000, and from 10,000 rows; so there are at most 10,000 frequent texts.
FREQUENT_SHARE, FREQUENT_ROWS = 10_000, 10_000


def _frequent_digests(rows: DataFrame, share: int, least: int) -> DataFrame:
    """Rows (digest, salts) of frequent digests; a frequent text gets one salt for every `least` rows or so."""
    counts = rows.groupBy("digest").count()
    total = rows.count()
    bound = max(least, -(-total // share))
    found = counts.where(F.col("count") >= bound).collect()
    return rows.sparkSession.createDataFrame([(r["digest"], -(-r["count"] // bound)) for r in found], rows.select("digest").schema.add("salts", "long"))


def exact_groups(docs: DataFrame, text: Column | str = "text", digest=lambda text: F.sha2(text, 256), share: int = FREQUENT_SHARE, least: int = FREQUENT_ROWS) -> DataFrame:
    """Rows (doc_id, keep_id, group_size, kept, digest): every document with the one that stays of those with its text.

    The largest doc_id of a group stays. A null text counts as empty, and empty texts are equal to each other. Each row
    of a repeated doc_id is returned and counted; rows without a doc_id are left out. Other columns are not read.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", text.alias("text")).withColumn("digest", digest(F.col("text")))
    frequent = _frequent_digests(rows, share, least)

    # One salt per input partition, so that its copies are combined before they travel.
    salt = F.coalesce(F.pmod(F.xxhash64("partition"), "salts"), F.lit(-1))
    marked = rows.withColumn("partition", F.spark_partition_id()).join(F.broadcast(frequent), "digest", "left")
    merged = marked.groupBy("digest", "text", salt.alias("salt")).agg(F.max("doc_id").alias("keep_id"), F.collect_list("doc_id").alias("members"))
    merged = cut_lineage(merged.select("digest", F.when(F.col("salt") >= 0, F.col("text")).alias("text"), "keep_id", "members", F.monotonically_increasing_id().alias("part")))

    # Salted groups number at most twice the frequent texts, so what their winners decide can be broadcast.
    winners = merged.where("text IS NOT NULL").groupBy("digest", "text").agg(F.max("keep_id").alias("best"), F.sum(F.size("members")).alias("size"), F.collect_list("part").alias("parts"))
    decided = winners.select(F.explode("parts").alias("part"), "best", "size")
    groups = merged.join(F.broadcast(decided), "part", "left")
    groups = groups.select("digest", F.coalesce("best", "keep_id").alias("keep_id"), F.coalesce("size", F.size("members")).cast("long").alias("group_size"), F.explode("members").alias("doc_id"))
    return groups.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")
