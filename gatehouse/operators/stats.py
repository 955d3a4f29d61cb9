"""Statistics for audit and monitoring: row counts, latency, file sizes, load failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIB = 1048576.0


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` per table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _middle_values(rows: DataFrame, by: str, stats: DataFrame) -> DataFrame:
    """``(by, lower, upper)``: the two middle values of each group, null where the rows don't reach them.

    ``rows`` has the values ``__v`` and ``stats`` the middle ranks and the number of smaller rows left out.  Equal
    values are counted before their running sum is taken, so that ties never pile up.
    """
    so_far = Window.partitionBy(by).orderBy("__v")
    counted = rows.groupBy(by, "__v").agg(F.count(F.lit(1)).alias("__c")).withColumn("__upto", F.sum("__c").over(so_far))
    reached = F.col("__below") + F.col("__upto")
    return counted.join(stats, by).groupBy(by).agg(
        F.min(F.when((reached >= F.col("__k1")) & (F.col("__below") < F.col("__k1")), F.col("__v"))).alias("lower"),
        F.min(F.when(reached >= F.col("__k2"), F.col("__v"))).alias("upper"))


def exact_median(df: DataFrame, value: str, by: str, accuracy: int = 10000) -> DataFrame:
    """``(by, median)``: the exact median of non-null ``value`` per group, without one task per group.

    Approximate quantiles at 0.5 +- 2/accuracy bracket the middle rank; rows
    below the bracket are only counted and the values inside it (about
    4/accuracy of the group) are counted and summed up in order.  An even
    count averages the two middle values.  A group whose bracket misses the
    middle (possible only if the sketch's error bound is exceeded) is
    summed up over all its distinct values instead.
    """
    v = F.col(value)
    lo_q, hi_q = max(0.0, 0.5 - 2.0 / accuracy), min(1.0, 0.5 + 2.0 / accuracy)
    bounds = (df.where(v.isNotNull()).groupBy(by)
              .agg(F.count(v).alias("__n"), F.percentile_approx(v, [lo_q, hi_q], accuracy).alias("__b"))
              .select(by, F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"),
                      (F.floor((F.col("__n") - 1) / 2) + 1).alias("__k1"), (F.floor(F.col("__n") / 2) + 1).alias("__k2")))
    rows = df.where(v.isNotNull()).select(by, v.alias("__v")).join(bounds, by)
    ranks = rows.groupBy(by, "__k1", "__k2").agg(F.count_if(F.col("__v") < F.col("__lo")).alias("__below"))
    found = _middle_values(rows.where(F.col("__v").between(F.col("__lo"), F.col("__hi"))).select(by, "__v"), by, ranks)
    good = found.where(F.col("lower").isNotNull() & F.col("upper").isNotNull())
    missed = rows.select(by, "__v").join(good, by, "left_anti")
    return good.unionByName(_middle_values(missed, by, ranks.withColumn("__below", F.lit(0)))).select(
        by, ((F.col("lower") + F.col("upper")) / 2).alias("median"))


def latency_stats(pages: DataFrame, by: str = "feed") -> DataFrame:
    """Per group: requests, min / exact median / mean / max latency in ms, and total seconds."""
    ms = (F.col("elapsed_s") * 1000.0).alias("ms")
    base = pages.select(by, "elapsed_s", ms)
    totals = base.groupBy(by).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ms").alias("min_ms"),
        F.avg("ms").alias("mean_ms"),
        F.max("ms").alias("max_ms"),
        F.sum("elapsed_s").alias("total_s"),
    )
    med = exact_median(base, "ms", by).withColumnRenamed("median", "median_ms")
    return totals.join(med, by, "left").select(by, "requests", "min_ms", "median_ms", "mean_ms", "max_ms",
                                               "total_s")


def latency_percentiles(pages: DataFrame, by: str = "feed", accuracy: int = 10000) -> DataFrame:
    """Per group: exact request count and sketch-based p50, p95, p99 latency in ms.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a hot feed costs memory proportional to ``accuracy``, not
    to its row count; rank error is at most ``1 / accuracy`` of the count.
    """
    ms = F.col("elapsed_s") * 1000.0
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    return (pages.groupBy(by).agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
            .select(by, "requests", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


def folder_stats(files: DataFrame, by: str = "top_level_directory", size: str = "size_bytes") -> DataFrame:
    """File count and total MiB (rounded half-even to 2 places) per group."""
    return files.groupBy(by).agg(
        F.count(F.lit(1)).alias("num_files"),
        F.bround(F.sum(size) / F.lit(MIB), 2).alias("total_file_size_mb"),
    )


def failure_summary(results: DataFrame, samples: int = 5) -> DataFrame:
    """Per load job: failed and unprocessed counts, distinct error texts, first ``samples`` ids.

    The sample rows come from a ``row_number() <= n`` filter, which Spark
    turns into a per-partition group limit before the shuffle, so a large
    job never sends all its rows to one task.
    """
    counts = results.groupBy("job_id").agg(
        F.count_if(F.col("result_state") == "failed").alias("failed"),
        F.count_if(F.col("result_state") == "unprocessed").alias("unprocessed"),
        F.sort_array(F.collect_set("error")).alias("reasons"),
    )
    order = [F.col("external_id").asc_nulls_first(), F.col("email").asc_nulls_first(),
             F.col("part_no").asc_nulls_first()]
    w = Window.partitionBy("job_id").orderBy(*order)
    first = (results.select("job_id", "external_id", "email", "part_no")
             .withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= samples)
             .groupBy("job_id")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("rn", "external_id"))),
                              lambda x: x["external_id"]).alias("samples")))
    return counts.join(first, "job_id").select("job_id", "failed", "unprocessed", "reasons", "samples")
