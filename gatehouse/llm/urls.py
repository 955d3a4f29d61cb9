"""URL filter: host and path rules first, then the ratio of two character models, of accepted and of rejected URLs.

The models are variable-order Markov chains: the probability of a character mixes those after its last four, three, two,
one and no characters, each weighted by how often that context was seen. Their counts lie in tables of a fixed size, by
hash. The log-likelihood difference per character is held against a threshold from URLs the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.words import mix

ORDER, CELLS, STRENGTH = 4, 1 << 17, 4.0


class UrlModel(NamedTuple):
    """Counts of characters in context and of contexts, each for rejected (0) and accepted (1) URLs, and the threshold."""

    pairs: np.ndarray
    contexts: np.ndarray
    threshold: float


def host(url: Column) -> Column:
    """Host in lower case: after the first :// up to /, ? or #; empty without one."""
    found = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """Path: from the end of the host up to ? or #; empty without a host."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule `host/path` that fits: its host or a subdomain, and a path that starts with the rule's."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table cells of each character in each context length, of the contexts, and the text index of each character."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    lengths = np.array([len(r) for r in raw], np.int64)
    owner = np.repeat(np.arange(len(raw)), lengths)
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    at = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    context, pairs, contexts = np.zeros(len(data), np.uint64), [], []
    for order in range(ORDER + 1):
        if order:
            before = np.zeros(len(data), np.uint64)
            before[order:] = data[:-order] + np.uint64(1)
            context = mix(context * np.uint64(257) + np.where(at >= order, before, 0).astype(np.uint64))
        place = mix(context + np.uint64(order))
        contexts.append(place % np.uint64(CELLS))
        pairs.append(mix(place ^ (data + np.uint64(1))) % np.uint64(CELLS))
    return np.stack(pairs).astype(np.int64), np.stack(contexts).astype(np.int64), owner


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(4 * CELLS, np.int64)
    for batch in batches:
        for accepted in (0, 1):
            chosen = batch.filter(pa.array(batch["accepted"].to_numpy(zero_copy_only=False) == accepted))
            pairs, contexts, _ = _cells(chosen["url"])
            for kind, cells in enumerate((pairs, contexts)):
                part = slice((2 * kind + accepted) * CELLS, (2 * kind + accepted + 1) * CELLS)
                total[part] += np.bincount(cells.ravel(), minlength=CELLS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])


def _likelihoods(pairs: np.ndarray, contexts: np.ndarray, model: UrlModel, side: int) -> np.ndarray:
    chance = np.full(pairs.shape[1], 1 / 256)
    for order in range(ORDER + 1):
        chance = (model.pairs[side][pairs[order]] + STRENGTH * chance) / (model.contexts[side][contexts[order]] + STRENGTH)
    return np.log(chance)


def likelihood_difference(model: UrlModel, url: Column | str) -> Column:
    """Log-likelihood of a URL as an accepted one less that as a rejected one, per character; 0 for null and empty."""

    @F.arrow_udf("double")
    def difference(urls: pa.Array) -> pa.Array:
        pairs, contexts, owner = _cells(urls)
        by_char = _likelihoods(pairs, contexts, model, 1) - _likelihoods(pairs, contexts, model, 0)
        n = len(urls)
        return pa.array(np.bincount(owner, by_char, n) / np.maximum(1, np.bincount(owner, minlength=n)))

    return difference(url)


def learn_urls(labelled: DataFrame) -> UrlModel:
    """Models from rows (url, accepted boolean). A fifth of the URLs, by hash, only sets the threshold: where both sides
    are as many of their own standard deviations away from their mean. Without either side it is 0."""
    labelled = labelled.select("url", F.col("accepted").cast("int").alias("accepted")).where("url IS NOT NULL AND accepted IS NOT NULL")
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = labelled.where(~held).mapInArrow(_counts, "cell long, n long").groupBy("cell").agg(F.sum("n")).toArrow()
    table = np.zeros(4 * CELLS)
    table[counts[0].to_numpy()] = counts[1].to_numpy()
    table = table.reshape(4, CELLS)
    model = UrlModel(table[:2], table[2:], 0.0)
    scored = labelled.where(held).withColumn("d", likelihood_difference(model, "url"))
    sides = {r.accepted: (r.m, (r.s or 0) + 1e-6) for r in scored.groupBy("accepted").agg(F.avg("d").alias("m"), F.stddev("d").alias("s")).collect()}
    if len(sides) < 2:
        return model
    (low, a), (high, b) = sides[0], sides[1]
    return model._replace(threshold=(low * b + high * a) / (a + b))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The pages with host, path, rule, verdict (allow or block) and score, which replace columns of these names.

    `rules` gives each `host/path` its verdict. URLs that a rule decides teach the models, which decide the others; a null
    or empty url scores 0.
    """
    parts = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    ruled = ruled.withColumn("verdict", verdict)
    model = learn_urls(ruled.where("rule IS NOT NULL").select("url", (F.col("verdict") == "allow").alias("accepted")))
    scored = ruled.withColumn("score", likelihood_difference(model, "url"))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") >= model.threshold, "allow").otherwise("block")))
