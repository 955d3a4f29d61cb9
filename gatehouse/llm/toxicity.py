"""Toxicity: a weighted lexicon matched by Aho-Corasick on folded text, normalised by length, with exception phrases.

Folding undoes the usual disguises: look-alike letters of other scripts, digits and signs used as letters, capitals.
Terms are beginnings of words, so that inflected forms count. Their weights are log odds learned from labelled
documents; a logistic curve, fitted on labelled documents that the lexicon has not seen, turns total weight and
weight per word into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.words import give_back_memory

#: Letters of other scripts that look like Latin ones, each with its Latin letter.
HOMOGLYPHS = {"а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
              "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
              "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g"}
#: Digits and signs written for letters. The letter l is folded to i, since 1 stands for either.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i"}
#: Terms known without any labels, and phrases in which they are harmless.
BASE_TERMS = ("idiot", "moron", "stupid", "pathetic", "worthless", "disgusting", "loser", "scum")
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "class clown", "loser bracket", "losers bracket", "pond scum", "soap scum")
SHORTEST, LONGEST = 4, 10

_BYTES = bytearray(range(256))
for _c in range(128):
    _folded = SUBSTITUTES.get(chr(_c).lower(), chr(_c).lower())
    _BYTES[_c] = ord(_folded) if _folded.isalpha() else 32
_BYTES = bytes(_BYTES)
_OTHER_SCRIPTS = regex.compile("[ıɑɡͰ-ԯ​-‏­⁠ﬀ-ﬆ！-～\U0001d400-\U0001d7ff]")
_INVISIBLE = regex.compile("[­​-‏⁠]")


class Lexicon(NamedTuple):
    """Folded terms with weights, and the logistic curve over (log total weight, log weight per 100 words)."""

    weights: dict[str, float]
    bias: float
    total: float
    density: float


def fold(text: str) -> str:
    """The text with disguises undone: lower-case words with single meanings, spaces for everything that is no letter."""
    if _OTHER_SCRIPTS.search(text):
        import unicodedata

        text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text)).lower().translate(str.maketrans(HOMOGLYPHS))
    return " " + text.encode("utf-8", "replace").translate(_BYTES).decode()


def _word_beginnings(text: str) -> set[str]:
    words = set(fold(text).split())
    return {w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}


@lru_cache(maxsize=4)
def _automaton(terms: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(" " + term, (len(term), weight))
    for phrase in EXCEPTIONS:
        found.add_word(fold(phrase), (len(phrase), None))
    found.make_automaton()
    return found


def matched_weight(text: str, automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Total weight of the terms in a folded text, the longest at each word, and their number; exception phrases don't count."""
    best: dict[int, tuple[int, float]] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(text):
        start = end - length
        if weight is None:
            spared.append((start, end))
        elif start not in best or best[start][0] < length:
            best[start] = length, weight
    kept = [w for at, (_, w) in best.items() if not any(a <= at <= b for a, b in spared)]
    return math.fsum(kept), len(kept)


def _features(texts: pa.Array, terms: tuple[tuple[str, float], ...]) -> pa.StructArray:
    automaton, weights, hits, words = _automaton(terms), [], [], []
    for text in texts:
        folded = fold(text.as_py() or "")
        weight, n = matched_weight(folded, automaton)
        weights.append(weight)
        hits.append(n)
        words.append(len(folded.split()))
    return pa.StructArray.from_arrays([pa.array(weights, pa.float64()), pa.array(hits, pa.int32()), pa.array(words, pa.int32())], ["weight", "hits", "words"])


def toxic_terms(lexicon: Lexicon, text: Column | str) -> Column:
    """struct(weight, hits, words) of a text column: what the lexicon finds in each whole text."""
    terms = tuple(sorted(lexicon.weights.items()))

    @F.arrow_udf("struct<weight:double,hits:int,words:int>")
    def found(texts: pa.Array) -> pa.Array:
        return _features(texts, terms)

    return found(text)


def toxicity(lexicon: Lexicon, found: Column) -> Column:
    """Score from 0 to 1 of a struct made by `toxic_terms`."""
    weight, words = found["weight"], found["words"]
    logit = F.lit(lexicon.bias) + lexicon.total * F.log1p(weight) + lexicon.density * F.log1p(weight * 100 / (words + 20))
    return 1 / (1 + F.exp(-logit))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of other documents with each word beginning."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            side = 1 if toxic.as_py() else 0
            for term in _word_beginnings(text.as_py() or ""):
                counts.setdefault(term, [0, 0])[side] += 1
            if len(counts) > 300_000:
                yield _count_batch(counts)
                counts = {}
    yield _count_batch(counts)
    del counts
    give_back_memory()


def _count_batch(counts: dict[str, list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"term": pa.array(counts, pa.string()), "clean": pa.array([c[0] for c in counts.values()], pa.int64()),
                                       "toxic": pa.array([c[1] for c in counts.values()], pa.int64())})


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression with an unpenalised first column, by Newton steps."""
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_lexicon(labelled: DataFrame, sample_rows: int = 12_000, least_log_odds: float = 2.5, least_documents: int = 4) -> Lexicon:
    """Learn terms and score curve from labelled documents with columns doc_id, text and toxic (0 or 1).

    At most `sample_rows` documents are used, spread evenly by a hash of doc_id; rows without a label or text are left
    out. Two thirds teach the terms, the rest the curve. A term stands in `least_documents` toxic documents and in 1.5% of
    them. Without toxic examples the built-in terms stand alone.
    """
    labelled = labelled.select("doc_id", "text", "toxic").where("toxic IS NOT NULL AND text IS NOT NULL")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    rows = labelled.count()
    sample = labelled.where(place < math.ceil(1e6 * min(1.0, sample_rows / max(1, rows))))
    teaches = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0
    sizes = dict(sample.where(teaches).groupBy("toxic").count().collect())
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    counts = sample.where(teaches).select("text", "toxic").mapInArrow(_term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    found = counts.where(F.col("t") >= max(least_documents, math.ceil(0.015 * toxic))).withColumn("odds", odds).where(F.col("odds") >= least_log_odds).collect()
    weights = {fold(t).strip(): 3.0 for t in BASE_TERMS}
    support = {r.term: r.t for r in found}
    for r in sorted(found, key=lambda r: len(r.term)):
        if not any(support.get(r.term[:n], 0) and r.term[:n] in weights and r.odds < weights[r.term[:n]] + 0.7 for n in range(SHORTEST, len(r.term))):
            weights[r.term] = r.odds
    lexicon = Lexicon(weights, -4.0, 1.0, 1.0)
    told = sample.where(~teaches).select(toxic_terms(lexicon, "text").alias("f"), "toxic").select("f.*", "toxic").toPandas()
    if told.toxic.sum() < 5 or told.toxic.sum() == len(told):
        return lexicon
    x = np.column_stack([np.ones(len(told)), np.log1p(told.weight), np.log1p(told.weight * 100 / (told.words + 20))])
    return Lexicon(weights, *map(float, _fit_logistic(x, told.toxic.to_numpy(float))))
