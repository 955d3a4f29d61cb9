"""Target-distribution importance resampling: draw the documents whose word runs look most like a target corpus.

Texts become runs of one to three words, counted in hashed buckets. A bucket that is commoner in the target than in the
documents adds to a document's weight, a rarer one takes away. Gumbel noise, fixed by the document's id, turns the
highest weights into a draw without replacement in proportion to them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.words import ASCII_NON_ALNUM, text_chunks
from gatehouse.operators.batches import sorted_positions
from gatehouse.operators.tables import materialize

BUCKETS, LONGEST_RUN = 10_000, 3

_CLEAN = bytes(32 if ASCII_NON_ALNUM[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Texts drawn as letters, spaces between words and line feeds between texts: what a run may cross is then one character.
_SHAPE = bytes(b if b in b" \n" else ord("a") for b in range(256))
_RUNS = regex.compile(r"(?<!a)a+(?: a+){0,%d}(?!a)" % (LONGEST_RUN - 1))
_CRC_STEP = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)
_LONG_SPAN = 96


def checksums(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of the data: short spans byte by byte side by side, long ones on their own."""
    order = np.argsort(starts - ends, kind="stable")
    at, sizes = starts[order], (ends - starts)[order]
    n_long = int(np.searchsorted(-sizes, -_LONG_SPAN))
    out = np.full(len(at), 0xFFFFFFFF, np.uint32)
    values = np.frombuffer(data, np.uint8)
    short_at, short_sizes = at[n_long:], sizes[n_long:]
    state = out[n_long:]
    for i, n in enumerate(np.searchsorted(-short_sizes, -np.arange(1, _LONG_SPAN + 1), side="right").tolist()):
        if not n:
            break
        state[:n] = _CRC_STEP[(state[:n] ^ values[short_at[:n] + i]) & 0xFF] ^ (state[:n] >> np.uint32(8))
    np.invert(state, out=state)
    out[:n_long] = [zlib.crc32(data[a : a + n]) for a, n in zip(at[:n_long].tolist(), sizes[:n_long].tolist())]
    back = np.empty_like(out)
    back[order] = out
    return back


def run_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of words, text after text, with each text's number of runs and of words."""
    clean = [b" ".join(text.translate(_CLEAN).split()) for text in texts]
    data = b"\n".join(filter(None, clean))
    found = _RUNS.finditer(data.translate(_SHAPE).decode(), overlapped=True, concurrent=False)
    starts, longest = np.fromiter(chain.from_iterable(m.span() for m in found), np.int64).reshape(-1, 2).T
    word_ends = np.append(starts[1:] - 1, len(data)) if len(starts) else starts
    # The runs that start at a word are the beginnings of the longest one there.
    ends = np.full((len(starts), LONGEST_RUN), len(data) + 1)
    for k in range(LONGEST_RUN):
        ends[: len(starts) - k, k] = word_ends[k:]
    real = ends <= longest[:, None]
    runs = checksums(data, np.broadcast_to(starts[:, None], ends.shape)[real], ends[real]) % BUCKETS
    first = np.cumsum([0] + [len(c) + 1 if c else 0 for c in clean])
    words = np.searchsorted(starts, first)
    n_runs = np.concatenate([[0], np.cumsum(real.sum(1))])[words]
    return runs.astype("<u2"), np.diff(n_runs), np.diff(words)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch, "text"):
            runs, n_runs, n_words = run_buckets(chunk["text"].fill_null("").cast(pa.binary()).to_pylist())
            offsets = np.concatenate([[0], np.cumsum(n_runs * 2)]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(chunk), [None, pa.py_buffer(offsets), pa.py_buffer(runs)])
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(n_words.astype(np.int64)), packed], ["doc_id", "n_words", "runs"])


def _packed(column: pa.Array) -> np.ndarray:
    """All buckets of a column, row after row."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", "<u2")[offsets[0] // 2 : offsets[-1] // 2]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        counts += np.bincount(_packed(batch["runs"]), minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts: one number a bucket, whatever the size of the corpus."""
    counts = np.zeros(BUCKETS)
    for bucket, n in features.select("runs").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    ratio = (target + 1) * (source.sum() + BUCKETS) / ((source + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.diff(np.frombuffer(batch["runs"].buffers()[1], np.int32)[batch["runs"].offset :][: len(batch) + 1]) // 2
            sums = np.concatenate([[0], np.cumsum(gains[_packed(batch["runs"])])])
            ends = np.cumsum(n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], pa.array(n.astype(np.int64)), pa.array(sums[ends] - sums[ends - n])],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rows (doc_id, n_features, weight, score, rank): every document, ranked from 1 if it is drawn, else with a null rank.

    `percent` of the documents with at least `least_words` words are drawn, rounded down. Null and empty texts have no
    features and weight 0. Rows without a doc_id are left out; each row of a repeated one counts. Of both tables only
    `text`, and `doc_id` of the documents, are read. An empty target makes rare runs weigh more than frequent ones.
    """
    schema = "doc_id long, n_words long, runs binary"
    features = materialize(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(_features, schema), "word-runs")
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(_features, schema)
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))

    weighed = features.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))

    enough = F.col("n_words") >= least_words
    placed = sorted_positions(scored, enough.desc(), F.desc("score"), F.asc("doc_id"), name="place")
    drawn = placed.where(enough).count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
