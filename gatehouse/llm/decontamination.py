"""Benchmark passages in documents: SimHash of item-sized windows, Hamming blocks, exact weighted-shingle similarity.

Only windows that could reach the similarity are fingerprinted: the weight of their shingles that occur in no item at
all bounds it from above. A fingerprint of 64 bits lies in eight blocks; two that differ in at most 23 bits differ in
at most two bits of some block, so that the block tables find every item within that radius. What they find is decided
by the similarity of the shingle sets: the item's shingles weigh by their rarity among all items, others as the rarest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.words import ASCII_NON_ALNUM, hash_words, mix, shingle_hashes, text_chunks
from gatehouse.operators.tables import materialize

BLOCKS, BLOCK_RADIUS = 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Text of benchmark items that one index holds; a larger benchmark is searched part by part.
INDEX_BYTES = 16 << 20
PASSAGES = "array<struct<item_id:long,start_word:int,n_words:int,similarity:double>>"

_NEAR = np.array([m for m in range(256) if m.bit_count() <= BLOCK_RADIUS])
_BITS = np.arange(64, dtype=np.uint64)


class ItemIndex(NamedTuple):
    """Items of one shingle length: their shingles with weights, window sizes, fingerprints and block tables."""

    words: int
    shingles: np.ndarray
    weights: np.ndarray
    unknown: int
    ids: np.ndarray
    sets: list[np.ndarray]
    sizes: np.ndarray
    prints: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    filter: np.ndarray


def _signed(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row of 64 votes for each shingle: its weight for set bits, minus its weight for others."""
    bits = (mix(hashes)[:, None] >> _BITS) & np.uint64(1)
    return np.where(bits == 1, weights[:, None], -weights[:, None])


def _fingerprint(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


def _block_keys(size_class: np.ndarray, prints: np.ndarray, block: int) -> np.ndarray:
    value = (prints >> np.uint64(8 * block)) & np.uint64(255)
    return (size_class.astype(np.int64) * BLOCKS + block) * 256 + value.astype(np.int64)


def _shingled(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Items by the length of their shingles, `words` or all that they have: length, items and the shingles of each."""
    hashed = hash_words(texts, ASCII_NON_ALNUM)
    counts = np.diff(hashed.bounds)
    for k in sorted({min(words, int(c)) for c in counts if c}):
        chosen = np.flatnonzero((counts >= words) if k == words else (counts == k))
        hashes, owner = shingle_hashes(hashed, k)
        order = np.argsort(owner, kind="stable")
        low, high = (np.searchsorted(owner[order], chosen, side=side) for side in ("left", "right"))
        yield k, chosen, [hashes[order[a:b]] for a, b in zip(low.tolist(), high.tolist())]


def _item_shingles(words: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                parts = chunk["part"].to_numpy(zero_copy_only=False)
                for k, chosen, runs in _shingled(chunk["text"], words):
                    sets = [np.unique(r) for r in runs]
                    lengths = [len(x) for x in sets]
                    first = np.zeros(sum(lengths), np.int64)
                    first[np.cumsum(lengths) - lengths] = 1
                    cells = np.full(len(first), k), np.concatenate(sets).view(np.int64), np.repeat(parts[chosen], lengths), first
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in cells], ["k", "shingle", "part", "first"])

    return shingles


def build_index(ids: pa.Array, texts: pa.Array, words: int = 5, counted: dict[int, tuple[int, np.ndarray, np.ndarray]] | None = None) -> list[ItemIndex]:
    """Indexes of benchmark items; items of fewer than `words` words are one shingle of their own length.

    Rare shingles weigh more. If the items are part of a larger benchmark, `counted` gives for each length of shingles the
    benchmark's number of items, the shingles of these items in order, and how many of all items have each.
    """
    ids = ids.to_numpy(zero_copy_only=False)
    out = []
    for k, chosen, runs in _shingled(texts, words):
        sets = [np.unique(r) for r in runs]
        shingles, documents = np.unique(np.concatenate(sets), return_counts=True)
        n_items = len(chosen)
        if counted is not None:
            n_items, shingles, documents = counted[k]
        rarity = lambda n: np.rint(16 * np.log1p(n_items / n)).astype(np.int64)
        weights, sizes = rarity(documents), np.array([len(r) for r in runs])
        prints = np.concatenate([_fingerprint(_signed(r, weights[np.searchsorted(shingles, r)]).sum(0, keepdims=True)) for r in runs])
        keys = np.concatenate([_block_keys(sizes, prints, b)[:, None] ^ _NEAR for b in range(BLOCKS)])
        items = np.tile(np.repeat(np.arange(len(chosen)), len(_NEAR)), BLOCKS)
        order = np.argsort(keys.ravel(), kind="stable")
        known = np.zeros(1 << 16, bool)
        known[shingles & np.uint64(0xFFFF)] = True
        out.append(ItemIndex(k, shingles, weights, int(rarity(1)), ids[chosen], sets, sizes, prints, keys.ravel()[order], items[order], known))
    return out


def _lookup(index: ItemIndex, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each shingle, and whether an item has it."""
    weights, known = np.full(len(hashes), index.unknown), np.zeros(len(hashes), bool)
    maybe = np.flatnonzero(index.filter[hashes & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(index.shingles, hashes[maybe]), len(index.shingles) - 1)
    same = index.shingles[at] == hashes[maybe]
    known[maybe[same]] = True
    weights[maybe[same]] = index.weights[at[same]]
    return weights, known


def _windows(index: ItemIndex, owner: np.ndarray, weights: np.ndarray, known: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Start, end and size of the windows that may reach the similarity; each begins with a shingle of some item."""
    starts = np.flatnonzero(known)
    total, shared = (np.concatenate([[0], np.cumsum(w)]) for w in (weights, weights * known))
    text_end = np.searchsorted(owner, owner[starts], side="right") if len(starts) else starts
    found = []
    for size in np.unique(index.sizes):
        ends = np.minimum(starts + size, text_end)
        good = shared[ends] - shared[starts] >= least * (total[ends] - total[starts])
        good &= ends - starts >= least * size * index.weights.min() / index.unknown
        found.append((starts[good], ends[good], np.full(good.sum(), size)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(index: ItemIndex, texts: pa.Array, least: float) -> list[tuple[int, int, int, int, float]]:
    """The best window for each text and item: text, item id, first word, words, similarity."""
    hashes, owner = shingle_hashes(hash_words(texts, ASCII_NON_ALNUM), index.words)
    if not len(hashes):
        return []
    if (owner[1:] < owner[:-1]).any():
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    touched = np.zeros(len(texts), bool)
    touched[owner[_lookup(index, hashes)[1]]] = True
    within = touched[owner]
    hashes, owner = hashes[within], owner[within]
    weights, known = _lookup(index, hashes)
    starts, ends, sizes = _windows(index, owner, weights, known, least)
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for part in range(0, len(starts), 20_000):
        s, e, n = (x[part : part + 20_000] for x in (starts, ends, sizes))
        cover = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(cover, s, 1)
        np.add.at(cover, e, -1)
        inside = np.flatnonzero(np.cumsum(cover[:-1]))
        votes = np.zeros((len(inside) + 1, 64), np.int64)
        np.cumsum(_signed(hashes[inside], weights[inside]), axis=0, out=votes[1:])
        first = np.searchsorted(inside, s)
        prints = _fingerprint(votes[first + e - s] - votes[first])
        pairs = []
        for block in range(BLOCKS):
            keys = _block_keys(n, prints, block)
            low, high = np.searchsorted(index.keys, keys), np.searchsorted(index.keys, keys, side="right")
            spans = high - low
            window = np.repeat(np.arange(len(s)), spans)
            entry = np.repeat(low - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            pairs.append(window * len(index.ids) + index.items[entry])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(index.ids))
        apart = np.bitwise_count(prints[window] ^ index.prints[item])
        nearest_first = np.argsort(apart, kind="stable")[: np.count_nonzero(apart <= RADIUS)]
        for w, i in zip(window[nearest_first].tolist(), item[nearest_first].tolist()):
            if best.get((int(owner[s[w]]), i), (0,))[0] == 1:
                continue
            here, want = np.unique(hashes[s[w] : e[w]]), index.sets[i]
            both = np.intersect1d(here, want, assume_unique=True)
            shared, whole = (int(_lookup(index, x)[0].sum()) for x in (both, want))
            similarity = shared / (whole + index.unknown * (len(here) - len(both)))
            key = int(owner[s[w]]), i
            if similarity >= least and (key not in best or similarity > best[key][0]):
                best[key] = similarity, int(s[w]), int(e[w] - s[w])
    begins = np.searchsorted(owner, np.arange(len(texts)))
    return [(t, int(index.ids[i]), at - int(begins[t]), n + index.words - 1, round(similarity, 6)) for (t, i), (similarity, at, n) in sorted(best.items())]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, words: int = 5, text: Column | str = "text") -> Column:
    """Column of the passages of `benchmark` (item_id, text) in each whole text: item_id, start_word, n_words, similarity.

    A document is compared with the items in windows of the items' own length; case, punctuation and spacing don't count.
    Null and empty texts, and items without words, give no passage. Repeated items are each reported.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL AND item_id IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, context = math.ceil(size / INDEX_BYTES), docs.sparkSession.sparkContext
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts)))
    counts = _shingle_counts(items, words) if parts > 1 else None
    found = [F.array().cast(PASSAGES)]
    for part in range(parts):
        rows = items.where(F.col("part") == part).toArrow().combine_chunks()
        if rows.num_rows:
            columns = [pa.concat_arrays(rows[c].chunks) for c in ("item_id", "text")]
            index = build_index(*columns, words, counts and counts(part))
            found.append(_passages_in(context.broadcast(index), least)(text))
    return F.concat(*found)


def _shingle_counts(items: DataFrame, words: int):
    """For a part of the benchmark, the shingles of its items with their counts over the whole benchmark."""
    rows = items.select("part", "text").mapInArrow(_item_shingles(words), "k long, shingle long, part long, first long")
    rows = materialize(rows.groupBy("k", "shingle").agg(F.count("*").alias("n"), F.sum("first").alias("items"), F.collect_set("part").alias("parts")), "shingles")
    totals = {r.k: r.n for r in rows.groupBy("k").agg(F.sum("items").alias("n")).collect()}

    def counts(part: int) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
        own = rows.where(F.array_contains("parts", F.lit(part).cast("long"))).select("k", "shingle", "n").toArrow()
        k, shingles, n = own["k"].to_numpy(), own["shingle"].to_numpy().view(np.uint64), own["n"].to_numpy()
        out = {}
        for length in np.unique(k).tolist():
            at = np.flatnonzero(k == length)
            at = at[np.argsort(shingles[at])]
            out[length] = totals[length], shingles[at], n[at]
        return out

    return counts


def _passages_in(indexes, least: float):
    @F.arrow_udf(PASSAGES)
    def passages(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in text_chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            found = [[] for _ in range(len(chunk))]
            for index in indexes.value:
                for at, item, start, n, similarity in _search(index, chunk["text"], least):
                    found[at].append({"item_id": item, "start_word": start, "n_words": n, "similarity": similarity})
            out += found
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())]))
        return pa.array(out, kind)

    return passages


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, words: int = 5) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, start_word, n_words, similarity."""
    return docs.select("doc_id", F.inline(benchmark_passages(docs, benchmark, least, words)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, words: int = 5) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    return docs.where(F.size(benchmark_passages(docs, benchmark, least, words)) == 0)
