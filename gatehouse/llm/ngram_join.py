"""N-gram Jaccard join: documents whose shingle sets are similar, found by T-occurrence search, as connected classes.

Routing first, without losing a pair: the hash range of shingles is cut into more parts than two similar sets can
differ in, so that they agree on whole parts. Each document keeps the parts that say most, those with shingles that few
others have, and documents that agree on a kept part share a search group. Within a group
every document looks up its shingles in inverted lists; DivideSkip merges the short lists and probes the long ones only
for documents that can still reach the overlap. The exact similarity decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.graph import cut_lineage
from gatehouse.llm.words import distinct_by_text, give_back_memory, hash_words, mix, shingle_hashes, text_chunks
from gatehouse.operators.groups import connected_components

#: Documents and shingles that one search task holds, and documents of a larger group that all its tasks look up.
BLOCK, BLOCK_SHINGLES, PIVOTS = 1500, 1_000_000, 64
FILTER_BITS = 1 << 23
#: Shingles that one in so many documents has say little about a pair; they are counted over stretches of the input.
COMMON, REPEATED, STRETCH = 5000, 3, 4_000_000
#: Weight of a probe against a step of the merge, as in the DivideSkip paper.
PROBE_COST = 0.0085


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First set size of each class; sets of the given similarity lie in the same or in neighbouring classes."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def part_keys(hashes: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys and text indexes: two texts whose sets reach the similarity have a key in common.

    At each size class the hash range is cut into half as many parts again as two similar sets can differ in. Every set
    ranks its parts by what they hold, those with most shingles that are not `common` first, and leaves out as many of
    the last ones as it may: the best of the parts that two similar sets agree on is then a key of both.
    """
    sizes = np.diff(bounds)
    first = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(first, sizes, side="right") - 1
    mixed = mix(hashes)
    rare = np.ones(len(hashes), np.int64) if common is None else 1 - common.astype(np.int64)
    keys, owners = [], []
    for level in range(len(first) - 1):
        largest = int(first[level + 1] - 1)
        texts = np.flatnonzero((sizes > 0) & ((own == level) | (own == level + 1) & (percent * sizes <= 100 * largest)))
        if not len(texts):
            continue
        n = sizes[texts]
        other = np.where(own[texts] == level, 100 * n // percent, largest)
        kept = (n + other) * (100 - percent) // (100 + percent) + 1
        most = (largest + 100 * largest // percent) * (100 - percent) // (100 + percent) + 1
        parts = most + most // 2
        owner = np.repeat(np.arange(len(texts)), n)
        element = np.repeat(bounds[texts] - np.cumsum(n) + n, n) + np.arange(n.sum())
        part = ((hashes[element] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cell = owner * parts + part.astype(np.int64)
        begins = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        found = mix(np.add.reduceat(mixed[element], begins) ^ mix(np.uint64(level << 32) + part[begins]))
        held = np.minimum(np.diff(np.append(begins, len(cell))), 255)
        worth = np.minimum(np.add.reduceat(rare[element], begins), 255) << 8 | held
        text = owner[begins]
        order = np.argsort(text << 16 | 0xFFFF - worth, kind="stable")
        filled = np.bincount(text, minlength=len(texts))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(filled) - filled, filled)
        best = order[rank < kept[text[order]]]
        keys.append(found[best])
        owners.append(texts[text[best]])
        for t in np.flatnonzero(filled < kept).tolist():
            empty = np.setdiff1d(np.arange(parts), cell[begins[text == t]] - t * parts)[: kept[t] - filled[t]].astype(np.uint64)
            keys.append(mix(mix(np.uint64(level << 32) + empty) + np.uint64(1)))
            owners.append(np.full(len(empty), texts[t]))
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _shingle_sets(chunk: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_by_text(*shingle_hashes(hash_words(chunk["text"]), words), len(chunk))


def _routes(words: int, percent: int, common: Broadcast):
    """Rows (key, id, pivot): a route of a document, or, with a pivot, a candidate pair already met within the batch."""

    def routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for chunk in text_chunks(batch, "text"):
                hashes, bounds = _shingle_sets(chunk, words)
                key, owner = part_keys(hashes, bounds, percent, _marked(common.value, hashes & np.uint64(FILTER_BITS - 1)))
                keys.append(key)
                ids.append(chunk["doc_id"].to_numpy()[owner])
            key, doc = np.concatenate(keys).view(np.int64), np.concatenate(ids)
            order = np.lexsort((doc, key))
            key, doc = key[order], doc[order]
            begins = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
            pivot = doc[begins][np.cumsum(begins) - 1] if len(key) else doc
            pairs = np.unique(np.stack([doc[~begins], pivot[~begins]]), axis=1)
            yield _route_batch(key[begins], doc[begins], None)
            yield _route_batch(mix(pairs[0].view(np.uint64)).view(np.int64), pairs[0], pairs[1])

    return routes


def _route_batch(key: np.ndarray, doc: np.ndarray, pivot: np.ndarray | None) -> pa.RecordBatch:
    pivots = pa.nulls(len(doc), pa.int64()) if pivot is None else pa.array(pivot, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pivots], ["key", "id", "pivot"])


def candidate_groups(docs: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """Rows (id, component) of the documents that share a route with another; similar documents share a component."""
    routes = docs.select("doc_id", "text").mapInArrow(_routes(words, percent, common), "key long, id long, pivot long")
    least = F.min(F.when(F.col("pivot").isNull(), F.col("id"))).over(Window.partitionBy("key"))
    pairs = routes.select(F.col("id").alias("a"), F.coalesce("pivot", least).alias("b")).where("a != b")
    return connected_components(pairs)


def _bit_table(places: DataFrame) -> Broadcast:
    """A table of FILTER_BITS bits, whatever the rows, with those of the column `place` set."""
    words = places.select(F.shiftright("place", 5).alias("w"), F.expr("1L << int(place & 31)").alias("b")).groupBy("w").agg(F.bit_or("b"))
    table, rows = np.zeros(FILTER_BITS // 32, np.uint32), words.toArrow()
    table[rows[0].to_numpy()] = rows[1].to_numpy().astype(np.uint32)
    return places.sparkSession.sparkContext.broadcast(table)


def _marked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> places.dtype.type(5)] >> (places & places.dtype.type(31)).astype(np.uint32)) & np.uint32(1) == 1


def shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Rows (id, shingles) of every document whose doc_id is among `ids`, and of few others.

    Shingles are distinct, and packed as hashes of six bytes.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)).alias("place")
    held = _bit_table(ids.select(place("id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(held.value, batch["place"].to_numpy())))
            for chunk in text_chunks(batch, "text"):
                hashes, bounds = _shingle_sets(chunk, words)
                short = hashes.view(np.uint8).reshape(-1, 8)[:, :6]
                packed = [short[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(packed, pa.binary())], ["id", "shingles"])
        give_back_memory()

    return docs.select("doc_id", "text", place("doc_id")).mapInArrow(sets, "id long, shingles binary")


def _unpacked(shingles: bytes) -> np.ndarray:
    full = np.zeros((len(shingles) // 6, 8), np.uint8)
    full[:, :6] = np.frombuffer(shingles, np.uint8).reshape(-1, 6)
    return full.view(np.uint64)[:, 0]


def _prints(words: int):
    """Rows (id, n, print): number of a document's distinct shingles, and a hash of them all.

    With a null id, `print` is a shingle that n documents of a stretch of the input share.
    """
    names = ["id", "n", "print"]

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= REPEATED
        return pa.RecordBatch.from_arrays([pa.nulls(int(often.sum()), pa.int64()), pa.array(n[often]), pa.array(shingles[often].view(np.int64))], names)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for batch in batches:
            for chunk in text_chunks(batch, "text"):
                hashes, bounds = _shingle_sets(chunk, words)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(77)))])
                found = mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(np.diff(bounds), pa.int64()), pa.array(found)], names)
                held.append(hashes)
                if sum(map(len, held)) > STRETCH:
                    yield repeated(held)
                    held = [np.zeros(0, np.uint64)]
        yield repeated(held)

    return prints


def common_shingles(counted: DataFrame, documents: int) -> Broadcast:
    """Bits of the shingles that at least one in COMMON documents has; their number does not grow with the corpus."""
    often = counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") * COMMON >= documents)
    return _bit_table(often.select(F.pmod("print", F.lit(FILTER_BITS)).alias("place")))


def t_occurrence_links(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set that asks, the other sets with 100 * common >= percent * union, by DivideSkip."""
    sizes = np.array([len(s) for s in sets])
    tokens, lists = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    postings = owner[np.argsort(lists, kind="stable")]
    begins = np.concatenate([[0], np.cumsum(np.bincount(lists, minlength=len(tokens)))])
    ends_of = np.concatenate([[0], np.cumsum(sizes)])
    for q in np.flatnonzero(asks).tolist():
        own = lists[ends_of[q] : ends_of[q + 1]]
        lengths = begins[own + 1] - begins[own]
        needed = math.ceil(percent * len(own) / 100)
        n_long = int(needed / (PROBE_COST * math.log2(max(2, int(lengths.max()))) + 1))
        own = own[np.argsort(lengths, kind="stable")]
        short, long = own[: len(own) - min(n_long, needed - 1)], own[len(own) - min(n_long, needed - 1) :]
        merged = np.bincount(np.concatenate([postings[begins[i] : begins[i + 1]] for i in short.tolist()]), minlength=len(sets))
        hits = np.flatnonzero(merged >= needed - len(long))
        hits = hits[(hits != q) & (100 * sizes[hits] >= percent * sizes[q]) & (100 * sizes[q] >= percent * sizes[hits])]
        common = merged[hits]
        for i in long.tolist():
            if not len(hits):
                break
            found = postings[begins[i] : begins[i + 1]]
            at = np.minimum(np.searchsorted(found, hits), len(found) - 1)
            common = common + (found[at] == hits)
        yield q, hits[100 * common >= percent * (sizes[q] + sizes[hits] - common)]


def spanning_pairs(a: list[int], b: list[int]) -> pd.DataFrame:
    """The pairs without those that close a circle."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (y := above.get(x, x)) != x:
            above[x] = above.get(y, y)
            x = y
        return x

    kept = []
    for x, y in zip(a, b):
        p, q = root(x), root(y)
        if p != q:
            above[max(p, q)] = min(p, q)
            kept.append((x, y))
    return pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def _linked(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that link the documents of each group: rows (group, id, asks, shingles)."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.groupby("id", as_index=False).agg({"asks": "max", "shingles": "first"})
        ids, a, b = rows["id"].to_numpy(), [], []
        for q, hits in t_occurrence_links([_unpacked(s) for s in rows["shingles"]], rows["asks"].to_numpy(bool), percent):
            a += [int(ids[q])] * len(hits)
            b += ids[hits].tolist()
        return spanning_pairs(a, b)

    return groups.groupBy("group").applyInPandas(search, "a long, b long")


def similar_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles (its distinct word n-grams) and component_id.

    Two documents link when 100 * common >= percent * union over their distinct n-grams of `words` words; words are runs
    of non-space with A-Z lower-cased, and a text with fewer words is one n-gram. component_id is the smallest doc_id
    reached by links, the document itself included. Null, empty and blank texts have no n-gram and link with nothing;
    a null doc_id is left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    found = cut_lineage(docs.mapInArrow(_prints(words), "id long, n long, print long"))
    prints = found.where("id IS NOT NULL")
    common = common_shingles(found.where("id IS NULL"), prints.count())
    groups = cut_lineage(candidate_groups(docs, words, percent, common))
    alike = prints.join(groups, "id")
    firsts = alike.groupBy("component", "n", "print").agg(F.min("id").alias("first"))
    copies = alike.join(firsts, ["component", "n", "print"]).select(F.col("id").alias("a"), F.col("first").alias("b")).where("a != b")

    firsts = firsts.select("component", F.col("first").alias("id"), "n")
    totals = firsts.groupBy("component").agg(F.count("*").alias("members"), F.sum("n").alias("held")).where("members > 1")
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("held") / BLOCK_SHINGLES))
    block = F.pmod(F.xxhash64("id"), blocks)
    counted = cut_lineage(firsts.join(totals, "component").select("component", "id", "members", blocks.alias("blocks"), block.alias("block")))

    sets = shingle_sets(docs, counted, words)
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("members")) < PIVOTS)
    everywhere = F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))
    placed = counted.join(sets, "id").select("component", "id", "shingles", F.explode(everywhere).alias("at"), "block")
    first_links = cut_lineage(_linked(placed.select(F.struct("component", "at").alias("group"), "id", (F.col("at") == F.col("block")).alias("asks"), "shingles"), percent))

    links = first_links.union(copies)
    large = counted.where("blocks > 1")
    if large.head(1):
        links = links.union(_across_blocks(large, sets, first_links, percent))
    classes = connected_components(links)
    return prints.join(classes, "id", "left").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _across_blocks(large: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The links that a first search of each block on its own leaves open.

    Of a link between classes, one end lies outside the largest class of its group: those documents ask every block.
    """
    labels = connected_components(links).withColumnRenamed("component", "label")
    labelled = large.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    largest = labelled.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    rest = labelled.join(largest, "component").where("label != main").select("component", "id", "blocks")
    lots = rest.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("lots"))
    upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asks = rest.join(lots, "component").select("component", F.pmod(F.xxhash64("id", F.lit(2)), "lots").alias("lot"), upto("blocks").alias("block"), "id", F.lit(True).alias("asks"))
    held = large.join(lots, "component").select("component", upto("lots").alias("lot"), "block", "id", F.lit(False).alias("asks"))
    rows = asks.unionByName(held).select(F.struct("component", "lot", "block").alias("group"), "id", "asks")
    return _linked(rows.join(sets, "id"), percent)


def one_of_each_class(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each class the row with the smallest doc_id stays, with all its columns."""
    dropped = similar_classes(docs, words, percent).where("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
