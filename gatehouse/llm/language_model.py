"""Language-model scores: a hierarchical Pitman-Yor model of words after their predecessors.

Every preceding word is a restaurant whose customers are the words seen after it. The first customer of each table is also
a customer of the parent that all restaurants share, whose own tables draw from all words alike. Gibbs sampling seats the
customers anew, given all other seats; the predictive probabilities are averaged over the sweeps after the first.

Given one Gamma variable for each restaurant, the customers of different words don't depend on each other, so that all
words are seated at the same time, each by the exact distribution of its number of tables. The parent's probabilities are
those after the previous sweep.

The occurrences travel once, packed, to a task for each range of word hashes; very frequent words are spread over all tasks
by the word before. After each sweep the tables of each restaurant are added up over all ranges and handed to the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.words import give_back_memory, hash_words, mix, text_chunks
from gatehouse.operators.tables import Layout, Warehouse, materialize

SWEEPS, BURN_IN = 3, 1
DISCOUNT, STRENGTH = 0.8, 20.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 50.0
#: Customers of one word in one restaurant that are seated all at once; further ones sit down in lots after them.
AT_ONCE = 64
#: Text whose words one task seats and scores, and text that is packed at a time.
RANGE_BYTES, PACK_BYTES = 12 << 20, 16 << 20
#: Files that the packed occurrences are stored in, by range, so that no sweep shuffles them again.
MOST_BUCKETS = 10_000
#: The least share of all tokens that makes a word frequent, however many ranges there are: it bounds their number.
LEAST_SHARE = 1 / (1 << 15)
END = np.uint64(0xE0D)
_PACKED = "range int, chunk long, words binary, runs binary, contexts binary, places binary, docs binary, doc_places binary, learns binary, ids binary, sizes binary"
_SUMS = "sweep int, home int, range int, contexts binary, sums binary"
_SCORED = "chunk long, places binary, unknown binary, base binary, score binary, ids binary, sizes binary"


class Totals(NamedTuple):
    """Sums over all ranges after a sweep: learned tokens, distinct words, the parent's customers and tables, its Gamma
    variable, and the frequent words' occurrences, customers and tables at the parent."""

    tokens: float
    words: float
    customers: float
    tables: float
    gamma: float
    frequent_counts: np.ndarray
    frequent_customers: np.ndarray
    frequent_tables: np.ndarray


def _shrink(values: np.ndarray) -> bytes:
    """Numbers as bytes, compressed place by place; whole numbers take the smallest type that holds them."""
    if values.dtype.kind in "iu" and len(values) and values.min() >= 0:
        values = values.astype(np.min_scalar_type(values.max()))
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return f"{values.dtype.str:4}{len(values):12}".encode() + pa.compress(raw, "zstd", asbytes=True)


def _restore(data: bytes) -> np.ndarray:
    kind, n = np.dtype(data[:4].decode().strip()), int(data[4:16])
    raw = pa.decompress(data[16:], n * kind.itemsize, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(kind.itemsize, n).T).view(kind).reshape(n)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.table([pa.array([row[i] for row in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields])


def _tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, one text after another, and the number of each text's tokens, its end included."""
    parts = [hash_words(x["text"]) for x in text_chunks(chunk, "text")]
    counts = np.concatenate([np.diff(p.bounds) for p in parts]) + 1
    tokens = np.full(int(counts.sum()), END)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(counts) - 1] = False
    tokens[inner] = np.concatenate([p.hashes for p in parts])
    return tokens, counts


def _common(share: float):
    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch, "text", PACK_BYTES):
                words, counts = np.unique(_tokens(chunk)[0], return_counts=True)
                often = counts >= share * counts.sum()
                found = [pa.array(words[often].view(np.int64)), pa.array(counts[often]), pa.array(np.where(np.arange(often.sum()) == 0, counts.sum(), 0))]
                yield pa.RecordBatch.from_arrays(found, ["word", "n", "tokens"])
                if not often.any():
                    yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([0]), pa.array([counts.sum()])], ["word", "n", "tokens"])
                del words, counts, often, found
        give_back_memory()

    return common


def _frequent_words(docs: DataFrame, ranges: int) -> np.ndarray:
    """Every word that makes up the share of half a range or more; at most four times as many words as ranges.

    Such a word reaches half that share in parts of the input that hold at least half of its share's occurrences.
    """
    share = max(1 / ranges, LEAST_SHARE) / 2
    found = docs.mapInArrow(_common(share / 2), "word long, n long, tokens long")
    found = materialize(found.groupBy("word").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens")), "words")
    total = found.agg(F.sum("tokens")).first()[0] or 0
    rows = found.where((F.col("n") > 0) & (F.col("n") >= share / 2 * total)).select("word").toArrow()
    return np.sort(rows["word"].to_numpy().view(np.uint64))


def _spread(hashes: np.ndarray, lots: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(lots)) >> np.uint64(32)


def _homes(contexts: np.ndarray, lots: int) -> np.ndarray:
    """Where the sums of each context, a number of 48 bits, are added up."""
    return _spread(contexts << np.uint64(16), lots)


def _where(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are known, and the places of those."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hit = known[at] == values
    return hit, at[hit]


def _pack(ranges: int, frequent: np.ndarray):
    """Occurrences of words by range: distinct words with runs, then context and document of each occurrence.

    Contexts and documents are named by their places in lists beside them; one row of each chunk of the input also holds
    the ids and sizes of the chunk's documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for chunk in text_chunks(batch, "text", PACK_BYTES):
                ids, learns = (chunk[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "learns"))
                words, sizes = _tokens(chunk)
                contexts = np.concatenate([[END], words[:-1] >> np.uint64(16)])
                contexts[np.cumsum(sizes)[:-1]] = END
                docs = np.repeat(np.arange(len(chunk), dtype=np.uint32), sizes)
                order = np.argsort(words)
                words, contexts, docs = words[order], contexts[order], docs[order]
                lot = _spread(words, ranges)
                often, _ = _where(words, frequent)
                lot[often] = _spread(mix(contexts[often]), ranges)
                order = np.argsort(lot.astype(np.min_scalar_type(ranges)), kind="stable")
                words, contexts, docs = words[order], contexts[order], docs[order]
                cuts = np.searchsorted(lot[order], np.arange(ranges + 1))
                whole = _shrink(ids.astype(np.int64)), _shrink(sizes)
                for r in np.flatnonzero(np.diff(cuts)).tolist():
                    part = slice(cuts[r], cuts[r + 1])
                    distinct, runs = np.unique(words[part], return_counts=True)
                    before, places = np.unique(contexts[part], return_inverse=True)
                    present, local = np.unique(docs[part], return_inverse=True)
                    cells = [distinct, runs, before, places, local, present, learns[present].astype(np.uint8)]
                    yield from _table(_PACKED, [(r, number, *map(_shrink, cells), *whole)]).to_batches()
                    whole = None, None
                number += 1
                del words, contexts, docs, lot, order, often
        give_back_memory()

    return pack


def _log_partitions(discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: the weight of all ways to seat so many customers at so many tables."""
    out = np.full((AT_ONCE + 1, AT_ONCE + 1), -np.inf)
    out[1, 1] = 0
    tables = np.arange(AT_ONCE + 1)
    for n in range(1, AT_ONCE):
        stay = out[n] + np.log(np.maximum(n - discount * tables, 1e-300))
        out[n + 1] = np.logaddexp(stay, np.concatenate([[-np.inf], out[n, :-1]]))
    return out


_WAYS = {d: _log_partitions(d) for d in (DISCOUNT, ROOT_DISCOUNT)}


def _seat(customers: np.ndarray, opening: np.ndarray | float, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Numbers of tables of so many customers of a word, where `opening` weighs each table beside the seats at it.

    Up to AT_ONCE customers are seated by the exact distribution; of more, the others follow in lots that grow with the
    number already seated.
    """
    customers, opening = customers.astype(np.int64), np.broadcast_to(opening, len(customers))
    tables = np.minimum(customers, 1).astype(float)
    several = np.flatnonzero(customers > 1)
    first = np.minimum(customers[several], AT_ONCE)
    several = several[np.argsort(first, kind="stable")]
    sizes, cuts = np.unique(np.sort(first), return_index=True)
    for n, start, end in zip(sizes.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(several)]):
        for at in range(start, end, 1 << 15):
            chosen = several[at : min(end, at + (1 << 15))]
            weights = np.log(opening[chosen])[:, None] * np.arange(1, n + 1) + _WAYS[discount][n, 1 : n + 1]
            weights = np.cumsum(np.exp(weights - weights.max(1, keepdims=True)), axis=1)
            tables[chosen] = 1 + (weights < draw.random(len(chosen))[:, None] * weights[:, -1:]).sum(1)
    live, seated = np.flatnonzero(customers > AT_ONCE), AT_ONCE
    while len(live):
        lot = np.minimum(seated // 16, customers[live] - seated).astype(np.int64)
        tables[live] += draw.binomial(lot, opening[live] / (opening[live] + seated - discount * tables[live]))
        seated += seated // 16
        live = live[customers[live] > seated]
    return tables


def _gamma(shapes: np.ndarray, keys: np.ndarray, sweep: int) -> np.ndarray:
    """A Gamma variable of each shape, the same wherever its key and sweep are the same (Marsaglia and Tsang's method)."""
    base, out, open_ = shapes - 1 / 3, np.empty(len(shapes)), np.arange(len(shapes))
    seeds = mix(keys + np.uint64(sweep + 1))
    while len(open_):
        uniform = []
        for _ in range(3):
            seeds = mix(seeds)
            uniform.append(((seeds >> np.uint64(11)).astype(float) + 0.5) / 2**53)
        normal = np.sqrt(-2 * np.log(uniform[0])) * np.cos(2 * np.pi * uniform[1])
        cube = np.maximum(1 + normal / np.sqrt(9 * base[open_]), 1e-9) ** 3
        good = np.log(uniform[2]) < normal**2 / 2 + base[open_] * (1 - cube + np.log(cube))
        out[open_[good]] = (base[open_] * cube)[good]
        open_, seeds = open_[~good], seeds[~good]
    return out


class _Range:
    """The occurrences of one range, and their seats sweep by sweep; equal calls give equal seats."""

    def __init__(self, number: int, rows: pa.Table, frequent: np.ndarray):
        self.number, self.rows = number, rows.drop_columns(["range"]).to_pylist()
        parts = [{c: _restore(row[c]) for c in ("words", "runs", "contexts", "places", "docs", "learns")} for row in self.rows]
        self.words = np.unique(np.concatenate([p["words"] for p in parts]))
        self.contexts = np.unique(np.concatenate([p["contexts"] for p in parts])).astype(np.uint64)
        self.keys, learned = [], []
        for p in parts:
            key = np.repeat(np.searchsorted(self.words, p["words"]) * len(self.contexts), p["runs"])
            key += np.searchsorted(self.contexts, p["contexts"])[p["places"]]
            self.keys.append(key)
            learned.append(np.unique(key[p["learns"][p["docs"]] == 1], return_counts=True))
        self.docs = [p["docs"] for p in parts]
        self.sections, where = np.unique(np.concatenate([k for k, _ in learned]), return_inverse=True)
        self.customers = np.bincount(where, np.concatenate([n for _, n in learned]), len(self.sections)).astype(np.int64)
        self.word, self.context = np.divmod(self.sections, len(self.contexts))
        self.counts = np.bincount(self.word, self.customers, len(self.words))
        self.often, self.at = _where(self.words, frequent)

    def sweeps(self, totals: list[Totals], tables: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Seats after each sweep that the totals of the one before allow: tables of each word in each context, then
        customers and tables of each word at the parent."""
        seats = np.ones(len(self.sections))
        for sweep in range(len(totals) + 1):
            draw = np.random.default_rng([self.number, sweep])
            if sweep:
                gamma = _gamma(STRENGTH / DISCOUNT + tables[sweep - 1], self.contexts, sweep)
                seats = _seat(self.customers, DISCOUNT * gamma[self.context] * parent[self.word], DISCOUNT, draw)
            customers = np.bincount(self.word, seats, len(self.words))
            root = _seat(customers, _root_opening(totals[sweep - 1]), ROOT_DISCOUNT, draw) if sweep else np.minimum(customers, 1)
            yield seats, customers, root
            if sweep < len(totals):
                parent = self.parent(totals[sweep], customers, root)

    def parent(self, totals: Totals, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of each word."""
        customers, tables = customers.copy(), tables.copy()
        customers[self.often], tables[self.often] = totals.frequent_customers[self.at], totals.frequent_tables[self.at]
        new = (ROOT_STRENGTH + ROOT_DISCOUNT * totals.tables) / (totals.words + 1)
        return (customers - ROOT_DISCOUNT * tables + new) / (ROOT_STRENGTH + totals.customers)


def _root_opening(totals: Totals) -> float:
    return ROOT_DISCOUNT * totals.gamma / (totals.words + 1)


def _shared(rows: pa.Table) -> list[np.ndarray]:
    """What was added up for the contexts of a range: their customers, then their tables after each sweep."""
    found = sorted(rows.select(["sweep", "home", "sums"]).to_pylist(), key=lambda x: (x["sweep"], x["home"]))
    by_sweep = [[_restore(x["sums"]) for x in group] for _, group in groupby(found, key=lambda x: x["sweep"])]
    if not by_sweep:
        return []
    first = [x.reshape(2, -1) for x in by_sweep[0]]
    return [*np.concatenate(first, axis=1).astype(float), *(np.concatenate(x).astype(float) for x in by_sweep[1:])]


def _tidy(work):
    """The same work on a range, after which the process gives back the memory that it took."""

    def tidy(key: tuple, packed: pa.Table, shared: pa.Table) -> pa.Table:
        out = work(key, packed, shared)
        give_back_memory()
        return out

    return tidy


def _sums(ranges: int, frequent: np.ndarray, totals: list[Totals]):
    """The next sweep's sums of a range: by context for the tasks that add them up, and for the parent (home -1)."""

    def sums(key: tuple, packed: pa.Table, shared: pa.Table) -> pa.Table:
        if not packed.num_rows:
            return _table(_SUMS, [])
        r, sweep = _Range(key[0].as_py(), packed, frequent), len(totals)
        *_, (seats, customers, root) = r.sweeps(totals, _shared(shared)[1:])
        by_context = [np.bincount(r.context, x, len(r.contexts)).astype(np.int64) for x in ([r.customers, seats] if sweep == 0 else [seats])]
        rare = ~r.often
        own = [r.counts.sum(), np.count_nonzero(r.counts[rare]), customers.sum(), root[rare].sum()]
        often = np.zeros((2, len(frequent)))
        often[:, r.at] = r.counts[r.often], customers[r.often]
        rows = [(sweep, -1, r.number, None, _shrink(np.concatenate([own, often.ravel()])))]
        cuts = np.searchsorted(_homes(r.contexts, ranges), np.arange(ranges + 1))
        for home in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[home], cuts[home + 1])
            rows.append((sweep, home, r.number, _shrink(np.diff(r.contexts[part], prepend=np.uint64(0))), _shrink(np.concatenate([x[part] for x in by_context]))))
        return _table(_SUMS, rows)

    return _tidy(sums)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over all ranges, for each range in the order of its contexts; those for the parent are one row, of range -1."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for home, group in groupby(rows, key=lambda x: x["home"]):
        if home < 0:
            first = next(group)
            total = reduce(lambda a, x: a + _restore(x["sums"]), group, _restore(first["sums"]))
            yield from _table(_SUMS, [(first["sweep"], home, -1, None, _shrink(total))]).to_batches()
            continue
        asked = [(x["sweep"], x["range"], np.cumsum(_restore(x["contexts"]), dtype=np.uint64), _restore(x["sums"])) for x in group]
        contexts = np.unique(np.concatenate([c for _, _, c, _ in asked]))
        kinds = len(asked[0][3]) // len(asked[0][2])
        total = np.zeros((kinds, len(contexts)), np.int64)
        for _, _, own, sums in asked:
            total[:, np.searchsorted(contexts, own)] += sums.reshape(kinds, -1).astype(np.int64)
        for sweep, r, own, _ in asked:
            yield from _table(_SUMS, [(sweep, home, r, None, _shrink(total[:, np.searchsorted(contexts, own)].ravel()))]).to_batches()
        del asked, contexts, total
    give_back_memory()


def _totals(sums: np.ndarray, before: list[Totals]) -> Totals:
    """Totals after a sweep, with the frequent words seated at the parent."""
    (tokens, words, customers, tables), (counts, often) = sums[:4], sums[4:].reshape(2, -1)
    draw = np.random.default_rng(len(before))
    seats = _seat(often, _root_opening(before[-1]), ROOT_DISCOUNT, draw) if before else np.minimum(often, 1)
    tables += seats.sum()
    return Totals(tokens, words + np.count_nonzero(counts), customers, tables, draw.gamma(ROOT_STRENGTH / ROOT_DISCOUNT + tables), counts, often, seats)


def _scores(frequent: np.ndarray, totals: list[Totals]):
    def scores(key: tuple, packed: pa.Table, shared: pa.Table) -> pa.Table:
        if not packed.num_rows:
            return _table(_SCORED, [])
        r = _Range(key[0].as_py(), packed, frequent)
        customers, *tables = _shared(shared)
        kept = [(seats, r.parent(t, *root), (STRENGTH + DISCOUNT * own) / (STRENGTH + customers))
                for (seats, *root), t, own in list(zip(r.sweeps(totals[:-1], tables), totals, tables))[BURN_IN + 1 :]]
        seen = (r.customers - DISCOUNT * np.mean([seats for seats, _, _ in kept], axis=0)) / (STRENGTH + customers[r.context])
        counts = r.counts.copy()
        counts[r.often] = totals[0].frequent_counts[r.at]
        base = np.log10((counts + 1) / (totals[0].tokens + totals[0].words + 1))
        rows = []
        for row, keys, docs in zip(r.rows, r.keys, r.docs):
            word, context = np.divmod(keys, len(r.contexts))
            chance = np.mean([back_off[context] * parent[word] for _, parent, back_off in kept], axis=0)
            hit, at = _where(keys, r.sections)
            chance[hit] += seen[at]
            places = _restore(row["doc_places"])
            by_doc = [np.bincount(docs, x, len(places)) for x in (counts[word] == 0, base[word], np.log10(chance))]
            cells = places, by_doc[0].astype(np.int64), by_doc[1], by_doc[2].astype(np.float32)
            rows.append((row["chunk"], *map(_shrink, cells), row["ids"], row["sizes"]))
        return _table(_SCORED, rows)

    return _tidy(scores)


def _added_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of a chunk, with the sums over all ranges."""
    whole = rows[rows["ids"].notna()].iloc[0]
    ids, sizes = (_restore(whole[c]).astype(np.int64) for c in ("ids", "sizes"))
    unknown, base, score = np.zeros(len(ids), np.int64), np.zeros(len(ids)), np.zeros(len(ids))
    for row in rows.itertuples():
        places = _restore(row.places)
        unknown[places] += _restore(row.unknown)
        base[places] += _restore(row.base)
        score[places] += _restore(row.score)
    return pd.DataFrame({"doc_id": ids, "n_tokens": sizes, "n_known": sizes - unknown, "base_score": base, "score": score})


def score_documents(docs: DataFrame, learns: Column, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per doc_id: n_tokens, n_known (tokens met in learning), train_tokens, base_score and score.

    The rows where `learns` is true teach the model. A text's tokens are its words (runs of non-space, A-Z lower-cased) and
    one end; null and empty texts have only the end. score is the model's log10 probability of the whole text, base_score
    that of add-one word frequencies. Repeated ids are added up; a null doc_id is left out. `range_bytes` is the text whose
    words one task seats: it changes the random draws, not what is learned.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learns, F.lit(False)).alias("learns")).where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, math.ceil(size / range_bytes))
    frequent = _frequent_words(docs, ranges)
    buckets, warehouse = min(ranges, MOST_BUCKETS), Warehouse.open(docs.sparkSession, "language_model")
    packed = docs.mapInArrow(_pack(ranges, frequent), _PACKED).repartition(buckets, "range")
    warehouse.replace("occurrences", packed, layout=Layout(key="range", buckets=buckets), audit=False)
    packed = warehouse.table("occurrences")
    shared, totals = docs.sparkSession.createDataFrame([], _SUMS), []
    for _ in range(SWEEPS + 1):
        sums = packed.groupBy("range").cogroup(shared.groupBy("range")).applyInArrow(_sums(ranges, frequent, totals), _SUMS)
        added = materialize(sums.repartition(ranges, "home").sortWithinPartitions("home").mapInArrow(_add_up, _SUMS), "seats")
        parent = added.where("range = -1").first()
        totals = [*totals, _totals(_restore(parent["sums"]) if parent else np.zeros(4 + 2 * len(frequent)), totals)]
        shared = shared.unionAll(added.where("range >= 0"))
    scored = packed.groupBy("range").cogroup(shared.groupBy("range")).applyInArrow(_scores(frequent, totals), _SCORED)
    scored = scored.groupBy("chunk").applyInPandas(_added_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(int(totals[0].tokens)).cast("long").alias("train_tokens"),
                                        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))


def perplexity(score: Column, n_tokens: Column) -> Column:
    """Perplexity of a text from its log10 probability and number of tokens."""
    return F.pow(F.lit(10.0), -score / n_tokens)
