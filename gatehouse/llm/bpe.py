"""Byte-level BPE: greedy tokens, checked pair by pair; only words with a pair that cannot stand are merged exactly.

A sequence of tokens is the BPE encoding of a word exactly when each token encodes to itself and each adjacent
pair would also result from merging its joined bytes. The pair check replays the merges at the border backwards in
time and looks for a merge across it that would have come first.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.words import give_back_memory

SPLIT = regex.compile(r""" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters whose classes are the same in every Unicode version in use; texts with others are split by the tokenizer's own splitter.
SETTLED = "\0-՗ -₎₠-ꟍ가-힣ﬀ-ﬆ︀-️！-￮\U0001f300-\U0001f5ff"
UNSETTLED = regex.compile(f"[^{SETTLED}]")
CACHED_WORDS = 150_000
#: Words of more bytes than this are merged with a queue instead of a scan for the lowest rank.
SCANNED_BYTES = 100
#: Stands between words where tokens are sought; no byte.
BORDER = "\u0100"
#: Words of up to so many bytes are merged side by side, as rows of a table.
ROW_BYTES = 24
NO_RANK_INT = 2**40
NO_RANK = np.int64(NO_RANK_INT)


def _western_split() -> tuple[re.Pattern, re.Pattern]:
    """The same split for texts of Latin, Greek, Cyrillic and Armenian letters only, and a search for other
    characters. The separators U+001C to U+001F count as others: the standard library takes them for white space."""
    def ranges(kind: str) -> str:
        members = [c for c in map(chr, range(0x558)) if unicodedata.category(c)[0] == kind]
        return "".join(map(re.escape, members))

    letters, numbers = ranges("L"), ranges("N")
    split = rf" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^\s{letters}{numbers}]+|\s+(?!\S)|\s+"
    return re.compile(split), re.compile("[^\0-\x1b -\u0557]")


WESTERN_SPLIT, NOT_WESTERN = _western_split()


def _byte_letters() -> dict[str, int]:
    """The printable stand-in for every byte in the vocabulary file: itself where printable, else U+0100 onwards."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def packed(tokens: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The tokens of each word as the bytes of 32-bit numbers."""
    data, ends = tokens.astype(np.int32).tobytes(), (4 * np.cumsum([0, *counts.tolist()])).tolist()
    return [data[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _token_bytes(token: str, letters: dict[str, int]) -> bytes:
    return bytes(letters[c] for c in token)


class BytePairDecoder:
    """Decodes token ids by a byte-level BPE tokenizer definition (JSON text); far smaller than the encoder."""

    def __init__(self, definition: str):
        spec, letters = json.loads(definition), _byte_letters()
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.ids = {_token_bytes(t, letters): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.pieces = [b""] * self.size
        for piece, i in chain(self.ids.items(), ((k.encode(), i) for k, i in self.special.items())):
            self.pieces[i] = piece

    def decode_batch(self, ids: pa.Array) -> list[str]:
        """The text of each list of ids; bytes that are not UTF-8 become U+FFFD, null and unknown ids give nothing."""
        ids = ids.cast(pa.list_(pa.int64()))
        flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).tolist()
        pieces = [*self.pieces, b""]
        parts = list(map(pieces.__getitem__, np.where((flat < 0) | (flat >= self.size), self.size, flat).tolist()))
        return [b"".join(parts[a:b]).decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


class BytePairEncoder(BytePairDecoder):
    """Encodes and decodes texts by the rules of a byte-level BPE tokenizer definition (JSON text)."""

    def __init__(self, definition: str):
        super().__init__(definition)
        spec, letters, size = json.loads(definition), _byte_letters(), self.size
        as_bytes = lambda token: _token_bytes(token, letters)
        self.merges = {}
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1, np.int64)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (self.ids[as_bytes(x)] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = self.ids[self.pieces[a] + self.pieces[b]]
            self.merges[a, b] = rank, whole
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = a, b, rank
        codes = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(codes)
        self.pair_codes, self.pair_ranks = codes[order], order.astype(np.int64)
        self.results = np.fromiter((whole for _, whole in self.merges.values()), np.int64)
        self.byte_tokens = np.array([self.ids[bytes([b])] for b in range(256)])

        built = np.flatnonzero(self.made >= 0)
        sound = self._compatible(self.left[built], self.right[built], self.made[built])
        unreachable = set(built[~sound].tolist())
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if i not in unreachable:
                self.matcher.add_word(piece.decode("latin-1"), i)
        self.matcher.make_automaton()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.splitter = None
        self.definition = definition

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens; NO_RANK where there is none."""
        code = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        return np.where((self.pair_codes[at] == code) & (b >= 0), self.pair_ranks[at], NO_RANK)

    def _compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens a and b can stand side by side; with `before`, up to the merge of that rank."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        fine = np.ones(len(a), bool)
        until_a = np.full(len(a), NO_RANK) if before is None else before.copy()
        until_b = until_a - (before is not None)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            rank = self._ranks(x, y)
            clash = (rank < until_a[live]) & (rank <= until_b[live])
            fine[live[clash]] = False
            made_x, made_y = self.made[x], self.made[y]
            on = ~clash & ((made_x >= 0) | (made_y >= 0))
            live, x, y, made_x, made_y = live[on], x[on], y[on], made_x[on], made_y[on]
            undo_a = made_x > made_y
            undo_b = made_y > made_x
            undo_b |= made_x == made_y
            a[live[undo_a]], until_a[live[undo_a]] = self.right[x[undo_a]], made_x[undo_a]
            b[live[undo_b]], until_b[live[undo_b]] = self.left[y[undo_b]], made_y[undo_b]
        return fine

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The longest token at each place from left to right, and the index of the word it belongs to."""
        matches = self.matcher.iter_long(BORDER.join([w.decode("latin-1") for w in words]))
        last, tokens = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        return tokens, np.searchsorted(np.cumsum([len(w) + 1 for w in words]), last, side="right")

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: always the merge of lowest rank, the leftmost first."""
        tokens = [self.ids[word[i : i + 1]] for i in range(len(word))]
        if len(tokens) <= SCANNED_BYTES:
            return self._merge_by_scan(tokens)
        after, ahead = [*range(1, len(tokens)), -1], [*range(-1, len(tokens) - 1)]
        queue = [(*m, i, a, b) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if (m := self.merges.get((a, b)))]
        queue = [(rank, i, whole, a, b) for rank, whole, i, a, b in queue]
        heapq.heapify(queue)
        while queue:
            _, i, whole, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = whole, -1, after[j]
            if after[i] >= 0:
                ahead[after[i]] = i
            for p, q in ((ahead[i], i), (i, after[i])):
                if p >= 0 and q >= 0 and (m := self.merges.get((tokens[p], tokens[q]))):
                    heapq.heappush(queue, (m[0], p, m[1], tokens[p], tokens[q]))
        return [t for t in tokens if t >= 0]

    def _merge_by_scan(self, tokens: list[int]) -> list[int]:
        known, none = self.merges, (NO_RANK_INT, -1)
        found = [known.get(pair, none) for pair in zip(tokens, tokens[1:])]
        while found and (best := min(found)) is not none:
            i = found.index(best)
            tokens[i : i + 2] = [best[1]]
            found.pop(i)
            if i < len(found):
                found[i] = known.get((tokens[i], tokens[i + 1]), none)
            if i:
                found[i - 1] = known.get((tokens[i - 1], tokens[i]), none)
        return tokens

    def merge_rows(self, words: list[bytes]) -> list[bytes]:
        """`merge` for many short words, each step the next merge of every word; the tokens come packed."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        column = np.arange(int(lengths.max(initial=1)) + 1)
        tokens = np.full((len(words), len(column)), -1)
        tokens[column < lengths[:, None]] = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(tokens.shape, NO_RANK)
        ranks[:, :-1] = self._ranks(tokens[:, :-1], tokens[:, 1:])
        done, live = np.full(tokens.shape, -1), np.arange(len(words))
        while len(live):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), at]
            on = best < NO_RANK
            done[live[~on], : tokens.shape[1]] = tokens[~on]
            live, tokens, ranks, at, best = live[on], tokens[on], ranks[on], at[on], best[on]
            row = np.arange(len(live))
            tokens[row, at] = self.results[best]
            kept = column[: tokens.shape[1]] != at[:, None] + 1
            tokens, ranks = (x[kept].reshape(len(live), x.shape[1] - 1) for x in (tokens, ranks))
            ranks[row, at] = self._ranks(tokens[row, at], tokens[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            ranks[row, at - 1] = self._ranks(tokens[row, at - 1], tokens[row, at])
        return packed(done[done >= 0], (done >= 0).sum(axis=1))

    def learn(self, words: list[str]) -> None:
        """Encode new words into the cache."""
        raw = [w.encode() for w in words]
        tokens, owner = self.propose(raw)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        fine = self._compatible(pairs // self.size, pairs % self.size)
        self.words.update(zip(words, packed(tokens, np.bincount(owner, minlength=len(words)))))

        failing = np.unique(owner[inner[~fine[where]]]).tolist()
        short = [i for i in failing if len(raw[i]) <= ROW_BYTES]
        self.words.update(zip([words[i] for i in short], self.merge_rows([raw[i] for i in short])))
        for i in failing:
            if len(raw[i]) > ROW_BYTES:
                self.words[words[i]] = np.array(self.merge(raw[i]), np.int32).tobytes()

    def split(self, text: str) -> list[str]:
        if not NOT_WESTERN.search(text):
            return WESTERN_SPLIT.findall(text)
        if not UNSETTLED.search(text):
            return SPLIT.findall(text)
        if self.splitter is None:
            from tokenizers import Tokenizer

            self.splitter = Tokenizer.from_str(self.definition).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def encode_batch(self, texts: list[str | None]) -> pa.Array:
        """Token ids of each text; null gives no tokens. The text of a special token becomes that token."""
        split = []
        for text in texts:
            parts = self.specials.split(text) if self.specials and text and self.specials.search(text) else [text or ""]
            split.append(self.split(parts[0]) if len(parts) == 1 else [w for p in parts for w in ((p,) if p in self.special else self.split(p))])
        distinct = set().union(*split)
        if len(self.words) > CACHED_WORDS:
            self.words = {w: self.words[w] for w in distinct & self.words.keys()}
        fresh = distinct - self.words.keys()
        for token in fresh & self.special.keys():
            self.words[token] = np.int32(self.special[token]).tobytes()
            fresh.remove(token)
        if fresh:
            self.learn(list(fresh))
        packed = [b"".join(map(self.words.__getitem__, x)) for x in split]
        offsets = np.zeros(len(packed) + 1, np.int32)
        np.cumsum([len(x) // 4 for x in packed], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


@lru_cache(maxsize=2)
def _decoder(definition: str) -> BytePairDecoder:
    return BytePairDecoder(definition)


def _slices(values: pa.Array, rows: int = 500):
    return (values.slice(i, rows) for i in range(0, len(values), rows))


def encode(definition: str, text: Column | str) -> Column:
    """Token ids (array of int) of a text column; null and empty texts give an empty array.

    `definition` is the JSON text of a byte-level BPE tokenizer. Every text is encoded whole, and once, however many
    other columns use the ids: Spark repeats only deterministic functions.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        parts = [encoder.encode_batch(x.to_pylist()) for x in _slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids.asNondeterministic()(text)


def decode(definition: str, ids: Column | str) -> Column:
    """The text of a column of token ids, special tokens included; null gives an empty text."""

    @F.arrow_udf("string")
    def texts(values: pa.Array) -> pa.Array:
        decoder = _decoder(definition)
        return pa.array([t for x in _slices(values) for t in decoder.decode_batch(x)], pa.string())

    return texts(ids)


def read_definition(path: str) -> str:
    """The text of a tokenizer definition file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_check(definition: str, text: Column | str) -> Column:
    """As `encode`, with a check: a struct of `ids` and `decodes`, whether these give the same text again.

    One task process does both, so that only one copy of the tokenizer and of each batch is held, and only for the task.
    """
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decodes", pa.bool_())])

    @F.arrow_udf("struct<ids: array<int>, decodes: boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BytePairEncoder(definition)
        for texts in batches:
            parts = [pa.array([], kind)]
            for given in (x.to_pylist() for x in _slices(texts)):
                ids = encoder.encode_batch(given)
                same = [found == (text or "") for found, text in zip(encoder.decode_batch(ids), given)]
                parts.append(pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], fields=list(kind)))
            yield pa.concat_arrays(parts)
        del encoder
        give_back_memory()

    return checked(text)


def with_token_ids(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids", decodes: str | None = None) -> DataFrame:
    """The rows with their token ids in column `ids`, and in column `decodes`, if named, whether these give the same text.

    They replace columns of these names.
    """
    if decodes is None:
        return docs.withColumn(ids, encode(definition, F.col(text)))
    both = docs.withColumn(ids, encode_and_check(definition, F.col(text)))
    return both.withColumns({ids: F.col(ids)["ids"], decodes: F.col(ids)["decodes"]})
