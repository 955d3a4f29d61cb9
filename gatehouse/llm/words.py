"""Vectorised words: hashes of all words of an Arrow batch of texts, without a Python object per word."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything in ASCII that is neither a letter nor a digit; bytes of other characters belong to words.
ASCII_NON_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


class Words(NamedTuple):
    """Words of several texts in order: 64-bit hash and text index of each, and where each text's words begin."""

    hashes: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray


def give_back_memory() -> None:
    """Hand what a finished task has freed back to the system: its process waits for other tasks, and would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that close inputs give unrelated outputs."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `limit` bytes of text each; a longer text is a slice of its own."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def hash_words(texts: pa.Array, separators: np.ndarray = ASCII_SPACE) -> Words:
    """Hash the words of each text, A-Z lower-cased; a null text has no words."""
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(n + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    inside = np.zeros(size + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    ends_here = inside[:-1] & (~inside[1:])
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends_here[last] = inside[last]
    ends = np.flatnonzero(ends_here) + 1

    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * _power_table(_BASE, size), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, size)[starts])
    bounds = np.searchsorted(starts, offsets)
    return Words(hashes, np.repeat(np.arange(n), np.diff(bounds)), bounds)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every run of `size` words; a shorter text with words is one run as a whole."""
    h, texts, bounds = words
    counts = np.diff(bounds)
    out = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for i in range(size):
        out *= _SPREAD
        out += h[i : i + len(out)]
    whole = texts[: len(out)] == texts[size - 1 :][: len(out)]
    out, owner = mix(out[whole]), texts[: len(whole)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        folded = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            here = counts[short] > i
            folded[here] = mix(folded[here] ^ h[bounds[short[here]] + i])
        out, owner = np.concatenate([out, mix(folded + np.uint64(1))]), np.concatenate([owner, short])
    return out, owner


def distinct_by_text(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text, one text after another, and the n + 1 bounds between the texts."""
    order = None if (owner[1:] >= owner[:-1]).all() else np.argsort(owner, kind="stable")
    if order is not None:
        hashes, owner = hashes[order], owner[order]
    else:
        hashes = hashes.copy()
    bounds = np.searchsorted(owner, np.arange(n + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(n + 1))
