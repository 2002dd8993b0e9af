"""Benchmark passages in documents, found by greedy string tiling.

A document covers a passage if runs of words that both share, placed without
overlap, make up enough of the passage.  The order of the runs doesn't matter,
so passages that were cut up and put together anew are found as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from voltbill.llm.frames import filter_texts, utf8

# A tile, and so the seed that it grows from, has this many words at least.
TILE_WORDS = 5
# A document is contaminated if tiles cover this share of a passage's words.
COVERAGE = 0.5
# Passages go to the tasks in blocks of about this many words.
BLOCK_WORDS = 2_000_000

# ASCII characters that aren't letters or digits part words.
_PARTING = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text; ASCII punctuation parts words."""
    return text.decode("utf-8", "replace").lower().encode().translate(_PARTING).split()


class Passages:
    """A block of benchmark passages, indexed by the hashes of their seeds."""

    def __init__(self, items: list[tuple[object, bytes]], tile_words: int, coverage: float):
        self.tile_words, self.coverage = tile_words, coverage
        self.vocabulary: dict[bytes, int] = {}
        self.ids, self.tokens = [], []
        owners: dict[int, set[int]] = {}
        for item_id, text in items:
            own = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            if len(own) < tile_words:
                continue
            tokens = _Tokens(own)
            for seed in tokens.hashes(tile_words).tolist():
                owners.setdefault(seed, set()).add(len(self.ids))
            self.ids.append(item_id)
            self.tokens.append(tokens)
        self.owners = owners
        self.seeds = np.array(sorted(owners), np.uint64)

    def matches(self, text: bytes) -> Iterator[tuple[object, float, int]]:
        """Item id, share of its words covered, and tiles, for each passage the text covers."""
        if not len(self.seeds):
            return
        own = [self.vocabulary.get(w, 0) for w in words_of(text)]
        if len(own) < self.tile_words:
            return
        doc = _Tokens(own)
        found = doc.hashes(self.tile_words)
        known = np.convolve(doc.ids > 0, np.ones(self.tile_words, np.int64), "valid") == self.tile_words
        found = np.unique(found[known])
        at = np.minimum(np.searchsorted(self.seeds, found), len(self.seeds) - 1)
        found = found[self.seeds[at] == found]
        for item in sorted({i for seed in found.tolist() for i in self.owners[seed]}):
            tokens = self.tokens[item]
            # Tiles can't cover more than the seeds do.
            starts = np.isin(tokens.hashes(self.tile_words), found)
            most = np.count_nonzero(np.convolve(starts, np.ones(self.tile_words, np.int64)))
            if most < self.coverage * len(tokens.ids):
                continue
            tiles = greedy_tiles(tokens, doc, self.tile_words)
            share = sum(n for _, _, n in tiles) / len(tokens.ids)
            if share >= self.coverage:
                yield self.ids[item], share, len(tiles)


class _Tokens:
    """A word sequence whose windows of any length hash in one vector operation."""

    def __init__(self, ids: list[int]):
        self.ids = np.array(ids, np.int64)
        self.powers = _powers(_BASE, len(ids))
        self.inverse = _powers(_INVERSE, len(ids))
        mixed = self.ids.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * self.powers, dtype=np.uint64)])

    def hashes(self, size: int) -> np.ndarray:
        """The Karp-Rabin hash of each window of ``size`` words."""
        n = len(self.ids) - size + 1
        return (self.sums[size:] - self.sums[:n]) * self.inverse[:n] if n > 0 else np.empty(0, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors) if n else factors


def greedy_tiles(a: _Tokens, b: _Tokens, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs of two word sequences, longest first.

    Returns ``(start in a, start in b, words)``.  In each pass a binary search
    finds the length of the longest run that is left in both; all runs of that
    length are then marked, until none of ``least`` words remains.
    """
    free_a, free_b = np.ones(len(a.ids), bool), np.ones(len(b.ids), bool)
    tiles: list[tuple[int, int, int]] = []
    longest = min(len(a.ids), len(b.ids))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if len(_shared(a, b, free_a, free_b, middle)[0]):
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < least:
            break
        marked = False
        starts_a, starts_b, hashes_b = _shared(a, b, free_a, free_b, longest)
        own = a.hashes(longest)[starts_a]
        first, last = np.searchsorted(hashes_b, own), np.searchsorted(hashes_b, own, "right")
        nexts: dict[int, int] = {}
        for i, lo, hi in zip(starts_a.tolist(), first.tolist(), last.tolist(), strict=True):
            if not free_a[i : i + longest].all():
                continue
            k = nexts.get(lo, lo)
            while k < hi:
                j = int(starts_b[k])
                k += 1
                if free_b[j : j + longest].all() and np.array_equal(a.ids[i : i + longest], b.ids[j : j + longest]):
                    free_a[i : i + longest] = free_b[j : j + longest] = False
                    tiles.append((i, j, longest))
                    marked = True
                    break
            nexts[lo] = k
        longest -= not marked
    return tiles


def _shared(
    a: _Tokens, b: _Tokens, free_a: np.ndarray, free_b: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Free windows of ``size`` words that both have: starts in a; starts in b, by hash; those hashes."""
    starts_a, starts_b = _free(free_a, size), _free(free_b, size)
    hashes_a, hashes_b = a.hashes(size)[starts_a], b.hashes(size)[starts_b]
    common = np.intersect1d(hashes_a, hashes_b)
    starts_a = starts_a[np.isin(hashes_a, common)]
    inside = np.isin(hashes_b, common)
    starts_b, hashes_b = starts_b[inside], hashes_b[inside]
    order = np.argsort(hashes_b, kind="stable")
    return starts_a, starts_b[order], hashes_b[order]


def _free(free: np.ndarray, size: int) -> np.ndarray:
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[size:] == taken[:-size])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, bytes]]]:
    """The benchmark in blocks of bounded size; one block unless it's very large."""
    texts = benchmark.where("text is not null").select("item_id", "text").distinct()
    n_words = texts.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    count = max(1, math.ceil(n_words / BLOCK_WORDS))
    for k in range(count):
        block = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k) if count > 1 else texts
        yield sorted(((r[0], r[1].encode()) for r in block.collect()), key=str)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """Each benchmark passage that a document covers.

    Returns ``doc_id, item_id, coverage, tiles``, one row for each document row
    and passage with a coverage of at least ``coverage``.  ``benchmark`` has
    ``item_id`` and ``text``.  Null and empty texts cover nothing, and passages
    of under ``tile_words`` words can't be covered.  Repeated document rows
    each come back; repeated passages count once.
    """
    inputs = docs.select(F.col("doc_id"), F.col("text"))
    kinds = inputs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def search(block: list[tuple[object, bytes]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value, tile_words, coverage)
            for batch in batches:
                rows = [(k, *m) for k, text in enumerate(utf8(batch.column(1))) for m in passages.matches(text)]
                at, items, shares, tiles = zip(*rows) if rows else ((), (), (), ())
                columns = [
                    batch.column(0).take(pa.array(at, pa.int64())), pa.array(items, item_type),
                    pa.array(shares, pa.float64()), pa.array(tiles, pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "coverage", "tiles"])

        return inputs.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, tiles int")

    return reduce(DataFrame.unionByName, map(search, _blocks(benchmark)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tile_words: int = TILE_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that cover no benchmark passage."""
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(texts: Iterable[bytes], shared=shared) -> Iterator[bool]:
            passages = Passages(shared.value, tile_words, coverage)
            return (next(passages.matches(text), None) is None for text in texts)

        docs = filter_texts(docs, clean)
    return docs
