"""Stretches of text that repeat themselves, found through a grammar of the text.

A run is a maximal stretch of words with a period: words one period apart are equal,
and it holds two periods at least.  Re-Pair replaces the most frequent pair of
neighbours by a new symbol until no pair occurs twice.  What crosses the middle of a
symbol is then sought once, and translated to every place where the symbol stands.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltbill.llm.frames import utf8

MIN_WORDS = 12

# Comparisons of two positions that are made at a time.
_COMPARED = 1 << 20

# Columns: first word, length, smallest period.
Runs = np.ndarray


def word_ids(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    numbers = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS) -> Runs:
    """All runs of ``min_words`` words or more, by start, then period."""
    found = []
    for start, end in repetitive_parts(ids, min_words):
        runs = _grammar_runs(ids[start:end], min_words)
        runs[:, 0] += start
        found.append(runs)
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repetitive_parts(ids: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Parts of the text that hold all runs; most texts have none.

    Each two neighbours in a run also stand one period before or after, but for the
    two in the middle of a run of exactly two periods.  So a run covers one stretch of
    repeated neighbours, or two stretches side by side, each at least half as long.
    """
    if len(ids) < min_words:
        return []
    pairs = ids[:-1] * (ids.max() + 1) + ids[1:]
    _, kinds, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    breaks = np.concatenate([[0], np.flatnonzero(counts[kinds] == 1) + 1, [len(ids)]])
    parts: list[tuple[int, int]] = []
    for start, end in zip(breaks[:-1].tolist(), breaks[1:].tolist(), strict=True):
        if 2 * (end - start) < min_words:
            continue
        if parts and parts[-1][1] == start:
            start = parts.pop()[0]
        parts.append((start, end))
    return [(start, end) for start, end in parts if end - start >= min_words]


def replace_pairs(ids: np.ndarray) -> tuple[list[tuple[int, int]], list[int]]:
    """The Re-Pair grammar of a text: the pair behind each new symbol, and what is left.

    New symbols are numbered on from the largest id.  Of equally frequent pairs the
    oldest goes first, which keeps the symbols' trees flat.
    """
    symbols = [*ids.tolist(), -1]
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i in range(len(ids) - 1):
        pair = symbols[i], symbols[i + 1]
        if pair[0] != pair[1] or i - 1 not in places[pair]:
            places[pair].add(i)
    born = count()
    queue = [(-len(at), next(born), pair) for pair, at in places.items() if len(at) > 1]
    heapq.heapify(queue)
    rules: list[tuple[int, int]] = []
    base = int(ids.max()) + 1

    def forget(i: int) -> None:
        if i >= 0 and symbols[after[i]] >= 0:
            places[symbols[i], symbols[after[i]]].discard(i)

    while queue:
        counted, age, pair = heapq.heappop(queue)
        at = places[pair]
        if len(at) < 2:
            continue
        if len(at) < -counted:
            heapq.heappush(queue, (-len(at), age, pair))
            continue
        new = base + len(rules)
        rules.append(pair)
        touched = set()
        for i in sorted(at):
            second = after[i]
            if symbols[i] != pair[0] or symbols[second] != pair[1]:
                continue
            forget(before[i])
            forget(second)
            symbols[i], symbols[second] = new, -2
            after[i] = after[second]
            before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and symbols[after[left]] >= 0:
                    met = symbols[left], symbols[after[left]]
                    if met[0] != met[1] or before[left] not in places[met]:
                        places[met].add(left)
                        touched.add(met)
        del places[pair]
        for met in touched:
            if len(places[met]) > 1:
                heapq.heappush(queue, (-len(places[met]), next(born), met))
    left, i = [], 0
    while i < len(ids):
        left.append(symbols[i])
        i = after[i]
    return rules, left


def _grammar_runs(ids: np.ndarray, min_words: int) -> Runs:
    _, ids = np.unique(ids, return_inverse=True)
    rules, level = replace_pairs(ids)
    base = int(ids.max()) + 1
    # What is left is joined pair by pair, so that one symbol stands for the text.
    while len(level) > 1:
        pairs = list(zip(level[::2], level[1::2]))
        odd = level[len(pairs) * 2 :]
        level = [base + len(rules) + k for k in range(len(pairs))] + odd
        rules.extend(pairs)
    sizes = [1] * base
    for a, b in rules:
        sizes.append(sizes[a] + sizes[b])
    places: dict[int, np.ndarray] = {level[0]: np.zeros(1, np.int64)}
    spans, standing = [], []
    for symbol in range(len(sizes) - 1, base - 1, -1):
        # A symbol is younger than its parts, so all its places are known by now; the
        # parts of symbols too short for a run have none.
        at, (a, b) = places.pop(symbol, None), rules[symbol - base]
        if sizes[symbol] < min_words:
            continue
        spans.append((at[0], at[0] + sizes[a], at[0] + sizes[symbol]))
        standing.append(at)
        for part, own in ((a, at), (b, at + sizes[a])):
            if part >= base:
                places[part] = np.concatenate([places[part], own]) if part in places else own
    return _translated(ids, _crossing_runs(ids, np.array(spans), min_words), standing)


def _crossing_runs(ids: np.ndarray, spans: np.ndarray, min_words: int) -> np.ndarray:
    """Runs across the middle of each span (start, middle, end), cut off at its ends.

    Columns: the span's number, then start within it, length and period.  Of a run with
    period q, either the word q before the middle or the last one before the middle
    begins a stretch of words that are equal q words on.
    """
    ranks = _block_ranks(ids, int((spans[:, 2] - spans[:, 0]).max()))
    found, half = [], (spans[:, 2] - spans[:, 0]) // 2
    ends = np.cumsum(half)
    for first in range(0, int(ends[-1]), _COMPARED):
        asked = np.arange(first, min(first + _COMPARED, ends[-1]))
        span = np.searchsorted(ends, asked, side="right")
        period = asked - (ends - half)[span] + 1
        start, middle, end = spans[span].T
        for at in (middle - period, middle - 1):
            inside = (at >= start) & (at + period < end)
            inside[inside] = ids[at[inside]] == ids[(at + period)[inside]]
            s, p, k, lo, hi = (v[inside] for v in (at, period, span, start, end))
            right = _common(ranks, s, s + p, hi - s - p)
            left = _common_before(ranks, s, s + p, s - lo)
            long = (left + right >= p) & (left + right + p >= min_words)
            columns = k, s - left - lo, left + right + p, p
            found.append(np.stack([c[long] for c in columns], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _translated(ids: np.ndarray, crossing: np.ndarray, standing: list[np.ndarray]) -> Runs:
    """The runs at every place of their symbols, without those that go on beyond it.

    Those are whole in a larger symbol.  Of equal stretches the smallest period stays.
    """
    times = np.array([len(standing[k]) for k in crossing[:, 0]], np.int64)
    at = np.concatenate([*(standing[k] for k in crossing[:, 0]), np.empty(0, np.int64)])
    start, length, period = np.repeat(crossing[:, 1:], times, axis=0).T
    start, end = at + start, at + start + length
    padded = np.concatenate([ids, [-1]])
    goes_on = (start > 0) & (padded[start - 1] == padded[start - 1 + period])
    goes_on |= (end < len(ids)) & (padded[end] == padded[end - period])
    runs = np.stack([start, length, period], axis=1)[~goes_on]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _block_ranks(ids: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, numbers that tell the stretches of that length apart."""
    ranks = [ids]
    while 2 << len(ranks) <= 2 * longest and 1 << len(ranks) <= len(ids):
        last, step = ranks[-1], 1 << (len(ranks) - 1)
        both = last[:-step] * (last.max() + 1) + last[step:]
        ranks.append(np.unique(both, return_inverse=True)[1])
    return ranks


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and ``b`` (the later place) on are equal, ``room`` at most."""
    same = np.zeros(len(a), np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        fits = np.flatnonzero(same + (1 << power) <= room)
        equal = ranks[power][a[fits] + same[fits]] == ranks[power][b[fits] + same[fits]]
        same[fits[equal]] += 1 << power
    return same


def _common_before(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many words just before ``a`` and ``b`` are equal, ``room`` at most."""
    same = np.zeros(len(a), np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        more = same + (1 << power)
        fits = np.flatnonzero(more <= room)
        equal = ranks[power][a[fits] - more[fits]] == ranks[power][b[fits] - more[fits]]
        same[fits[equal]] += 1 << power
    return same


def collapse(words: list[bytes], runs: Runs) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of each text, and the text without their repetitions.

    Returns for each row ``id_col``, ``runs`` (``start``, ``length`` and ``period`` in
    words, by start, then period) and ``collapsed``: the words joined by single spaces,
    of each run only the first period.  Words are split at ASCII white space.  Null
    texts count as empty: no runs, empty ``collapsed``.  Repeated rows each come back;
    other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    fields = [pa.field(n, pa.int64()) for n in ("start", "length", "period")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [np.empty((0, 3), np.int64)], []
            for text in utf8(batch.column(1)):
                words = text.split()
                runs.append(find_runs(word_ids(words), min_words))
                texts.append(collapse(words, runs[-1]).decode())
            ends = np.cumsum([len(r) for r in runs]).astype(np.int32)
            columns = [pa.array(np.ascontiguousarray(c)) for c in np.concatenate(runs).T]
            listed = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=fields))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), listed, pa.array(texts, pa.string())], names=[id_col, "runs", "collapsed"]
            )

    schema = f"`{id_col}` {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(id_col, "text").mapInArrow(run, schema)
