"""Phrases whose words stand together far more often than their frequencies suggest.

Texts are gathered in shards.  Each shard is indexed by its Burrows-Wheeler transform
over word numbers, forwards and backwards, and all its phrases of a limited length are
counted by extending intervals of the index: to the left in one, to the right in the
other.  The shards' counts are then summed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltbill.llm.frames import utf8
from voltbill.llm.slot_filter import filled_slots, may_hold
from voltbill.session import stage

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is dropped if a longer one holds this percentage of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"

_SHARD_WORDS = 1 << 19
_TO_PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_BREAK = 0


class Phrases(NamedTuple):
    """Phrases of one length: their words, occurrences, and intervals in both indexes."""

    words: np.ndarray  # a row of word numbers for each phrase
    counts: np.ndarray
    forward: np.ndarray  # first row in the index of the text
    backward: np.ndarray  # first row in the index of the reversed text


class Index:
    """The transform of a sequence whose rows are sorted by their first ``depth`` words.

    That is enough to look up all phrases of up to ``depth`` words.
    """

    def __init__(self, sequence: np.ndarray, depth: int) -> None:
        size = int(sequence.max()) + 1
        keys = sequence
        for i in range(1, depth):
            if int(keys.max()) >= (1 << 62) // size:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * size + np.roll(sequence, -i)
        self.before = np.roll(sequence, 1)[np.argsort(keys, kind="stable")]
        self.steps = np.empty(len(sequence), np.int64)
        self.steps[np.argsort(self.before, kind="stable")] = np.arange(len(sequence))

    def extend(self, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every word that stands before the given intervals' phrases.

        For each: the interval's number, the word, its occurrences there, the first row
        of the longer phrase, and how many rows of the interval have a smaller word.
        """
        owner = np.repeat(np.arange(len(first)), counts)
        starts = np.cumsum(counts) - counts
        rows = np.arange(len(owner)) - starts[owner] + first[owner]
        size = int(self.before.max()) + 1
        met, at, times = np.unique(owner * size + self.before[rows], return_index=True, return_counts=True)
        owner, words = np.divmod(met, size)
        smaller = np.cumsum(times) - times - starts[owner]
        found = words != _BREAK
        return tuple(c[found] for c in (owner, words, times, self.steps[rows[at]], smaller))


class Shard:
    """Texts of one language, as word numbers with a break after each piece."""

    def __init__(self) -> None:
        self.numbers = defaultdict(count(1).__next__)
        self.pieces = [np.zeros(1, np.int64)]
        self.size = 0

    def add(self, text: bytes) -> None:
        number, found = self.numbers.__getitem__, []
        for piece in text.lower().translate(_TO_PIECES).split(b"\n"):
            if words := piece.split():
                found.extend(map(number, words))
                found.append(_BREAK)
        self.pieces.append(np.array(found, np.int64))
        self.size += len(found)

    def phrases(
        self, max_words: int, salt: int, wanted: np.ndarray | None = None, known: int = 0
    ) -> Iterator[tuple[Phrases, np.ndarray]]:
        """Phrases by length, with their keys.

        ``wanted`` may hold a filter of the keys of phrases with up to ``known`` words;
        others of these lengths are left out, and so are longer ones that end in them.
        """
        sequence = np.concatenate(self.pieces)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))
        hashes = np.concatenate([np.zeros(1, np.uint64), hashes])
        counts = np.bincount(sequence)
        first = (np.cumsum(counts) - counts)[1:]
        level = Phrases(np.arange(1, len(counts))[:, None], counts[1:], first, first)
        forward = Index(sequence, max_words) if max_words > 1 else None
        backward = Index(sequence[::-1], max_words) if max_words > 2 else None
        for length in range(1, max_words + 1):
            if length == 2:
                owner, words, times, rows, smaller = forward.extend(level.forward, level.counts)
                longer = np.column_stack([words, level.words[owner]])
                level = Phrases(longer, times, rows, level.backward[owner] + smaller)
            elif length > 2:
                owner, words, times, rows, smaller = backward.extend(level.backward, level.counts)
                longer = np.column_stack([level.words[owner], words])
                level = Phrases(longer, times, level.forward[owner] + smaller, rows)
            keys = phrase_keys(hashes[level.words], salt)
            if wanted is not None:
                asked = keys if length <= known else phrase_keys(hashes[level.words[:, -known:]], salt)
                passing = may_hold(wanted, asked)
                level, keys = Phrases(*(c[passing] for c in level)), keys[passing]
            yield level, keys


def phrase_keys(hashes: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash for each row of word hashes."""
    keys = np.full(len(hashes), salt, np.uint64)
    for column in hashes.T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return (keys * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """The texts of a task by language, in shards of bounded size."""
    held: dict[str, Shard] = defaultdict(Shard)
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            held[language].add(text)
            if held[language].size > _SHARD_WORDS:
                yield language, held.pop(language)
            elif len(held) > 1 and sum(s.size for s in held.values()) > 2 * _SHARD_WORDS:
                yield from held.items()
                held.clear()
    yield from held.items()


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``times`` of all phrases with ``min_count`` occurrences.

    One more row for each language has no words and all word occurrences.  Phrases are
    counted by their keys first, length by length, and longer ones only where their
    parts are frequent enough; then those that may be frequent are spelled out.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    send, wanted = docs.sparkSession.sparkContext.broadcast, None
    for length in range(2, max(2, max_words) + 1):
        found = filled_slots(_frequent_keys(texts, length, min_count, wanted))
        wanted = send(found if wanted is None else found | wanted.value)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, shard in _shards(batches):
            total = sum(int((piece != _BREAK).sum()) for piece in shard.pieces)
            yield _counted(language, [""], 0, [total])
            words = ["", *(w.decode() for w in shard.numbers)]
            for phrases, _ in shard.phrases(max_words, _salt(language), wanted.value, max_words):
                for at in range(0, len(phrases.counts), 100_000):
                    chosen = phrases.words[at : at + 100_000]
                    spelled = [" ".join([words[i] for i in row]) for row in chosen.tolist()]
                    yield _counted(language, spelled, chosen.shape[1], phrases.counts[at : at + 100_000])

    return (
        texts.mapInArrow(spell, "lang string, phrase string, words int, times long")
        .groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))
        .where((F.col("times") >= min_count) | (F.col("words") == 0))
    )


def _frequent_keys(texts: DataFrame, length: int, min_count: int, wanted: Broadcast | None) -> DataFrame:
    """The keys of frequent phrases of one length; single words come with the pairs."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, shard in _shards(batches):
            for phrases, found in shard.phrases(length, _salt(language), wanted and wanted.value, length - 1):
                if length == 2 or phrases.words.shape[1] == length:
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(phrases.counts)], names=["key", "times"])

    sums = texts.mapInArrow(keys, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    return sums.where(F.col("times") >= min_count).select("key")


def _counted(language: str, phrases: list[str], words: int, times: np.ndarray | list[int]) -> pa.RecordBatch:
    n = len(phrases)
    columns = [pa.repeat(language, n), pa.array(phrases, pa.string()), pa.repeat(pa.scalar(words, pa.int32()), n)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(times, pa.int64())], names=["lang", "phrase", "words", "times"])


def _salt(language: str) -> int:
    return xxhash.xxh64_intdigest(language.encode())


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT, top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    A phrase with ``a`` occurrences that is cut into parts with ``l`` and ``r`` scores
    a * a / (l * r) in millionths; the cut with the lowest score counts, of equal ones the
    first.  Phrases that mostly occur within a longer one are left out.  Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all word occurrences of the
    language) and ``score``.

    Words are split at blanks after lower-casing A-Z, and don't join across punctuation
    or line ends.  Null texts count as empty, null languages as ``und``; rows that are
    repeated count each time.  Other columns are ignored.
    """
    counts = stage(phrase_counts(docs, max_words, min_count), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    found = counts.where("words > 1").withColumn("own", F.split("phrase", " "))
    part = counts.where("words > 0").select("lang", "phrase", "times")

    cut = F.explode(F.expr("sequence(1, words - 1)")).alias("k")
    first, rest = F.expr("array_join(slice(own, 1, k), ' ')"), F.expr("array_join(slice(own, k + 1, words), ' ')")
    wide = "decimal(38,0)"
    scored = (
        found.select("lang", "phrase", "own", "words", F.col("times").alias("a"), cut)
        .withColumns({"first": first, "rest": rest})
        .join(part.withColumnsRenamed({"phrase": "first", "times": "l"}), ["lang", "first"])
        .join(part.withColumnsRenamed({"phrase": "rest", "times": "r"}), ["lang", "rest"])
        .withColumn("score", F.expr(f"(cast(1000000 as {wide}) * a * a) div (cast(l as {wide}) * r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.expr("""
        flatten(transform(sequence(2, words - 1), m ->
            transform(sequence(1, words - m + 1), i -> array_join(slice(own, i, m), ' '))))
    """)
    covered = (
        found.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "times")
        .groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    )
    free = F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(covered, ["lang", "phrase"], "left").where(free)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
