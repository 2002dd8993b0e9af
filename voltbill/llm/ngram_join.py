"""Documents that share most of their word n-grams, found by a prefix-filtered join.

Every document is the set of its word n-grams.  Two sets that share a given part of
all their n-grams also share one within a short prefix of each, as long as both are
sorted by the same order.  Rare n-grams come first in that order, so few sets meet.
Pairs that meet must also pass bounds on their lengths, on the positions where they
meet and on how their n-grams spread; then each is verified once.

Documents with equal sets are compared as one.  Of sets that are linked through others
already, not every pair is compared, so large groups of near copies stay cheap.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltbill.llm.components import connected_components
from voltbill.llm.frames import utf8
from voltbill.llm.slot_filter import filled_slots, may_hold
from voltbill.session import stage

SHINGLE_WORDS = 5
# Sets are linked if they share at least this percentage of their union.
MIN_PERCENT = 80

# N-grams are counted by slots of their hashes: the order that this gives is the
# same for all documents, which is all that the join needs for whole results.
_SLOTS = 1 << 20
_SLOT_BLOCK = 1 << 14
# Sets of one n-gram are paired in slices of this many, each by another task.
_SLICE_SETS = 2000
# Sets that one task holds at most twice this many of while it verifies pairs.
_CELL_SETS = 1000
# Bytes of text that are cut into words at a time, and n-grams sent at a time.
_TEXT_BLOCK = 1 << 22
_BATCH_GRAMS = 1 << 21

_SPACE = re.compile(rb"\s")
_CUTS = np.linspace(-(2.0**63), 2.0**63, 65)[1:-1].astype(np.int64)


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word n-grams of a UTF-8 text as sorted 64-bit hashes.

    Words are split at ASCII white space after lower-casing A-Z.  A text with fewer
    words is one n-gram, one without words has none.
    """
    text, parts, at = text.lower(), [], 0
    while at < len(text):
        space = _SPACE.search(text, at + _TEXT_BLOCK)
        end = space.start() if space else len(text)
        words = text[at:end].split()
        parts.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        at = end
    words = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    if not len(words):
        return np.empty(0, np.int64)
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    grams = np.full(n, size, np.uint64)
    for i in range(size):
        grams += words[i : i + n] * np.uint64(xxhash.xxh64_intdigest(b"word %d" % i) | 1)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    return np.unique(grams.view(np.int64))


class Texts(NamedTuple):
    """Documents, to be read as sets of n-grams as often as an operator needs them.

    That costs less than to store all n-grams, which take more room than the texts.
    """

    docs: DataFrame
    id_col: str
    shingle_words: int

    def map_sets(self, then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """Apply ``then`` to batches of id, ``n_shingles``, ``set_key`` (equal for equal sets) and ``shingles``."""
        words, names = self.shingle_words, [self.id_col, "n_shingles", "set_key", "shingles"]

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found, held, sent = batch.column(0), [], 0, 0
                for text in utf8(batch.column(1)):
                    found.append(shingle_set(text, words))
                    held += len(found[-1])
                    if held > _BATCH_GRAMS:
                        yield _set_batch(ids.slice(sent, len(found)), found, names)
                        found, held, sent = [], 0, sent + len(found)
                yield _set_batch(ids.slice(sent), found, names)

        return self.docs.select(self.id_col, "text").mapInArrow(lambda batches: then(sets(batches)), schema)


def _set_batch(ids: pa.Array, sets: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    sizes = np.array([len(s) for s in sets], np.int64)
    keys = np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    values = np.concatenate(sets) if sets else np.empty(0, np.int64)
    shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(values))
    return pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(keys), shingles], names=names)


def slot_frequencies(texts: Texts) -> np.ndarray:
    """How often the n-grams of each slot occur, on a logarithmic scale; of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            np.add.at(counts, _slots(batch.column(3).values.to_numpy()), 1)
        yield _slot_batch(dict(enumerate(counts.reshape(-1, _SLOT_BLOCK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.frombuffer(zlib.decompress(packed), np.int64)
                sums[block] = sums[block] + counts if block in sums else counts
        yield _slot_batch(sums)

    schema = "block int, counts binary"
    sums = texts.map_sets(count, schema).repartition("block").mapInArrow(add, schema)
    found = np.zeros(_SLOTS, np.uint8)
    for row in sums.toLocalIterator():
        counts = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
        at = row["block"] * _SLOT_BLOCK
        found[at : at + _SLOT_BLOCK] = np.minimum(6 * np.log2(1 + counts), 255)
    return found


def _slots(grams: np.ndarray) -> np.ndarray:
    return grams & (_SLOTS - 1)


def _slot_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    used = {block: zlib.compress(counts.tobytes(), 1) for block, counts in blocks.items() if counts.any()}
    columns = [pa.array(list(used), pa.int32()), pa.array(list(used.values()), pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["block", "counts"])


def prefix_grams(
    texts: Texts, frequencies: Broadcast, min_percent: int = MIN_PERCENT, wanted: Broadcast | None = None
) -> DataFrame:
    """The rarest n-grams of each set: ``gram``, ``set_key``, ``size`` and ``at``.

    Enough of them that sets which share ``min_percent`` have one in common.
    ``at`` is the position in the order from rare to frequent.  ``wanted`` may hold a
    filter of the n-grams to return.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            ends, values = batch.column(3).offsets.to_numpy(), batch.column(3).values.to_numpy()
            classes = frequencies.value[_slots(values)]
            grams, keys, sizes, places = [], [], [], []
            for key, start, end in zip(batch.column(2).to_numpy(), ends[:-1], ends[1:], strict=True):
                if start == end or key in known:
                    continue
                known.add(key)
                size = int(end - start)
                prefix = size - -(-size * min_percent // 100) + 1
                rare = np.argsort(classes[start:end], kind="stable")[:prefix]
                grams.append(values[start:end][rare])
                keys.append(key)
                sizes.append(size)
                places.append(prefix)
            if len(known) > 1_000_000:
                known.clear()
            columns = [
                np.concatenate([*grams, np.empty(0, np.int64)]),
                np.repeat(np.array(keys, np.int64), places),
                np.repeat(np.array(sizes, np.int32), places),
                np.concatenate([*map(np.arange, places), np.empty(0, np.int64)]).astype(np.int32),
            ]
            if wanted:
                passing = may_hold(wanted.value, columns[0])
                columns = [column[passing] for column in columns]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "set_key", "size", "at"])

    return texts.map_sets(run, "gram long, set_key long, size int, at int")


def may_link(a: str, b: str, min_percent: int) -> Column:
    """Whether two sets that meet in an n-gram can share ``min_percent`` of their union.

    By their lengths, and by how many n-grams each has from there on.
    """
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    left = F.least(size - F.col(f"{a}.at"), other - F.col(f"{b}.at"))
    near = F.least(size, other) * 100 >= F.greatest(size, other) * min_percent
    return near & (left.cast("long") * (100 + min_percent) >= (size.cast("long") + other) * min_percent)


def linked_sets(texts: Texts, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Edges ``a, b`` that connect the keys of all sets which share ``min_percent``.

    First every set is compared with up to four others at each of its rare n-grams.  Then
    the sets that still aren't connected, but meet, are compared pair by pair.
    """
    send = texts.docs.sparkSession.sparkContext.broadcast
    frequencies = send(slot_frequencies(texts))
    met = (
        prefix_grams(texts, frequencies, min_percent).groupBy("gram")
        .agg(F.min("set_key").alias("lo"), F.max("set_key").alias("hi")).where("lo <> hi").select("gram")
    )
    met = stage(met, "met")
    grams = prefix_grams(texts, frequencies, min_percent, send(filled_slots(met)))
    grams = stage(grams.join(met, "gram").dropDuplicates(["gram", "set_key"]), "grams")

    own = F.struct("set_key", "size", "at")
    # The same few sets are chosen at most n-grams of a group of near copies.
    chosen = [choose(own, order) for order in ("set_key", F.xxhash64("set_key")) for choose in (F.min_by, F.max_by)]
    ends = grams.groupBy("gram").agg(F.array(*chosen).alias("ends"))
    stars = (
        grams.select("gram", own.alias("a")).join(ends, "gram")
        .select("a", F.explode("ends").alias("b"))
        .where(F.col("a.set_key") != F.col("b.set_key")).where(may_link("a", "b", min_percent))
    )
    tested = _distinct_pairs(stars)
    found = stage(verified(tested, texts, min_percent), "links")

    roots = connected_components(found).withColumnRenamed("node", "set_key")
    rooted = grams.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    slices = F.ceil(F.count("*") / _SLICE_SETS).cast("int").alias("slices")
    open_grams = rooted.groupBy("gram").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), slices).where("lo <> hi")
    members = stage(rooted.join(open_grams.select("gram", "slices"), "gram"), "members")
    own = F.struct("set_key", "size", "at", "root")
    a = members.select("gram", F.pmod(F.xxhash64("set_key"), "slices").cast("int").alias("slice"), own.alias("a"))
    b = members.select("gram", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"), own.alias("b"))
    apart = F.col("a.root") < F.col("b.root")
    rest = a.join(b, ["gram", "slice"]).where(apart & may_link("a", "b", min_percent))
    rest = _distinct_pairs(rest).join(tested, ["a", "b"], "left_anti")
    return found.unionByName(verified(stage(rest, "pairs"), texts, min_percent))


def _of_keys(texts: Texts, wanted: Broadcast) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2).to_numpy()
            # Copies within a batch are sent once.
            first = np.unique(keys, return_index=True)[1]
            yield batch.select([2, 3]).take(pa.array(first[may_hold(wanted.value, keys[first])]))

    return texts.map_sets(run, "set_key long, shingles array<long>")


def _distinct_pairs(met: DataFrame) -> DataFrame:
    a, b = F.col("a.set_key"), F.col("b.set_key")
    return stage(met.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "pairs")


def verified(pairs: DataFrame, texts: Texts, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Edges that connect the pairs ``a, b`` whose sets share ``min_percent`` of their union.

    Pairs are dealt to cells by both keys, so a set travels once for each cell it is
    needed in, not for each pair, and a task holds the sets of one cell at a time.  A
    cell has fewer edges than sets: pairs that are connected there already are skipped.
    """
    keys = stage(pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), "keys")
    wanted_keys = texts.docs.sparkSession.sparkContext.broadcast(filled_slots(keys))
    sets = _of_keys(texts, wanted_keys).join(keys, "set_key").dropDuplicates(["set_key"])
    side = max(1, -(-keys.count() // _CELL_SETS))
    row, column = (F.pmod(F.xxhash64(c), F.lit(side)) for c in "ab")
    dealt = pairs.withColumn("cell", row * side + column)
    partners = dealt.select("cell", F.col("a").alias("set_key"), F.col("b").alias("partner")).unionByName(
        dealt.select("cell", F.col("b").alias("set_key"), F.lit(None).cast("long").alias("partner"))
    )
    wanted = partners.groupBy("cell", "set_key").agg(F.collect_list("partner").alias("partners"))
    rows = wanted.join(sets, "set_key").select("cell", "set_key", "partners", "shingles")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, waiting = None, {}, []
        for batch in batches:
            links = []
            shingles = batch.column(3)
            for k, (cell, key) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                if cell != at:
                    links.extend(_links(held, waiting, min_percent))
                    at, held, waiting = cell, {}, []
                held[key] = shingles[k].values.to_numpy().copy()
                if found := batch.column(2)[k].as_py():
                    waiting.append((key, found))
            yield _edge_batch(links)
        yield _edge_batch(list(_links(held, waiting, min_percent)))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(check, "a long, b long")


def _links(
    sets: dict[int, np.ndarray], waiting: list[tuple[int, list[int]]], min_percent: int
) -> Iterator[tuple[int, int]]:
    spread = {key: np.diff(np.searchsorted(own, _CUTS), prepend=0, append=len(own)) for key, own in sets.items()}
    parent = {key: key for key in sets}

    def root(key: int) -> int:
        while parent[key] != key:
            parent[key] = key = parent[parent[key]]
        return key

    for key, partners in waiting:
        own = sets[key]
        total = np.array([len(own) + len(sets[p]) for p in partners])
        # No more can be common than the smaller number between any two cuts.
        most = np.minimum(spread[key], np.stack([spread[p] for p in partners])).sum(axis=1)
        for k in np.flatnonzero(most * (100 + min_percent) >= total * min_percent):
            a, b = root(key), root(partners[k])
            if a == b:
                continue
            other = sets[partners[k]]
            common = int((own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other).sum())
            if 100 * common >= min_percent * (total[k] - common):
                parent[a] = b
                yield key, partners[k]


def _edge_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Group documents that share ``min_percent`` of their word n-grams.

    Returns for each row ``id_col``, ``n_shingles`` (its distinct n-grams) and
    ``component_id``: the smallest id reachable over links, its own included.  Null
    texts and texts without words have no n-grams and are linked with nothing.  Rows
    with a null id are grouped like others but never name a group unless it has no
    other id.  Repeated rows each come back.  Other columns of ``docs`` are ignored.
    Hashes of 64 bits stand for n-grams and sets.  ``docs`` is read several times, so
    store what is costly to compute first.
    """
    texts = Texts(docs, id_col, shingle_words)
    kind = docs.schema[id_col].dataType.simpleString()

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.select([0, 1, 2]) for batch in batches)

    sets = stage(texts.map_sets(sizes, f"`{id_col}` {kind}, n_shingles long, set_key long"), "sizes")
    roots = connected_components(linked_sets(texts, min_percent)).withColumnRenamed("node", "set_key")
    firsts = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min(id_col).alias("first_id"))
    rooted = firsts.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("set_key", "root").join(names, "root").select("set_key", "component_id")
    return sets.select(id_col, "n_shingles", "set_key").join(groups, "set_key", "left").select(
        id_col, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(id_col)).alias("component_id")
    )
