"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltbill.llm.components import connected_components
from voltbill.llm.frames import free_name, map_texts
from voltbill.session import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Fingerprints that meet in one task at most twice this many at a time.
SHARD_ROWS = 4096
# A tree node splits only if that leaves at most this share of its comparisons.
SPLIT_GAIN = 0.7


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    Words are split at ASCII white space after lower-casing A-Z.  Each run of
    ``shingle_words`` words, repeats included, votes with its XXH64 hash; a bit
    is set if it is set in over half the hashes.  A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(words[i:] for i in range(size)))
    n = len(words) - size + 1
    hashes = np.fromiter((digest(join(s), HASH_SEED) for s in shingles), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.add.reduce(np.unpackbits(octets, axis=1, bitorder="little"), axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fp`` (the fingerprint as a long) for each row of ``docs``."""
    return map_texts(docs, lambda texts: ((fingerprint(t, shingle_words),) for t in texts), "fp long", id_col)


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b`` that connect all of ``distinct.fp`` within ``max_bits`` bits.

    At this radius one tree over whole fingerprints would have to visit both
    sides of nearly every node, as unrelated fingerprints all lie about 32 bits
    apart.  So the trees stand in shards.  The 64 bits are cut into
    ``max_bits + 2`` blocks; fingerprints that differ in ``max_bits`` bits agree
    on two blocks at least, so each close pair meets in the shard of some pair
    of blocks.  Each shard is searched through a vantage-point tree.  A shard of
    over ``SHARD_ROWS`` members is dealt out as pairs of slices, so no task
    holds more than two slices.  Not all pairs come back, but enough of them to
    connect whatever is connected.
    """
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block_masks = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    masks = [_signed(a | b) for a, b in combinations(block_masks, 2)]
    keyed = distinct.select("fp", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("family", "mask")).select(
        "family", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp"
    )
    crowded = keyed.groupBy("family", "key").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / SHARD_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    shards = (
        keyed.join(crowded, ["family", "key"])
        .withColumn("slices", slices)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
        .select("family", "key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "fp")
        .repartition("family", "key", "lo", "hi")
        .groupBy("family", "key", "lo", "hi")
        .agg(F.collect_list("fp").alias("fps"))
        .select("fps")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges: set[tuple[int, int]] = set()
            for shard in batch.column(0):
                edges.update(shard_links(shard.as_py(), max_bits))
            a, b = zip(*edges) if edges else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return shards.mapInArrow(search, "a long, b long")


def shard_links(members: list[int], max_bits: int) -> Iterable[tuple[int, int]]:
    """Edges that connect the fingerprints of one shard within ``max_bits`` bits."""
    if len(members) == 2:
        a, b = members
        return [(a, b)] if ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= max_bits else []
    points = np.unique(np.array(members, np.int64)).view(np.uint64)
    parent = np.arange(len(points))
    _grow(points, np.arange(len(points)), parent, max_bits)
    signed = points.view(np.int64)
    return [(int(signed[i]), int(signed[r])) for i in range(len(points)) if (r := _root(parent, i)) != i]


def _grow(points: np.ndarray, own: np.ndarray, parent: np.ndarray, radius: int) -> None:
    """Search one node of the vantage-point tree, joining what lies within ``radius``.

    By the triangle inequality, points whose distances to the vantage point
    differ by over ``radius`` can't be close.  So the node splits at the middle
    distance, and only the ring beside the boundary goes to both sides.  Where
    the ring is too full for a split to save work, the next point is compared
    with all the others instead.
    """
    while len(own) > 1:
        vantage, own = own[0], own[1:]
        far = np.bitwise_count(points[own] ^ points[vantage]).astype(np.int64)
        for i in own[far <= radius]:
            _join(parent, vantage, i)
        if not len(own):
            break
        middle = int(np.median(far))
        inner, outer = own[far <= middle], own[far > middle - radius]
        if len(inner) ** 2 + len(outer) ** 2 < SPLIT_GAIN * len(own) ** 2:
            _grow(points, inner, parent, radius)
            own = outer


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _join(parent: np.ndarray, a: int, b: int) -> None:
    a, b = _root(parent, a), _root(parent, b)
    parent[max(a, b)] = min(a, b)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group near-duplicate documents.

    Returns for each row ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``: the smallest id reachable over links of at most
    ``max_bits`` differing bits, its own included.  Null texts count as empty;
    all texts without words form one group.  Rows with a null id are grouped
    like others but never name a group unless it has no other id.  Repeated
    rows each come back.  Other columns of ``docs`` are ignored.
    """
    prints = stage(fingerprints(docs, id_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.select("fp", "root").join(names, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep one row of each group of near-duplicate documents.

    The row with the smallest ``doc_id`` stays (null last; of equal ids, the
    first as read).  All columns come back unchanged.  The rows are staged with
    a row number first, so that rows which are equal in every column can be
    told apart.
    """
    row = free_name(docs, "row_number_")
    staged = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(staged, row, shingle_words, max_bits).select(row, "component_id")
    ranked = staged.select(row, F.col("doc_id").alias("doc_id_")).join(groups, row)
    best = ranked.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id_").isNull(), F.col("doc_id_"), F.col(row).alias("row_"))).alias("best")
    )
    others = ranked.join(best, "component_id").where(F.col(row) != F.col("best.row_")).select(row)
    return staged.join(others, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
