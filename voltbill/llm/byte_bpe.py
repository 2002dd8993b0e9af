"""Byte-level BPE by replaying the merges over all words of a block at once."""

from __future__ import annotations

import base64
import gc
import os
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltbill.llm.frames import utf8

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pattern that the published rank files were trained with.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A task remembers the ids of at most this many distinct words.
CACHED_WORDS = 200_000
# Texts are encoded in blocks of about this many characters.
BLOCK_CHARS = 2_000_000


_NONE = np.iinfo(np.int32).max


class MergeTable:
    """The vocabulary: token bytes by id, and the id that each pair of ids merges into."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int32)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge that each pair allows, ``_NONE`` if it allows none."""
        if not len(self.pairs):
            return np.full(len(left), _NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], _NONE)


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """The ranks in a ``.tiktoken`` file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def replay_merges(words: list[bytes], table: MergeTable) -> list[list[int]]:
    """The token ids of each word (not empty), for all words in one pass over the merges.

    All words lie on one tape.  An inverted index leads from a merge to the
    places where its pair stands.  The lowest rank is always applied next, at
    all its places at once, and only the pairs beside a merged one are looked
    up anew.  Words don't touch each other, so each sees its merges in the same
    order as if it were encoded alone.
    """
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    ids = table.bytes[np.frombuffer(b"".join(words), np.uint8)]
    after = np.arange(1, len(ids) + 1, dtype=np.int32)
    after[ends - 1] = -1
    before = np.arange(-1, len(ids) - 1, dtype=np.int32)
    before[ends - sizes] = -1
    merge = np.full(len(ids), _NONE, np.int32)  # what the pair that starts here merges into
    index: dict[int, list[np.ndarray]] = {}
    pending: list[int] = []

    def look_up(places: np.ndarray) -> None:
        """Work out and index the pairs that start at these places."""
        merge[places] = _NONE
        places = places[after[places] >= 0]
        ranks = table.merge_of(ids[places], ids[after[places]])
        merge[places] = ranks
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[cuts[:-1]].tolist() if len(ranks) else (), cuts, cuts[1:]):
            if rank == _NONE:
                break
            if rank in index:
                index[rank].append(places[a:b])
            else:
                index[rank] = [places[a:b]]
                heappush(pending, rank)

    look_up(np.arange(len(ids), dtype=np.int32))
    while pending:
        rank = heappop(pending)
        places = np.sort(np.concatenate(index.pop(rank)))
        fresh = merge[places] == rank  # elsewhere a neighbour was merged first
        fresh[1:] &= places[1:] != places[:-1]
        places = places[fresh]
        if len(places) > 1:
            places, later = _without_overlap(places, rank, ids, after, table)
            if len(later):
                index[rank] = [later]
                heappush(pending, rank)
        if not len(places):
            continue
        right = after[places]
        beyond = after[right]
        ids[places], ids[right] = rank, -1
        merge[right] = _NONE
        after[places] = beyond
        inner = beyond >= 0
        before[beyond[inner]] = places[inner]
        left = before[places]
        other = left >= 0
        other[1:] &= left[1:] != places[:-1]
        look_up(np.concatenate([places, left[other]]))
    alive = ids >= 0
    kept = ids[alive].tolist()
    cuts = np.cumsum(alive)[ends - 1].tolist()
    return [kept[a:b] for a, b in zip([0, *cuts[:-1]], cuts)]


def _without_overlap(
    places: np.ndarray, rank: int, ids: np.ndarray, after: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """The places to merge now, leftmost first where pairs overlap, and those to look at again.

    A place must also wait if the merge to its left makes a pair that comes
    before ``rank`` and takes its first token.
    """
    right = after[places]
    wait = np.zeros(len(places), bool)
    overlap = right[:-1] == places[1:]
    if overlap.any():
        starts = np.flatnonzero(np.concatenate([[True], ~overlap]))
        run = np.arange(len(places)) - np.repeat(starts, np.diff([*starts, len(places)]))
        places = places[run % 2 == 0]
        right = after[places]
        wait = np.zeros(len(places), bool)
    beside = np.flatnonzero(after[right[:-1]] == places[1:])
    if len(beside):
        taken = table.merge_of(np.full(len(beside), rank), ids[places[beside + 1]]) < rank
        if taken.any():
            first = beside[taken][0] + 1
            wait[first:] = True
    return places[~wait], places[wait]


class Encoder:
    """Encodes texts in blocks, replaying the merges over the words new to it.

    Texts are cut at the spaces between visible characters, where a word always
    starts; the pieces encode independently and are remembered.
    """

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, list[int]] = {}  # ids of a piece with a space in front
        self.split = regex.compile(PATTERN).findall
        self.part = regex.compile(r"(?<=\S) (?=\S)").split
        self.odd_space = regex.compile(r" \s|\s |^ | $|[\x1c-\x1f\x85]").search

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each text, as if it were encoded alone."""
        block: list[list[str]] = []
        size = 0
        for text in texts:
            block.append(self.part(text) if self.odd_space(text) else text.split(" "))
            size += len(text)
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> Iterator[list[int]]:
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        openings = [pieces[0] for pieces in block]
        for pieces in block:
            del pieces[0]
        new = list(set(chain.from_iterable(block)).difference(known))
        encoded = self._encode_pieces([*openings, *[" " + piece for piece in new]])
        known.update(zip(new, encoded[len(openings) :]))
        for opening, pieces in zip(encoded, block):
            yield [*opening, *chain.from_iterable(map(known.__getitem__, pieces))]

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        split = [self.split(piece) for piece in pieces]
        words = list(set(chain.from_iterable(split)))
        if not words:
            return [[] for _ in pieces]
        ids = dict(zip(words, replay_merges([w.encode() for w in words], self.table), strict=True))
        return [ids[parts[0]] if len(parts) == 1 else [i for part in parts for i in ids[part]] for parts in split]


class Decoder:
    """Turns ids back into bytes, for many texts in a few vector operations."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tape = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int32)
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes

    def decode(self, ids: np.ndarray, cuts: np.ndarray) -> pa.BinaryArray:
        """The bytes of each text; text ``k`` has the ids from ``cuts[k]`` to ``cuts[k + 1]``."""
        sizes = self.sizes[ids]
        ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(sizes, dtype=np.int32)])
        places = np.repeat(self.starts[ids] - ends[:-1], sizes)
        places += np.arange(len(places), dtype=np.int32)
        buffers = [None, pa.py_buffer(ends[cuts]), pa.py_buffer(self.tape[places])]
        return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", with_decoded: bool = False
) -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) for each row of ``docs``.

    The ids equal those of the published tokenizer without special tokens.  A
    null text counts as empty and has no ids.  Other columns are ignored.  With
    ``with_decoded``, ``decoded`` holds the bytes that the ids stand for, as a
    check that nothing was lost.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    inputs = docs.select(F.col(id_col).alias("id_"), "text")
    names = [id_col, "token_ids", "decoded"][: 2 + with_decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(MergeTable(shared.value))
        decoder = Decoder(shared.value) if with_decoded else None
        gc.disable()  # millions of lists without cycles
        try:
            for batch in batches:
                encoded = encoder.encode(text.decode("utf-8", "replace") for text in utf8(batch.column(1)))
                at = 0
                for rows in _slices(encoded):
                    cuts = np.cumsum([0, *map(len, rows)], dtype=np.int32)
                    ids = np.concatenate(rows)
                    columns = [batch.column(0).slice(at, len(rows)), pa.ListArray.from_arrays(cuts, ids)]
                    if decoder:
                        columns.append(decoder.decode(ids, cuts))
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    at += len(rows)
        finally:
            gc.enable()

    schema = f"`{id_col}` {inputs.schema['id_'].dataType.simpleString()}, token_ids array<int>"
    return inputs.mapInArrow(run, schema + ", decoded binary" * with_decoded)


def _slices(rows: Iterable[list[int]], most: int = 1_000_000) -> Iterator[list[np.ndarray]]:
    """Rows in groups of about ``most`` ids, so that no Arrow batch gets too large."""
    group: list[np.ndarray] = []
    size = 0
    for row in rows:
        group.append(np.array(row, np.int32))
        size += len(row)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group

