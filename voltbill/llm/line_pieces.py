"""Lines cut into pieces, for all texts of a block at once.

Short lines are one piece.  Long ones are cut after full stops and commas, and their
long clauses at words that their own hashes choose.  Only nearby words decide on a
cut, so the same passage is cut alike in any surroundings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LEADING_WORDS = 3
# Lines of this many words are cut into clauses.  Of such a line, runs of
# recurring pieces with this many words in all count as a passage.
PASSAGE_WORDS = 20
# Shorter clauses say too little to recur by themselves; they go with their neighbours.
CLAUSE_WORDS = 4
# Clauses of this many words are cut into pieces of ``CLAUSE_WORDS`` or more.
LONG_CLAUSE_WORDS = 12
# Texts are cut in blocks of this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19
# Ordinary clauses need under ten rounds of cuts; one word repeated for long needs more.
_CUT_ROUNDS = 32

_BLANK = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_CODES = np.where(_BLANK, 0, np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_FIELD_HASH = np.uint64(0x5851F42D4C957F2D)
_NEVER = np.uint64((1 << 64) - 1)


class Pieces(NamedTuple):
    """The pieces of a block's texts, in order; each field holds one value a piece."""

    data: np.ndarray  # the bytes of the block; every text ends with a line feed of its own
    text: np.ndarray  # the text's number in the block
    line: np.ndarray  # the line's number in the block
    start: np.ndarray  # where the first word starts
    end: np.ndarray  # where the last word ends
    words: np.ndarray
    own: np.ndarray  # false for clauses that only go with their neighbours
    leaf: np.ndarray  # equal for equal numbers of words and leading words
    key: np.ndarray  # equal for pieces that differ in numbers only


def blocks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about ``BLOCK_BYTES``."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def cut_texts(texts: list[bytes]) -> Pieces:
    """All pieces of the texts; lines without a word have none."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    blank = _BLANK[data]
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edge[::2], edge[1::2]
    n = len(starts)
    if not n:
        none = np.zeros(0, np.int64)
        return Pieces(data, none, none, none, none, none, none.astype(bool), none, none)
    hashes = _word_hashes(data, starts)
    line = np.cumsum(data == 10, dtype=np.int32)[starts]

    first = np.diff(line, prepend=-1) > 0
    long = _spread(_sizes(first), first) >= PASSAGE_WORDS
    stop = np.isin(data[ends - 1], list(b".,")) & (data[ends] == 32)
    clause = first | (long & np.concatenate([[False], stop[:-1]]))
    longest = np.maximum.reduceat(_spread(_sizes(clause), clause), np.flatnonzero(first))
    long &= _spread(longest, first) >= CLAUSE_WORDS
    clause = first | (clause & long)

    size, number = _spread(_sizes(clause), clause), np.arange(n)
    place = number - _spread(np.flatnonzero(clause), clause)
    free = long & (size >= LONG_CLAUSE_WORDS) & (place >= CLAUSE_WORDS) & (place <= size - CLAUSE_WORDS)
    piece = clause | _cuts(np.where(free, hashes >> np.uint64(1), _NEVER))

    at, words = np.flatnonzero(piece), _sizes(piece)
    place = number - _spread(at, piece)
    terms = hashes * _powers(_BASE, int(words.max()))[place]
    leading = np.add.reduceat(np.where(place < LEADING_WORDS, terms, np.uint64(0)), at)
    sizes = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Pieces(
        data, np.searchsorted(sizes, starts[at], "right") - 1, line[at], starts[at], ends[at + words - 1], words,
        ~long[at] | (words >= CLAUSE_WORDS),
        _mixed(leading + words.astype(np.uint64) * _FIELD_HASH).view(np.int64), _mixed(np.add.reduceat(terms, at)).view(np.int64),
    )


def recurring_runs(pieces: Pieces, recurs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces lie in recurring stretches, and which of them in lines that recur whole.

    Part of a line recurs if the pieces in a row for which ``recurs`` is true hold
    ``PASSAGE_WORDS``.  Short clauses between them belong to the stretch.
    """
    if not len(recurs):
        return recurs, recurs
    found = recurs | ~pieces.own
    own = found & pieces.own
    new_line = np.diff(pieces.line, prepend=-1) > 0
    run = new_line | np.diff(found, prepend=False)
    at = np.flatnonzero(run)
    ends_line = np.append(new_line, True)[at + _sizes(run)]
    words = np.add.reduceat(np.where(own, pieces.words, 0), at)
    whole = _spread(new_line[at] & ends_line & (words > 0), run)
    passage = _spread(words >= PASSAGE_WORDS, run)
    before = np.cumsum(own)
    seen = before - _spread((before - own)[at], run)
    left = _spread(np.add.reduceat(own.astype(np.int64), at), run) - seen + own
    return whole | (passage & (seen > 0) & (left > 0)), whole


def without(pieces: Pieces, gone: np.ndarray, whole: np.ndarray, texts: list[bytes]) -> list[bytes]:
    """The block's ``texts`` without the pieces in ``gone``, and without lines gone ``whole``."""
    data = pieces.data
    feeds = np.flatnonzero(data == 10)
    line_start, line_end = np.append(0, feeds + 1)[pieces.line], feeds[pieces.line]
    following = np.append(pieces.start[1:], len(data))
    a = np.where(whole, line_start, pieces.start)[gone]
    b = np.where(whole, line_end + 1, np.minimum(following, line_end))[gone]
    cover = np.zeros(len(data) + 1, np.int32)
    np.add.at(cover, a, 1)
    np.add.at(cover, b, -1)
    kept = np.cumsum(cover[:-1]) <= 0
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [data[a:b][kept[a:b]].tobytes().removesuffix(b"\n") for a, b in pairwise(edges)]


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word; words with digits are fields and share one."""
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data), BLOCK_BYTES)))
    for a, b in zip(cuts, [*cuts[1:], len(starts)]):
        if a == b:
            continue
        low, high = starts[a], starts[b] if b < len(starts) else len(data)
        own = starts[a:b] - low
        sums = np.add.reduceat(_CODES[data[low:high]] * _powers(_BASE, int(high - low)), own)
        hashes[a:b] = sums * _powers(pow(_BASE, -1, 1 << 64), int(own[-1]) + 1)[own]
    hashes = _mixed(hashes)
    digits = np.flatnonzero((data >= 48) & (data <= 57))
    hashes[np.searchsorted(starts, digits, "right") - 1] = _FIELD_HASH
    return hashes


def _cuts(ranks: np.ndarray) -> np.ndarray:
    """The words taken when the smallest rank goes first and keeps ``CLAUSE_WORDS`` to the next.

    Each round takes all words that come before their neighbours, the left one of equals.
    """
    reach = CLAUSE_WORDS - 1
    padded = np.pad(ranks, reach, constant_values=_NEVER)
    near = np.arange(-reach, reach + 1)
    taken = np.zeros(len(ranks), bool)
    rest = np.flatnonzero(padded != _NEVER)
    for _ in range(_CUT_ROUNDS):
        if not len(rest):
            break
        own = padded[rest]
        first = np.ones(len(rest), bool)
        for k in range(1, reach + 1):
            first &= (own < padded[rest - k]) & (own <= padded[rest + k])
        at = rest[first]
        taken[at - reach] = True
        padded[(at[:, None] + near).ravel()] = _NEVER
        rest = rest[padded[rest] != _NEVER]
    return taken


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, max(2 * BLOCK_BYTES, 1 << count.bit_length()))[:count]


@lru_cache(maxsize=2)
def _power_table(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sizes(first: np.ndarray) -> np.ndarray:
    """The sizes of the groups whose first members are marked."""
    return np.diff(np.flatnonzero(first), append=len(first))


def _spread(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value of its group for each member."""
    return np.repeat(values, _sizes(first))
