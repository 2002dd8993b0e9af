"""Conversations as training text, with a loss mask on the assistant's words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import AddedToken, Tokenizer
from tokenizers.processors import ByteLevel

TOKENIZER = "byte_bpe_50k.json"

# Marks around the turns.  Each becomes one token, so no other token crosses them.
MARKS = ("[SYS]", "[/SYS]", "[INST]", "[/INST]", "[TURN]", "[TEXT]", "[/TURN]", "</s>")
# Strings that mean something to the template or the tokenizer.
CONTROLS = (*MARKS, "<s>", "<|endoftext|>")

_INSIDE = "|".join(re.escape(c[1:]) for c in CONTROLS)
_RAW = re.compile(rf"([\[<])(\\*)({_INSIDE})")
_ESCAPED = re.compile(rf"([\[<])\\(\\*)({_INSIDE})")
_TURNS = re.compile(
    r"\[SYS\](?P<system>.*?)\[/SYS\]|\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[TURN\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/TURN\]|(?P<assistant>.*?)</s>",
    re.DOTALL,
)

# A conversation of more characters is encoded in consecutive parts of whole
# turns.  As marks part tokens, the ids are those of the whole.
PART_CHARS = 1_000_000


def escape(text: str) -> str:
    """Put a backslash into each control string, and one more where some are already."""
    return _RAW.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn in the template, and where the words to learn start and end in it."""
    text = escape(text)
    if role == "assistant":
        return f"{text}</s>", 0, len(text)
    if role == "system":
        return f"[SYS]{text}[/SYS]", 0, 0
    if role == "user":
        return f"[INST]{text}[/INST]", 0, 0
    return f"[TURN]{escape(role)}[TEXT]{text}[/TURN]", 0, 0


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """The turns (role and text) of a formatted conversation."""
    for match in _TURNS.finditer(formatted):
        kind = match.lastgroup
        role, text = (match["role"], match["text"]) if kind == "text" else (kind, match[kind])
        yield unescape(role), unescape(text)


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with the marks as tokens and offsets that keep leading spaces."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in MARKS])
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def read_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The text of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted, separate ``spans``, by binary search."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
    return (at >= 0) & (offsets[:, 1] <= spans[at, 1])


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """Render, encode and mask each conversation in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; turns go by number, equal ones
    by role and text, null ones first.  Null texts and roles count as empty.
    Returns ``conv_id, part, formatted, token_ids, token_ends, loss``: the text,
    its tokens, the character after each token, and whether to learn it.  Very
    long conversations have several parts; these are consecutive rows in order,
    so a task holds one part at a time.  Other columns are ignored.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)
    order = ["conv_id", "turn", "role", "text"]
    kind = turns.schema["conv_id"].dataType
    id_type = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        rows: list[tuple] = []
        size = 0
        for conv_id, part, formatted, spans in _parts(_rows(batches, 0, 2, 3)):
            encoded = tokenizer.encode(formatted)
            offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            rows.append((conv_id, part, formatted, encoded.ids, offsets[:, 1], loss_mask(offsets, spans)))
            size += len(formatted)
            if size > PART_CHARS:
                yield _formatted_batch(rows, id_type)
                rows, size = [], 0
        if rows:
            yield _formatted_batch(rows, id_type)

    return (
        turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
        .mapInArrow(
            run,
            f"conv_id {kind.simpleString()}, part int, formatted string,"
            " token_ids array<int>, token_ends array<int>, loss array<boolean>",
        )
    )


def _rows(batches: Iterator[pa.RecordBatch], *columns: int) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _parts(turns: Iterable[tuple]) -> Iterator[tuple[object, int, str, np.ndarray]]:
    for conv_id, own in groupby(turns, key=lambda row: row[0]):
        texts: list[str] = []
        spans: list[tuple[int, int]] = []
        part = size = 0
        for _, role, text in own:
            if size > PART_CHARS:
                yield conv_id, part, "".join(texts), np.array(spans, np.int64).reshape(-1, 2)
                texts, spans, part, size = [], [], part + 1, 0
            rendered, start, end = render(role or "", text or "")
            if end > start:
                spans.append((size + start, size + end))
            texts.append(rendered)
            size += len(rendered)
        yield conv_id, part, "".join(texts), np.array(spans, np.int64).reshape(-1, 2)


def _formatted_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    conv_ids, parts, texts, ids, ends, loss = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(conv_ids, id_type), pa.array(parts, pa.int32()), pa.array(texts, pa.string()),
            pa.array(ids, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_())),
        ],
        names=["conv_id", "part", "formatted", "token_ids", "token_ends", "loss"],
    )


def learned_text(formatted: str, token_ends: list[int], loss: list[bool]) -> Iterator[str]:
    """The stretches of text under the loss mask, as they were before escaping."""
    start = None
    before = 0
    for end, learned in zip(token_ends, loss, strict=True):
        if learned and start is None:
            start = before
        elif not learned and start is not None:
            yield unescape(formatted[start:before])
            start = None
        before = max(before, end)
    if start is not None:
        yield unescape(formatted[start:before])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read turns and learned texts back from ``format_conversations``.

    Returns for each conversation ``conv_id, n_turns, turns_sha256`` (of role,
    newline, text, newline for each turn), ``loss_chars, loss_sha256`` (of all
    text under the loss mask) and ``formatted_chars``.
    """
    kind = formatted.schema["conv_id"].dataType
    types = [to_arrow_type(kind), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for conv_id, parts in groupby(_rows(batches, 0, 2, 4, 5), key=lambda row: row[0]):
            turns, learned = sha256(), sha256()
            n_turns = loss_chars = chars = 0
            for _, text, ends, loss in parts:
                chars += len(text)
                for role, said in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for stretch in learned_text(text, ends, loss):
                    learned.update(stretch.encode())
                    loss_chars += len(stretch)
            rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names=names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names=names)

    return formatted.mapInArrow(
        run, f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
