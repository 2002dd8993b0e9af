"""Boilerplate lines, recognised by templates that recur across documents.

Lines are parsed by a tree of fixed depth: first by their number of words, then
by their leading words.  Within a leaf, lines that agree on most positions share
a template, and the positions where they differ are its variable fields.  A
template that enough documents use stays in one of them only.

Long lines are cut into clauses first, and long clauses at words that their own
hashes choose.  The tree parses these pieces, so a passage is recognised wherever
in a line it was pasted and however it is punctuated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltbill.llm.frames import free_name, utf8
from voltbill.llm.line_pieces import blocks, cut_texts, recurring_runs, without
from voltbill.session import stage

# Share of positions that a line must have in common with a template.
SIMILARITY = 0.8
MIN_DOCUMENTS = 3
# A document is a copy as a whole if one other holds this percentage of its words.
COPY_PERCENT = 90
# Documents are first compared with those that share this percentage of their words as
# the first or last to use a template, 20 at most; where none is a copy, with all others
# that can be one.
CANDIDATE_PERCENT = 10
FIELD = b"<*>"

# Slots of the filter that spares most lines the second pass; always this many.
_SLOT_BITS = 25
_HAS_DIGIT = re.compile(rb"\d")


def merge_lines(lines: Iterator[tuple[int, int, list[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Assign lines, sorted by leaf, to templates: ``(line key, template key, template)``.

    Only the templates of one leaf are held at a time.  A line joins the
    template that it resembles most; positions that differ become fields.
    Fields don't count as common, so they never exceed the rest that
    ``SIMILARITY`` leaves, however many lines join.
    """
    at, templates = None, []
    for leaf, key, words in lines:
        if leaf != at:
            yield from _finished(templates)
            at, templates = leaf, []
        least = SIMILARITY * len(words)
        best, most = None, 0
        if len(words) - 1 >= least:
            for template in templates:
                same = sum(a == b != FIELD for a, b in zip(template[0], words, strict=True))
                if same >= least and same > most:
                    best, most = template, same
        if best is None:
            templates.append((words, [key]))
        else:
            best[0][:] = [a if a == b else FIELD for a, b in zip(best[0], words, strict=True)]
            best[1].append(key)
    yield from _finished(templates)


def _finished(templates: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, bytes]]:
    for words, keys in templates:
        for key in keys:
            yield key, keys[0], b" ".join(words)


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines and clauses of ``docs`` whose template recurs in ``min_documents`` documents.

    Returns ``row_key`` (a hash of the id and text of a row), ``doc_id``,
    ``line_key``, ``template`` and ``kept``: true in the document that keeps the
    template, the one with the smallest id.  Rows with equal ids and texts count
    as one document and share their result.
    """
    return _recurring(docs, min_documents).select(
        "row_key", "doc_id", "line_key", "template", (F.col("row_key") == F.col("first")).alias("kept")
    )


def _recurring(docs: DataFrame, min_documents: int) -> DataFrame:
    """As ``recurring_lines``, with what it takes to tell copies.

    ``words`` of the document that the line makes up, of ``all_words``, the
    ``first`` and ``last`` row that use the template, and the number of its ``users``.
    """
    keyed = docs.select("doc_id", "text", _row_key().alias("row_key"))
    filled = _frequent_leaves(keyed, min_documents)
    shared = docs.sparkSession.sparkContext.broadcast(filled)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_bits = np.frombuffer(shared.value, np.uint8)
        sent: set[int] = set()  # one row of a key has to carry its text, not all
        for batch in batches:
            done = 0
            for texts in blocks(utf8(batch.column(1))):
                pieces = cut_texts(texts)
                slot = pieces.leaf.view(np.uint64) >> np.uint64(64 - _SLOT_BITS)
                frequent = (filter_bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                inside, _ = recurring_runs(pieces, frequent)
                at = np.flatnonzero(inside & pieces.own)
                at = at[np.lexsort((pieces.key[at], pieces.text[at]))]
                new = (np.diff(pieces.key[at], prepend=0) != 0) | (np.diff(pieces.text[at], prepend=-1) != 0)
                times, at = np.diff(np.flatnonzero(new), append=len(new)), at[new]
                total = np.bincount(pieces.text, pieces.words * pieces.own, len(texts)).astype(np.int64)
                lines = []
                for key, a, b in zip(pieces.key[at].tolist(), pieces.start[at].tolist(), pieces.end[at].tolist(), strict=True):
                    lines.append(None if key in sent else _with_fields(pieces.data[a:b].tobytes()))
                    sent.add(key)
                if len(sent) > 500_000:
                    sent.clear()
                rows = pa.array(done + pieces.text[at])
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows), batch.column(2).take(rows), pa.array(pieces.leaf[at]), pa.array(pieces.key[at]),
                        pa.array(lines, pa.binary()), pa.array(times * pieces.words[at]), pa.array(total[pieces.text[at]]),
                    ],
                    names=["doc_id", "row_key", "leaf", "line_key", "line", "words", "all_words"],
                )

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    kinds = "row_key long, leaf long, line_key long, line binary, words long, all_words long"
    lines = stage(keyed.mapInArrow(candidates, f"doc_id {id_kind}, {kinds}"), "lines")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = (
            (leaf, key, line.split(b" "))
            for batch in batches
            for leaf, key, line in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)
        )
        rows = []
        for row in merge_lines(parsed):
            rows.append(row)
            if len(rows) == 10_000:
                yield _template_batch(rows)
                rows = []
        yield _template_batch(rows)

    templates = (
        lines.groupBy("leaf", "line_key").agg(F.min("line").alias("line"))
        .repartition("leaf").sortWithinPartitions("leaf", "line_key")
        .mapInArrow(grow, "line_key long, template_key long, template string")
    )
    templates = stage(templates, "templates")
    placed = lines.select("doc_id", "row_key", "line_key").join(templates.select("line_key", "template_key"), "line_key")
    used = placed.groupBy("template_key", "row_key").agg(F.min("doc_id").alias("doc_id"))
    user = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    recurring = (
        used.groupBy("template_key").agg(F.count("*").alias("n"), F.min(user).alias("first"), F.max(user).alias("last"))
        .where(F.col("n") >= min_documents)
        .select("template_key", F.col("first.row_key").alias("first"), F.col("last.row_key").alias("last"), F.col("n").alias("users"))
    )
    wanted = templates.join(recurring, "template_key")
    return lines.select("doc_id", "row_key", "line_key", "words", "all_words").join(wanted, "line_key")


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines whose template recurs across documents.

    Of long lines, the passages that recur go and the rest stays.  The document
    with the smallest id keeps its line.  A document of which one other holds
    nearly every word is a copy as a whole, not a page with boilerplate, and stays
    as it is: finding copies is another step's work.  Null texts stay null, blank
    lines and all other columns stay, and the order of lines does.
    """
    key, drops = (free_name(docs, base) for base in ("row_key_", "drops_"))
    line = F.struct("line_key", "template_key", "words", "first", "last", "users")
    found = stage(
        _recurring(docs, min_documents).groupBy("row_key")
        .agg(F.collect_set(line).alias("lines"), F.max("all_words").alias("all_words")),
        "recurring",
    )
    dropped = F.transform(F.filter("lines", lambda x: x["first"] != F.col("row_key")), lambda x: x["line_key"])
    found = (
        found.join(whole_copies(found), "row_key", "left_anti")
        .select(F.col("row_key").alias(key), dropped.alias(drops)).where(F.size(drops) > 0)
    )
    joined = docs.withColumn(key, _row_key()).join(found, key, "left").select(
        *[F.col(f"`{c}`") for c in docs.columns], drops
    )
    names, at = docs.columns, docs.columns.index("text")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, dropped = batch.columns
            texts = columns[at].to_pylist()
            drops = dropped.to_pylist()
            shortened = [k for k, keys in enumerate(drops) if keys and texts[k]]
            done = 0
            for block in blocks(texts[k].encode() for k in shortened):
                rows = shortened[done : done + len(block)]
                done += len(block)
                for k, text in zip(rows, without_lines(block, [drops[k] for k in rows]), strict=True):
                    texts[k] = text.decode()
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return joined.mapInArrow(strip, docs.schema)


def whole_copies(found: DataFrame) -> DataFrame:
    """The ``row_key`` of documents of which one other holds ``COPY_PERCENT`` of the words.

    ``found`` has the recurring ``lines`` of each document.  Most copies have the same
    templates as another, or show against the first and last users of their templates.
    For the rest every user of their rarest templates is tried, as many templates as
    a copy can't do without, so none is overlooked.
    """
    template_keys = F.array_sort(F.array_distinct(F.col("lines.template_key")))
    recurring = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    near = found.where(100 * recurring >= COPY_PERCENT * F.col("all_words"))
    alike = found.groupBy(F.xxhash64(template_keys).alias("alike")).count().where("count > 1").select("alike")
    same = near.select("row_key", F.xxhash64(template_keys).alias("alike")).join(alike, "alike").select("row_key")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                shared = Counter()
                for line in row["lines"]:
                    for other in {line["first"], line["last"]} - {row["row_key"]}:
                        shared[other] += line["words"]
                least = CANDIDATE_PERCENT * row["all_words"]
                rows.extend((row["row_key"], other) for other, n in shared.items() if 100 * n >= least)
            a, b = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["row_key", "other"])

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for row in batch.to_pylist():
                others = set(row["others"])
                words = sum(line["words"] for line in row["lines"] if line["template_key"] in others)
                if 100 * words >= COPY_PERCENT * row["all_words"]:
                    keys.append(row["row_key"])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64())], names=["row_key"])

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rarest templates of each document; whoever has none of them lacks too many words."""
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                lacking = row["all_words"] - sum(line["words"] for line in row["lines"])
                for line in sorted(row["lines"], key=lambda x: (x["users"], x["template_key"])):
                    if 100 * lacking > (100 - COPY_PERCENT) * row["all_words"]:
                        break
                    lacking += line["words"]
                    rows.append((row["row_key"], line["template_key"]))
            a, b = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["row_key", "template_key"])

    def compared(pairs: DataFrame) -> DataFrame:
        both = (
            pairs.join(found.select(F.col("row_key").alias("other"), template_keys.alias("others")), "other")
            .join(near.select("row_key", "lines", "all_words"), "row_key")
            .select("row_key", "all_words", "lines", "others")
        )
        return both.mapInArrow(held, "row_key long").distinct()

    rest = near.join(same, "row_key", "left_anti")
    copies = stage(same.union(compared(rest.mapInArrow(pairs, "row_key long, other long"))).distinct(), "copies")
    # Documents with equal templates are one candidate.
    holders = (
        found.groupBy(F.xxhash64(template_keys)).agg(F.min_by(F.struct("row_key", template_keys.alias("keys")), "row_key").alias("one"))
        .select(F.col("one.row_key").alias("other"), F.explode("one.keys").alias("template_key"))
    )
    others = (
        near.join(copies, "row_key", "left_anti").mapInArrow(needed, "row_key long, template_key long")
        .join(holders, "template_key").where("row_key != other").select("row_key", "other").distinct()
    )
    return copies.union(compared(others))


def without_lines(texts: list[bytes], dropped: list[list[int]]) -> list[bytes]:
    """Each text without the stretches that its own ``dropped`` line keys make up."""
    pieces = cut_texts(texts)
    # Keys count for one text only, so the text's number goes into them.
    apart = np.arange(len(texts)) * 0x2545F4914F6CDD1D
    gone = np.concatenate([np.array(keys, np.int64) ^ mark for keys, mark in zip(dropped, apart, strict=True)])
    inside, whole = recurring_runs(pieces, np.isin(pieces.key ^ apart[pieces.text], gone))
    return without(pieces, inside, whole, texts)


def _frequent_leaves(keyed: DataFrame, min_documents: int) -> bytes:
    """A bit for each slot into which a leaf with enough lines falls.

    Of fixed size.  Slots are shared, so the filter may let other lines pass,
    which costs work but doesn't change results.
    """

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(utf8(batch.column(0))):
                pieces = cut_texts(texts)
                yield pa.RecordBatch.from_arrays([pa.array(pieces.leaf[pieces.own])], names=["leaf"])

    slot = F.shiftrightunsigned("leaf", 64 - _SLOT_BITS)
    frequent = (
        keyed.select("text").mapInArrow(leaves, "leaf long").groupBy("leaf").count()
        .where(F.col("count") >= min_documents).select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767))).alias("bits"))
    )
    filled = np.zeros(1 << (_SLOT_BITS - 3), np.uint8)
    for row in frequent.toLocalIterator():
        filled[row["part"] * 4096 : (row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return filled.tobytes()


def _template_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    keys, templates, texts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(templates, pa.int64()), pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
        names=["line_key", "template_key", "template"],
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _with_fields(line: bytes) -> bytes:
    words = line.split()
    return b" ".join([FIELD if _HAS_DIGIT.search(w) else w for w in words] if _HAS_DIGIT.search(line) else words)
