"""Web pages in WARC archives, and a two-level index to find them again.

Each record is a gzip member of its own, so one range read gets one record.  The
index has two levels.  Captures, sorted by their reversed host, lie in
compressed blocks; at the end of each index file a sparse directory names the
first key of every block.  A lookup finds its file among the files' first keys,
its block by binary search in the directory, and its capture by binary search
in the block.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltbill.llm.frames import utf8
from voltbill.session import fresh_path, stage

# An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1_000_000_000
BLOCK_LINES = 2_000
# Compressed records that one task reads.
READ_BYTES = 32_000_000
_FOOTER = "<QQ"  # where the directory starts, and its size
_WARC_DATE = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class Archives:
    """Written archives: ``captures`` (where each record lies) and the index ``files`` by first key."""

    captures: DataFrame
    files: list[tuple[str, str]]


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location; a plain path is a local one.

    Spark's schemes for object stores, ``s3a`` and ``s3n``, mean ``s3`` here.
    """
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    elif uri.startswith(("s3a:", "s3n:")):
        uri = "s3" + uri[3:]
    return fs.FileSystem.from_uri(uri)


def capture_key(url: str | None, page_id: object) -> str:
    """The sort key of a capture: its host's labels reversed, its path, and its page."""
    rest = (url or "").partition("://")[2] or (url or "")
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = ",".join(reversed(rest[:cut].lower().split(".")))
    return f"{host}){rest[cut:]} {page_id}".replace("\n", "%0A")


def write_archives(pages: DataFrame, least_revisit_bytes: int = 0, root: str | None = None) -> Archives:
    """Write a WARC record for each row of ``pages`` (``page_id, url, html``), and the index.

    Of equal payloads of at least ``least_revisit_bytes`` bytes, that of the
    largest page id is a response and the others are revisits which refer to it;
    rows that repeat that page id are responses too.  A null html has an empty
    payload, a null url or page id an empty header.  Files go to ``root``, by
    default to a new folder in the shared work folder.  A task that is run again
    writes new files, and only those of the finished run are listed.
    """
    root = root or fresh_path(pages.sparkSession, "warc")
    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha"))
    copies = (
        keyed.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_revisit_bytes).groupBy("sha")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to"))
    marked = keyed.join(copies, "sha", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(root)
        store.create_dir(folder, recursive=True)
        out = path = None
        try:
            for batch in batches:
                rows = []
                ids, urls, targets = (batch.column(c).to_pylist() for c in (0, 1, 3))
                for page_id, url, payload, target in zip(ids, urls, utf8(batch.column(2)), targets, strict=True):
                    if out is None:
                        path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(path, compression=None)
                    record = gzip.compress(make_record(page_id, url, payload, target), 6, mtime=0)
                    rows.append((capture_key(url, page_id), path, out.tell(), len(record)))
                    out.write(record)
                    if out.tell() >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                if rows:
                    yield _batch(rows, ["key", "path", "start", "size"])
            if out is not None:
                out.close()
                out = None
        finally:
            if out is not None:  # the task failed; nobody will read this file
                out.close()
                store.delete_file(path)

    captures = stage(marked.mapInArrow(write, "key string, path string, start long, size long"), "captures")
    return Archives(captures, write_index(captures, root))


def make_record(page_id: object, url: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """One WARC record; a revisit if it refers to another page, and then without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{_text(page_id)}>",
        "WARC-Date": _WARC_DATE,
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        payload = b""
    head["Content-Length"] = str(len(http) + len(payload))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, payload, b"\r\n\r\n"])


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def write_index(captures: DataFrame, root: str) -> list[tuple[str, str]]:
    """Write the sorted capture index; its files, with the first key of each, in order.

    There is one file for each range of keys, so the list is short whatever the
    number of captures.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(root)
        out = None
        directory: list[tuple[str, int, int]] = []
        path = f"{folder}/index-{uuid.uuid4().hex}"
        for lines in _chunks(batches):
            if out is None:
                out = store.open_output_stream(path, compression=None)
            block = zlib.compress("\n".join(json.dumps(line) for line in lines).encode())
            directory.append((lines[0][0], out.tell(), len(block)))
            out.write(block)
        if out is not None:
            packed = zlib.compress(json.dumps(directory).encode())
            start = out.tell()
            out.write(packed)
            out.write(struct.pack(_FOOTER, start, len(packed)))
            out.close()
            yield _batch([(directory[0][0], path)], ["first_key", "path"])

    columns = ["key", "path", "start", "size"]
    written = stage(
        captures.select(columns).repartitionByRange("key").sortWithinPartitions(columns)
        .mapInArrow(write, "first_key string, path string"),
        "index-files",
    )
    return sorted(tuple(row) for row in written.collect())


class IndexFile:
    """An open index file: its directory in memory, its last block too."""

    def __init__(self, path: str, store: fs.FileSystem):
        self.file = store.open_input_file(path)
        end = self.file.size()
        footer = struct.calcsize(_FOOTER)
        start, size = struct.unpack(_FOOTER, self._read(end - footer, footer))
        self.directory = json.loads(zlib.decompress(self._read(start, size)))
        self.first_keys = [key for key, _, _ in self.directory]
        self.block = lru_cache(4)(self._block)

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Path, start and size of each capture with this key."""
        at = max(0, bisect_left(self.first_keys, key) - 1)
        while at < len(self.directory) and self.first_keys[at] <= key:
            lines = self.block(at)
            for line in lines[bisect_left(lines, key, key=lambda x: x[0]) :]:
                if line[0] != key:
                    return
                yield tuple(line[1:])
            at += 1

    def _block(self, at: int) -> list[list]:
        _, start, size = self.directory[at]
        return [json.loads(line) for line in zlib.decompress(self._read(start, size)).split(b"\n")]

    def _read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)


def look_up(wanted: DataFrame, archives: Archives, root_of: str) -> DataFrame:
    """Where the captures of the wanted pages lie: ``path, start, size``.

    ``wanted`` has ``url`` and ``page_id``.  Each distinct pair is looked up
    once and gives all its captures; pairs without one give no row.  ``root_of``
    is any location in the store that holds the archives.
    """
    firsts = [key for key, _ in archives.files]
    paths = [path for _, path in archives.files]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [capture_key(*row) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            rows = [(paths[max(0, bisect_right(firsts, key) - 1)], key) for key in keys]
            if rows and paths:
                yield _batch(rows, ["index_path", "key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(root_of)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for path, own in groupby(rows, key=lambda row: row[0]):
            index = IndexFile(path, store)
            found: list[tuple] = []
            for _, key in own:
                found.extend(index.find(key))
                if len(found) > 10_000:
                    yield _batch(found, ["path", "start", "size"])
                    found = []
            if found:
                yield _batch(found, ["path", "start", "size"])

    return (
        wanted.select("url", "page_id").distinct()
        .mapInArrow(route, "index_path string, key string").distinct()
        .repartitionByRange("index_path", "key").sortWithinPartitions("index_path", "key")
        .mapInArrow(search, "path string, start long, size long")
    )


def read_captures(found: DataFrame, root_of: str) -> DataFrame:
    """Read records by range, in the order of their archives, in tasks of about ``READ_BYTES``.

    Returns ``record_id, record_type, refers_to`` (page numbers as text; null if
    empty), ``url``, ``payload`` (null for a revisit), ``payload_bytes`` and
    ``payload_digest`` (both of the full payload; for a response they're worked
    out from what was read).
    """
    names = ["record_id", "record_type", "refers_to", "url", "payload", "payload_bytes", "payload_digest"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(root_of)
        path = archive = None
        for batch in batches:
            rows, size = [], 0
            for own, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != path:
                    path, archive = own, store.open_input_file(own)
                archive.seek(start)
                warc, http, payload = parse_record(gzip.decompress(archive.read(length)))
                response = warc["WARC-Type"] == "response"
                rows.append(
                    (
                        _page(warc["WARC-Record-ID"]), warc["WARC-Type"], _page(warc.get("WARC-Refers-To")),
                        warc["WARC-Target-URI"], payload if response else None,
                        len(payload) if response else int(http["Content-Length"]),
                        base64.b32encode(hashlib.sha1(payload).digest()).decode() if response
                        else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                    )
                )
                size += len(payload)
                if size > 32_000_000:
                    yield _batch(rows, names)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, names)

    # The pointers are small, whatever they point to, so the number of tasks is set here.
    found = stage(found, "found")
    tasks = -(-(found.agg(F.sum("size")).first()[0] or 0) // READ_BYTES)
    return found.repartitionByRange(max(1, tasks), "path", "start").sortWithinPartitions("path", "start").mapInArrow(
        read,
        "record_id string, record_type string, refers_to string, url string, payload binary,"
        " payload_bytes long, payload_digest string",
    )


_TYPES = {"start": pa.int64(), "size": pa.int64(), "payload": pa.binary(), "payload_bytes": pa.int64()}


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    arrays = [pa.array(c, _TYPES.get(n, pa.string())) for c, n in zip(zip(*rows), names, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    lines: list[tuple] = []
    for batch in batches:
        for line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            lines.append(line)
            if len(lines) == BLOCK_LINES:
                yield lines
                lines = []
    if lines:
        yield lines


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return {name: value for name, _, value in (line.partition(": ") for line in lines)}


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _page(urn: str | None) -> str | None:
    return (urn or "")[len("<urn:page:") : -1] or None
