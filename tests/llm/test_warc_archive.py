import base64
import gzip
from hashlib import sha1
from types import SimpleNamespace

from voltbill.llm import warc_archive


def expected(rows, least):
    payloads = [(i, (h or "").encode()) for i, _, h in rows]
    out = []
    for page_id, payload in payloads:
        largest = max((i for i, p in payloads if p == payload and i is not None), default=None)
        refers = largest if len(payload) >= least and largest != page_id else None
        digest = base64.b32encode(sha1(payload).digest()).decode()
        out.append((str(page_id) if page_id is not None else None, len(payload), digest, refers and str(refers)))
    return sorted(out, key=str)


def test_records_are_found_and_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "BLOCK_LINES", 3)
    rows = [(k, f"http://h{k % 4}.example.org/{k}?q#f", f"<p>page {k % 6}\r\n\r\n</p>é") for k in range(1, 40)]
    rows += [(50, None, None), (51, "no scheme", ""), (52, "http://x.org\r\nA: b", "x" * 100_000), (52, "http://x.org\r\nA: b", "x" * 100_000), (None, "http://n.org", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for least in (0, 40):
        root = str(tmp_path / f"at-{least}")
        archives = warc_archive.write_archives(pages, least, root)
        found = warc_archive.read_captures(warc_archive.look_up(pages, archives, root), root).collect()
        assert sorted(((r.record_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found), key=str) == expected(rows, least)
        assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)
    one = warc_archive.look_up(pages.where("page_id = 7"), archives, root).collect()
    assert len(one) == 1
    missing = spark.createDataFrame([("http://nowhere.org", 7)], "url string, page_id long")
    assert warc_archive.look_up(missing, archives, root).count() == 0


def test_an_archive_is_a_series_of_gzip_members(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.org/", "one"), (2, "http://b.org/", "two")], "page_id long, url string, html string")
    warc_archive.write_archives(pages.coalesce(1), root=str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") == 2


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc_archive.write_archives(pages, root=str(tmp_path))
    assert archives.files == []
    assert warc_archive.look_up(pages, archives, str(tmp_path)).count() == 0


def test_reads_are_split_by_the_size_of_the_records(spark, tmp_path, monkeypatch):
    rows = [(k, f"http://h.org/{k}", f"{k} " * 500, "own") for k in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size string")
    archives = warc_archive.write_archives(pages, root=str(tmp_path))
    total = archives.captures.agg({"size": "sum"}).first()[0]
    monkeypatch.setattr(warc_archive, "READ_BYTES", total // 5)
    found = warc_archive.read_captures(warc_archive.look_up(pages, archives, str(tmp_path)), str(tmp_path))
    assert found.rdd.getNumPartitions() >= 5
    assert sorted(int(r.record_id) for r in found.collect()) == list(range(50))


def test_spark_names_for_object_stores(monkeypatch):
    asked = []
    monkeypatch.setattr(warc_archive, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=asked.append)))
    for uri in ("s3a://bucket/a", "s3://bucket/a", "file:/tmp/a", "/tmp/a"):
        warc_archive.open_store(uri)
    assert asked == ["s3://bucket/a", "s3://bucket/a", "/tmp/a", "/tmp/a"]
