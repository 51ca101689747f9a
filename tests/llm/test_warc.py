"""Archives of small invented pages, read back and compared with what went in."""

import gzip
import hashlib
from pathlib import Path

import pytest

from starhouse.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, size long"
LONG = "<p>" + "é word\r\n\r\n" * 20_000
COPY = "<p>" + "the same words " * 10
# Null and empty pages, repeated rows and ids, addresses that would break a header, a long page, copies of long and short pages.
PAGES = [(1, "http://a.example/x y\r\nWARC-Type: no", COPY), (2, None, COPY), (2, None, COPY), (3, "", "short"), (4, "ünï", "short"), (5, "http://b.example", None),
         (6, "http://b.example", ""), (7, "http://c.example", LONG), (None, "http://d.example", COPY), (None, None, "x" * 200), (-8, "http://e.example", COPY + "!"),
         (9, "http://e.example", COPY + "!"), (1 << 62, "http://f.example", "y" * 200), (10, "a", "WARC/1.1\r\n\r\n" * 20)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "column", 1) for p in PAGES], SCHEMA).repartition(3)


def expected():
    out = []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        same = [j for j, _, other in PAGES if other == html and j is not None]
        original = min(same) if len(payload) >= 100 and same else i
        out.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "response" if original == i else "revisit", None if original == i else original))
    return sorted(out, key=repr)


@pytest.mark.parametrize("range_bytes, file_bytes", [(warc.RANGE_BYTES, warc.FILE_BYTES), (300, 400)])
def test_pages_come_back_as_written(spark, pages, scratch, range_bytes, file_bytes):
    manifest = warc.write_archives(pages, scratch, range_bytes, file_bytes).collect()
    found = warc.read_archives(spark, scratch, payloads=True).collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=repr) == expected()
    assert all(hashlib.sha256(r["payload"]).hexdigest() == r["payload_digest"] for r in found if r["record_type"] == "response")
    assert sum(f["records"] for f in manifest) == len(PAGES) and (len(manifest) > 3) == (file_bytes == 400)
    for file in manifest:
        data = (Path(scratch) / file["file"]).read_bytes()
        assert len(data) == file["bytes"] and hashlib.sha256(data).hexdigest() == file["sha256"]
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert not list(Path(scratch).glob("*.tmp"))


def test_the_same_pages_give_the_same_files(pages, scratch):
    first = {tuple(r) for r in warc.write_archives(pages, f"{scratch}/a", 300, 400).collect()}
    assert first == {tuple(r) for r in warc.write_archives(pages.repartition(7), f"{scratch}/b", 300, 400).collect()}


def test_damage_is_noticed(spark, pages, scratch):
    file = Path(scratch) / warc.write_archives(pages.where("page_id = 3"), scratch).first()["file"]
    file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"short", b"shirt")))
    with pytest.raises(Exception, match="damaged record"):
        warc.read_archives(spark, scratch).collect()


def test_no_pages_give_no_records(spark, pages, scratch):
    assert warc.write_archives(pages.limit(0), scratch).count() == 0
    assert warc.read_archives(spark, scratch).count() == 0
