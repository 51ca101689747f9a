"""Writes web pages as WARC archives and reads them back.

Records are dealt into ranges of page ids of about equal size, so the same pages
always give the same files. Every task sorts one range and writes it under
names of its own; only after all are written do the files get their real names
and a manifest that lists them. Readers trust the manifest alone, so files of
lost or repeated tasks are never read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from gzip import GzipFile
from io import BufferedReader

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.shared import broadcast_below, stored

#: Bytes of pages in one range, which one task writes.
RANGE_BYTES = 128 << 20
#: Compressed bytes from which on a file ends after the record that reaches them.
FILE_BYTES = 1 << 30
#: Shorter payloads are always written in full.
LEAST_REVISIT = 100
# Tables read back have no time of their own, so records bear this one unless told otherwise.
_UNDATED = datetime(1970, 1, 1)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "range int, number int, file string, written string, records long, bytes long, sha256 string"


def _at(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", folder))


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.types)], schema=kinds)


def _record(kind: str, record_id: str, date: str, block: bytes, content: str, **more: str | None) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>", "WARC-Date": date, "Content-Type": content}
    named |= {k.replace("_", "-"): v for k, v in more.items() if v is not None}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in named.items()), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _id_of(*what: object) -> str:
    return str(uuid.UUID(bytes=hashlib.sha256("\n".join(map(str, what)).encode()).digest()[:16], version=5))


def _page_record(page: dict, date: str) -> bytes:
    """A response with its page, or a revisit that names the response with the same payload."""
    payload: bytes = page["payload"] or b""
    digest, original = page["digest"], page["refers_to"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n".encode()
    block = head if original is not None else head + payload
    # Control characters and spaces in an address would break the header.
    url = re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), page["url"] or "") or "about:blank"
    return _record(
        "response" if original is None else "revisit", _id_of(page["page_id"], digest), date, block, "application/http;msgtype=response",
        WARC_Target_URI=url, WARC_Payload_Digest=f"sha256:{digest}", WARC_Block_Digest=f"sha256:{hashlib.sha256(block).hexdigest()}",
        WARC_Profile=None if original is None else _SAME_PAYLOAD,
        WARC_Refers_To=None if original is None else f"<urn:uuid:{_id_of(original, digest)}>",
        Page_ID=None if page["page_id"] is None else str(page["page_id"]), Refers_To_Page_ID=None if original is None else str(original))


class _Files:
    """The files of one range, each begun when the one before it is full."""

    def __init__(self, folder: str, place: int, most: int, date: str):
        self.system, self.folder = _at(folder)
        self.place, self.most, self.date = place, most, date
        self.attempt, self.done, self.stream = uuid.uuid4().hex, [], None

    def add(self, record: bytes) -> None:
        if self.stream is None:
            self.name = f"pages-{self.place:06d}-{len(self.done):04d}.warc.gz"
            self.temporary = f"{self.name}.{self.attempt}.tmp"
            self.stream = self.system.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()
            info = _record("warcinfo", _id_of(self.name), self.date, b"format: WARC File Format 1.1\r\n", "application/warc-fields", WARC_Filename=self.name)
            self._write(info)
        self._write(record)
        self.records += 1
        if self.bytes >= self.most:
            self.close()

    def _write(self, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.stream.write(packed)
        self.digest.update(packed)
        self.bytes += len(packed)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None
            self.done.append((self.place, len(self.done), self.name, self.temporary, self.records, self.bytes, self.digest.hexdigest()))


def _range_starts(pages: DataFrame, size: int) -> np.ndarray:
    """The page ids at which new ranges start: one for about every `size` bytes, however the ids are distributed."""
    sized = pages.select("page_id", (F.col("size") + 1).alias("size")).where("page_id is not null")
    ordered = stored(sized.repartitionByRange("page_id").sortWithinPartitions("page_id", "size").withColumn("part", F.spark_partition_id()), "page-sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.sum("size").alias("all")).select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("page_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = ordered.withColumn("upto", F.sum("size").over(within)).join(F.broadcast(parts), "part").select(
        "page_id", F.expr(f"(before + upto) div {size}").alias("place"))
    starts = place.groupBy("place").agg(F.min("page_id").alias("start")).where("place > 0")
    return np.array(sorted({r["start"] for r in starts.collect()}), dtype=np.int64)


def write_archives(pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES, date: datetime = _UNDATED) -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) into new archives in `folder`; returns the manifest.

    The payload is `html` in UTF-8, empty if it is null. Of the pages with equal
    payloads of at least 100 bytes, those with the smallest page_id are written
    as responses, and the others as revisits that refer to it. Repeated rows
    have a record each. Pages without an id come first, and only revisit pages that
    have one. A page without an address has `about:blank`. Other columns are
    not written. An empty table gives an empty manifest.

    Records are in the order of page_id. The same pages give the same files,
    byte for byte. `folder` must be one that all executors share.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    records = records.select("*", F.length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    equal = records.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    equal = stored(equal.where("n > 1 and original is not null").drop("n"), "equal-pages")
    starts = _range_starts(records, range_bytes)

    @F.arrow_udf("int")
    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), side="right").astype(np.int32))

    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    dealt = records.join(broadcast_below(equal), "digest", "left").withColumn("refers_to", refers).withColumn(
        "payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).withColumn("range", place("page_id"))
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")
    kinds = pa.schema([("range", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("written", pa.string()),
                       ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_range: _Files | None = None
        done: list[tuple] = []
        for batch in batches:
            for row in range(len(batch)):
                page = {name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                if open_range is None or open_range.place != page["range"]:
                    if open_range is not None:
                        open_range.close()
                        done += open_range.done
                    open_range = _Files(folder, page["range"], file_bytes, stamp)
                open_range.add(_page_record(page, stamp))
        if open_range is not None:
            open_range.close()
            done += open_range.done
            yield _batch(done, kinds)

    def rename(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _at(folder)
        for some in files:
            for file, written in zip(some["file"], some["written"]):
                # A repeated task finds the file renamed already.
                if system.get_file_info(f"{path}/{written}").type == fs.FileType.File:
                    system.move(f"{path}/{written}", f"{path}/{file}")
            yield some

    system, path = _at(folder)
    system.create_dir(path, recursive=True)
    sorted_pages = dealt.repartitionById(len(starts) + 1, "range").sortWithinPartitions("range", "page_id", "digest", "url")
    sorted_pages.mapInArrow(write, _FILES).write.parquet(f"{folder}/_written")
    written = pages.sparkSession.read.schema(_FILES).parquet(f"{folder}/_written")
    written.mapInPandas(rename, _FILES).drop("written").write.parquet(f"{folder}/_manifest")
    return pages.sparkSession.read.parquet(f"{folder}/_manifest")


def _parsed(stream: BufferedReader | GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """The named fields and the block of each record."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            named = {}
            while field := stream.readline().strip():
                name, _, value = field.decode().partition(":")
                named[name.lower()] = value.strip()
            block = stream.read(int(named["content-length"]))
            if len(block) != int(named["content-length"]):
                raise ValueError("an archive ends within a record")
            yield named, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The page records that the manifest in `folder` lists: page_id, url, payload_bytes, payload_digest, record_type, refers_to.

    A revisit has the size and the digest of the page it refers to. Digests are
    computed again from what was read; a payload that doesn't match its record
    fails the job. With `payloads`, responses also have their `payload`.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" if payloads else ""

    def read(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _at(folder)
        for some in files:
            for file in some.column("file").to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{path}/{file}", compression=None) as packed, GzipFile(fileobj=packed) as stream:
                    for named, block in _parsed(stream):
                        if named["warc-type"] not in ("response", "revisit"):
                            continue
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest, size = named["warc-payload-digest"].removeprefix("sha256:"), int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
                        if named["warc-type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                            raise ValueError(f"{file} has a damaged record: {named['warc-record-id']}")
                        ids = [int(named[k]) if k in named else None for k in ("page-id", "refers-to-page-id")]
                        row = (ids[0], named["warc-target-uri"], size, digest, named["warc-type"], ids[1])
                        rows.append((*row, payload if named["warc-type"] == "response" else None) if payloads else row)
                        held += len(payload) if payloads else 1
                        if held >= 1 << 24 or len(rows) >= 10_000:
                            yield _batch(rows, kinds)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, kinds)

    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), *([("payload", pa.binary())] if payloads else [])])
    manifest = spark.read.schema("range int, file string").parquet(f"{folder}/_manifest")
    ranges = (manifest.agg(F.max("range")).first()[0] or 0) + 1
    return manifest.repartitionById(ranges, "range").mapInArrow(read, schema)
