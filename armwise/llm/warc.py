"""Write web pages as WARC archives and read archives back as tables of payload chunks.

A payload travels in chunks of bounded size, both into an archive and out of
it, so no task needs memory for a whole archive or a second copy of an
oversized record.  Every chunk row carries the digest and size of all it and
the chunks before it hold; the last one has those of the whole payload.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwise.session import cut_lineage, scratch_path

CHUNK = 1 << 20
#: Payloads of fewer bytes are always stored; a reference to them would take as much room.
LEAST_SHARED_BYTES = 100
DATE = "1970-01-01T00:00:00Z"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK_SCHEMA = ("page_id long, record_id string, record_type string, refers_to long, chunk int, data binary, "
                "payload_bytes long, payload_digest string, last boolean")


def _open(path: str, mode: str) -> BinaryIO:
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        os.makedirs(os.path.dirname(parts.path), exist_ok=True)
        return open(parts.path, mode)
    files, at = fs.FileSystem.from_uri(path)
    return files.open_output_stream(at, compression=None) if "w" in mode else files.open_input_stream(
        at, compression=None)


def _record_id(page: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"


def _record(out: BinaryIO, page: int | None, url: str | None, refers_to: int | None, payload: memoryview, digest: str,
            date: str) -> None:
    """One gzip member; a revisit has headers only."""
    revisit = refers_to is not None
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page), "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe="/:?#[]@!$&'()*+,;=%~"),
            "WARC-Payload-Digest": f"sha256:{digest}", "Payload-Bytes": len(payload)}
    if page is not None:
        head["Page-ID"] = page
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page": refers_to}
        payload = payload[:0]
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(_HTTP_HEAD) + len(payload)}
    pack = zlib.compressobj(6, wbits=31)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    out.write(pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + _HTTP_HEAD))
    for low in range(0, len(payload), CHUNK):
        out.write(pack.compress(payload[low:low + CHUNK]))
    out.write(pack.compress(b"\r\n\r\n") + pack.flush())


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", html: str = "html",
                   date: str = DATE) -> DataFrame:
    """Write every row of `pages` to archives in `folder`, one per task; returns (path, records) of each archive.

    Of equal payloads of at least 100 bytes, the row with the least id holds the payload and the others refer to it.
    A null payload counts as empty.  Rows without id are stored in full.  An archive appears under its name only
    when it is complete.
    """
    payload = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    named = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("data"),
                         F.sha2(payload, 256).alias("digest"))
    # Counting copies needs ids and digests only; pages with a payload of their own are not joined to anything.
    keys = cut_lineage(named.where(F.length("data") >= LEAST_SHARED_BYTES).where("page_id is not null").select(
        "page_id", "digest"))
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = keys.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        part, records = f"{path}.{uuid.uuid4().hex}", 0
        with _open(part, "wb") as out:
            for batch in batches:
                page, digest, address, data, refers_to = batch.columns
                for i in range(batch.num_rows):
                    _record(out, page[i].as_py(), address[i].as_py(), refers_to[i].as_py(),
                            memoryview(data[i].as_buffer()), digest[i].as_py(), date)
                records += batch.num_rows
        if urlsplit(path).scheme in ("", "file"):
            os.replace(urlsplit(part).path, urlsplit(path).path)
        else:
            files, at = fs.FileSystem.from_uri(part)
            files.move(at, fs.FileSystem.from_uri(path)[1])
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records])], ["path", "records"])

    joined = named.join(copies.hint("shuffle_hash"), ["page_id", "digest"], "left")
    return cut_lineage(joined.select("page_id", "digest", "url", "data", "refers_to").mapInArrow(
        run, "path string, records long"))


def _chunks(archive: BinaryIO) -> Iterator[tuple]:
    """Rows of CHUNK_SCHEMA for every record of one archive, read as a stream."""
    with gzip.GzipFile(fileobj=archive) as data:
        while line := data.readline():
            if line.strip() == b"":
                continue
            head = {}
            while (line := data.readline().strip()):
                name, _, value = line.decode().partition(": ")
                head[name] = value
            left = int(head["Content-Length"])
            while left and (line := data.readline()):
                left -= len(line)
                if line == b"\r\n":
                    break
            number = [int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page")]
            same = (number[0], head["WARC-Record-ID"], head["WARC-Type"], number[1])
            if head["WARC-Type"] == "revisit":
                yield *same, 0, b"", int(head["Payload-Bytes"]), head["WARC-Payload-Digest"].partition(":")[2], True
                continue
            digest, size, chunk = hashlib.sha256(), 0, 0
            while True:
                piece = data.read(min(CHUNK, left))
                left -= len(piece)
                digest.update(piece)
                size += len(piece)
                yield *same, chunk, piece, size, digest.hexdigest(), left == 0 or not piece
                chunk += 1
                if left == 0 or not piece:
                    break


def read_archives(archives: DataFrame) -> DataFrame:
    """Chunk rows (CHUNK_SCHEMA) of all records in the archives whose `path` is given.

    A revisit is one chunk without data; its size and digest are those of the payload that it refers to.
    """
    names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for paths in batches:
            for path in paths.column(0).to_pylist():
                with _open(path, "rb") as archive:
                    rows, size = [], 0
                    for row in _chunks(archive):
                        rows.append(row)
                        size += len(row[5]) + 200
                        if size > 4 * CHUNK:
                            yield batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch(rows)

    return archives.select("path").mapInArrow(run, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), scratch_path(spark, "warc"))
    return read_archives(archives).where("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
