"""WARC archives of web pages, and a normaliser for archives that are one gzip stream.

Many archives in the wild are compressed as a whole, so a record can't be read without inflating
all that lies before it. ``normalise`` inflates such a stream once, rewrites every record as a gzip
member of its own, and writes a sidecar index with each member's offset next to the new archive.
``read_records`` then opens single records by offset.

Files are written by the tasks through ``pyarrow.fs``, which reaches local mounts and object stores,
under a temporary name first. A repeated task writes the same files again, so lost executors
leave no wrong or missing archive.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_path

ARCHIVE_BYTES = 64 << 20
REVISIT_BYTES = 1000
CHUNK = 1 << 18
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, page string"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload of at least ``least`` bytes a page with a larger
    id also has. Only digests are grouped and joined, never pages."""
    digests = pages.where(F.octet_length("html") >= least).select("page_id", F.sha1("html").alias("digest"))
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    shared = shared.where("first < refers_to").select("digest", "refers_to")
    return digests.join(shared, "digest").where("page_id < refers_to").distinct()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the response's headers alone."""
    digest = hashlib.sha1(payload).digest()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_ID}{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {urllib.parse.quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + body + b"\r\n\r\n"


def parse_head(data: bytes) -> dict[str, str]:
    """The named fields before the first empty line, names in lower case."""
    lines = data.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _write(folder: str, name: str, parts: Iterator[bytes]) -> None:
    """Writes a file of ``folder`` in one step, as seen by others."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as out:
        for part in parts:
            out.write(part)
    store.move(temporary, f"{root}/{name}")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record per page to archives that are one gzip stream each; returns their names.

    A null page is written with an empty payload. Among equal payloads, see ``revisits``, the page
    with the largest id is the response. Rows that repeat its id are responses too.
    """
    spark = pages.sparkSession
    path = work_path(spark, "revisits")
    revisits(pages).write.parquet(path)  # Spark then knows the size and may broadcast it
    chosen = pages.select("page_id", "url", "html", F.sha1("html").alias("digest")).join(
        spark.read.parquet(path), ["page_id", "digest"], "left")
    names = chosen.mapInArrow(functools.partial(_archive_batches, folder, date, archive_bytes), "archive string")
    written = work_path(spark, "archive-names")
    names.write.parquet(written)
    return spark.read.schema("archive string").parquet(written)


def _archive_batches(folder: str, date: str, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((page_id, url, (html.as_py() or "").encode(), refers_to)
            for batch in batches
            for page_id, url, html, refers_to in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(),
                                                     batch["html"], batch["refers_to"].to_pylist()))

    def stream(first: tuple) -> Iterator[bytes]:
        packer, held, row = zlib.compressobj(1, wbits=31), 0, first
        while row:
            yield packer.compress(record(*row, date))
            held += len(row[2])
            row = next(rows, None) if held < most else None
        yield packer.flush()

    count = 0
    while first := next(rows, None):
        name = f"pages-{TaskContext.get().partitionId():06d}-{count:04d}.warc.gz"
        _write(folder, name, stream(first))
        count += 1
        yield pa.record_batch([pa.array([name])], ["archive"])


def records(stream: BinaryIO) -> Iterator[bytes]:
    """The records of an archive that is one or more gzip members, inflated once and in chunks."""
    inflater, held = zlib.decompressobj(wbits=31), bytearray()
    wanted = 0
    while True:
        chunk = inflater.unused_data or stream.read(CHUNK)
        if not chunk:
            break
        if inflater.eof:
            inflater = zlib.decompressobj(wbits=31)
        held += inflater.decompress(chunk)
        at = 0
        while len(held) - at >= max(wanted, 1):
            end = held.find(b"\r\n\r\n", at)
            if end < 0:
                break
            head = held[at:end + 4]
            length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            wanted = len(head) + int(length[1]) + 4
            if len(held) - at < wanted:
                break
            yield bytes(held[at:at + wanted])
            at, wanted = at + wanted, 0
        del held[:at]
    if held or not inflater.eof:
        raise ValueError("an archive ends inside a record")


def normalise(archives: DataFrame, source: str, target: str, level: int = 4) -> DataFrame:
    """Rewrites archives of ``source`` with one gzip member per record; returns the offset index.

    Every archive gets a sidecar ``<name>.idx`` in ``target``, one JSON object per record.
    """
    spark = archives.sparkSession
    tasks = max(1, min(archives.count(), 20_000))
    entries = archives.repartition(tasks).mapInArrow(
        functools.partial(_normalise_batches, source, target, level), INDEX_SCHEMA)
    path = work_path(spark, "archive-index")
    entries.write.parquet(path)
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def _normalise_batches(source: str, target: str, level: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(source)
    for batch in batches:
        for name in batch["archive"].to_pylist():
            entries: list[dict] = []

            def members(stream: BinaryIO) -> Iterator[bytes]:
                offset = 0
                for data in records(stream):
                    packer = zlib.compressobj(level, wbits=31)
                    member = packer.compress(data) + packer.flush()
                    head = parse_head(data)
                    entries.append({"archive": name, "offset": offset, "length": len(member),
                                    "record_type": head["warc-type"],
                                    "page": head["warc-record-id"].strip("<>").removeprefix(_ID)})
                    offset += len(member)
                    yield member

            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                _write(target, name, members(stream))
            _write(target, name + ".idx", (json.dumps(entry).encode() + b"\n" for entry in entries))
            yield pa.RecordBatch.from_pylist(entries, schema=pa.schema(
                [("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                 ("record_type", pa.string()), ("page", pa.string())]))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Opens every indexed record by its offset and describes its payload.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``. A response's digest is
    taken from its payload and compared with the record's own; a revisit's are those of its response.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartitionByRange(tasks, "archive", "offset").mapInArrow(
        functools.partial(_read_batches, folder),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _read_batches(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    number = lambda text: None if text == "None" else int(text)
    for batch in batches:
        rows: list[dict] = []
        opened, archive = None, None
        for entry in batch.to_pylist():
            if entry["archive"] != opened:
                if archive:
                    archive.close()
                opened, archive = entry["archive"], store.open_input_file(f"{root}/{entry['archive']}")
            data = zlib.decompress(archive.read_at(entry["length"], entry["offset"]), wbits=31)
            start = data.index(b"\r\n\r\n") + 4
            body = data.index(b"\r\n\r\n", start) + 4
            head, http = parse_head(data[:start]), parse_head(data[start:body])
            digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            refers_to = None
            if head["warc-type"] == "revisit":
                refers_to = number(head["warc-refers-to"].strip("<>").removeprefix(_ID))
            else:
                payload = data[body:-4]
                if (hashlib.sha1(payload).hexdigest(), str(len(payload))) != (digest, http["content-length"]):
                    raise ValueError(f"record {entry['page']} of {opened} does not match its digest")
            rows.append({"page_id": number(entry["page"]), "payload_bytes": int(http["content-length"]),
                         "payload_digest": digest, "record_type": head["warc-type"], "refers_to": refers_to})
        if archive:
            archive.close()
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64())]))


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archives every row of ``pages``, normalises the archives and reads all records back."""
    folder = re.sub(r"^(?:file:)?/+", "file:///", work_path(spark, "warc"))
    names = write_archives(spark.read.parquet(f"{base}/pages.parquet"), f"{folder}/streams")
    return read_records(normalise(names, f"{folder}/streams", f"{folder}/records"), f"{folder}/records")
