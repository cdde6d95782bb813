"""Web archives packed as ZIP files, read by ranges without extraction.

Each task writes one archive: a stored (uncompressed) member with one gzip
member per WARC record, and a stored index with a JSON line per record.  The
reader parses the central directory, ZIP64 fields included, finds where the
stored members lie in the file, and then reads single records from there.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.store import create, open_at, spread

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"


def _record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_from: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record per page and return the manifest (path, records), stored in ``folder``.

    Of pages whose payloads are equal and have at least ``revisit_from`` bytes,
    the one with the smallest id is a response and the others are revisits of
    it.  The payload is the page in UTF-8; NULL is empty.  Rows with a NULL id
    are left out.  Rows that share an id are told apart only by their payload:
    equal ones are all responses.  Other columns are ignored; an empty table
    gives an empty manifest.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = (rows.where(F.octet_length("html") >= revisit_from)
             .groupBy("digest").agg(F.min("page").alias("first")))
    rows = (rows.join(first, "digest", "left")
            .select("page", "url", "html", F.when(F.col("first") != F.col("page"), F.col("first")).alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = archive = member = None
        index, at = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                if archive is None:
                    path, out = create(folder, ".wacz")
                    archive = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                    member = archive.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True)
                page, url, html, refers_to = (batch.column(k)[row].as_py() for k in range(4))
                payload = html.encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                record = gzip.compress(_record(page, url, payload, digest, refers_to, date), 6, mtime=0)
                member.write(record)
                index.append(json.dumps({"page": page, "url": url, "offset": at, "length": len(record)}))
                at += len(record)
        if archive is not None:
            member.close()
            archive.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            archive.close()
            out.close()
            yield pa.record_batch([[path], pa.array([len(index)], pa.int64())], names=["path", "records"])

    rows.mapInArrow(run, "path string, records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes lie in a ZIP file: name to (position, size).

    ``file`` offers ``size()`` and ``read_at(count, position)``.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file, or cut short")
    count, length, start = struct.unpack("<HII", tail[end + 10: end + 20])
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        where = tail_at + end - 20
        mark, _, at, _ = struct.unpack("<4sIQI", file.read_at(20, where))
        if mark != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        count, length, start = struct.unpack("<32xQQQ", file.read_at(56, at))
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, full, name_n, extra_n, note_n, local = struct.unpack("<4s6xH8xIIHHH8xI", directory[at: at + 46])[1:]
        name = directory[at + 46: at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n: at + 46 + name_n + extra_n]
        at += 46 + name_n + extra_n + note_n
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # the fields that did not fit, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4: 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + n:]
        if method == 0:
            name_n, extra_n = struct.unpack("<26xHH", file.read_at(30, local))
            found[name] = local + 30 + name_n + extra_n, packed
    return found


def list_records(manifest: DataFrame) -> DataFrame:
    """(path, url, position, length): where each record of the archives lies in its file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_at(path) as file:
                    members = stored_members(file)
                    start, _ = members[RECORDS]
                    at, size = members[INDEX]
                    lines = [json.loads(x) for x in file.read_at(size, at).decode().split("\n")]
                yield pa.record_batch(
                    [pa.array([path] * len(lines)), pa.array([x["url"] for x in lines], pa.string()),
                     pa.array([start + x["offset"] for x in lines]), pa.array([x["length"] for x in lines])],
                    names=["path", "url", "position", "length"])

    return spread(manifest.select("path")).mapInArrow(run, "path string, url string, position long, length long")


def parse_record(data: bytes) -> dict:
    """The fields of one gzipped WARC record; a payload that fails its digest raises."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    page = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    return {"page": page("WARC-Record-ID"), "refers_to": page("WARC-Refers-To"), "record_type": fields["WARC-Type"],
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
            "payload": payload if response else None}


def read_records(records: DataFrame, id_col: str = "page_id") -> DataFrame:
    """(id_col, url, payload_bytes, payload_digest, record_type, refers_to, payload) of listed records.

    ``records`` is any selection of ``list_records``; only their ranges are
    read.  A revisit has the size and digest of the full payload, but no
    payload of its own.
    """
    names = ["payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for where, position, length in zip(*(part.column(k).to_pylist() for k in (0, 2, 3))):
                    if where != path:
                        path, file = where, open_at(where)
                    rows.append(parse_record(file.read_at(length, position)))
                yield pa.record_batch([pa.array([r["page"] for r in rows], pa.int64()), part.column(1),
                                       *(pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds))],
                                      names=[id_col, "url", *names])

    return records.select("path", "url", "position", "length").mapInArrow(
        run, f"`{id_col}` long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, payload binary")


def read_archives(spark: SparkSession, folder: str, id_col: str = "page_id") -> DataFrame:
    """Every record of the archives that the folder's manifest names."""
    return read_records(list_records(spark.read.parquet(f"{folder}/manifest")), id_col)
