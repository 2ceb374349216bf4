"""WARC archives with an index, and coalesced range reads of selected records.

Writing puts every page into a record compressed on its own and keeps an index of path,
offset, length, URL and digest. Reading starts from index rows: neighbouring records of an
archive are fetched with one range read, so a selection costs few requests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatstream.llm.staging import stage
from vatstream.session import new_work_dir, read_table

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "path string, offset long, length long, url string, digest string, page_id long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record as a gzip member; `first` is the page whose payload it repeats, if any."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if first is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%-._~"))
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(level=4, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _parsed(member: bytes) -> dict:
    """Read one record back; checks a response's payload against its digest."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": payload if response else None, "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1])}


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of `pages` (page_id, url, html) and return the index.

    Of pages with the same payload the one with the smallest page_id is stored as a response;
    the others become revisit records that refer to it. A null html is an empty payload, and
    empty payloads are alike too. Rows that repeat that smallest page_id are responses all, as is
    every row without a page_id if no other has the payload. `folder` is a path or URI that all
    executors can write to. Archives get a new name in every attempt and the index lists those of
    attempts that succeeded, so a lost executor leaves no wrong entries.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    first = stage(rows.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                  .filter("n > 1 and first is not null").select("sha1", "first"), "repeated-payloads")
    rows = (rows.join(first, "sha1", "left")
            .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                index = []
                for page, url, text, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "first"))):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    payload = text.encode()
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    member = _record(page, url, payload, digest, first, date)
                    out.write(member)
                    index.append({"path": f"{folder}/{name}", "offset": at, "length": len(member), "url": url,
                                  "digest": digest, "page_id": page})
                    at += len(member)
                yield pa.RecordBatch.from_pylist(index, kind)
        finally:
            if out is not None:
                out.close()

    kind = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                      ("digest", pa.string()), ("page_id", pa.int64())])
    return stage(rows.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that `index` lists, which may be any selection of index rows.

    Sorted by offset, records less than GAP_BYTES apart are read together, READ_BYTES at a time.
    A revisit record has no payload of its own, but the full payload's size and digest. Without
    `payloads` that column is null.
    """
    in_order = Window.partitionBy("path").orderBy("offset")  # the records of one archive
    end = F.lag(F.col("offset") + F.col("length")).over(in_order)
    part = lambda offset: F.floor(offset / READ_BYTES)
    apart = (F.coalesce(F.col("offset") - end > GAP_BYTES, F.lit(True))
             | (part(F.col("offset")) != part(F.lag("offset").over(in_order))))
    ranges = (index.select("path", "offset", "length").distinct().withColumn("new", apart.cast("int"))
              .withColumn("range", F.sum("new").over(in_order))
              .groupBy("path", "range").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))
              # The index is small but what it points to isn't, so ranges are spread by number.
              .repartition(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path", "range"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, records in zip(batch["path"].to_pylist(), batch["records"].to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                begin, last = records[0]["offset"], records[-1]
                with store.open_input_file(name) as archive:
                    archive.seek(begin)
                    data = archive.read(last["offset"] + last["length"] - begin)
                found = [_parsed(data[r["offset"] - begin:r["offset"] - begin + r["length"]]) for r in records]
                if not payloads:
                    found = [r | {"payload": None} for r in found]
                yield pa.RecordBatch.from_pylist(found, kind)

    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("payload", pa.binary())])
    return ranges.mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    index = write_archives(read_table(spark, base, "pages"), new_work_dir(spark, "archives"))
    return read_records(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
