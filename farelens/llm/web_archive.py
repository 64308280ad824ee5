"""Web pages as WARC archives with an index, read back by byte ranges.

Every record is its own gzip member, so any record can be read alone. The
index (a Parquet table) has each record's file, offset, length, URL and
payload digest. A read takes any selection of index rows, sorts them by file
and offset, merges neighbours into few byte ranges, and parses the records.

Writers name their files at random and only the index, committed by Spark,
says which files count; a task that is run again leaves no trace in it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm.common import fresh_folder, written
from farelens.sources.tables import read_table

#: Payloads below this many bytes are always stored; a reference would save nothing.
SMALLEST_REVISIT = 1000
COMPRESSION_LEVEL = 3
#: Records closer than this in a file are read in one go, up to the range size.
LARGEST_GAP = 1 << 20
RANGE_BYTES = 8 << 20

INDEX = "path string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    number = uri.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_uri(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {record_uri(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, the payload's full length and the stored payload (empty for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return headers, length, payload


def archive_writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes each partition's pages to one archive file and returns their index rows."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, offset, stream = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if stream is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(path, compression=None)
                payload = (page["html"] or "").encode()
                record = warc_record(page["page_id"], page["url"], payload, page["digest"], page["refers_to"], date)
                packer = zlib.compressobj(COMPRESSION_LEVEL, wbits=31)
                member = packer.compress(record) + packer.flush()
                stream.write(member)
                kind = "response" if page["refers_to"] is None else "revisit"
                rows.append((path, offset, len(member), page["page_id"], page["url"], page["digest"], kind))
                offset += len(member)
            if rows:
                names = ["path", "offset", "length", "page_id", "url", "digest", "record_type"]
                types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        if stream is not None:
            stream.close()

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) as archives in `folder`; returns the index.

    Of pages with equal payloads of at least 1000 bytes, that with the
    largest `page_id` holds the payload and the others refer to it. Rows that
    share this largest id all hold it, as do rows without an id when no page
    with one has the payload. A null html is an empty payload, a null URL is
    left out of the record. `pages` is read twice.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select(
        F.col("page_id").cast("long"), "url", "html",
        F.when(F.octet_length(payload) >= SMALLEST_REVISIT, F.sha1(payload)).alias("shared"),
    )
    holders = written(
        digested.where(F.col("shared").isNotNull())
        .groupBy("shared")
        .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("copies"))
        .where((F.col("copies") > 1) & F.col("holder").isNotNull())
        .select("shared", "holder"),
        "payload-holders",
    )
    planned = digested.join(holders, "shared", "left").select(
        "page_id", "url", "html",
        F.coalesce("shared", F.sha1(payload)).alias("digest"),
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"),
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return written(planned.mapInArrow(archive_writer(folder, date), INDEX), "archive-index")


def range_reader(folder: str, with_payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for span in batch.to_pylist():
                with store.open_input_file(span["path"]) as source:
                    source.seek(span["start"])
                    data = memoryview(source.read(span["stop"] - span["start"]))
                rows = []
                for record in span["records"]:
                    at = record["offset"] - span["start"]
                    headers, length, payload = parse_record(zlib.decompress(data[at : at + record["length"]], wbits=31))
                    kind, stored = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    digest = base64.b32decode(stored).hex()
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {span['path']} at byte {record['offset']}")
                    refers_to = page_of(headers["WARC-Refers-To"]) if kind == "revisit" else None
                    row = (page_of(headers["WARC-Record-ID"]), length, digest, kind, refers_to)
                    rows.append((*row, payload) if with_payload else row)
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names[: len(rows[0])])

    return read


def read_archives(selected: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the index rows `selected` name, read from `folder`.

    A revisit record's payload is empty; its length and digest are those of
    the payload it refers to.
    """
    by_place = Window.partitionBy("path").orderBy("offset")
    gap = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(by_place)
    spans = (
        selected.select("path", "offset", "length", (F.coalesce(gap, F.lit(0)) > LARGEST_GAP).cast("int").alias("apart"))
        .withColumn("run", F.sum("apart").over(by_place))
        .withColumn("piece", F.floor(F.sum("length").over(by_place) / RANGE_BYTES))
        .groupBy("path", "run", "piece")
        .agg(
            F.min("offset").alias("start"),
            F.max(F.col("offset") + F.col("length")).alias("stop"),
            F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"),
        )
        .select("path", "start", "stop", "records")
    )
    return spans.mapInArrow(range_reader(folder, with_payload), RECORDS + (", payload binary" if with_payload else ""))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to an archive and read back: length and digest of its
    payload, and whether its record holds the payload or refers to another page."""
    archive = fresh_folder(spark, "web-archive")
    index = write_archives(read_table(spark, folder, "pages"), archive)
    return read_archives(index, archive, with_payload=False)
