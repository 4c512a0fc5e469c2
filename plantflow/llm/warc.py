"""Web archives with an index: write, select, and read back by byte range.

Each task writes one archive of gzip members, one member per record, and
returns the index: archive, offset, length, URL and digest of every record.
The index is the table of record; an archive left by a lost or repeated task is
in no index row and is never read.  Reading sorts the selected index rows by
archive and offset and joins neighbouring ranges into few large reads.

Of pages with equal payloads the one with the largest id is stored in full
(``response``); the others only refer to it (``revisit``).

Defined results: a null payload is empty; a null URL is archived under the
page's own name; of rows repeating a page, the last is the response; an empty
table gives an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.llm.membership import AT, key_bitmap, located, stored, with_membership
from plantflow.llm.workers import prepare_workers
from plantflow.sources.sinks import fresh_location

INDEX = ("page_id long, url string, payload_digest string, record_type string, "
         "archive string, offset long, length long")
RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
GAP = 1 << 16
LARGEST_READ = 1 << 23
#: Archive bytes that one task reads, if there are more than one for each core.
TASK_READ = 1 << 26


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One archive record; a revisit holds the HTTP head but no payload."""
    name = "" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{name}")
    block = (HTTP % len(payload)).encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page(value: str | None) -> int | None:
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parse(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (_page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], payload if kind == "response" else None,
            size, digest, kind, _page(fields.get("WARC-Refers-To")))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    columns = batch.to_pydict()
    for values in zip(*columns.values()):
        yield dict(zip(columns, values))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def _writer(folder: str, date: str):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("archive", pa.string()), ("offset", pa.int64()),
                        ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for r in _rows(batch):
                    payload = (r["html"] or "").encode()
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = packer.compress(record(r["page_id"], r["url"], payload, digest, r["refers_to"],
                                                  r["revisit"], date)) + packer.flush()
                    out.write(data)
                    index.append((r["page_id"], r["url"], digest, "revisit" if r["revisit"] else "response",
                                  f"{folder}/{name}", offset, len(data)))
                    offset += len(data)
                yield _table(index, schema)

    return write


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives ``pages`` (page_id, url, html) below ``folder``; returns the index.

    Payloads shorter than ``revisit_from`` bytes are always stored in full.
    """
    prepare_workers(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = located(pages).select("page_id", "url", "html", *AT, F.sha2(html, 256).alias("content"))
    last = F.max(F.struct("page_id", *AT)).alias("last")
    shared = (rows.where(F.octet_length(html) >= revisit_from).groupBy("content")
              .agg(last, F.count("*").alias("copies")).where("copies > 1").select("content", "last"))
    shared = stored(shared, "warc_shared")
    marked = with_membership(rows, ["content"], key_bitmap(shared, ["content"]), "_shared")
    alone = marked.where("NOT _shared").select("page_id", "url", "html", F.lit(None).cast("long").alias("refers_to"),
                                               F.lit(False).alias("revisit"))
    first = F.col("last").isNull() | (F.struct("page_id", *AT) == F.col("last"))
    copies = (marked.where("_shared").join(shared, "content", "left")
              .select("page_id", "url", "html", F.when(~first, F.col("last.page_id")).alias("refers_to"),
                      (~first).alias("revisit")))
    return stored(alone.unionByName(copies).mapInArrow(_writer(folder, date), INDEX), "warc_index")


def joined_ranges(ranges: list[tuple[int, int]]) -> Iterator[list[int]]:
    """Groups sorted (offset, length) ranges, given by position, into single reads."""
    group: list[int] = []
    for k, (offset, length) in enumerate(ranges):
        if group:
            start = ranges[group[0]][0]
            end = ranges[group[-1]][0] + ranges[group[-1]][1]
            if offset - end > GAP or offset + length - start > LARGEST_READ:
                yield group
                group = []
        group.append(k)
    if group:
        yield group


def _reader(payloads: bool):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = sorted(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            archives = sorted({a for a, _, _ in wanted})
            for archive in archives:
                ranges = [(o, n) for a, o, n in wanted if a == archive]
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as file:
                    for group in joined_ranges(ranges):
                        start = ranges[group[0]][0]
                        data = file.read_at(ranges[group[-1]][0] + ranges[group[-1]][1] - start, start)
                        found = [parse(zlib.decompress(data[o - start:o - start + n], 31))
                                 for o, n in (ranges[k] for k in group)]
                        if not payloads:
                            found = [(*r[:2], None, *r[3:]) for r in found]
                        yield _table(found, schema)

    return read


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the index rows point to, checked against their digests.

    With ``payloads=False`` the payload column stays null; it is checked all the same.
    """
    prepare_workers(index.sparkSession)
    # Index rows are tiny, so tasks are measured by the archives' bytes instead.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_READ))
    ordered = (index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
               .sortWithinPartitions("archive", "offset"))
    return ordered.mapInArrow(_reader(payloads), RECORDS)


def archive_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads every record back and reports what it holds."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    index = write_archives(pages, fresh_location(spark, "warc"))
    return read_records(index, payloads=False).select("page_id", "payload_bytes", "payload_digest",
                                                      "record_type", "refers_to", "url")
