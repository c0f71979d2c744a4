"""Write pages as WARC archives and read them back, long records in segments.

A record whose block exceeds ``SEGMENT_BYTES`` goes on in continuation records.
The reader groups these by the record they continue, orders them by segment
number, verifies the total length and decodes the chunked transfer framing.
Repeated payloads are stored once, and later copies as revisits of the first.

Archives are written through Spark's text writer, with the blank lines that end a
record as line separator, so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import run_dir

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 8 << 10
ARCHIVE_BYTES = 128 << 20  # a reader holds one archive in memory; no block is longer than a segment, so the count of records keeps to this
LEAST_REVISIT_BYTES = 100  # smaller payloads are stored each time
_DATE = "1970-01-01T00:00:00Z"  # the pages come without a time of capture
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


class DamagedRecord(ValueError):
    """An archive, record or chunk that breaks off or contradicts its own lengths."""


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two blank lines that end it."""
    lines = [f"{k}: {v}" for k, v in {**fields, "WARC-Date": _DATE, "Content-Length": len(block)}.items() if v is not None]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block


def _pieces(data: bytes, size: int) -> Iterator[bytes]:
    """Cut UTF-8 ``data`` into pieces of at most ``size`` bytes, never inside a character."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[start:end]
        start = end


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _pieces(payload, CHUNK_BYTES)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; trailers are ignored."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            raise DamagedRecord("a chunk without a length")
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size + 2
        if body[at - 2 : at] != b"\r\n":
            raise DamagedRecord("a chunk of another length than stated")
        parts.append(body[line + 2 : at - 2])


def page_records(page_id: int, url: str | None, payload: bytes, digest: str, first: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit of page ``first``, or a response with its continuations."""
    name = f"<urn:page:{page_id}>"
    fields = {"WARC-Record-ID": name, "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%"),
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
    if first is not None and first != page_id:
        yield _record({"WARC-Type": "revisit", **fields, "WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": _PROFILE}, _HTTP)
        return
    block = _HTTP + chunked(payload)
    segments = list(_pieces(block, SEGMENT_BYTES))
    for number, segment in enumerate(segments, 1):
        if number == 1:
            kind = {"WARC-Type": "response", **fields, "WARC-Segment-Number": 1 if len(segments) > 1 else None}
        else:
            kind = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{number}>", "WARC-Segment-Origin-ID": name,
                    "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if number == len(segments) else None}
        yield _record(kind, segment)


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows = zip(*(c.to_pylist() for c in batch.slice(at, 200).columns))
            yield pa.RecordBatch.from_arrays([pa.array([r.decode() for i, url, html, digest, first in rows
                                                        for r in page_records(i, url, html.encode(), digest, first)], pa.string())], ["value"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages (page_id, url, html)`` as compressed archives into the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with
    the smallest id is stored and the others refer to it. A null ``html`` is an
    empty payload, and a null ``url`` becomes a name made from the id.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    firsts = (pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    (pages.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", "first")
     .mapInArrow(_write, "value string").write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_BYTES // SEGMENT_BYTES).text(path))


_RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                      ("origin", pa.string()), ("segment", pa.int64()), ("total", pa.int64()), ("block", pa.binary())])


def records(archive: bytes) -> Iterator[dict[str, object]]:
    """Read the records of one archive, compressed or not."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while at < len(data):
        head = data.find(b"\r\n\r\n", at)
        if head < 0 or not data.startswith(b"WARC/", at):
            raise DamagedRecord(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        end = head + 4 + int(fields["Content-Length"])
        if data[end : end + 4] != b"\r\n\r\n":
            raise DamagedRecord(f"the record at byte {at} isn't as long as it states")
        number = fields.get("WARC-Segment-Number")
        yield {"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "refers_to": fields.get("WARC-Refers-To"),
               "digest": fields.get("WARC-Payload-Digest"), "origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
               "segment": number and int(number), "total": (t := fields.get("WARC-Segment-Total-Length")) and int(t), "block": data[head + 4 : end]}
        at = end + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0):
            found = list(records(archive.as_py()))
            for at in range(0, len(found), 500):
                yield pa.RecordBatch.from_pylist(found[at : at + 500], _RECORDS)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode whole blocks and check the payloads' digests."""
    for batch in batches:
        out = []
        for record_id, digest, block in zip(*(c.to_pylist() for c in batch.columns)):
            head, _, body = block.partition(b"\r\n\r\n")
            payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
            found = hashlib.sha256(payload).hexdigest()
            if digest and digest != f"sha256:{found}":
                raise DamagedRecord(f"the payload of {record_id} doesn't have the digest stated")
            out.append((record_id, found, payload))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.string(), pa.binary()))],
                                         ["record_id", "payload_digest", "payload"])


def _whole(block: F.Column) -> F.Column:
    """Join the segments in order, or fail if one is missing or the length isn't the one stated."""
    ordered = F.array_sort("segments")
    numbers = F.transform(ordered, lambda s: s["segment"])
    return F.when((numbers == F.sequence(F.lit(1).cast("long"), F.size("segments").cast("long"))) & (F.length(block) == F.col("total")), block).otherwise(
        F.raise_error(F.concat(F.lit("segments missing or of another length than stated: "), F.col("record_id"))))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives in ``path``: ``record_id``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``.

    Revisits have the digest of the payload they refer to and no payload.
    """
    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _read, "record_id string, record_type string, refers_to string, digest string, origin string, segment long, total long, block binary")
    segments = (found.where("segment is not null").groupBy(F.col("origin").alias("record_id"))
                .agg(F.max("digest").alias("digest"), F.max("total").alias("total"), F.collect_list(F.struct("segment", "block")).alias("segments")))
    joined = F.aggregate(F.array_sort("segments"), F.lit(b"").cast("binary"), lambda all_, s: F.concat(all_, s["block"]))
    whole = segments.withColumn("block", joined).select("record_id", "digest", _whole(F.col("block")).alias("block"))
    single = found.where("segment is null and record_type = 'response'").select("record_id", "digest", "block")
    responses = single.unionByName(whole).mapInArrow(_payloads, "record_id string, payload_digest string, payload binary")
    revisits = found.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to", F.substring_index("digest", ":", -1).alias("payload_digest"),
                                                              F.lit(None).cast("binary").alias("payload"))
    return responses.select("record_id", F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"), "payload_digest", "payload").unionByName(revisits)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and list what each page's record holds."""
    path = f"{run_dir(spark, 'web-archives')}/warc"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    found = read_archives(spark, path).select(page(F.col("record_id")).alias("page_id"), F.length("payload").cast("long").alias("own_bytes"), "payload_digest",
                                               "record_type", F.when(F.col("refers_to").isNotNull(), page(F.col("refers_to"))).alias("refers_to")).checkpoint()
    stored = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("stored_bytes"))
    # Responses refer to nothing; only revisits look up the size of the payload stored elsewhere.
    revisits = found.where("record_type = 'revisit'").drop("own_bytes").join(stored, "refers_to", "left").withColumnRenamed("stored_bytes", "payload_bytes")
    responses = found.where("record_type = 'response'").withColumnRenamed("own_bytes", "payload_bytes")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns).unionByName(revisits.select(*columns))
