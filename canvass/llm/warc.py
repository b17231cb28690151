"""Writing pages to WARC archives and reading them back in parallel.

Each record is a gzip member of its own, as web archives have it. Pages with equal payloads are
stored once: one page keeps the response, the others refer to it.

Writing: each task writes one archive under a name of its own attempt and reports it. The reports
are stored, and only reported archives are read, so a lost or repeated task leaves no half or double
records.

Reading: an archive is dealt out as byte ranges. A task looks for the gzip magic in its range,
accepts a candidate only if its header decodes to a WARC record, and owns the records that start in
its range; it reads past the end to finish the last one.

Archives lie in any file system that Arrow knows by its address (local or mounted folders, S3, GCS,
HDFS).
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.tables import corpus_table, stored
from canvass.session import state_dir

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
RANGE_BYTES = 16 << 20
MOST_TASKS = 50_000
SMALLEST_SHARED = 100
RECORD = "<urn:page:{}>"


def arrow_address(address: str) -> str:
    """A folder as Spark names it, in the words of Arrow's file systems: a URI or a local path."""
    scheme, _, rest = address.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme in ("file", "dbfs"):  # dbfs is mounted on every machine
        return ("/dbfs/" if scheme == "dbfs" else "/") + rest.lstrip("/")
    return address


def _place(address: str) -> tuple[fs.FileSystem, str]:
    address = arrow_address(address)
    return fs.FileSystem.from_uri(address) if "://" in address else (fs.LocalFileSystem(), address)


def encode_record(page: int, url: str | None, payload: bytes, size: int, digest: str,
                  refers_to: int | None) -> bytes:
    """One compressed record; a revisit has the headers of the answer but no payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = answer.encode() + (payload if refers_to is None else b"")
    target = "".join(c for c in url or "" if c.isprintable() and c != " ")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: {RECORD.format(page)}", f"WARC-Target-URI: {target}",
               f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        headers.append(f"WARC-Refers-To: {RECORD.format(refers_to)}")
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    head = ("\r\n".join(headers) + "\r\n\r\n").encode()
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def decode_record(raw: bytes) -> tuple[int, int, str, str, int | None, bytes]:
    """``(page, payload size, payload digest, type, refers to, payload)`` of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    answer, _, payload = block.partition(b"\r\n\r\n")
    page, earlier = (int(fields[k].strip("<>").rpartition(":")[2]) if k in fields else None
                     for k in ("WARC-Record-ID", "WARC-Refers-To"))
    if fields["WARC-Type"] == "response":
        return page, len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload
    size = int(answer.decode().partition("Content-Length: ")[2].split("\r\n")[0])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return page, size, digest, fields["WARC-Type"], earlier, b""


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   html: str = "html", smallest_shared: int = SMALLEST_SHARED) -> DataFrame:
    """Write one record per page under ``folder``; returns ``(archive, size, records)`` of each file.

    Of pages with equal payloads of at least ``smallest_shared`` bytes the smallest key gets the
    response and the others revisit it. A null page text is an empty payload. Rows that repeat a
    key are written as often as they occur; rows without a key can't be named and are left out."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    known = pages.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"), F.sha2(payload, 256).alias("digest"))
    firsts = known.where(F.col("size") >= smallest_shared).groupBy("digest").agg(
        F.min("page").alias("first"), F.count("*").alias("uses")).where("uses > 1").drop("uses")
    records = known.join(firsts, "digest", "left").select(
        "page", "url", F.when(F.coalesce(F.col("first") == F.col("page"), F.lit(True)),
                              F.col("payload")).alias("payload"),
        "size", "digest", F.when(F.col("first") != F.col("page"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _place(folder)
        system.create_dir(root, recursive=True)
        name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    for page, target, body, length, digest, earlier in zip(
                            *(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                        record = encode_record(page, target, body or b"", length, digest, earlier)
                        size, count = size + out.write(record), count + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{name}"]), pa.array([size]), pa.array([count])],
            names=["archive", "size", "records"])

    return stored(records.mapInArrow(write, "archive string, size long, records long"),
                  "archive-reports")


def records_from(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decompressed WARC records whose gzip member starts in the bytes ``[start, end)``."""
    source.seek(start)
    data, base, at = b"", start, 0  # data holds the bytes from base on

    def more() -> bool:
        nonlocal data, base, at
        read = source.read(READ_BYTES)
        data, base, at = data[at:] + read, base + at, 0
        return bool(read)

    while True:
        found = data.find(MAGIC, at)
        if found < 0:
            at = max(at, len(data) - len(MAGIC) + 1)
            if base + at >= end or not more():
                return
            continue
        at = found
        if base + at >= end:
            return
        unpacker, parts, used = zlib.decompressobj(31), [], at
        try:
            seen = 0
            while not unpacker.eof:
                if used == len(data):
                    held = used - at
                    if not more():
                        break
                    used = held
                part = unpacker.decompress(data[used:])
                used = len(data) - len(unpacker.unused_data)
                parts.append(part)
                seen += len(part)
                if seen >= 5 and not b"".join(parts[:8])[:5] == b"WARC/":
                    break
        except zlib.error:
            pass
        raw = b"".join(parts)
        if unpacker.eof and raw.startswith(b"WARC/"):
            yield raw
            at = used
        else:
            at += 1


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives listed in ``archive`` with their ``size``: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload`` (empty for
    a revisit)."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)),
                        F.lit(range_bytes).cast("long"))
    ranges = archives.where("size > 0").select("archive", F.explode(starts).alias("start"))
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, path = _place(archive)
                rows, size = [], 0
                with system.open_input_file(path) as source:
                    for raw in records_from(source, start, start + range_bytes):
                        rows.append(decode_record(raw))
                        size += len(raw)
                        if size > READ_BYTES * 8:
                            yield _batch(rows, kinds, names)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows, kinds, names)

    # a number of its own keeps adaptive execution from joining the ranges, which are tiny rows, in one task
    n_tasks = max(1, min(ranges.count(), MOST_TASKS))
    return ranges.repartition(n_tasks).mapInArrow(read, (
        "page_id long, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, payload binary"))


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)], names=names)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    folder = state_dir(spark, "archives")
    archives = write_archives(corpus_table(spark, base_dir, "pages"), folder)
    return read_archives(archives).drop("payload")
