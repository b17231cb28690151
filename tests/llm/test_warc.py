import gzip
import hashlib
import io

from pyarrow import BufferReader
from pyspark.sql import functions as F

from canvass.llm.warc import arrow_address, encode_record, read_archives, records_from, write_archives
from tests.llm.texts import prose


def test_pages_come_back(spark, scratch_dir):
    same, small = "<p>" + prose(1, 60), "<p>small"
    pages = [(5, "http://a/", same), (3, "http://b/ x\r\n", same), (9, None, same), (1, "u", small),
             (2, "u", small), (4, "u", None), (6, "u", ""), (7, "u", prose(2, 20000) + "é"), (None, "u", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = write_archives(table, scratch_dir)
    want = {}
    for page, _, html in pages[:-1]:
        raw = (html or "").encode()
        first = 3 if html == same and page != 3 else None
        want[page] = (len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if first else "response", first,
                      b"" if first else raw)
    for size in (101, 5000, 1 << 24):
        got = read_archives(archives, size).collect()
        assert len(got) == len(want)
        assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                            bytes(r.payload)) for r in got} == want
    assert archives.agg(F.sum("records")).first()[0] == len(want)


def test_no_pages(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, scratch_dir)).count() == 0


def test_magic_inside_a_record_is_no_record():
    body = b"\x1f\x8b\x08" * 50 + gzip.compress(b"not a record")
    raw = b"".join(encode_record(i, "u", body, len(body), "d", None) for i in range(3))
    assert raw.count(b"\x1f\x8b\x08") >= 3
    for cut in range(0, len(raw), 7):
        found = [*records_from(BufferReader(raw), 0, cut), *records_from(BufferReader(raw), cut, len(raw))]
        assert len(found) == 3
    assert gzip.GzipFile(fileobj=io.BytesIO(raw)).read().count(b"WARC/1.1") == 3


def test_ranges_are_read_by_several_tasks(spark, scratch_dir):
    pages = [(i, "u", prose(i, 3000)) for i in range(40)] + [(7, "u", "again"), (7, "u", "again")]
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_dir)
    read = read_archives(archives, 50_000).withColumn("task", F.spark_partition_id())
    assert read.count() == len(pages)
    assert read.select("task").distinct().count() >= 4


def test_folders_of_common_stores():
    assert [arrow_address(a) for a in (
        "s3a://bucket/a", "s3://bucket/a", "hdfs://host/a", "dbfs:/a/b", "file:/a", "file:///a", "/a")] == [
        "s3://bucket/a", "s3://bucket/a", "hdfs://host/a", "/dbfs/a/b", "/a", "/a", "/a"]
