"""A keyed latest-count table stored as Parquet, with cheap and safe merges.

A merge reduces its batch by key, appends it as a folder of its own and then writes a new version: a
small file that lists the folders in force, put in place by one rename. Readers see the newest version
only, so a job that stops in between leaves the table as it was, and repeating a merge changes nothing:
the reduction to the latest count is a maximum, whatever the order, batching or repeats. When the
table has gathered many folders, they are reduced to one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.operators.latest import latest_counts

LATEST_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("county_code", T.StringType()),
    T.StructField("precinct_code", T.LongType()),
    T.StructField("precinct_name", T.StringType()),
    T.StructField("race", T.StringType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("votes", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])
LATEST_COLUMNS = LATEST_SCHEMA.names


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whatever store it is in."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class LatestCountTable:
    """Latest count per ``(source_file, county_code, precinct_code, precinct_name, race,
    candidate)`` at ``path``. One job at a time may write to it."""

    def __init__(self, spark: SparkSession, path: str, max_folders: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_folders = max_folders

    def _file(self, name: str):
        return hadoop_path(self.spark, f"{self.path}/{name}")

    def _newest(self) -> tuple[int, list[str]]:
        """Number of the newest version and its folders; 0 and none before the first merge."""
        folder, files = self._file("versions")
        if not files.exists(folder):
            return 0, []
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, []
        path, files = self._file(f"versions/{number:012d}")
        stream = files.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return number, text.split()

    def _put_in_force(self, folders: list[str], number: int | None = None) -> None:
        """Write version ``number``, by default the next one."""
        number = number or self._newest()[0] + 1
        draft, files = self._file(f"versions/{uuid.uuid4().hex}.draft")
        stream = files.create(draft)
        stream.write(bytearray("\n".join(folders), "utf-8"))
        stream.close()
        if not files.rename(draft, self._file(f"versions/{number:012d}")[0]):
            raise RuntimeError(f"another job has written version {number} of {self.path}")

    def gathered(self, source_files: list[str] | None = None) -> DataFrame:
        """All rows of the folders in force, older counts included, or those of some source files."""
        folders = self._newest()[1]
        if not folders:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        rows = self.spark.read.schema(LATEST_SCHEMA).parquet(*[f"{self.path}/{f}" for f in folders])
        return rows if source_files is None else rows.filter(
            reduce(lambda a, b: a | b, [F.col("source_file").eqNullSafe(f) for f in source_files]))

    def read(self, source_files: list[str] | None = None) -> DataFrame:
        """The table's rows, or those of some source files; none before the first merge."""
        folders, rows = self._newest()[1], self.gathered(source_files)
        if not folders or len(folders) == 1 and folders[0].count("/") == 1:
            return rows  # a folder that isn't part of another was reduced when it was written
        return latest_counts(rows).select(*LATEST_COLUMNS)

    def merge(self, batch: DataFrame) -> list[str]:
        """Upsert ``batch``: a batch row replaces the stored row when it is later, or equally late with
        more votes; new keys are inserted; nothing is deleted. Returns the source files in the batch."""
        folder = f"batches/{uuid.uuid4().hex}"
        latest_counts(batch.select(*LATEST_COLUMNS)).select(*LATEST_COLUMNS).write.parquet(
            f"{self.path}/{folder}")
        added = self.spark.read.schema(LATEST_SCHEMA).parquet(f"{self.path}/{folder}")
        files = sorted((r[0] for r in added.select("source_file").distinct().collect()), key=str)
        if files:
            self._put_in_force([*self._newest()[1], folder])
            self.compact()
        return files

    def merge_in_order(self, rows: DataFrame, batch: Column) -> int:
        """Merge the batches of ``rows`` one after another, in the order of ``batch``; returns how many.
        The rows are read once, and a large batch is written by several tasks; each batch then is a merge of its own, with its own version."""
        folder = f"batches/{uuid.uuid4().hex}"
        split = rows.select(*LATEST_COLUMNS, batch.cast("string").alias("batch"))
        split.hint("rebalance", "batch").write.partitionBy("batch").parquet(f"{self.path}/{folder}")
        path, files = self._file(folder)
        batches = sorted(f.getPath().getName() for f in files.listStatus(path) if f.isDirectory())
        number, live = self._newest()
        for name in batches:
            number, live = number + 1, [*live, f"{folder}/{name}"]
            self._put_in_force(live, number)
        self.compact()
        return len(batches)

    def compact(self) -> None:
        """Reduce the table to one folder once it has more than ``max_folders``."""
        if len(self._newest()[1]) > self.max_folders:
            folder = f"batches/{uuid.uuid4().hex}"
            self.read().write.parquet(f"{self.path}/{folder}")
            self._put_in_force([folder])
