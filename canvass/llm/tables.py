"""Typed scans of the corpus tables.

Every operator takes any DataFrame with the columns it names and ignores the others; the thin
query functions read the tables of one folder through :func:`corpus_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.session import state_dir


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one corpus table (``documents``, ``benchmark``, ``labels``, ``pages``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back: later steps neither
    repeat the work nor depend on the executors that did it."""
    path = state_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
