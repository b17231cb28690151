"""The metro county's own 2012 canvass: lines of text with stray bytes."""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from canvass.functions.offices2012 import strip_partisan_suffix
from canvass.functions.text import empty_to_null, parse_count
from canvass.sources.tables import Tables

FIELDS = ("precinct", "race", "ld", "cd", "counter_group", "party", "candidate", "count")
REGISTERED = "Registered Voters"


def _as_latin(error: UnicodeDecodeError) -> tuple[str, int]:
    return error.object[error.start:error.end].decode("latin-1"), error.end


@F.pandas_udf(StringType())
def repaired_text(lines: pd.Series) -> pd.Series:
    """UTF-8 text in which every byte that is no part of a valid sequence is an ISO-8859-1 letter."""
    codecs.register_error("as_latin", _as_latin)
    return lines.map(lambda b: None if b is None else bytes(b).decode("utf-8", "as_latin"))


def metro_2012_fields(lines: DataFrame) -> DataFrame:
    """Fields of every line but the headers; ``n_fields`` tells lines that were cut short."""
    parts = F.split(F.regexp_replace(repaired_text("line"), r"\r\z", ""), "\t")
    rows = lines.where("line_no > 1").select("file_name", "line_no", parts.alias("parts"))
    return rows.select("file_name", "line_no", F.size("parts").alias("n_fields"),
                       *[empty_to_null(F.get("parts", F.lit(i))).alias(n) for i, n in enumerate(FIELDS)])


def metro_2012_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the canvass that don't have all fields."""
    return metro_2012_fields(Tables(spark, base_dir).metro_2012_lines).where(
        F.col("n_fields") != len(FIELDS))


def metro_2012_precinct_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results of the canvass, and the registered voters of each precinct once."""
    lines = Tables(spark, base_dir).metro_2012_lines.dropDuplicates(["file_name", "line_no"])
    rows = metro_2012_fields(lines).where(F.col("n_fields") == len(FIELDS)).drop("n_fields")
    office = strip_partisan_suffix(F.col("race"))
    results = rows.where(F.col("candidate") != REGISTERED).withColumn("office", office)
    first = F.min(F.struct("line_no", *[c for c in rows.columns if c not in (
        "file_name", "line_no", "precinct")])).alias("first")
    registered = rows.where(F.col("candidate") == REGISTERED).groupBy("file_name", "precinct").agg(
        first).select("file_name", "precinct", "first.*").withColumn("office", F.lit(REGISTERED))
    return results.unionByName(registered).select(
        "file_name", "line_no", F.lit("Harbor").alias("county"), "precinct", "office", "candidate", "cd",
        "ld", parse_count(F.col("count")).alias("votes"))
