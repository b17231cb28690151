"""Readers for exports that land as delimited text files.

Each reader applies a fixed schema by position, records the file each row came from (the
election is in the file name), and returns the column names of the raw tables, so every job in
``canvass.plans`` runs unchanged on CSV input. Cells are trimmed and empty cells are null, as the
exports are published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Published column order of each export feed and the raw-table name of each column.
COUNTY_EXPORT = [("County", "county", "string"), ("Race", "race", "string"),
                 ("Party", "party", "string"), ("Candidate", "candidate", "string"),
                 ("Votes", "votes", "bigint")]
STATE_PRECINCT_EXPORT = [("Race", "race", "string"), ("CountyCode", "county_code", "string"),
                         ("Candidate", "candidate", "string"),
                         ("PrecinctName", "precinct_name", "string"),
                         ("PrecinctCode", "precinct_code", "bigint"), ("Votes", "votes", "bigint")]
METRO_EXPORT = [("Precinct", "precinct", "string"), ("Race", "race", "string"),
                ("LEG", "leg_district", "int"), ("CC", "cong_district", "int"),
                ("CG", "council_district", "int"), ("CounterGroup", "counter_group", "string"),
                ("Party", "party", "string"), ("CounterType", "counter_type", "string"),
                ("SumOfCount", "sum_of_count", "string")]

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "nullValue": "",
    "mode": "PERMISSIVE",
}


def file_name() -> F.Column:
    """Base name of each row's file, decoded from the URI form Spark reports."""
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def _schema(columns) -> T.StructType:
    return T.StructType([T.StructField(raw, T._parse_datatype_string(t)) for raw, _, t in columns])


def scan_export(spark: SparkSession, paths: str | list[str], columns, encoding: str = "UTF-8",
                sep: str = ",", glob: str | None = None) -> DataFrame:
    """Typed scan of one export feed; ``source_file`` is the base name of each row's file.
    ``glob`` keeps only file names matching it (for example ``*_AllCounties.csv``)."""
    reader = spark.read.options(**READ_OPTIONS).option("encoding", encoding).option("sep", sep)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.schema(_schema(columns)).csv(paths)
    return df.select(file_name().alias("source_file"),
                     *[F.col(raw).alias(name) for raw, name, _ in columns])


def scan_county_exports(spark, paths, **kw) -> DataFrame:
    return scan_export(spark, paths, COUNTY_EXPORT, **kw)


def scan_state_precinct_exports(spark, paths, **kw) -> DataFrame:
    """State precinct exports have no timestamps; each file's modification time stands for the
    time its counts were received, so a re-published file supersedes the earlier one."""
    df = scan_export(spark, paths, STATE_PRECINCT_EXPORT, **kw)
    return df.withColumn("received_at", F.col("_metadata.file_modification_time"))


def scan_metro_exports(spark, paths, **kw) -> DataFrame:
    return scan_export(spark, paths, METRO_EXPORT, **kw)


def scan_county_files(spark: SparkSession, folder: str, pattern: str, county_regex: str,
                      columns, **kw) -> DataFrame:
    """Files of a folder whose names match ``pattern``, each row tagged with the county taken
    from its file name by the first group of ``county_regex``."""
    df = scan_export(spark, folder, columns, glob=pattern, **kw)
    return df.withColumn("county", F.regexp_extract("source_file", county_regex, 1))


def split_malformed(spark: SparkSession, paths: str | list[str], columns
                    ) -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)`` of a UTF-8 CSV feed with a header line. A line is rejected when it
    does not parse into the schema, or when a quoted section of a field is followed by more text
    (a field such as ``"Cy" Z`` parses without error but is badly quoted). Rejects keep the raw
    line for review."""
    header = ",".join(raw for raw, _, _ in columns)
    ddl = ", ".join(f"`{raw}` {t}" for raw, _, t in columns) + ", `_corrupt` string"
    lines = spark.read.text(paths).select(file_name().alias("source_file"),
                                          F.col("value").alias("line"))
    lines = lines.filter(F.btrim(F.col("line")) != F.lit(header))
    options = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
               "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    parsed = lines.withColumn("_r", F.from_csv(F.col("line"), ddl, options))
    bad_quote = F.col("line").rlike(r'(^|,)\s*"[^"]*"\s*[^,\s"]')
    flagged = parsed.withColumn("_reject", F.col("_r._corrupt").isNotNull() | bad_quote)
    fields = [F.col(f"_r.{raw}").alias(name) for raw, name, _ in columns]
    good = flagged.filter(~F.col("_reject")).select("source_file", *fields)
    rejects = flagged.filter(F.col("_reject")).select("source_file", F.col("line").alias(
        "raw_record"), *fields)
    return good, rejects
