"""Typed scans of the raw election tables.

Every job reads its inputs through :func:`read_table`, which applies a fixed schema, so a
changed upstream file fails loudly instead of silently changing types, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(_POINT)))

SCHEMAS: dict[str, T.StructType] = {
    "dump_counties": T.StructType([
        T.StructField("county_id", T.IntegerType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("county_code", T.StringType()),
    ]),
    "dump_parties": T.StructType([
        T.StructField("party_id", T.IntegerType()),
        T.StructField("party_name", T.StringType()),
        T.StructField("party_code", T.StringType()),
    ]),
    "dump_elections": T.StructType([
        T.StructField("election_id", T.IntegerType()),
        T.StructField("election_date", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("election_type_id", T.StringType()),
    ]),
    "office_dump_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]),
    "candidate_dump": T.StructType([
        T.StructField("candidate_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("party_id", T.IntegerType()),
        T.StructField("election_id", T.IntegerType()),
        T.StructField("office_id", T.LongType()),
        T.StructField("ballot_name", T.StringType()),
        T.StructField("statement", T.BooleanType()),
        T.StructField("ballot_order", T.IntegerType()),
        T.StructField("candidate_key", T.StringType()),
        T.StructField("votes", T.LongType()),
    ]),
    "dump_votes": T.StructType([
        T.StructField("candidate_id", T.LongType()),
        T.StructField("county_id", T.IntegerType()),
        T.StructField("votes", T.LongType()),
    ]),
    "county_returns": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("party", T.StringType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("votes", T.LongType()),
    ]),
    "state_precinct_returns": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("precinct_name", T.StringType()),
        T.StructField("precinct_code", T.LongType()),
        T.StructField("votes", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "metro_precinct_returns": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("precinct", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("leg_district", T.IntegerType()),
        T.StructField("cong_district", T.IntegerType()),
        T.StructField("council_district", T.IntegerType()),
        T.StructField("counter_group", T.StringType()),
        T.StructField("party", T.StringType()),
        T.StructField("counter_type", T.StringType()),
        T.StructField("sum_of_count", T.StringType()),
    ]),
    "precinct_registry": T.StructType([
        T.StructField("county", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("precinct_code", T.LongType()),
        T.StructField("precinct_name", T.StringType()),
    ]),
    "precinct_shapes": T.StructType([
        T.StructField("layer", T.StringType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("src_row", T.IntegerType()),
        T.StructField("crs", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", GEOMETRY),
    ]),
    "workbook_rows": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("src_row", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
    "coded_workbook_rows": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("src_row", T.LongType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("code_rule", T.StringType()),
    ]),
    "filings": T.StructType([
        T.StructField("race_name", T.StringType()),
        T.StructField("ballot_name", T.StringType()),
        T.StructField("party_name", T.StringType()),
        T.StructField("is_partisan", T.StringType()),
    ]),
    "prior_boundary_vintage": T.StructType([
        T.StructField("county_code", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "metro_2012_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table under ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).county_returns``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
