"""One county-level table over the legacy dump and the newer exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.plans.exports import COUNTY_COLUMNS, county_results
from canvass.plans.legacy import county_rows_of_all_elections
from canvass.session import state_dir


def all_years_county_results(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """County results of all years, told apart by ``source``; the rows of both inputs are appended as they are.

    The table is written under ``path`` (a new folder of the shared state if it isn't given) with a folder for each
    election, so that one can be read without the others."""
    path = path or state_dir(spark, "all-years")
    dump = county_rows_of_all_elections(spark, base_dir).withColumn("source", F.lit("dump"))
    export = county_results(spark, base_dir).withColumn("source", F.lit("export"))
    dump.unionByName(export).hint("rebalance", "election_date").write.partitionBy("election_date").parquet(path)
    return spark.read.parquet(path).select("source", *COUNTY_COLUMNS)
