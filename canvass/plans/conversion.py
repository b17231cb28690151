"""Entry points that convert all export-era elections and write the standard files."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.plans.exports import (
    EXPORT_CTES, PRECINCT_COLUMNS, county_results_frame, metro_precinct_results_frame, state_precinct_results_frame,
    statewide_precinct_results_frame)
from canvass.sources.sinks import with_output_file, write_per_election
from canvass.sources.tables import Tables
from canvass.session import state_dir

PRECINCT_FILE_COLUMNS = ["county", "precinct_code", "precinct", "office", "district", "party",
                         "candidate", "votes"]
COUNTY_FILE_COLUMNS = ["county", "office", "district", "party", "candidate", "votes"]


def _manifest(results: DataFrame, feed: str) -> DataFrame:
    per_election = results.groupBy("election_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("votes").alias("votes"))
    named = with_output_file(per_election, feed)
    return named.select(F.concat(F.col("year").cast("string"), F.lit("/"), "dataset"
                                 ).alias("output_file"), F.lit(feed).alias("feed"),
                        "election_date", "n_rows", "votes")


def export_file_manifest_frame(county: DataFrame, precinct: DataFrame) -> DataFrame:
    return _manifest(county, "county").unionByName(_manifest(precinct, "precinct"))


def export_file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per output file of the conversion: county and precinct file of each election."""
    t = Tables(spark, base_dir)
    county = county_results_frame(t.county_returns)
    precinct = statewide_precinct_results_frame(
        t.state_precinct_returns, t.metro_precinct_returns, t.county_returns, t.dump_counties)
    return export_file_manifest_frame(county, precinct)


def convert_all_exports(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """Write every election's county and precinct files and the manifest; return the manifest.
    Each result table is materialised once (a reliable checkpoint) and feeds both its files
    and the manifest."""
    t = Tables(spark, base_dir)
    county = county_results_frame(t.county_returns).checkpoint()
    precinct = statewide_precinct_results_frame(
        t.state_precinct_returns, t.metro_precinct_returns, t.county_returns, t.dump_counties
    ).checkpoint()
    write_per_election(county, f"{out_root}/county", "county", COUNTY_FILE_COLUMNS)
    write_per_election(precinct, f"{out_root}/precinct", "precinct", PRECINCT_FILE_COLUMNS)
    manifest = export_file_manifest_frame(county, precinct)
    manifest.write.mode("overwrite").parquet(f"{out_root}/manifest")
    return spark.read.parquet(f"{out_root}/manifest")


def _of_elections(df: DataFrame, dates: list[_dt.date]) -> DataFrame:
    """Rows of export files of the given elections; the test on the file-name prefix is pushed
    into the Parquet scan."""
    stamps = [d.strftime("%Y%m%d") for d in dates]
    return df.filter(reduce(lambda a, b: a | b,
                            [F.col("source_file").startswith(s) for s in stamps]))


def replace_election_outputs(spark: SparkSession, base_dir: str, out_path: str,
                             dates: list[_dt.date]) -> None:
    """Recompute the statewide precinct results of ``dates`` only and replace their output
    partitions (``year``, ``election_date``); other elections' files are left untouched.
    A large election is written by several tasks: state rows by those that reduce the counts, each of
    which has one election, and metro rows after rebalancing them by election. Re-running, or running
    after a stop midway, gives the same output."""
    if not dates:
        return
    t = Tables(spark, base_dir)
    metro = metro_precinct_results_frame(_of_elections(t.metro_precinct_returns, dates)).select(*PRECINCT_COLUMNS)
    state = state_precinct_results_frame(
        _of_elections(t.state_precinct_returns, dates), _of_elections(t.county_returns, dates), t.dump_counties,
        file_by_file=True)
    (metro.hint("rebalance", "election_date").unionByName(state).withColumn("year", F.year("election_date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "election_date").parquet(out_path))


def export_election_dates(spark: SparkSession, base_dir: str) -> list[_dt.date]:
    """Election dates present in the precinct feeds (one entry per export file)."""
    t = Tables(spark, base_dir)
    files = t.state_precinct_returns.select("source_file").unionByName(
        t.metro_precinct_returns.select("source_file")).distinct()
    stamps = {r["source_file"][:8] for r in files.collect()}
    return sorted(_dt.datetime.strptime(s, "%Y%m%d").date() for s in stamps)


def replace_corrected_election(spark: SparkSession, base_dir: str,
                               dates: list[_dt.date] | None = None,
                               out_path: str | None = None) -> DataFrame:
    """Replace the outputs of corrected elections (all elections on a first run) and return
    the whole output table."""
    out_path = out_path or f"{state_dir(spark, 'statewide_precinct_output')}/results"
    replace_election_outputs(spark, base_dir, out_path,
                             dates if dates is not None else export_election_dates(spark, base_dir))
    out = spark.read.parquet(out_path)
    return out.select("year", "election_date", *PRECINCT_COLUMNS[1:])


# Reference SQL (DuckDB dialect); EXPORT_CTES defines the cleaning maps and result tables.
_ELECTION_TYPES = """(VALUES ('20220802', 'primary'), ('20221108', 'general'), ('20230214', 'special__general'),
  ('20230801', 'primary'), ('20231107', 'general'), ('20240312', 'primary'), ('20240806', 'primary'),
  ('20241105', 'general')) t(stamp, election_type)"""

EXPORT_FILE_MANIFEST_SQL = EXPORT_CTES + """,
per AS (
  SELECT 'county' AS feed, election_date, COUNT(*) AS n_rows, CAST(SUM(votes) AS BIGINT) AS votes
  FROM county_results GROUP BY election_date
  UNION ALL
  SELECT 'precinct', election_date, COUNT(*), CAST(SUM(votes) AS BIGINT) FROM statewide GROUP BY election_date)
SELECT strftime(election_date, '%Y') || '/' || strftime(election_date, '%Y%m%d') || '__wa__' || t.election_type
         || '__' || feed || '.csv' AS output_file, feed, election_date, n_rows, votes
FROM per JOIN """ + _ELECTION_TYPES + """ ON strftime(per.election_date, '%Y%m%d') = t.stamp
"""

REPLACE_CORRECTED_ELECTION_SQL = EXPORT_CTES + """
SELECT CAST(year(election_date) AS INTEGER) AS year, * FROM statewide
"""
