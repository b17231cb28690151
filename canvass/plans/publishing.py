"""Data tests on the standard results files before they are published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.lookups import written_lookup
from canvass.plans.conversion import COUNTY_FILE_COLUMNS, PRECINCT_FILE_COLUMNS
from canvass.plans.exports import EXPORT_CTES, county_results, statewide_precinct_results
from canvass.session import state_dir
from canvass.sources.sinks import write_per_election

FILE = ["election_date", "feed"]
TEXTS = ["county", "precinct_code", "precinct", "office", "district", "party", "candidate"]
ENTRY = [*FILE, *TEXTS]
ENTITIES = ("&amp;", "&quot;", "&#39;")
WHITE_SPACE = " \t\n\x0b\f\r"
REPEATED = "repeated_entry"
FINGERPRINT_LIMIT = 4_000_000
FINGERPRINTS_PER_TASK = 1_000_000


def _untidy(text: Column) -> Column:
    entity = reduce(lambda a, b: a | b, [text.contains(e) for e in ENTITIES])
    return F.coalesce((text != F.btrim(text, F.lit(WHITE_SPACE))) | (text.contains("&") & entity), F.lit(False))


def row_checks() -> dict[str, Column]:
    """What can be wrong with a row by itself."""
    return {
        "missing_value": reduce(lambda a, b: a | b, [
            F.col(c).isNull() for c in ("county", "office", "candidate", "votes")]),
        "negative_votes": F.coalesce(F.col("votes") < 0, F.lit(False)),
        "untidy_text": reduce(lambda a, b: a | b, [_untidy(F.col(c)) for c in TEXTS]),
    }


def standard_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of all standard files; ``feed`` tells county files from precinct files."""
    county = county_results(spark, base_dir).withColumn("feed", F.lit("county"))
    precinct = statewide_precinct_results(spark, base_dir).withColumn("feed", F.lit("precinct"))
    return precinct.unionByName(county, allowMissingColumns=True).select(*ENTRY, "votes")


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The values of ``_print`` that come more than once.

    Nearly all are different, so they are dealt out before they are counted: counting them first in the tasks that
    read them would fill these tasks and save nothing. The number of tasks grows with the rows."""
    tasks = prints.count() // FINGERPRINTS_PER_TASK + 1
    return prints.repartition(tasks, "_print").groupBy("_print").agg(F.count("*").alias("n")).where(
        "n > 1").select("_print")


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Rows that share all columns but the votes with another row of their file.

    Only a fingerprint of each row is counted at first; rows whose fingerprint is there again are written, and then
    compared by all columns."""
    marked = rows.withColumn("_print", F.xxhash64(*ENTRY))
    again = written_lookup(repeated_fingerprints(marked.select("_print")), FINGERPRINT_LIMIT)
    alike = written_lookup(marked.join(again, "_print", "left_semi").select(*ENTRY, "votes"), 0)
    repeated = alike.groupBy(*ENTRY).agg(F.count("*").alias("n")).where("n > 1")
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ENTRY])
    return alike.alias("r").join(repeated.alias("e"), same, "left_semi")


def failing_rows(rows: DataFrame) -> DataFrame:
    """Every row that fails a check, once for each check, with its name."""
    checks = row_checks()
    names = F.explode(F.array_compact(F.array(*[F.when(failed, name) for name, failed in checks.items()])))
    columns = [*ENTRY, "votes"]
    single = rows.where(reduce(lambda a, b: a | b, checks.values())).select(*columns, names.alias("check"))
    return single.unionByName(repeated_rows(rows).select(*columns, F.lit(REPEATED).alias("check")))


def check_files(rows: DataFrame, failed: DataFrame | None = None) -> DataFrame:
    """Four rows for each file: a check, the rows that fail it and the rows of the file. ``failed`` are the
    :func:`failing_rows`, if they are at hand."""
    checks = [REPEATED, *row_checks()]
    failed = failing_rows(rows) if failed is None else failed
    counts = rows.groupBy(*FILE).agg(F.count("*").alias("n_rows")).unionByName(failed.groupBy(*FILE).agg(*[
        F.count_if(F.col("check") == name).alias(name) for name in checks]), allowMissingColumns=True)
    files = counts.groupBy(*FILE).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", *checks)])
    return files.unpivot([*FILE, "n_rows"], checks, "check", "n_failed").select(*FILE, "check", "n_failed", "n_rows")


def published_file_checks(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Check every standard file. The rows that were checked stay in ``work_dir`` (a new folder of the shared
    state if it isn't given) as ``rows``, those that fail as ``failed``, by the name of their check."""
    work_dir = (work_dir or state_dir(spark, "file-checks")).rstrip("/")
    standard_rows(spark, base_dir).write.parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")
    failing = failing_rows(rows)
    failing.write.partitionBy("check").parquet(f"{work_dir}/failed")
    return check_files(rows, spark.read.schema(failing.schema).parquet(f"{work_dir}/failed"))


def publish_checked_files(spark: SparkSession, base_dir: str, out_dir: str, tolerated: tuple[str, ...] = (),
                          work_dir: str | None = None) -> DataFrame:
    """Check the standard files and write those without failures, other than of ``tolerated`` checks, as CSV
    under ``out_dir``. Returns the files that are held back."""
    work_dir = (work_dir or state_dir(spark, "file-checks")).rstrip("/")
    checks = published_file_checks(spark, base_dir, work_dir)
    held = checks.where((F.col("n_failed") > 0) & ~F.col("check").isin(*tolerated)).select(*FILE).distinct()
    held.write.parquet(f"{work_dir}/held")
    held = spark.read.parquet(f"{work_dir}/held")
    good = spark.read.parquet(f"{work_dir}/rows").join(F.broadcast(held), FILE, "left_anti")
    for feed, columns in (("county", COUNTY_FILE_COLUMNS), ("precinct", PRECINCT_FILE_COLUMNS)):
        write_per_election(good.where(F.col("feed") == feed), f"{out_dir}/{feed}", feed, columns)
    return held


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
PUBLISHED_FILE_CHECKS_SQL = EXPORT_CTES + r""", all_rows AS (
  SELECT 'county' AS feed, election_date, county, NULL AS precinct_code, NULL AS precinct, office, district, party,
         candidate, votes FROM county_results
  UNION ALL SELECT 'precinct', * FROM statewide),
flagged AS (
  SELECT election_date, feed,
    COUNT(*) OVER (PARTITION BY election_date, feed, county, precinct_code, precinct, office, district, party, candidate)
      > 1 AS repeated_entry,
    county IS NULL OR office IS NULL OR candidate IS NULL OR votes IS NULL AS missing_value,
    COALESCE(votes < 0, false) AS negative_votes,
    len(list_filter([county, precinct_code, precinct, office, district, party, candidate],
      lambda t: regexp_matches(t, '^\s|\s$|&amp;|&quot;|&#39;'))) > 0 AS untidy_text
  FROM all_rows),
counted AS (SELECT election_date, feed, COUNT(*) AS n_rows, COUNT_IF(repeated_entry) AS repeated_entry,
    COUNT_IF(missing_value) AS missing_value, COUNT_IF(negative_votes) AS negative_votes,
    COUNT_IF(untidy_text) AS untidy_text FROM flagged GROUP BY ALL)
SELECT election_date, feed, "check", n_failed, n_rows
FROM (UNPIVOT counted ON repeated_entry, missing_value, negative_votes, untidy_text INTO NAME "check" VALUE n_failed)"""
