"""Audits and guards: unknown keys, unregistered precincts, ambiguous lookups, strict profiles.

Where a report counts rows per key, the fact table is aggregated first and only the small
aggregate is compared with the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.candidates import MEASURE_NO, MEASURE_YES, is_write_in
from canvass.functions.text import fold_spaces
from canvass.operators.lookups import (
    checked_broadcast, distinct_registry, registry_names)
from canvass.plans.exports import (
    EXPORT_CTES, METRO_COUNTY_CODE, PRECINCT_COLUMNS, checked_election_date, county_results_frame,
    metro_precinct_results_frame, state_precinct_rows)
from canvass.sources.tables import Tables


def unknown_county_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """County codes of the precinct export that match no known county, with rows and votes."""
    t = Tables(spark, base_dir)
    per_code = t.state_precinct_returns.groupBy("county_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("votes").alias("votes"))
    known = checked_broadcast(t.dump_counties.select("county_code").distinct())
    return per_code.join(known, "county_code", "left_anti")


def unregistered_precincts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting precincts that the registry does not know (a strict join would drop them).

    Rows are counted by name first, since only then a hash table can hold the groups; the smallest name needs a sort.
    Counted precincts are compared with the registry by an outer join: Spark moves an anti join below the counts, and
    would move all rows for it when the registry is large."""
    t = Tables(spark, base_dir)
    precinct = ["county_code", "precinct_code"]
    rows = t.state_precinct_returns.filter(
        F.col("precinct_code").isNotNull() & (F.col("precinct_code") != -1))
    per_name = rows.groupBy(*precinct, "precinct_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("votes").alias("votes"))
    per_precinct = per_name.groupBy(*precinct).agg(
        F.min("precinct_name").alias("precinct_name"), F.sum("n_rows").alias("n_rows"), F.sum("votes").alias("votes"))
    known = t.precinct_registry.select(*precinct).distinct().withColumn("_known", F.lit(True))
    return per_precinct.join(known, precinct, "left").filter(F.col("_known").isNull()).drop("_known")


def registered_rows(state_returns: DataFrame, counties: DataFrame, registry: DataFrame,
                    county_results: DataFrame) -> DataFrame:
    """State precinct rows under the strict profile, with their party: known counties only,
    registered precincts only, the registry's name as precinct (k names give k rows)."""
    rows = state_precinct_rows(state_returns, counties, county_results=county_results).filter(
        F.col("county").isNotNull())
    names = checked_broadcast(registry_names(registry).select(
        F.col("county_code").alias("_rc"), F.col("precinct_code").alias("_rp"),
        F.col("precinct_name").alias("_rn")))
    cond = (rows["county_code"] == names["_rc"]) & (rows["_precinct_code"] == names["_rp"])
    return rows.join(names, cond, "inner").withColumn("precinct", F.col("_rn")).drop(
        "_rc", "_rp", "_rn")


def registered_precinct_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return registered_rows(t.state_precinct_returns, t.dump_counties, t.precinct_registry,
                           county_results_frame(t.county_returns)).select(*PRECINCT_COLUMNS)


def strict_profile_precinct_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oldest yearly profile: strict joins and no zero-vote rows."""
    return registered_precinct_results(spark, base_dir).filter(
        F.col("votes").isNotNull() & (F.col("votes") != 0))


def merged_precinct_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_registry(Tables(spark, base_dir).precinct_registry)


def metro_registry(registry: DataFrame, county_code: str = METRO_COUNTY_CODE) -> DataFrame:
    return registry.filter(F.col("county_code") == county_code)


def duplicate_metro_precinct_names_frame(registry: DataFrame) -> DataFrame:
    named = metro_registry(registry).filter(F.col("precinct_name").isNotNull())
    agg = named.groupBy("precinct_name").agg(
        F.count_distinct("precinct_code").alias("n_codes"),
        F.array_sort(F.collect_set("precinct_code")).alias("codes"))
    return agg.filter(F.col("n_codes") >= 2)


def duplicate_metro_precinct_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro precinct names to which the registry gives more than one code."""
    return duplicate_metro_precinct_names_frame(Tables(spark, base_dir).precinct_registry)


def assert_unique_metro_names(registry: DataFrame) -> None:
    """Guard for the name-based code lookup: fail when a name has several codes."""
    dups = duplicate_metro_precinct_names_frame(registry)
    if not dups.isEmpty():
        sample = [r["precinct_name"] for r in dups.limit(5).collect()]
        raise ValueError(f"metro precinct names with several registry codes: {sample}")


def metro_precinct_codes_frame(metro_returns: DataFrame, registry: DataFrame) -> DataFrame:
    names = metro_returns.select("precinct").distinct()
    codes = metro_registry(registry).select(
        F.col("precinct_name").alias("_name"), "precinct_code").distinct()
    return names.join(codes, names["precinct"] == codes["_name"], "left").select(
        "precinct", "precinct_code")


def metro_precinct_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry codes for the metro feed's precinct names (null when none, k rows for k)."""
    t = Tables(spark, base_dir)
    return metro_precinct_codes_frame(t.metro_precinct_returns, t.precinct_registry)


def metro_results_with_codes(spark: SparkSession, base_dir: str,
                             allow_duplicate_names: bool = False) -> DataFrame:
    """Metro results with the registry's numeric code found by precinct name. The job stops when a
    name has several codes, unless that is allowed; such a name then gives a row for each."""
    t = Tables(spark, base_dir)
    if not allow_duplicate_names:
        assert_unique_metro_names(t.precinct_registry)
    results = metro_precinct_results_frame(t.metro_precinct_returns)
    codes = checked_broadcast(metro_precinct_codes_frame(
        t.metro_precinct_returns, t.precinct_registry).select(
        F.col("precinct").alias("_p"), F.col("precinct_code").alias("_code")))
    joined = results.join(codes, results["precinct"] == codes["_p"], "left")
    return joined.withColumn("precinct_code", F.col("_code").cast("string")).select(
        *PRECINCT_COLUMNS)


def metro_results_with_every_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`metro_results_with_codes` with duplicate names allowed."""
    return metro_results_with_codes(spark, base_dir, allow_duplicate_names=True)


def unmatched_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precinct-level candidates for whom the county results offer no party at all."""
    t = Tables(spark, base_dir)
    rows = state_precinct_rows(t.state_precinct_returns, t.dump_counties)
    triples = rows.select("election_date", "office", "candidate").distinct().filter(
        ~is_write_in(F.col("candidate"))
        & ~F.coalesce(F.col("candidate").isin(*MEASURE_YES, *MEASURE_NO), F.lit(False)))
    county = county_results_frame(t.county_returns).select(
        "election_date", "office", "candidate").distinct()
    return triples.join(county, ["election_date", "office", "candidate"], "left_anti")


def ambiguous_candidate_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates listed under several parties (null counts as one) in one election and office."""
    county = county_results_frame(Tables(spark, base_dir).county_returns)
    agg = county.groupBy("election_date", "office", "candidate").agg(
        (F.count_distinct("party") + F.max(F.when(F.col("party").isNull(), 1).otherwise(0))
         ).cast("long").alias("n_parties"),
        F.array_sort(F.collect_set("party")).alias("parties"))
    return agg.filter(F.col("n_parties") >= 2)


def candidate_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate texts that differ only in letter case or spacing within an election."""
    t = Tables(spark, base_dir)
    texts = t.county_returns.select("source_file", "candidate").unionByName(
        t.state_precinct_returns.select("source_file", "candidate")).distinct()
    dated = texts.select(checked_election_date(F.col("source_file")).alias("election_date"),
                         "candidate").distinct()
    agg = dated.groupBy("election_date", fold_spaces(F.col("candidate")).alias("fold")).agg(
        F.count_distinct("candidate").alias("n_variants"),
        F.array_sort(F.collect_set("candidate")).alias("variants"))
    return agg.filter(F.col("n_variants") >= 2)


# Reference SQL (DuckDB dialect); EXPORT_CTES defines the cleaning maps and result tables.
UNKNOWN_COUNTY_CODES_SQL = """
SELECT county_code, COUNT(*) AS n_rows, CAST(SUM(votes) AS BIGINT) AS votes
FROM state_precinct_returns
WHERE county_code NOT IN (SELECT county_code FROM dump_counties WHERE county_code IS NOT NULL)
   OR county_code IS NULL
GROUP BY county_code
"""

UNREGISTERED_PRECINCTS_SQL = """
SELECT s.county_code, s.precinct_code, MIN(s.precinct_name) AS precinct_name, COUNT(*) AS n_rows,
       CAST(SUM(s.votes) AS BIGINT) AS votes
FROM state_precinct_returns s
WHERE s.precinct_code IS NOT NULL AND s.precinct_code <> -1
  AND NOT EXISTS (SELECT 1 FROM precinct_registry r
                  WHERE r.county_code = s.county_code AND r.precinct_code = s.precinct_code)
GROUP BY s.county_code, s.precinct_code
"""

REGISTERED_PRECINCT_RESULTS_SQL = EXPORT_CTES + """,
reg AS (SELECT DISTINCT county_code, precinct_code, precinct_name FROM precinct_registry),
strict_rows AS (
  SELECT s.election_date, s.county, s.precinct_code, reg.precinct_name AS precinct, s.office, s.district,
         s.candidate, s.votes
  FROM state_rows s JOIN reg ON s.county_code = reg.county_code AND s.code_num = reg.precinct_code
  WHERE s.county IS NOT NULL)
SELECT r.election_date, r.county, r.precinct_code, r.precinct, r.office, r.district, pl.party, r.candidate, r.votes
FROM strict_rows r LEFT JOIN party_lookup pl
  ON r.election_date = pl.election_date AND r.candidate = pl.candidate AND r.office = pl.office
"""

STRICT_PROFILE_PRECINCT_RESULTS_SQL = (
    "SELECT * FROM (" + REGISTERED_PRECINCT_RESULTS_SQL + ") WHERE votes IS NOT NULL AND votes <> 0")

MERGED_PRECINCT_REGISTRY_SQL = """
SELECT DISTINCT county, county_code, precinct_code, precinct_name FROM precinct_registry
"""

DUPLICATE_METRO_PRECINCT_NAMES_SQL = """
SELECT precinct_name, COUNT(DISTINCT precinct_code) AS n_codes,
       list_sort(list_distinct(list(precinct_code))) AS codes
FROM precinct_registry WHERE county_code = 'HB' AND precinct_name IS NOT NULL
GROUP BY precinct_name HAVING COUNT(DISTINCT precinct_code) >= 2
"""

METRO_PRECINCT_CODES_SQL = """
SELECT n.precinct, c.precinct_code
FROM (SELECT DISTINCT precinct FROM metro_precinct_returns) n
LEFT JOIN (SELECT DISTINCT precinct_name, precinct_code FROM precinct_registry WHERE county_code = 'HB') c
  ON n.precinct = c.precinct_name
"""

METRO_RESULTS_WITH_CODES_SQL = EXPORT_CTES + """,
codes AS (""" + METRO_PRECINCT_CODES_SQL + """)
SELECT m.election_date, m.county, CAST(c.precinct_code AS VARCHAR) AS precinct_code, m.precinct, m.office,
       m.district, m.party, m.candidate, m.votes
FROM metro_results m LEFT JOIN codes c ON m.precinct = c.precinct
"""

UNMATCHED_CANDIDATES_SQL = EXPORT_CTES + """
SELECT DISTINCT s.election_date, s.office, s.candidate FROM state_rows s
WHERE NOT COALESCE(contains(lower(s.candidate), 'write-in'), false)
  AND NOT COALESCE(s.candidate IN ('Yes', 'No', 'Approved', 'Rejected'), false)
  AND NOT EXISTS (SELECT 1 FROM county_results c WHERE c.election_date = s.election_date
                  AND c.candidate = s.candidate AND c.office = s.office)
"""

AMBIGUOUS_CANDIDATE_PARTIES_SQL = EXPORT_CTES + """
SELECT election_date, office, candidate,
       COUNT(DISTINCT party) + MAX(CASE WHEN party IS NULL THEN 1 ELSE 0 END) AS n_parties,
       list_sort(list_distinct(list(party) FILTER (WHERE party IS NOT NULL))) AS parties
FROM county_results GROUP BY election_date, office, candidate
HAVING COUNT(DISTINCT party) + MAX(CASE WHEN party IS NULL THEN 1 ELSE 0 END) >= 2
"""

CANDIDATE_NAME_VARIANTS_SQL = r"""
WITH t AS (
  SELECT DISTINCT CAST(strptime(substr(source_file, 1, 8), '%Y%m%d') AS DATE) AS election_date, candidate
  FROM (SELECT source_file, candidate FROM county_returns UNION ALL
        SELECT source_file, candidate FROM state_precinct_returns))
SELECT election_date, regexp_replace(lower(regexp_replace(candidate, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g') AS fold,
       COUNT(DISTINCT candidate) AS n_variants, list_sort(list_distinct(list(candidate))) AS variants
FROM t GROUP BY ALL HAVING COUNT(DISTINCT candidate) >= 2
"""
