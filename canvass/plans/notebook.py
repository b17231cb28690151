"""The notebook conversion: federal and state races only, compact race parsing, files by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.offices import is_major_office, split_race_compact
from canvass.functions.parties import party_or_null
from canvass.operators.latest import latest_counts
from canvass.operators.lookups import checked_broadcast, name_counties
from canvass.operators.dictionary import attach_cleaned
from canvass.plans.exports import with_election_date
from canvass.sources.tables import Tables


def with_compact_race(df: DataFrame, races: DataFrame) -> DataFrame:
    """Add notebook ``office`` and ``district`` from a dictionary of the distinct race titles."""
    def build(raw):
        office, district = split_race_compact(raw)
        return {"office": office, "district": district}
    return attach_cleaned(df, "race", races, build)


def major_office_results_frame(county_returns: DataFrame) -> DataFrame:
    rows = county_returns.filter(is_major_office(F.col("race")))
    rows = with_election_date(rows)
    rows = with_compact_race(rows, rows.select("race"))
    rows = attach_cleaned(rows, "party", rows.select("party"),
                          lambda raw: {"party_clean": party_or_null(raw)})
    return rows.select("election_date", "county", "office", "district",
                       F.col("party_clean").alias("party"), "candidate", "votes")


def major_office_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return major_office_results_frame(Tables(spark, base_dir).county_returns)


def major_office_precinct_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest precinct counts of federal and state races, with county names and the party of
    the same candidate name in the county file of that election (k parties give k rows)."""
    t = Tables(spark, base_dir)
    pairs = checked_broadcast(major_office_results_frame(t.county_returns).select(
        F.col("election_date").alias("_ed"), F.col("candidate").alias("_cand"), "party"
    ).distinct())

    def described(entries: DataFrame) -> DataFrame:
        office, district = split_race_compact(F.col("race"))
        entries = with_election_date(entries).withColumns({"office": office, "district": district})
        cond = (entries["election_date"] == pairs["_ed"]) & (entries["candidate"] == pairs["_cand"])
        return entries.join(pairs, cond, "left")

    source = t.state_precinct_returns.filter(is_major_office(F.col("race")) & (F.col("precinct_name") != "Total"))
    return name_counties(latest_counts(source, describe=described), t.dump_counties, how="left").select(
        "election_date", "county", F.col("precinct_name").alias("precinct"), "office", "district", "party",
        "candidate", "votes", "precinct_code")


def write_notebook_files(spark: SparkSession, base_dir: str, root: str) -> None:
    """County and precinct files of the notebook conversion under a folder per election year,
    null written as ``NA``."""
    from canvass.sources.sinks import write_by_year

    county_cols = ["county", "office", "district", "party", "candidate", "votes"]
    write_by_year(major_office_results(spark, base_dir), f"{root}/county", county_cols)
    precinct_cols = ["county", "precinct", "office", "district", "party", "candidate", "votes",
                     "precinct_code"]
    write_by_year(major_office_precinct_results(spark, base_dir), f"{root}/precinct",
                  precinct_cols)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
_NOTEBOOK_CTES = r"""
WITH races AS (SELECT DISTINCT race FROM (SELECT race FROM county_returns UNION ALL
                                          SELECT race FROM state_precinct_returns)),
compact AS (
  SELECT race,
    replace(regexp_replace(
      CASE WHEN regexp_matches(race, '^.*District [0-9]+ ([^0-9]+?)(?: Pos. [0-9]+)?$')
           THEN regexp_extract(race, '^.*District [0-9]+ ([^0-9]+?)(?: Pos. [0-9]+)?$', 1) ELSE race END,
      'United States( U\.S\.)?', 'U.S.', 'g'), 'Washington State ', '') AS office,
    NULLIF(regexp_replace(regexp_replace(regexp_replace(race, '[^0-9]+', '-', 'g'), '^-', ''), '-$', ''), '') AS district
  FROM races),
labels AS (SELECT DISTINCT party FROM county_returns WHERE party IS NOT NULL),
notebook_party AS (
  SELECT party AS party_label,
         CASE WHEN regexp_matches(p, 'No Party|None|Non.Partisan') THEN NULL ELSE p END AS party
  FROM (SELECT party, replace(replace(regexp_replace(party, '\(Prefers | Party\)| Party Nominees', '', 'g'),
                                      '&amp;', '&'), 'Indep&#39;t', 'Independent') AS p FROM labels)),
major AS (
  SELECT CAST(strptime(substr(r.source_file, 1, 8), '%Y%m%d') AS DATE) AS election_date, r.county,
         c.office, c.district, np.party, r.candidate, r.votes
  FROM county_returns r JOIN compact c ON r.race = c.race LEFT JOIN notebook_party np ON r.party = np.party_label
  WHERE regexp_matches(r.race, 'President|Senator|Representative|Governor|Secretary of State|State Treasurer|State Auditor|Attorney General|Commissioner of Public Lands|Superintendent of Public Instruction|Insurance Commissioner', 'i'))
"""

SPLIT_RACE_COMPACT_SQL = _NOTEBOOK_CTES + "SELECT race, office, district FROM compact"
PARTY_OR_NULL_SQL = _NOTEBOOK_CTES + "SELECT party_label, party FROM notebook_party"
MAJOR_OFFICE_RESULTS_SQL = _NOTEBOOK_CTES + "SELECT * FROM major"
MAJOR_OFFICE_PRECINCT_RESULTS_SQL = _NOTEBOOK_CTES + r""",
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, county_code, precinct_code, precinct_name, race, candidate
                                 ORDER BY received_at DESC, votes DESC) AS rn
    FROM state_precinct_returns) WHERE rn = 1),
rows AS (
  SELECT CAST(strptime(substr(l.source_file, 1, 8), '%Y%m%d') AS DATE) AS election_date, k.county_name AS county,
         l.precinct_name AS precinct, c.office, c.district, l.candidate, l.votes, l.precinct_code
  FROM latest l LEFT JOIN dump_counties k ON l.county_code = k.county_code JOIN compact c ON l.race = c.race
  WHERE l.precinct_name <> 'Total'
    AND regexp_matches(l.race, 'President|Senator|Representative|Governor|Secretary of State|State Treasurer|State Auditor|Attorney General|Commissioner of Public Lands|Superintendent of Public Instruction|Insurance Commissioner', 'i')),
pairs AS (SELECT DISTINCT election_date, candidate, party FROM major)
SELECT r.election_date, r.county, r.precinct, r.office, r.district, p.party, r.candidate, r.votes, r.precinct_code
FROM rows r LEFT JOIN pairs p ON r.election_date = p.election_date AND r.candidate = p.candidate
"""
