"""Export-era conversion: county, state-precinct and metro exports to standard result tables.

All elections of a feed are processed in one job; the election is a column, never a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.candidates import clean_candidate
from canvass.functions.elections import (
    export_election_date, export_election_type, export_feed, output_file)
from canvass.functions.offices import clean_office
from canvass.functions.parties import clean_party, decode_metro_party
from canvass.functions.text import parse_count
from canvass.functions.elections import EXPORT_ELECTION_TYPES
from canvass.operators.dictionary import attach_cleaned, join_dictionary, text_dictionary
from canvass.operators.latest import latest_counts, reporting_rows
from canvass.operators.lookups import attach_party, name_counties
from canvass.sources.tables import Tables

METRO_COUNTY = "Harbor"
METRO_COUNTY_CODE = "HB"

PRECINCT_COLUMNS = ["election_date", "county", "precinct_code", "precinct", "office", "district",
                    "party", "candidate", "votes"]
COUNTY_COLUMNS = ["election_date", "county", "office", "district", "party", "candidate", "votes"]


def checked_election_date(source_file) -> F.Column:
    """Election date of an export file from the first eight characters of its name; a file of
    an unlisted election fails the job. Only prefix and set tests run per row."""
    stamp = F.substring(source_file, 1, 8)
    return F.when(stamp.isin(*EXPORT_ELECTION_TYPES), F.to_date(stamp, "yyyyMMdd")).when(
        source_file.isNotNull(), F.raise_error(
            F.concat(F.lit("export of an unlisted election: "), source_file)))


def with_election_date(df: DataFrame) -> DataFrame:
    """Add ``election_date`` from ``source_file``."""
    return df.withColumn("election_date", checked_election_date(F.col("source_file")))


def _race_columns(raw):
    office, district = clean_office(raw)
    return {"office": office, "district": district}


def race_dictionary(races: DataFrame) -> DataFrame:
    """Distinct race titles with their office and district (broadcast when proven small)."""
    return text_dictionary(races, _race_columns)


def candidate_dictionary(names: DataFrame) -> DataFrame:
    """Distinct candidate texts with their cleaned form (broadcast when proven small)."""
    return text_dictionary(names, lambda raw: {"candidate_clean": clean_candidate(raw)})


def with_clean_race(df: DataFrame, races: DataFrame | None = None,
                    dictionary: DataFrame | None = None) -> DataFrame:
    """Add ``office`` and ``district`` for ``race`` from a dictionary of the distinct titles
    (built from ``races``, or passed in to share one dictionary between feeds)."""
    table = dictionary if dictionary is not None else race_dictionary(races)
    return join_dictionary(df, "race", table)


def with_clean_candidate(df: DataFrame, names: DataFrame | None = None, column: str = "candidate",
                         dictionary: DataFrame | None = None) -> DataFrame:
    """Add ``candidate_clean`` for ``column`` from a dictionary of the distinct texts."""
    table = dictionary if dictionary is not None else candidate_dictionary(names)
    return join_dictionary(df, column, table)


def export_elections_frame(*feeds: DataFrame) -> DataFrame:
    """One row per distinct export file with its election date, feed, type and output file."""
    files = None
    for df in feeds:
        names = df.select("source_file")
        files = names if files is None else files.unionByName(names)
    sf = F.col("source_file")
    return files.distinct().select(
        "source_file",
        export_election_date(sf).alias("election_date"),
        export_feed(sf).alias("feed"),
        export_election_type(sf).alias("election_type"),
        F.year(export_election_date(sf)).alias("year"),
        output_file(sf).alias("output_file"),
    )


def export_elections(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return export_elections_frame(t.county_returns, t.state_precinct_returns,
                                  t.metro_precinct_returns)


def county_results_frame(county_returns: DataFrame, races: DataFrame | None = None,
                         names: DataFrame | None = None) -> DataFrame:
    """Every county export row, cleaned: office and district from the race, bare party name,
    normalised candidate. No row is dropped or added. ``races`` and ``names`` are shared
    dictionaries (built from this export when not given)."""
    df = with_election_date(county_returns)
    df = with_clean_race(df, county_returns.select("race"), races)
    df = with_clean_candidate(df, county_returns.select("candidate"), dictionary=names)
    df = attach_cleaned(df, "party", county_returns.select("party"),
                        lambda raw: {"party_clean": clean_party(raw)})
    return df.select("election_date", "county", "office", "district",
                     F.col("party_clean").alias("party"),
                     F.col("candidate_clean").alias("candidate"), "votes")


def county_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_results_frame(Tables(spark, base_dir).county_returns)


def state_precinct_rows(state_returns: DataFrame, counties: DataFrame,
                        keep_race: bool = False, races: DataFrame | None = None,
                        names: DataFrame | None = None, county_results: DataFrame | None = None,
                        file_by_file: bool = False) -> DataFrame:
    """State precinct export: latest count per key, totals and rows without a code removed, county named
    (unknown codes keep a null county), race and candidate cleaned. Keeps ``county_code`` for later joins.
    With ``county_results`` rows get their ``party`` (k parties give k rows). All rows of a precinct are in one task,
    so a join to a large registry only moves the registry; with ``file_by_file`` a task has rows of one election
    instead, so they needn't be moved to be written by election."""
    def described(entries: DataFrame) -> DataFrame:
        entries = with_election_date(entries)
        entries = with_clean_race(entries, dictionary=races) if races is not None else entries.withColumns(
            _race_columns(F.col("race")))
        entries = with_clean_candidate(entries, dictionary=names) if names is not None else entries.withColumn(
            "candidate_clean", clean_candidate(F.col("candidate")))
        if county_results is not None:
            entries = attach_party(entries, county_results, candidate="candidate_clean")
        return entries

    latest = latest_counts(reporting_rows(state_returns), describe=described, together=["county_code", "precinct_code"],
                           file_by_file=file_by_file)
    rows = name_counties(latest, counties, how="left")
    return rows.select(
        "election_date",
        "county",
        "county_code",
        F.col("precinct_code").cast("string").alias("precinct_code"),
        F.col("precinct_code").alias("_precinct_code"),
        F.col("precinct_name").alias("precinct"),
        "office",
        "district",
        F.col("candidate_clean").alias("candidate"),
        "votes",
        *(["race"] if keep_race else []),
        *(["party"] if county_results is not None else []),
    )


def state_precinct_results_frame(state_returns: DataFrame, county_returns: DataFrame,
                                 counties: DataFrame, races: DataFrame | None = None,
                                 names: DataFrame | None = None, file_by_file: bool = False) -> DataFrame:
    return state_precinct_rows(state_returns, counties, races=races, names=names,
                               county_results=county_results_frame(county_returns),
                               file_by_file=file_by_file).select(*PRECINCT_COLUMNS)


def state_precinct_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return state_precinct_results_frame(t.state_precinct_returns, t.county_returns,
                                        t.dump_counties)


def metro_rows(metro_returns: DataFrame, races: DataFrame | None = None,
               names: DataFrame | None = None) -> DataFrame:
    """Metro feed rows with parsed counts, keeping the raw columns needed by later steps."""
    df = with_election_date(metro_returns)
    df = with_clean_race(df, metro_returns.select("race"), races)
    df = with_clean_candidate(df, metro_returns.select("counter_type"), column="counter_type",
                              dictionary=names)
    df = attach_cleaned(df, "party", metro_returns.select("party"),
                        lambda raw: {"party_name": decode_metro_party(raw)})
    return df.withColumnRenamed("candidate_clean", "candidate").withColumn(
        "votes", parse_count(F.col("sum_of_count")))


def metro_precinct_results_frame(metro_returns: DataFrame, county: str = METRO_COUNTY,
                                 keep_raw: list[str] | None = None,
                                 races: DataFrame | None = None,
                                 names: DataFrame | None = None) -> DataFrame:
    """Clean the metro county's feed; ``Times ...`` counter rows are dropped, a null counter
    type is kept."""
    rows = metro_rows(metro_returns, races, names).filter(
        ~F.coalesce(F.col("counter_type").startswith("Times "), F.lit(False)))
    return rows.select(
        "election_date", F.lit(county).alias("county"),
        F.col("precinct").alias("precinct_code"), "precinct", "office", "district",
        F.col("party_name").alias("party"), "candidate", "votes", *(keep_raw or []))


def metro_precinct_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return metro_precinct_results_frame(Tables(spark, base_dir).metro_precinct_returns)


def unparsed_metro_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro rows whose count text did not parse (reported, not dropped)."""
    rows = metro_rows(Tables(spark, base_dir).metro_precinct_returns)
    return rows.filter(F.col("votes").isNull()).select(
        "source_file", "precinct", "race", "counter_type", "sum_of_count")


def statewide_precinct_results_frame(state_returns: DataFrame, metro_returns: DataFrame,
                                     county_returns: DataFrame, counties: DataFrame) -> DataFrame:
    """The metro feed followed by the state feed, as a bag (nothing deduplicated). Parties of the
    state feed come from the county export alone."""
    metro = metro_precinct_results_frame(metro_returns).select(*PRECINCT_COLUMNS)
    return metro.unionByName(state_precinct_results_frame(state_returns, county_returns, counties))


def statewide_precinct_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return statewide_precinct_results_frame(t.state_precinct_returns, t.metro_precinct_returns,
                                            t.county_returns, t.dump_counties)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
# EXPORT_CTES defines one mapping per cleaning rule (distinct raw text -> cleaned value) and the
# county, state, metro and statewide result tables; the queries below select from them.
EXPORT_CTES = r"""
WITH races AS (
  SELECT DISTINCT race FROM (SELECT race FROM county_returns UNION ALL
    SELECT race FROM state_precinct_returns UNION ALL SELECT race FROM metro_precinct_returns)
), race_t AS (SELECT race, regexp_replace(race, '^\s+|\s+$', '', 'g') AS t FROM races),
race_map AS (
  SELECT race,
    CASE
      WHEN regexp_matches(t, '^Congressional District\s+(No\.\s*)?[0-9]+', 'i') THEN 'U.S. Representative'
      WHEN regexp_matches(t, '^Legislative District\s+(No\.\s*)?[0-9]+.*Representative.*Pos(ition)?( No)?\.? [0-9]+', 'i')
        THEN 'State Representative Pos. ' || regexp_extract(t, '^Legislative District\s+(No\.\s*)?[0-9]+.*Representative.*Pos(ition)?( No)?\.? ([0-9]+)', 4, 'i')
      WHEN regexp_matches(t, '^Legislative District\s+(No\.\s*)?[0-9]+.*Senator', 'i') THEN 'State Senator'
      WHEN regexp_matches(t, 'Lt\. Governor|Lieutenant Governor', 'i') THEN 'Lt. Governor'
      WHEN regexp_matches(t, 'Governor', 'i') THEN 'Governor'
      WHEN regexp_matches(t, 'President.*Vice President', 'i') THEN 'President / Vice President'
      WHEN regexp_matches(t, 'Senator', 'i') THEN 'U.S. Senator'
      WHEN regexp_matches(t, 'Secretary of State', 'i') THEN 'Secretary of State'
      WHEN regexp_matches(t, 'Attorney General', 'i') THEN 'Attorney General'
      WHEN regexp_matches(t, 'Commissioner of Public Lands', 'i') THEN 'Commissioner of Public Lands'
      WHEN regexp_matches(t, 'State Treasurer', 'i') THEN 'State Treasurer'
      WHEN regexp_matches(t, 'State Auditor', 'i') THEN 'State Auditor'
      WHEN regexp_matches(t, 'Supreme Court.*Pos.*?[0-9]', 'i')
        THEN 'State Supreme Court Justice Pos ' || regexp_extract(t, 'Supreme Court.*Pos.*?([0-9]+)', 1, 'i')
      WHEN regexp_matches(t, 'Advisory Vote.*?[0-9]', 'i')
        THEN 'State Advisory Vote ' || regexp_extract(t, 'Advisory Vote.*?([0-9]+)', 1, 'i')
      ELSE replace(t, '&amp;', '&') END AS office,
    CASE
      WHEN regexp_matches(t, '^Congressional District\s+(No\.\s*)?[0-9]+', 'i')
        THEN regexp_extract(t, '^Congressional District\s+(No\.\s*)?([0-9]+)', 2, 'i')
      WHEN regexp_matches(t, '^Legislative District\s+(No\.\s*)?[0-9]+.*Representative.*Pos(ition)?( No)?\.? [0-9]+', 'i')
        OR regexp_matches(t, '^Legislative District\s+(No\.\s*)?[0-9]+.*Senator', 'i')
        THEN regexp_extract(t, '^Legislative District\s+(No\.\s*)?([0-9]+)', 2, 'i')
      END AS district
  FROM race_t
), cand_texts AS (
  SELECT DISTINCT c FROM (SELECT candidate AS c FROM county_returns UNION ALL
    SELECT candidate FROM state_precinct_returns UNION ALL SELECT counter_type FROM metro_precinct_returns)
  WHERE c IS NOT NULL
), cand_map AS (
  SELECT c AS candidate_raw,
         regexp_replace(replace(regexp_replace(replace(c, '&quot;', '"'), '(?s)^(.*) and ', '\1 / '),
                                'WRITE-IN', 'Write-in'), '^\s+|\s+$', '', 'g') AS candidate
  FROM cand_texts
), labels AS (
  SELECT DISTINCT p FROM (SELECT party AS p FROM county_returns UNION ALL SELECT party FROM metro_precinct_returns)
  WHERE p IS NOT NULL
), label_1 AS (
  SELECT p, regexp_replace(replace(p, '&#39;', ''''), '\(Prefers ([^)]*) Party\)', '\1', 'g') AS q FROM labels
), label_2 AS (
  SELECT p, CASE WHEN regexp_matches(q, 'States No.*Prefer') THEN 'States No Party Preference' ELSE q END AS q
  FROM label_1
), party_map AS (
  SELECT p AS party_label,
         NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(q, '\(?([^()]*?) Party Nominees\)?', '\1', 'g'),
           '\bDEMOCRATIC\b', 'Democratic', 'g'), '\bREPUBLICAN\b', 'Republican', 'g'),
           '\bINDEPENDENT\b', 'Independent', 'g'), '^\s+|\s+$', '', 'g'), '') AS party
  FROM label_2
), metro_party_map AS (
  SELECT party_label AS party_code,
         CASE WHEN contains(party, 'NP') THEN NULL
              WHEN party = 'Dem' THEN 'Democratic' WHEN party = 'Rep' THEN 'Republican'
              WHEN party = 'Lib' THEN 'Libertarian' WHEN party = 'GP' THEN 'Green'
              WHEN party = 'DPN' THEN 'Democratic' WHEN party = 'RPN' THEN 'Republican'
              WHEN party = 'NON' THEN 'Independent' ELSE party END AS party
  FROM party_map
), county_results AS (
  SELECT CAST(strptime(substr(r.source_file, 1, 8), '%Y%m%d') AS DATE) AS election_date, r.county,
         rm.office, rm.district, pm.party, cm.candidate, r.votes
  FROM county_returns r JOIN race_map rm ON r.race = rm.race
  LEFT JOIN party_map pm ON r.party = pm.party_label
  LEFT JOIN cand_map cm ON r.candidate = cm.candidate_raw
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, county_code, precinct_code, precinct_name, race, candidate
                                 ORDER BY received_at DESC, votes DESC) AS rn
    FROM state_precinct_returns) WHERE rn = 1
), state_rows AS (
  SELECT CAST(strptime(substr(l.source_file, 1, 8), '%Y%m%d') AS DATE) AS election_date, k.county_name AS county,
         l.county_code, CAST(l.precinct_code AS VARCHAR) AS precinct_code, l.precinct_code AS code_num,
         l.precinct_name AS precinct, rm.office, rm.district, cm.candidate, l.votes, l.race
  FROM latest l LEFT JOIN dump_counties k ON l.county_code = k.county_code
  JOIN race_map rm ON l.race = rm.race LEFT JOIN cand_map cm ON l.candidate = cm.candidate_raw
  WHERE l.precinct_code IS NOT NULL AND l.precinct_code <> -1
), party_lookup AS (SELECT DISTINCT election_date, candidate, office, party FROM county_results),
state_results AS (
  SELECT s.election_date, s.county, s.precinct_code, s.precinct, s.office, s.district, pl.party, s.candidate, s.votes
  FROM state_rows s LEFT JOIN party_lookup pl
    ON s.election_date = pl.election_date AND s.candidate = pl.candidate AND s.office = pl.office
), metro_rows AS (
  SELECT CAST(strptime(substr(m.source_file, 1, 8), '%Y%m%d') AS DATE) AS election_date, 'Harbor' AS county,
         m.precinct AS precinct_code, m.precinct, rm.office, rm.district, mp.party, cm.candidate,
         CASE WHEN regexp_matches(replace(regexp_replace(m.sum_of_count, '^\s+|\s+$', '', 'g'), ',', ''), '^-?[0-9]+$')
              THEN TRY_CAST(replace(regexp_replace(m.sum_of_count, '^\s+|\s+$', '', 'g'), ',', '') AS BIGINT) END AS votes,
         m.counter_type, m.leg_district, m.race, m.source_file
  FROM metro_precinct_returns m JOIN race_map rm ON m.race = rm.race
  LEFT JOIN metro_party_map mp ON m.party = mp.party_code
  LEFT JOIN cand_map cm ON m.counter_type = cm.candidate_raw
), metro_results AS (
  SELECT election_date, county, precinct_code, precinct, office, district, party, candidate, votes, leg_district
  FROM metro_rows WHERE NOT COALESCE(starts_with(counter_type, 'Times '), false)
), statewide AS (
  SELECT election_date, county, precinct_code, precinct, office, district, party, candidate, votes FROM metro_results
  UNION ALL SELECT * FROM state_results
)
"""

CLEAN_OFFICE_TITLES_SQL = EXPORT_CTES + "SELECT race, office, district FROM race_map"
CLEAN_CANDIDATE_NAMES_SQL = EXPORT_CTES + "SELECT candidate_raw, candidate FROM cand_map"
CLEAN_PARTY_LABELS_SQL = EXPORT_CTES + """SELECT party_label, party FROM party_map
WHERE party_label IN (SELECT party FROM county_returns)"""
DECODE_METRO_PARTY_SQL = EXPORT_CTES + """SELECT party_code, party FROM metro_party_map
WHERE party_code IN (SELECT party FROM metro_precinct_returns)"""
COUNTY_RESULTS_SQL = EXPORT_CTES + "SELECT * FROM county_results"
STATE_PRECINCT_RESULTS_SQL = EXPORT_CTES + "SELECT * FROM state_results"
METRO_PRECINCT_RESULTS_SQL = EXPORT_CTES + """SELECT election_date, county, precinct_code, precinct,
  office, district, party, candidate, votes FROM metro_results"""
STATEWIDE_PRECINCT_RESULTS_SQL = EXPORT_CTES + "SELECT * FROM statewide"
EXPORT_ELECTIONS_SQL = r"""
SELECT source_file, CAST(strptime(substr(source_file, 1, 8), '%Y%m%d') AS DATE) AS election_date,
  CASE WHEN ends_with(source_file, '_AllCounties.csv') THEN 'county'
       WHEN ends_with(source_file, '_AllStatePrecincts.csv') THEN 'state_precinct'
       WHEN ends_with(source_file, '_MetroPrecincts.csv') THEN 'metro' END AS feed,
  t.election_type, CAST(substr(source_file, 1, 4) AS INTEGER) AS year,
  substr(source_file, 1, 4) || '/' || substr(source_file, 1, 8) || '__wa__' || t.election_type
    || CASE WHEN ends_with(source_file, '_AllCounties.csv') THEN '__county.csv' ELSE '__precinct.csv' END AS output_file
FROM (SELECT DISTINCT source_file FROM (SELECT source_file FROM county_returns UNION ALL
      SELECT source_file FROM state_precinct_returns UNION ALL SELECT source_file FROM metro_precinct_returns)) f
JOIN (VALUES ('20220802', 'primary'), ('20221108', 'general'), ('20230214', 'special__general'),
             ('20230801', 'primary'), ('20231107', 'general'), ('20240312', 'primary'),
             ('20240806', 'primary'), ('20241105', 'general')) t(stamp, election_type)
  ON substr(f.source_file, 1, 8) = t.stamp
"""

UNPARSED_METRO_COUNTS_SQL = r"""
SELECT source_file, precinct, race, counter_type, sum_of_count FROM metro_precinct_returns
WHERE TRY_CAST(CASE WHEN regexp_matches(replace(regexp_replace(sum_of_count, '^\s+|\s+$', '', 'g'), ',', ''),
                                        '^-?[0-9]+$')
                    THEN replace(regexp_replace(sum_of_count, '^\s+|\s+$', '', 'g'), ',', '') END AS BIGINT) IS NULL
"""
