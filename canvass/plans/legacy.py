"""Legacy relational dump: calendar, denormalised results, result files and dump audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.candidates import is_write_in
from canvass.functions.elections import (
    classify_election, dataset_name, election_type_id, parse_election_date)
from canvass.functions.text import fold_spaces
from canvass.operators.lookups import checked_broadcast
from canvass.sources.office_dump import load_office_dump_frame
from canvass.sources.sinks import write_results_csv
from canvass.sources.tables import Tables

DEFAULT_START_YEAR = 2000
STATE_NAME = "Washington"

LEGACY_COLUMNS = ["dataset", "election_id", "candidate_id", "firstname", "lastname", "ballotname",
                  "partyname", "partycode", "officename", "officeposition", "measuretext",
                  "reporting_level", "jurisdiction", "votes"]


def election_calendar_frame(elections: DataFrame) -> DataFrame:
    """Dated, typed elections with their dataset file name. An unparseable date fails the job."""
    type_id = election_type_id(F.col("election_type_id"))
    staged = elections.select(
        "election_id", parse_election_date(F.col("election_date")).alias("election_date"),
        "description", type_id.alias("_type"))
    etype, special = classify_election(F.col("_type"), F.col("description"))
    typed = staged.withColumns({"election_type": etype, "special": special})
    return typed.select(
        "election_id", "election_date", "description", "election_type", "special",
        dataset_name(F.col("election_date"), F.col("special"), F.col("election_type")
                     ).alias("dataset"))


def election_calendar(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every election of the dump. With ``out_path``, the calendar is also written there as CSV, by date."""
    calendar = election_calendar_frame(Tables(spark, base_dir).dump_elections)
    if out_path:
        write_results_csv(calendar.orderBy("election_date", "election_id"), out_path)
    return calendar


def elections_since_frame(calendar: DataFrame, start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Elections on or after 1 January of ``start_year``."""
    start = F.make_date(F.lit(start_year), F.lit(1), F.lit(1))
    return calendar.filter(F.col("election_date") >= start)


def elections_since(spark: SparkSession, base_dir: str,
                    start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    cal = election_calendar(spark, base_dir)
    return elections_since_frame(cal, start_year).select(
        "election_id", "election_date", "dataset").orderBy("election_date", "election_id")


def load_office_dump(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed office records. With ``out_path``, they are written there once and read back."""
    offices = load_office_dump_frame(Tables(spark, base_dir).office_dump_lines)
    if not out_path:
        return offices
    offices.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def legacy_results_frame(candidates: DataFrame, votes: DataFrame, counties: DataFrame,
                         parties: DataFrame, calendar: DataFrame, offices: DataFrame,
                         start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Every candidate's county rows plus one statewide row with the stored total.

    A candidate needs its party, office and election; an office id present twice doubles its
    rows. County rows need a known county; repeated vote rows stay repeated.
    """
    kept = elections_since_frame(calendar, start_year).select("election_id", "dataset")
    party = parties.select("party_id", F.col("party_name").alias("partyname"),
                           F.col("party_code").alias("partycode"))
    office = offices.select("office_id", F.col("office_name").alias("officename"),
                            F.col("office_position").alias("officeposition"),
                            F.col("measure_text").alias("measuretext"))
    cand = candidates.select(
        "candidate_id", "party_id", "election_id", "office_id",
        F.col("first_name").alias("firstname"), F.col("last_name").alias("lastname"),
        F.col("ballot_name").alias("ballotname"), "votes")
    base = (cand.join(checked_broadcast(kept), "election_id")
            .join(checked_broadcast(party), "party_id")
            .join(office, "office_id"))
    described = ["dataset", "election_id", "candidate_id", "firstname", "lastname", "ballotname",
                 "partyname", "partycode", "officename", "officeposition", "measuretext"]
    state = base.select(*described, F.lit("state").alias("reporting_level"),
                        F.lit(STATE_NAME).alias("jurisdiction"), "votes")
    county = checked_broadcast(counties.select("county_id", "county_name"))
    county_votes = votes.select("candidate_id", "county_id",
                                F.col("votes").alias("county_votes")).join(county, "county_id")
    by_county = base.drop("votes").join(county_votes, "candidate_id").select(
        *described, F.lit("county").alias("reporting_level"),
        F.col("county_name").alias("jurisdiction"), F.col("county_votes").alias("votes"))
    return by_county.unionByName(state)


def legacy_results(spark: SparkSession, base_dir: str,
                   start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    t = Tables(spark, base_dir)
    return legacy_results_frame(
        t.candidate_dump, t.dump_votes, t.dump_counties, t.dump_parties,
        election_calendar_frame(t.dump_elections), load_office_dump_frame(t.office_dump_lines),
        start_year)


def county_rows_of_all_elections(spark: SparkSession, base_dir: str) -> DataFrame:
    """County rows of every election of the dump, with the columns of the standard county results."""
    calendar = election_calendar(spark, base_dir).select("election_id", "election_date")
    office = F.concat("officename", F.coalesce(F.concat(F.lit(" Pos. "), "officeposition"), F.lit("")))
    return legacy_results(spark, base_dir, start_year=1800).where("reporting_level = 'county'").join(
        checked_broadcast(calendar), "election_id").select(
        "election_date", F.col("jurisdiction").alias("county"), office.alias("office"),
        F.lit(None).cast("string").alias("district"), F.col("partyname").alias("party"),
        F.col("ballotname").alias("candidate"), "votes")


def legacy_election_files(spark: SparkSession, base_dir: str,
                          start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """One entry per election since ``start_year``: its file name and row count (0 if empty)."""
    t = Tables(spark, base_dir)
    cal = election_calendar_frame(t.dump_elections)
    counts = legacy_results(spark, base_dir, start_year).groupBy("election_id").agg(
        F.count(F.lit(1)).alias("row_count"))
    return elections_since_frame(cal, start_year).join(counts, "election_id", "left").select(
        "election_id", "dataset", "election_date",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def legacy_contest_winners(spark: SparkSession, base_dir: str,
                           start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Winner (ties give several rows) of every contest from the statewide legacy rows."""
    state = legacy_results(spark, base_dir, start_year).filter(
        (F.col("reporting_level") == "state") & F.col("votes").isNotNull())
    contest = Window.partitionBy("election_id", "officename", "officeposition")
    ranked = state.select(
        "dataset", "election_id", "officename", "officeposition", "ballotname", "partyname",
        "votes", F.max("votes").over(contest).alias("_max"),
        F.sum("votes").over(contest).alias("_total"))
    return ranked.filter(F.col("votes") == F.col("_max")).select(
        "dataset", "election_id", "officename", "officeposition", "ballotname", "partyname",
        "votes", F.try_divide(F.col("votes").cast("double"),
                              F.when(F.col("_total") != 0, F.col("_total"))).alias("share"))


def contest_totals_frame(candidates: DataFrame) -> DataFrame:
    """Per (election, office): votes of listed candidates without write-ins, and the number of
    candidate rows (write-ins included)."""
    listed = F.when(~is_write_in(F.col("ballot_name")), F.col("votes"))
    return candidates.groupBy("election_id", "office_id").agg(
        F.sum(listed).alias("total_votes"), F.count(F.lit(1)).alias("n_candidates"))


def contest_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return contest_totals_frame(Tables(spark, base_dir).candidate_dump)


def vote_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dump candidate's share of its contest total."""
    cands = Tables(spark, base_dir).candidate_dump
    totals = contest_totals_frame(cands).drop("n_candidates")
    joined = cands.select("candidate_id", "election_id", "office_id", "votes").join(
        totals, ["election_id", "office_id"], "left")
    share = F.try_divide(F.col("votes").cast("double"),
                         F.when(F.col("total_votes") != 0, F.col("total_votes")))
    return joined.select("candidate_id", "election_id", "office_id", "votes", "total_votes",
                         share.alias("share"))


def county_party_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Votes per election, county and party from the per-county dump rows."""
    t = Tables(spark, base_dir)
    cand = t.candidate_dump.select("candidate_id", "party_id", "election_id")
    parties = checked_broadcast(t.dump_parties.select("party_id", "party_name"))
    counties = checked_broadcast(t.dump_counties.select("county_id", "county_name"))
    rows = (t.dump_votes.join(cand, "candidate_id").join(parties, "party_id")
            .join(counties, "county_id"))
    return rows.groupBy("election_id", "county_id", "party_id").agg(
        F.first("county_name").alias("county_name"), F.first("party_name").alias("party_name"),
        F.sum("votes").alias("votes"), F.count_distinct("candidate_id").alias("n_candidates"))


def reconcile_candidate_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates whose county vote rows do not add up to the stored statewide total."""
    t = Tables(spark, base_dir)
    sums = t.dump_votes.groupBy("candidate_id").agg(F.sum("votes").alias("county_sum"))
    stored = t.candidate_dump.filter(F.col("votes").isNotNull()).select(
        "candidate_id", F.col("votes").alias("stored_votes"))
    return stored.join(sums, "candidate_id").filter(
        F.col("county_sum") != F.col("stored_votes")).select(
        "candidate_id", "stored_votes", "county_sum",
        (F.col("county_sum") - F.col("stored_votes")).alias("difference"))


def repeat_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ballot names (folded) that ran in two or more dump elections, with vote history."""
    t = Tables(spark, base_dir)
    cal = election_calendar_frame(t.dump_elections).select("election_id", "election_date")
    cands = t.candidate_dump.filter(~F.coalesce(F.col("last_name").isin("Yes", "No"),
                                                F.lit(False)))
    named = cands.select(fold_spaces(F.col("ballot_name")).alias("name_key"), "election_id",
                         "votes").join(checked_broadcast(cal), "election_id", "left")
    return named.groupBy("name_key").agg(
        F.count_distinct("election_id").alias("n_elections"),
        F.sum("votes").alias("total_votes"),
        F.min("election_date").alias("first_date"),
        F.max("election_date").alias("last_date"),
    ).filter(F.col("n_elections") >= 2)


def order_for_files(results: DataFrame) -> DataFrame:
    """Put each candidate's county rows before its state row, in the order of datasets and
    candidates. A large dataset is dealt over several tasks by ranges of candidates."""
    level = F.when(F.col("reporting_level") == "county", F.lit(0)).otherwise(F.lit(1))
    return results.repartitionByRange("dataset", "candidate_id").sortWithinPartitions(
        "dataset", "candidate_id", level, "jurisdiction")


def write_legacy_files(spark: SparkSession, results: DataFrame, manifest: DataFrame,
                       root: str) -> None:
    """CRLF CSV files per dataset under ``root/dataset=<name>``; a dataset gets a header-only file only
    if none of the elections that share its name has rows."""
    columns = [c for c in LEGACY_COLUMNS if c not in ("dataset", "election_id", "candidate_id")]
    ordered = order_for_files(results).select("dataset", *columns)
    write_results_csv(ordered, root, ["dataset"], line_sep="\r\n", presorted=True)
    empty = manifest.groupBy("dataset").agg(F.sum("row_count").alias("rows")).filter("rows = 0")
    for row in empty.collect():
        header_only = spark.createDataFrame([], ordered.drop("dataset").schema).coalesce(1)
        write_results_csv(header_only, f"{root}/dataset={row['dataset']}", line_sep="\r\n")


def export_legacy_results(spark: SparkSession, base_dir: str, root: str,
                          start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """The legacy export job: write every election's file and return the manifest."""
    results = legacy_results(spark, base_dir, start_year)
    manifest = legacy_election_files(spark, base_dir, start_year)
    write_legacy_files(spark, results, manifest, root)
    return manifest


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
ELECTION_CALENDAR_SQL = """
WITH typed AS (
  SELECT election_id, description,
         COALESCE(CAST(try_strptime(election_date, '%m/%d/%Y') AS DATE),
                  CAST(try_strptime(election_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE)) AS election_date,
         CASE WHEN election_type_id = 'NULL' THEN 2 ELSE TRY_CAST(election_type_id AS INTEGER) END AS t
  FROM dump_elections
), classified AS (
  SELECT election_id, election_date, description,
         CASE WHEN t IN (1, 3) THEN 'general' WHEN t = 2 THEN 'primary'
              WHEN t IS NULL AND contains(description, 'Primary') THEN 'primary'
              WHEN t IS NULL THEN 'general' END AS election_type,
         COALESCE(t = 3, false) OR COALESCE(contains(description, 'Special'), false) AS special
  FROM typed
)
SELECT election_id, election_date, description, election_type, special,
       strftime(election_date, '%Y%m%d') || '__wa__' || CASE WHEN special THEN 'special__' ELSE '' END
         || election_type || '.csv' AS dataset
FROM classified
"""

ELECTIONS_SINCE_SQL = f"""
SELECT election_id, election_date, dataset FROM ({ELECTION_CALENDAR_SQL})
WHERE election_date >= DATE '2000-01-01'
"""

CONTEST_TOTALS_SQL = """
SELECT election_id, office_id,
       CAST(SUM(CASE WHEN NOT COALESCE(contains(lower(ballot_name), 'write-in'), false) THEN votes END) AS BIGINT) AS total_votes,
       COUNT(*) AS n_candidates
FROM candidate_dump GROUP BY election_id, office_id
"""

VOTE_SHARE_SQL = f"""
SELECT c.candidate_id, c.election_id, c.office_id, c.votes, t.total_votes,
       CASE WHEN t.total_votes <> 0 THEN c.votes::DOUBLE / t.total_votes END AS share
FROM candidate_dump c LEFT JOIN ({CONTEST_TOTALS_SQL}) t
  ON c.election_id = t.election_id AND c.office_id = t.office_id
"""

COUNTY_PARTY_VOTES_SQL = """
SELECT c.election_id, v.county_id, c.party_id, any_value(k.county_name) AS county_name,
       any_value(p.party_name) AS party_name, CAST(SUM(v.votes) AS BIGINT) AS votes,
       COUNT(DISTINCT v.candidate_id) AS n_candidates
FROM dump_votes v JOIN candidate_dump c ON v.candidate_id = c.candidate_id
JOIN dump_parties p ON c.party_id = p.party_id
JOIN dump_counties k ON v.county_id = k.county_id
GROUP BY c.election_id, v.county_id, c.party_id
"""

RECONCILE_CANDIDATE_TOTALS_SQL = """
WITH sums AS (SELECT candidate_id, CAST(SUM(votes) AS BIGINT) AS county_sum
              FROM dump_votes GROUP BY candidate_id)
SELECT c.candidate_id, c.votes AS stored_votes, s.county_sum, s.county_sum - c.votes AS difference
FROM candidate_dump c JOIN sums s ON c.candidate_id = s.candidate_id
WHERE c.votes IS NOT NULL AND s.county_sum <> c.votes
"""

REPEAT_CANDIDATES_SQL = f"""
WITH cal AS ({ELECTION_CALENDAR_SQL}),
named AS (
  SELECT regexp_replace(lower(regexp_replace(ballot_name, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g') AS name_key,
         c.election_id, c.votes, cal.election_date
  FROM candidate_dump c LEFT JOIN cal ON c.election_id = cal.election_id
  WHERE NOT COALESCE(c.last_name IN ('Yes', 'No'), false)
)
SELECT name_key, COUNT(DISTINCT election_id) AS n_elections, CAST(SUM(votes) AS BIGINT) AS total_votes,
       MIN(election_date) AS first_date, MAX(election_date) AS last_date
FROM named GROUP BY name_key HAVING COUNT(DISTINCT election_id) >= 2
"""

LOAD_OFFICE_DUMP_SQL = """
WITH lines AS (
  SELECT DISTINCT file_name, line_no,
         regexp_replace(array_to_string(list_transform(range(0, octet_length(line)), lambda i:
             chr(('0x' || substr(hex(line), 2 * i + 1, 2))::INTEGER)), ''), '\\r$', '') AS text
  FROM (SELECT file_name, line_no, line FROM office_dump_lines WHERE line_no > 1)
), flagged AS (
  SELECT *, MAX(CASE WHEN regexp_matches(text, '^[0-9]+\\t') THEN line_no END)
              OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
  FROM lines
), records AS (
  SELECT file_name, rec AS line_no, string_agg(text, '' ORDER BY line_no) AS record
  FROM flagged WHERE rec IS NOT NULL GROUP BY file_name, rec
), split AS (SELECT file_name, line_no, string_split(record, chr(9)) AS f FROM records)
SELECT file_name, line_no,
       TRY_CAST(NULLIF(f[1], '') AS BIGINT) AS office_id, NULLIF(f[2], '') AS office_name,
       NULLIF(f[3], '') AS office_position, NULLIF(f[4], '') AS office_key,
       TRY_CAST(NULLIF(f[5], '') AS INTEGER) AS office_type_id,
       TRY_CAST(NULLIF(f[6], '') AS INTEGER) AS display_order, NULLIF(f[7], '') AS measure_text
FROM split WHERE len(f) = 7
"""

LEGACY_RESULTS_SQL = f"""
WITH kept AS (SELECT election_id, dataset FROM ({ELECTION_CALENDAR_SQL}) WHERE election_date >= DATE '2000-01-01'),
offices AS ({LOAD_OFFICE_DUMP_SQL}),
base AS (
  SELECT k.dataset, c.election_id, c.candidate_id, c.first_name AS firstname, c.last_name AS lastname,
         c.ballot_name AS ballotname, p.party_name AS partyname, p.party_code AS partycode,
         o.office_name AS officename, o.office_position AS officeposition, o.measure_text AS measuretext,
         c.votes
  FROM candidate_dump c JOIN kept k ON c.election_id = k.election_id
  JOIN dump_parties p ON c.party_id = p.party_id JOIN offices o ON c.office_id = o.office_id
)
SELECT b.dataset, b.election_id, b.candidate_id, b.firstname, b.lastname, b.ballotname, b.partyname,
       b.partycode, b.officename, b.officeposition, b.measuretext, 'county' AS reporting_level,
       k.county_name AS jurisdiction, v.votes
FROM base b JOIN dump_votes v ON b.candidate_id = v.candidate_id JOIN dump_counties k ON v.county_id = k.county_id
UNION ALL
SELECT dataset, election_id, candidate_id, firstname, lastname, ballotname, partyname, partycode,
       officename, officeposition, measuretext, 'state', 'Washington', votes
FROM base
"""

LEGACY_ELECTION_FILES_SQL = f"""
WITH cal AS (SELECT * FROM ({ELECTION_CALENDAR_SQL}) WHERE election_date >= DATE '2000-01-01'),
counts AS (SELECT election_id, COUNT(*) AS n FROM ({LEGACY_RESULTS_SQL}) GROUP BY election_id)
SELECT cal.election_id, cal.dataset, cal.election_date, COALESCE(counts.n, 0) AS row_count
FROM cal LEFT JOIN counts ON cal.election_id = counts.election_id
"""

LEGACY_CONTEST_WINNERS_SQL = f"""
WITH s AS (SELECT * FROM ({LEGACY_RESULTS_SQL}) WHERE reporting_level = 'state' AND votes IS NOT NULL),
w AS (SELECT *, MAX(votes) OVER c AS m, SUM(votes) OVER c AS total
      FROM s WINDOW c AS (PARTITION BY election_id, officename, officeposition))
SELECT dataset, election_id, officename, officeposition, ballotname, partyname, votes,
       CASE WHEN total <> 0 THEN votes::DOUBLE / total END AS share
FROM w WHERE votes = m
"""
