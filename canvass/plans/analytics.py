"""Reports over the standard statewide precinct results.

Contest-level statistics are computed from per-candidate (or per-party) partial aggregates, so a
huge contest never moves its raw rows into one task; the only windows run over the aggregated
rows, one per candidate or party of a contest.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.candidates import MEASURE_NO, MEASURE_YES, is_counter, is_write_in
from canvass.plans.exports import (
    EXPORT_CTES, PRECINCT_COLUMNS, county_results_frame, statewide_precinct_results,
    statewide_precinct_results_frame)
from canvass.sources.tables import Tables

CONTEST = ["election_date", "office", "district"]


def _ratio(num, den):
    """``num / den`` as double; null when ``den`` is null or 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def candidate_rows(results: DataFrame) -> DataFrame:
    """Results without counter rows (``Registered Voters``, ``Times ...``)."""
    return results.filter(~is_counter(F.col("candidate")))


def contest_leaders_frame(results: DataFrame) -> DataFrame:
    per_cand = candidate_rows(results).groupBy(*CONTEST, "candidate").agg(
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes"))
    w = Window.partitionBy(*CONTEST)
    with_max = per_cand.withColumn("_max", F.max("votes").over(w))
    below = with_max.withColumns({
        "_n_at_max": F.sum(F.when(F.col("votes") == F.col("_max"), 1).otherwise(0)).over(w),
        "_n": F.count(F.lit(1)).over(w),
        "_below": F.max(F.when(F.col("votes") < F.col("_max"), F.col("votes"))).over(w),
    })
    leaders = below.filter(F.col("votes") == F.col("_max"))
    runner_up = (F.when(F.col("_n") == 1, F.lit(None).cast("long"))
                 .when(F.col("_n_at_max") >= 2, F.col("_max"))
                 .otherwise(F.col("_below")))
    return leaders.select(*CONTEST, "candidate", "votes",
                          runner_up.alias("runner_up_votes")).withColumn(
        "margin", F.col("votes") - F.col("runner_up_votes"))


def contest_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading candidate of every contest statewide, with the margin over the runner-up."""
    return contest_leaders_frame(statewide_precinct_results(spark, base_dir))


def county_party_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each party's share of the vote per election, county and contest."""
    rows = candidate_rows(statewide_precinct_results(spark, base_dir))
    keys = ["election_date", "county", "office", "district"]
    per_party = rows.groupBy(*keys, "party").agg(F.sum("votes").alias("votes"))
    w = Window.partitionBy(*keys)
    return per_party.withColumn("contest_votes", F.sum("votes").over(w)).withColumn(
        "share", _ratio(F.col("votes"), F.col("contest_votes"))).select(
        *keys, "party", "votes", "contest_votes", "share")


def write_in_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of write-in votes in each contest statewide."""
    rows = candidate_rows(statewide_precinct_results(spark, base_dir))
    agg = rows.groupBy(*CONTEST).agg(
        F.sum("votes").alias("total"),
        F.coalesce(F.sum(F.when(is_write_in(F.col("candidate")), F.col("votes"))),
                   F.lit(0)).cast("long").alias("write_in"))
    return agg.withColumn("share", _ratio(F.col("write_in"), F.col("total")))


def top_precincts_by_candidate(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Each candidate's strongest precincts: rank by votes within (election, office, district,
    candidate), ties sharing a rank, keeping ranks up to ``top``.

    The filter on ``rank`` lets Spark insert a per-partition group limit before the shuffle, so
    a candidate present in every precinct sends only its top rows to the ranking task.
    """
    rows = candidate_rows(statewide_precinct_results(spark, base_dir)).filter(
        F.col("votes").isNotNull())
    group = [*CONTEST, "candidate"]
    w = Window.partitionBy(*group).orderBy(F.col("votes").desc())
    return rows.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top).select(
        *group, "county", "precinct_code", "precinct", "votes",
        F.col("rank").cast("int").alias("rank"))


def election_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per election: contests, candidates, precincts reporting, rows and votes."""
    rows = candidate_rows(statewide_precinct_results(spark, base_dir))
    return rows.groupBy("election_date").agg(
        F.count_distinct(F.struct("office", "district")).alias("n_contests"),
        F.count_distinct(F.struct("office", "district", "candidate")).alias("n_candidates"),
        F.count_distinct(F.struct("county", "precinct_code")).alias("n_precincts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("votes").alias("votes"))


def measure_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yes and no votes of every ballot measure statewide and whether it passed."""
    rows = statewide_precinct_results(spark, base_dir)
    cand = F.col("candidate")
    agg = rows.groupBy(*CONTEST).agg(
        F.max(F.coalesce(cand.isin(*MEASURE_YES, *MEASURE_NO), F.lit(False))).alias("_measure"),
        F.coalesce(F.sum(F.when(cand.isin(*MEASURE_YES), F.col("votes"))), F.lit(0)
                   ).cast("long").alias("yes_votes"),
        F.coalesce(F.sum(F.when(cand.isin(*MEASURE_NO), F.col("votes"))), F.lit(0)
                   ).cast("long").alias("no_votes"))
    return agg.filter("_measure").select(
        *CONTEST, "yes_votes", "no_votes",
        (F.col("yes_votes") > F.col("no_votes")).alias("passed"))


def precinct_swing(spark: SparkSession, base_dir: str,
                   before: _dt.date = _dt.date(2022, 11, 8),
                   after: _dt.date = _dt.date(2024, 11, 5)) -> DataFrame:
    """Change in the Democratic two-party share for U.S. Representative per precinct between
    two general elections, from one conditional aggregation (no self-join)."""
    rows = statewide_precinct_results(spark, base_dir).filter(
        (F.col("office") == "U.S. Representative")
        & F.col("party").isin("Democratic", "Republican")
        & F.col("election_date").isin(F.lit(before), F.lit(after)))

    def votes(day, party):
        hit = (F.col("election_date") == F.lit(day)) & (F.col("party") == party)
        return F.coalesce(F.sum(F.when(hit, F.col("votes"))), F.lit(0))

    agg = rows.groupBy("county", "precinct_code").agg(
        votes(before, "Democratic").alias("d0"), votes(before, "Republican").alias("r0"),
        votes(after, "Democratic").alias("d1"), votes(after, "Republican").alias("r1"))

    def share(d, r):
        return F.when((F.col(d) + F.col(r)) > 0,
                      F.col(d).cast("double") / (F.col(d) + F.col(r)).cast("double"))

    out = agg.select("county", "precinct_code", share("d0", "r0").alias("share_2022"),
                     share("d1", "r1").alias("share_2024"))
    return out.filter(F.col("share_2022").isNotNull() & F.col("share_2024").isNotNull()
                      ).withColumn("swing", F.col("share_2024") - F.col("share_2022"))


def county_subtotals_frame(results: DataFrame) -> DataFrame:
    keys = ["election_date", "county", "office", "district", "party", "candidate"]
    sub = results.groupBy(*keys).agg(F.sum("votes").alias("votes")).select(
        "election_date", "county", F.lit(None).cast("string").alias("precinct_code"),
        F.lit(None).cast("string").alias("precinct"), "office", "district", "party",
        "candidate", "votes", F.lit(True).alias("is_subtotal"))
    return results.select(*PRECINCT_COLUMNS, F.lit(False).alias("is_subtotal")).unionByName(sub)


def county_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All precinct rows plus one county subtotal row per candidate."""
    return county_subtotals_frame(statewide_precinct_results(spark, base_dir))


def precinct_vs_county_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """County-export totals against sums of precinct rows, per election, county, office,
    district and candidate. Both sides are tagged and reduced in one aggregation, which also
    groups null keys together, instead of a full outer join."""
    t = Tables(spark, base_dir)
    keys = ["election_date", "county", "office", "district", "candidate"]
    county = county_results_frame(t.county_returns).select(
        *keys, F.col("votes").alias("_c"), F.lit(None).cast("long").alias("_p"))
    precinct = statewide_precinct_results_frame(
        t.state_precinct_returns, t.metro_precinct_returns, t.county_returns, t.dump_counties
    ).select(*keys, F.lit(None).cast("long").alias("_c"), F.col("votes").alias("_p"))
    agg = county.unionByName(precinct).groupBy(*keys).agg(
        F.sum("_c").alias("county_votes"), F.sum("_p").alias("precinct_votes"))
    diff = F.coalesce("precinct_votes", F.lit(0)) - F.coalesce("county_votes", F.lit(0))
    return agg.withColumn("difference", diff).filter(F.col("difference") != 0)


# Reference SQL (DuckDB dialect); EXPORT_CTES defines ``statewide`` and the cleaning maps.
_CANDIDATES_ONLY = """candidates AS (
  SELECT * FROM statewide
  WHERE NOT COALESCE(candidate = 'Registered Voters' OR starts_with(candidate, 'Times '), false))"""

CONTEST_LEADERS_SQL = EXPORT_CTES + ", " + _CANDIDATES_ONLY + """,
per_cand AS (SELECT election_date, office, district, candidate, CAST(COALESCE(SUM(votes), 0) AS BIGINT) AS votes
             FROM candidates GROUP BY ALL),
leaders AS (
  SELECT a.election_date, a.office, a.district, a.candidate, a.votes,
         (SELECT MAX(b.votes) FROM per_cand b WHERE b.election_date = a.election_date
            AND b.office IS NOT DISTINCT FROM a.office AND b.district IS NOT DISTINCT FROM a.district
            AND b.candidate IS DISTINCT FROM a.candidate) AS runner_up_votes
  FROM per_cand a
  WHERE a.votes = (SELECT MAX(c.votes) FROM per_cand c WHERE c.election_date = a.election_date
                     AND c.office IS NOT DISTINCT FROM a.office AND c.district IS NOT DISTINCT FROM a.district))
SELECT *, votes - runner_up_votes AS margin FROM leaders
"""

COUNTY_PARTY_SHARE_SQL = EXPORT_CTES + ", " + _CANDIDATES_ONLY + """,
per_party AS (SELECT election_date, county, office, district, party, CAST(SUM(votes) AS BIGINT) AS votes
              FROM candidates GROUP BY ALL)
SELECT *, CAST(SUM(votes) OVER (PARTITION BY election_date, county, office, district) AS BIGINT) AS contest_votes,
       CASE WHEN contest_votes <> 0 THEN votes::DOUBLE / contest_votes END AS share
FROM per_party
"""

WRITE_IN_SHARE_SQL = EXPORT_CTES + ", " + _CANDIDATES_ONLY + """
SELECT election_date, office, district, CAST(SUM(votes) AS BIGINT) AS total,
       CAST(COALESCE(SUM(CASE WHEN contains(lower(candidate), 'write-in') THEN votes END), 0) AS BIGINT) AS write_in,
       CASE WHEN total <> 0 THEN write_in::DOUBLE / total END AS share
FROM candidates GROUP BY election_date, office, district
"""

TOP_PRECINCTS_BY_CANDIDATE_SQL = EXPORT_CTES + ", " + _CANDIDATES_ONLY + """
SELECT election_date, office, district, candidate, county, precinct_code, precinct, votes, CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY election_date, office, district, candidate ORDER BY votes DESC) AS rnk
      FROM candidates WHERE votes IS NOT NULL)
WHERE rnk <= 5
"""

ELECTION_SUMMARY_SQL = EXPORT_CTES + ", " + _CANDIDATES_ONLY + """
SELECT election_date, COUNT(DISTINCT (office, district)) AS n_contests,
       COUNT(DISTINCT (office, district, candidate)) AS n_candidates,
       COUNT(DISTINCT (county, precinct_code)) AS n_precincts, COUNT(*) AS n_rows,
       CAST(SUM(votes) AS BIGINT) AS votes
FROM candidates GROUP BY election_date
"""

MEASURE_RESULTS_SQL = EXPORT_CTES + """
SELECT election_date, office, district,
       CAST(COALESCE(SUM(CASE WHEN candidate IN ('Yes', 'Approved') THEN votes END), 0) AS BIGINT) AS yes_votes,
       CAST(COALESCE(SUM(CASE WHEN candidate IN ('No', 'Rejected') THEN votes END), 0) AS BIGINT) AS no_votes,
       yes_votes > no_votes AS passed
FROM statewide GROUP BY election_date, office, district
HAVING bool_or(COALESCE(candidate IN ('Yes', 'No', 'Approved', 'Rejected'), false))
"""

PRECINCT_SWING_SQL = EXPORT_CTES + """,
rows AS (SELECT * FROM statewide WHERE office = 'U.S. Representative' AND party IN ('Democratic', 'Republican')
         AND election_date IN (DATE '2022-11-08', DATE '2024-11-05')),
agg AS (SELECT county, precinct_code,
  COALESCE(SUM(CASE WHEN election_date = DATE '2022-11-08' AND party = 'Democratic' THEN votes END), 0) AS d0,
  COALESCE(SUM(CASE WHEN election_date = DATE '2022-11-08' AND party = 'Republican' THEN votes END), 0) AS r0,
  COALESCE(SUM(CASE WHEN election_date = DATE '2024-11-05' AND party = 'Democratic' THEN votes END), 0) AS d1,
  COALESCE(SUM(CASE WHEN election_date = DATE '2024-11-05' AND party = 'Republican' THEN votes END), 0) AS r1
  FROM rows GROUP BY county, precinct_code)
SELECT county, precinct_code, d0::DOUBLE / (d0 + r0) AS share_2022, d1::DOUBLE / (d1 + r1) AS share_2024,
       share_2024 - share_2022 AS swing
FROM agg WHERE d0 + r0 > 0 AND d1 + r1 > 0
"""

COUNTY_SUBTOTALS_SQL = EXPORT_CTES + """
SELECT *, false AS is_subtotal FROM statewide
UNION ALL
SELECT election_date, county, NULL, NULL, office, district, party, candidate, CAST(SUM(votes) AS BIGINT), true
FROM statewide GROUP BY election_date, county, office, district, party, candidate
"""

PRECINCT_VS_COUNTY_RECONCILE_SQL = EXPORT_CTES + """,
c AS (SELECT election_date, county, office, district, candidate, SUM(votes) AS v FROM county_results GROUP BY ALL),
p AS (SELECT election_date, county, office, district, candidate, SUM(votes) AS v FROM statewide GROUP BY ALL),
j AS (SELECT COALESCE(c.election_date, p.election_date) AS election_date, COALESCE(c.county, p.county) AS county,
             COALESCE(c.office, p.office) AS office, COALESCE(c.district, p.district) AS district,
             COALESCE(c.candidate, p.candidate) AS candidate,
             CAST(c.v AS BIGINT) AS county_votes, CAST(p.v AS BIGINT) AS precinct_votes
      FROM c FULL OUTER JOIN p ON c.election_date IS NOT DISTINCT FROM p.election_date
        AND c.county IS NOT DISTINCT FROM p.county AND c.office IS NOT DISTINCT FROM p.office
        AND c.district IS NOT DISTINCT FROM p.district AND c.candidate IS NOT DISTINCT FROM p.candidate)
SELECT *, COALESCE(precinct_votes, 0) - COALESCE(county_votes, 0) AS difference FROM j
WHERE COALESCE(precinct_votes, 0) <> COALESCE(county_votes, 0)
"""
