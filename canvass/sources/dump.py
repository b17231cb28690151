"""Candidate dump intake: accepted rows and a quarantine of malformed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.lookups import checked_broadcast
from canvass.sources.tables import Tables


def _has_quote(c):
    return F.coalesce(c.contains('"'), F.lit(False))


def classify_candidates(candidates: DataFrame, parties: DataFrame,
                        elections: DataFrame) -> DataFrame:
    """All candidate columns plus ``reason``: the first of ``quote`` (a name with a double
    quote), ``party`` (unknown party id) and ``election`` (unknown election id), or null."""
    party_ids = checked_broadcast(
        parties.select(F.col("party_id").alias("_pid")).distinct())
    election_ids = checked_broadcast(
        elections.select(F.col("election_id").alias("_eid")).distinct())
    flagged = (candidates
               .join(party_ids, candidates["party_id"] == party_ids["_pid"], "left")
               .join(election_ids, candidates["election_id"] == election_ids["_eid"], "left"))
    reason = (
        F.when(_has_quote(F.col("first_name")) | _has_quote(F.col("last_name"))
               | _has_quote(F.col("ballot_name")), F.lit("quote"))
        .when(F.col("_pid").isNull(), F.lit("party"))
        .when(F.col("_eid").isNull(), F.lit("election"))
    )
    return flagged.withColumn("reason", reason).drop("_pid", "_eid")


def quarantine_malformed_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    classified = classify_candidates(t.candidate_dump, t.dump_parties, t.dump_elections)
    return classified.filter(F.col("reason").isNotNull()).select("candidate_id", "reason")


def write_candidate_intake(classified: DataFrame, accepted_path: str, rejected_path: str,
                           mode: str = "overwrite") -> None:
    """Write accepted rows (original columns) and the quarantine (all columns plus reason)."""
    classified.filter(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(
        accepted_path)
    classified.filter(F.col("reason").isNotNull()).write.mode(mode).parquet(rejected_path)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
QUARANTINE_MALFORMED_CANDIDATES_SQL = """
SELECT c.candidate_id,
       CASE WHEN COALESCE(contains(c.first_name, '"'), false) OR COALESCE(contains(c.last_name, '"'), false)
                 OR COALESCE(contains(c.ballot_name, '"'), false) THEN 'quote'
            WHEN c.party_id NOT IN (SELECT party_id FROM dump_parties WHERE party_id IS NOT NULL) THEN 'party'
            WHEN c.election_id NOT IN (SELECT election_id FROM dump_elections) THEN 'election' END AS reason
FROM candidate_dump c
WHERE reason IS NOT NULL
"""
