"""Proposals for precinct-level candidates that the county results spell differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.text import fold_spaces
from canvass.operators.similar_names import similar_pairs
from canvass.plans.audits import unmatched_candidates
from canvass.plans.exports import county_results
from canvass.session import state_dir


def propose_matches(unmatched: DataFrame, county: DataFrame, edits: int = 2) -> DataFrame:
    """County-level candidates of the same election whose folded name is at most ``edits`` characters away, whatever
    their office, with their offices and parties."""
    def distinct(column: str) -> Column:
        return F.sort_array(F.collect_set(column))

    known = county.groupBy("election_date", F.col("candidate").alias("match")).agg(
        distinct("office").alias("match_offices"), distinct("party").alias("match_parties")).withColumn(
        "right_text", fold_spaces(F.col("match")))
    wanted = unmatched.select("election_date", "office", "candidate").distinct().withColumn(
        "left_text", fold_spaces(F.col("candidate")))
    pairs = similar_pairs(wanted.withColumnRenamed("left_text", "name"), known.withColumnRenamed("right_text", "name"),
                          "name", ["election_date"], edits)
    return wanted.join(pairs, ["election_date", "left_text"]).join(known, ["election_date", "right_text"]).select(
        "election_date", "office", "candidate", "match", "distance", "match_offices", "match_parties")


def proposed_candidate_matches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Proposals for all unmatched candidates. Under ``out_dir`` (a new folder of the shared state if it isn't given)
    they are written as ``proposals``, and the candidates without any as ``without_proposal``."""
    out_dir = (out_dir or state_dir(spark, "candidate-matches")).rstrip("/")
    unmatched_candidates(spark, base_dir).write.parquet(f"{out_dir}/unmatched")
    unmatched = spark.read.parquet(f"{out_dir}/unmatched")
    propose_matches(unmatched, county_results(spark, base_dir)).write.parquet(f"{out_dir}/proposals")
    proposals = spark.read.parquet(f"{out_dir}/proposals")
    unmatched.join(proposals, ["election_date", "office", "candidate"], "left_anti").write.parquet(
        f"{out_dir}/without_proposal")
    return proposals
