"""Precinct-level reports over the latest counts and the precinct registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.elections import whole_days_between
from canvass.operators.graph import connected_components
from canvass.operators.latest import (
    PRECINCT_KEY, latest_counts, pack_latest, reduce_by_key, reporting_rows, unpack_latest)
from canvass.operators.lookups import checked_broadcast
from canvass.operators.sampling import sample_per_group
from canvass.sources.tables import Tables

DEFAULT_AUDIT_FRACTION = 0.02
DEFAULT_AUDIT_SEED = 2024


def late_correction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts revised after their first report, with the size and delay of the revision.

    Both ends come from one reduction over packed codes: the first report is the minimum
    of ``(received_at, -votes)`` (earliest time, then the largest count) and the final one the
    maximum of ``(received_at, votes)``."""
    rows = Tables(spark, base_dir).state_precinct_returns
    agg = reduce_by_key(
        rows, PRECINCT_KEY,
        F.min(pack_latest(F.col("received_at"), -F.col("votes"))).alias("_first"),
        F.max(pack_latest(F.col("received_at"), F.col("votes"))).alias("_last"))
    first_at, first_neg = unpack_latest(F.col("_first"))
    last_at, final_votes = unpack_latest(F.col("_last"))
    unpacked = agg.select(*PRECINCT_KEY, first_at.alias("first_at"), (-first_neg).alias(
        "first_votes"), last_at.alias("last_at"), final_votes.alias("final_votes"))
    return unpacked.filter(F.col("first_at") < F.col("last_at")).select(
        *PRECINCT_KEY, "first_votes", "final_votes",
        (F.col("final_votes") - F.col("first_votes")).alias("delta"),
        whole_days_between(F.col("first_at"), F.col("last_at")).alias("days_late"))


def approx_distinct_candidates_per_county(spark: SparkSession, base_dir: str,
                                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct candidate texts per county code; fixed-size sketches
    are merged map-side, so no county's texts are ever gathered in one place."""
    rows = Tables(spark, base_dir).state_precinct_returns
    return rows.groupBy("county_code").agg(
        F.approx_count_distinct("candidate", rsd).alias("approx_candidates"))


def approx_precinct_vote_quantiles(spark: SparkSession, base_dir: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of latest precinct counts per file and race,
    from bounded-size quantile sketches."""
    rows = reporting_rows(latest_counts(Tables(spark, base_dir).state_precinct_returns))
    return rows.groupBy("source_file", "race").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("votes", 0.5, accuracy).alias("p50"),
        F.percentile_approx("votes", 0.9, accuracy).alias("p90"))


def audit_sample_precincts(spark: SparkSession, base_dir: str,
                           fraction: float = DEFAULT_AUDIT_FRACTION,
                           seed: int = DEFAULT_AUDIT_SEED) -> DataFrame:
    """A seeded random sample of reporting precincts per county for a hand-count audit."""
    t = Tables(spark, base_dir)
    precincts = t.state_precinct_returns.filter(
        F.col("precinct_code").isNotNull() & (F.col("precinct_code") != -1)).select(
        "county_code", "precinct_code").distinct()
    known = checked_broadcast(t.dump_counties.select("county_code").distinct())
    precincts = precincts.join(known, "county_code", "left_semi")
    return sample_per_group(precincts, ["county_code"], ["precinct_code"], fraction, seed)


def precinct_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of registry codes and names per county: codes that share a name,
    or names that share a code, refer to one place."""
    reg = Tables(spark, base_dir).precinct_registry
    place = F.struct("county_code", "precinct_code")
    smallest = reg.filter(F.col("precinct_name").isNotNull()).groupBy(
        "county_code", "precinct_name").agg(F.min("precinct_code").alias("first_code"))
    links = reg.join(smallest, ["county_code", "precinct_name"]).select(
        place.alias("left"), F.struct("county_code", F.col("first_code").alias("precinct_code"))
        .alias("right"))
    clusters = connected_components(links, "left", "right").select(
        "node.*", F.col("component.precinct_code").alias("label"))
    labels = reg.select("county_code", "precinct_code").distinct().join(
        clusters, ["county_code", "precinct_code"], "left").withColumn(
        "label", F.coalesce("label", "precinct_code"))
    sizes = labels.groupBy("county_code", "label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["county_code", "label"]).select(
        "county_code", "precinct_code", F.col("label").alias("cluster_code"), "cluster_size")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
_LATEST = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, county_code, precinct_code, precinct_name, race, candidate
                                 ORDER BY received_at DESC, votes DESC) AS rn
    FROM state_precinct_returns) WHERE rn = 1)
"""

LATEST_PRECINCT_COUNTS_SQL = _LATEST + """
SELECT source_file, county_code, precinct_code, precinct_name, race, candidate, votes, received_at FROM latest
"""

LATE_CORRECTION_REPORT_SQL = """
WITH k AS (
  SELECT source_file, county_code, precinct_code, precinct_name, race, candidate,
         MIN(received_at) AS first_at, MAX(received_at) AS last_at
  FROM state_precinct_returns GROUP BY ALL),
v AS (
  SELECT k.*, (SELECT MAX(s.votes) FROM state_precinct_returns s
                WHERE s.source_file = k.source_file AND s.county_code IS NOT DISTINCT FROM k.county_code
                  AND s.precinct_code IS NOT DISTINCT FROM k.precinct_code
                  AND s.precinct_name IS NOT DISTINCT FROM k.precinct_name AND s.race = k.race
                  AND s.candidate = k.candidate AND s.received_at = k.first_at) AS first_votes,
              (SELECT MAX(s.votes) FROM state_precinct_returns s
                WHERE s.source_file = k.source_file AND s.county_code IS NOT DISTINCT FROM k.county_code
                  AND s.precinct_code IS NOT DISTINCT FROM k.precinct_code
                  AND s.precinct_name IS NOT DISTINCT FROM k.precinct_name AND s.race = k.race
                  AND s.candidate = k.candidate AND s.received_at = k.last_at) AS final_votes
  FROM k WHERE first_at < last_at)
SELECT source_file, county_code, precinct_code, precinct_name, race, candidate, first_votes, final_votes,
       final_votes - first_votes AS delta,
       CAST(floor((epoch_us(last_at) - epoch_us(first_at)) / 86400000000) AS INTEGER) AS days_late
FROM v
"""

PRECINCT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT a.county_code, a.precinct_code AS src, b.precinct_code AS dst
  FROM precinct_registry a JOIN precinct_registry b
    ON a.county_code = b.county_code AND a.precinct_name = b.precinct_name
  UNION SELECT DISTINCT county_code, precinct_code, precinct_code FROM precinct_registry),
reach(county_code, src, dst) AS (
  SELECT county_code, src, dst FROM edges
  UNION SELECT r.county_code, r.src, e.dst FROM reach r
        JOIN edges e ON r.county_code = e.county_code AND r.dst = e.src),
labels AS (SELECT county_code, src AS precinct_code, MIN(dst) AS cluster_code FROM reach GROUP BY ALL)
SELECT county_code, precinct_code, cluster_code,
       COUNT(*) OVER (PARTITION BY county_code, cluster_code) AS cluster_size
FROM labels
"""
