"""Dimension lookups and the joins that attach them.

Dimension tables (counties, parties, elections) have a fixed, small size; they are broadcast
only after a cheap bounded count proves it, and otherwise joined by shuffle. Lookups derived
from fact tables are left to adaptive execution, which broadcasts them when their measured size
is small and splits skewed partitions when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import state_dir

DIMENSION_ROW_LIMIT = 100_000
DICTIONARY_LIMIT = 1_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast ``dim`` only if it has at most ``max_rows`` rows; otherwise return it unhinted
    so the planner shuffles both sides. The check reads at most ``max_rows + 1`` rows."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def written_lookup(table: DataFrame, max_entries: int = DICTIONARY_LIMIT) -> DataFrame:
    """``table`` computed and written once; broadcast-hinted when it has at most ``max_entries`` rows."""
    folder = state_dir(table.sparkSession, "lookups")
    table.write.parquet(folder)
    return checked_broadcast(table.sparkSession.read.parquet(folder), max_entries)


def name_counties(df: DataFrame, counties: DataFrame, how: str = "left",
                  code_col: str = "county_code", name_col: str = "county") -> DataFrame:
    """Attach the county name for a two-letter code. ``how='left'`` keeps unknown codes with a
    null name; ``how='inner'`` drops them."""
    dim = counties.select(F.col("county_code").alias("_cc"), F.col("county_name").alias(name_col))
    dim = checked_broadcast(dim)
    return df.join(dim, df[code_col] == dim["_cc"], how).drop("_cc")


def distinct_registry(registry: DataFrame) -> DataFrame:
    """The precinct registry without repeated rows; nulls count as equal values."""
    return registry.select("county", "county_code", "precinct_code", "precinct_name").distinct()


def registry_names(registry: DataFrame) -> DataFrame:
    """Distinct ``(county_code, precinct_code, precinct_name)`` triples of the registry."""
    return registry.select("county_code", "precinct_code", "precinct_name").distinct()


def attach_party(rows: DataFrame, county_results: DataFrame, candidate: str = "candidate") -> DataFrame:
    """Party backfill: left match on ``(election_date, candidate, office)``, with the cleaned name in the
    column ``candidate``, against the
    distinct ``(election_date, candidate, office, party)`` of the county results. A name under
    k parties gives k rows; no match gives a null party. The lookup is written, so the county results
    are worked out once."""
    lookup = written_lookup(county_results.select(
        F.col("election_date").alias("_ed"), F.col("candidate").alias("_cand"),
        F.col("office").alias("_off"), "party").distinct())
    cond = ((rows["election_date"] == lookup["_ed"]) & (rows[candidate] == lookup["_cand"])
            & (rows["office"] == lookup["_off"]))
    return rows.join(lookup, cond, "left").drop("_ed", "_cand", "_off")


def patch_dimension(dim: DataFrame, rows: list[tuple], schema: str | None = None) -> DataFrame:
    """Append literal fix rows (for example a precinct missing from a registry) to a small
    dimension, matching columns by name."""
    spark = dim.sparkSession
    patch = spark.createDataFrame(rows, schema or dim.schema)
    return dim.unionByName(patch, allowMissingColumns=True)


def merge_registries(*registries: DataFrame) -> DataFrame:
    """Union without repeated rows of several precinct lists (state and metro registries)."""
    merged = registries[0]
    for other in registries[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged.distinct()


def duplicate_keys(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys that carry more than one distinct ``value`` (the guard before a lookup by key)."""
    return df.groupBy(*keys).agg(F.count_distinct(value).alias("n_values")).filter(
        F.col("n_values") > 1)


def assert_unique_keys(df: DataFrame, keys: list[str], value: str) -> None:
    """Stop the job when a lookup key would match several values."""
    dups = duplicate_keys(df, keys, value)
    if not dups.isEmpty():
        raise ValueError(f"keys {keys} with several {value}: {dups.limit(5).collect()}")
