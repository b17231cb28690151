"""Export conversion under a chosen yearly rule profile."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.candidates import clean_candidate
from canvass.functions.contests import contest_district, contest_kind, contest_office
from canvass.functions.parties import clean_party
from canvass.functions.profiles import PROFILES, YearProfile, profile_metro_party, profile_party
from canvass.functions.text import parse_count
from canvass.operators.dictionary import attach_cleaned
from canvass.operators.lookups import checked_broadcast
from canvass.plans.exports import (
    COUNTY_COLUMNS, METRO_COUNTY, METRO_COUNTY_CODE, PRECINCT_COLUMNS, county_results_frame, state_precinct_rows,
    with_election_date)
from canvass.sources.tables import Tables


def county_results_profile_frame(county_returns: DataFrame, profile: YearProfile) -> DataFrame:
    """County export rows cleaned by ``profile``; every row is kept."""
    df = with_election_date(county_returns)
    df = attach_cleaned(df, "race", county_returns.select("race"), lambda raw: {
        "office": contest_office(raw, profile.offices, F.col("kind")),
        "district": contest_district(raw, F.col("kind"))}, facts={"kind": contest_kind})
    df = attach_cleaned(df, "party", county_returns.select("party"),
                        lambda raw: {"party_clean": profile_party(raw, profile)})
    df = attach_cleaned(df, "candidate", county_returns.select("candidate"),
                        lambda raw: {"candidate_clean": clean_candidate(raw)})
    return df.select("election_date", "county", "office", "district",
                     F.col("party_clean").alias("party"),
                     F.col("candidate_clean").alias("candidate"), "votes").select(*COUNTY_COLUMNS)


def metro_results_profile_frame(metro_returns: DataFrame, profile: YearProfile,
                                county: str = METRO_COUNTY) -> DataFrame:
    """Metro feed rows cleaned by ``profile``: ``Times ...`` counters dropped, the precinct name
    used as its code."""
    rows = metro_returns.filter(~F.coalesce(F.col("counter_type").startswith("Times "),
                                            F.lit(False)))
    df = with_election_date(rows)
    df = attach_cleaned(df, "race", metro_returns.select("race"), lambda raw: {
        "office": contest_office(raw, profile.offices, F.col("kind")),
        "district": contest_district(raw, F.col("kind"))}, facts={"kind": contest_kind})
    df = attach_cleaned(df, "party", metro_returns.select("party"),
                        lambda raw: {"party_name": profile_metro_party(raw, profile)})
    df = attach_cleaned(df, "counter_type", metro_returns.select("counter_type"),
                        lambda raw: {"candidate": clean_candidate(raw)})
    return df.select("election_date", F.lit(county).alias("county"),
                     F.col("precinct").alias("precinct_code"), "precinct", "office", "district",
                     F.col("party_name").alias("party"), "candidate",
                     parse_count(F.col("sum_of_count")).alias("votes")).select(*PRECINCT_COLUMNS)


def profile_differences_frame(county_returns: DataFrame, first: YearProfile,
                              second: YearProfile) -> DataFrame:
    """County export rows whose office or party comes out differently under two
    profiles, with both values side by side.

    Both profiles are applied to the same distinct-text dictionaries, so the export is scanned
    once and joined to two small broadcast lookups; no row-level join of two cleaned copies."""
    df = with_election_date(county_returns)
    df = attach_cleaned(df, "race", county_returns.select("race"), lambda raw: {
        "first_office": contest_office(raw, first.offices, F.col("kind")),
        "second_office": contest_office(raw, second.offices, F.col("kind"))}, facts={"kind": contest_kind})
    df = attach_cleaned(df, "party", county_returns.select("party"), lambda raw: {
        "first_party": profile_party(raw, first), "second_party": profile_party(raw, second)})
    same = (F.col("first_office").eqNullSafe(F.col("second_office"))
            & F.col("first_party").eqNullSafe(F.col("second_party")))
    return df.filter(~same).select(
        "election_date", "county", "race", "party", "candidate", "votes",
        "first_office", "second_office", "first_party", "second_party")


def profile_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows cleaned differently by the oldest (2014) and the latest (2020) profile."""
    return profile_differences_frame(Tables(spark, base_dir).county_returns,
                                     PROFILES["2014"], PROFILES["2020"])


def county_results_2014_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_results_profile_frame(Tables(spark, base_dir).county_returns, PROFILES["2014"])


def county_results_2016_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_results_profile_frame(Tables(spark, base_dir).county_returns, PROFILES["2016"])


def county_results_2017_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_results_profile_frame(Tables(spark, base_dir).county_returns, PROFILES["2017"])


def county_results_2018_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_results_profile_frame(Tables(spark, base_dir).county_returns, PROFILES["2018"])


def county_results_2019_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_results_profile_frame(Tables(spark, base_dir).county_returns, PROFILES["2019"])


def county_results_2020_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return county_results_profile_frame(Tables(spark, base_dir).county_returns, PROFILES["2020"])


def metro_results_2014_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return metro_results_profile_frame(Tables(spark, base_dir).metro_precinct_returns,
                                       PROFILES["2014"])


def _by_year(value: Callable[[YearProfile], Column]) -> Column:
    """A map from each year to ``value`` of its profile."""
    return F.create_map(*[c for year, profile in PROFILES.items() for c in (F.lit(year), value(profile))])


def _variant(year: str, code: Column, name: Column) -> Column:
    return F.struct(F.lit(year).alias("profile"), code.alias("precinct_code"), name.alias("precinct"))


def state_variants(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """State precinct rows with ``variants``: year, code and name of the precinct in each year that has the row.
    A precinct with several registered names gives a variant for each in years that go by the registry."""
    def registered(year: str) -> Column:
        return F.transform("known", lambda k: _variant(
            year, F.col("_precinct_code").cast("string"), k["precinct_name"]))

    names = registry.groupBy("county_code", F.col("precinct_code").alias("_precinct_code")).agg(
        F.collect_set(F.struct("precinct_name")).alias("known"))
    # worked out for each registered precinct, not for each of its rows
    known = checked_broadcast(names.select("county_code", "_precinct_code", *[
        registered(year).alias(f"_{year}") for year, profile in PROFILES.items() if profile.registered_only]))
    none = F.array().cast("array<struct<profile:string,precinct_code:string,precinct:string>>")
    variants = []
    for year, profile in PROFILES.items():
        if profile.registered_only:
            found = F.when(F.col("county").isNotNull(), F.col(f"_{year}"))
        else:
            own = F.col("precinct" if profile.name_as_code else "precinct_code")
            found = F.array(_variant(year, own, F.col("precinct")))
        variants.append(F.coalesce(found if profile.zero_votes else F.when(F.col("votes") != 0, found), none))
    return rows.join(known, ["county_code", "_precinct_code"], "left").withColumn(
        "variants", F.flatten(F.array(*variants)))


def metro_variants(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Metro precinct rows with ``variants`` as in :func:`state_variants`; a name with several registered codes gives
    a variant for each, a name without one has no code in years that go by the registry."""
    codes = checked_broadcast(registry.where(F.col("county_code") == METRO_COUNTY_CODE).groupBy(
        F.col("precinct_name").alias("precinct")).agg(F.collect_set("precinct_code").alias("codes")))
    variants = []
    for year, profile in PROFILES.items():
        name = F.col("precinct")
        own = F.when(name.isin(*profile.metro_own_codes), name)
        registered = F.coalesce("codes", F.array(F.lit(None).cast("long")))
        variants.append(F.transform(registered, lambda c: _variant(year, F.coalesce(own, c.cast("string")), name))
                        if profile.metro_registry_codes else F.array(_variant(year, name, name)))
    return rows.join(codes, "precinct", "left").withColumn("variants", F.flatten(F.array(*variants)))


def yearly_profile_precinct_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """State and metro precinct results as every year would publish them, told apart by ``profile``: its names of
    offices and parties, its precincts and their codes.

    The feeds are read and reduced once. Each distinct title and party gets its names of all years, and a
    row is repeated for the years that have it only at the end."""
    t = Tables(spark, base_dir)
    kept = ["election_date", "county", "race", "parties", "candidate", "votes", "variants"]
    state = state_precinct_rows(t.state_precinct_returns, t.dump_counties, keep_race=True,
                                county_results=county_results_frame(t.county_returns))
    state = attach_cleaned(state_variants(state, t.precinct_registry), "party", t.county_returns.select(
        clean_party(F.col("party")).alias("party")), lambda raw: {"parties": _by_year(lambda p: profile_party(raw, p))})
    metro = with_election_date(t.metro_precinct_returns).filter(
        ~F.coalesce(F.col("counter_type").startswith("Times "), F.lit(False))).select(
        "election_date", F.lit(METRO_COUNTY).alias("county"), "precinct", "race", "party",
        clean_candidate(F.col("counter_type")).alias("candidate"),
        parse_count(F.col("sum_of_count")).alias("votes"))
    metro = attach_cleaned(metro_variants(metro, t.precinct_registry), "party", t.metro_precinct_returns.select(
        "party"), lambda raw: {"parties": _by_year(lambda p: profile_metro_party(raw, p))})
    titles = t.state_precinct_returns.select("race").union(t.metro_precinct_returns.select("race"))
    rows = attach_cleaned(
        state.select(*kept).unionByName(metro.select(*kept)), "race", titles, lambda raw: {
            "offices": _by_year(lambda p: contest_office(raw, p.offices, F.col("kind"))),
            "district": contest_district(raw, F.col("kind"))}, facts={"kind": contest_kind})
    return rows.select(
        "election_date", "county", "district", "candidate", "votes", "offices", "parties",
        F.inline("variants")).withColumns({
            "office": F.try_element_at("offices", F.col("profile")),
            "party": F.try_element_at("parties", F.col("profile"))}).select("profile", *PRECINCT_COLUMNS)
