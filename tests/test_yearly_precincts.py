"""Which precincts each year publishes, and under which codes: hand-written cases."""

from pyspark.sql import functions as F

from canvass.functions.profiles import PROFILES
from canvass.plans.profiles import metro_variants, state_variants, yearly_profile_precinct_results
from tests.conftest import data_dir

REGISTRY = [("AD", 1, "Elm"), ("AD", 2, "Oak"), ("AD", 2, "Oak Hill"), ("AD", 2, "Oak"), ("HB", 7, "Bay"),
            ("HB", 8, "Bay"), ("HB", 9, None), ("XX", 1, "Lost")]


def variants(rows):
    return {r.precinct: {year: sorted((v.precinct_code, v.precinct) for v in r.variants if v.profile == year)
                         for year in PROFILES} for r in rows.collect()}


def test_state_precincts(spark):
    registry = spark.createDataFrame(REGISTRY, "county_code string, precinct_code long, precinct_name string")
    rows = spark.createDataFrame(
        [("Adams", "AD", 1, "ELM", 5), ("Adams", "AD", 2, "OAK", 0), ("Adams", "AD", 3, "Fir", 5), (None, "XX", 1, "Lost", 5),
         ("Adams", "AD", 1, "Null", None)], "county string, county_code string, n long, precinct string, votes long")
    got = variants(state_variants(rows.withColumns({
        "_precinct_code": F.col("n"), "precinct_code": F.col("n").cast("string")}), registry))
    oak = [("2", "Oak"), ("2", "Oak Hill")]
    assert list(got["ELM"].values()) == [[("1", "Elm")]] * 3 + [[("ELM", "ELM")]] + [[("1", "ELM")]] * 2
    assert list(got["OAK"].values()) == [[], oak, oak, [("OAK", "OAK")], [("2", "OAK")], [("2", "OAK")]]
    assert list(got["Fir"].values()) == [[], [], [], [("Fir", "Fir")], [("3", "Fir")], [("3", "Fir")]]
    assert list(got["Lost"].values()) == [[], [], [], [("Lost", "Lost")], [("1", "Lost")], [("1", "Lost")]]
    assert list(got["Null"].values())[:2] == [[], [("1", "Elm")]]


def test_metro_precincts(spark):
    registry = spark.createDataFrame(REGISTRY, "county_code string, precinct_code long, precinct_name string")
    rows = spark.createDataFrame([("Bay",), ("Cove",), ("ELECTIONS OFFICE",)], "precinct string")
    got = variants(metro_variants(rows, registry))
    assert list(got["Bay"].values()) == [[("7", "Bay"), ("8", "Bay")]] * 4 + [[("Bay", "Bay")]] * 2
    assert list(got["Cove"].values()) == [[(None, "Cove")]] * 4 + [[("Cove", "Cove")]] * 2
    own = ("ELECTIONS OFFICE", ) * 2
    assert list(got["ELECTIONS OFFICE"].values()) == [[(None, own[0])]] * 3 + [[own]] * 3


def test_years_differ_in_rows_of_the_same_feeds(spark):
    counts = {r.profile: r["count"] for r in yearly_profile_precinct_results(
        spark, data_dir("sf0.001")).groupBy("profile").count().collect()}
    assert counts["2014"] < counts["2016"] == counts["2017"] < counts["2018"]
    # a metro name with two registered codes is there twice in 2018
    assert counts["2018"] >= counts["2019"] == counts["2020"]
