"""Names of offices, districts and parties by year: hand-written cases."""

import pytest
from pyspark.sql import functions as F

from canvass.functions.contests import contest_district, contest_office
from canvass.functions.profiles import PROFILES, profile_metro_party, profile_party


def col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


TITLES = ["Legislative District 3 - State Representative Pos. 1",
          "Legislative District No. 12 State Representative Position No. 2",
          "LEGISLATIVE DISTRICT 9 - STATE SENATOR", "Congressional District 10 - U.S. Representative",
          "United States U.S. Senator", "President/Vice President", "State Lt. Governor",
          "Washington State Governor", "Supreme Court Justice Position 4", "Advisory Vote No. 32",
          "Port of Glacier Commissioner District 2, Position 1", " Parks &amp; Roads "]
COMMON = ["State Senator", "U.S. Representative", "U.S. Senator"]
KEPT = ["Port of Glacier Commissioner District 2, Position 1", "Parks & Roads"]
OFFICES = {
    "2014": ["State Representative (Pos. 1)", "State Representative (Pos. 2)", *COMMON, *TITLES[5:10]],
    "2016": ["State Representative (Pos. 1)", "State Representative (Pos. 2)", *COMMON,
             "U.S. President/Vice President", "Lieutenant Governor", "Governor", *TITLES[8:10]],
    "2017": ["State Representative (Pos. 1)", "State Representative (Pos. 2)", *COMMON, *TITLES[5:10]],
    "2018": ["State Representative (Pos. 1)", "State Representative (Pos. 2)", *COMMON, *TITLES[5:8],
             "Supreme Court - Justice Position 4", TITLES[9]],
    "2019": ["State Representative Pos. 1", "State Representative Pos. 2", *COMMON, *TITLES[5:10]],
    "2020": ["State Representative Pos. 1", "State Representative Pos. 2", *COMMON,
             "President / Vice President", "Lt. Governor", "Governor",
             "State Supreme Court Justice Pos 4", "State Advisory Vote 32"],
}


@pytest.mark.parametrize("year", PROFILES)
def test_offices_of_each_year(spark, year):
    assert col(spark, TITLES, lambda c: contest_office(c, PROFILES[year].offices)) == [
        *OFFICES[year], *KEPT]


def test_districts(spark):
    assert col(spark, TITLES, contest_district) == ["3", "12", "9", "10", *[None] * 8]


def test_parties(spark):
    labels = ["(Prefers Democratic Party)", "DEMOCRATIC", "(Republican Party Nominees)", "Democrat",
              "(Prefers G.O.P. Party)", None]
    assert col(spark, labels, lambda c: profile_party(c, PROFILES["2014"])) == [
        "Democratic", "Democratic", "Republican", "Democratic", "GOP", None]
    codes = ["Dem", "NP", "GP", "Other", None]
    assert col(spark, codes, lambda c: profile_metro_party(c, PROFILES["2014"])) == [
        "Democratic", None, "Green", "Other", None]
    assert col(spark, codes, lambda c: profile_metro_party(c, PROFILES["2020"])) == [
        "Democratic", None, "GP", "Other", None]


def test_profile_differences(spark):
    from canvass.plans.profiles import profile_differences_frame
    rows = [
        ("20221108_AllCounties.csv", "Adams", "Congressional District 10", "(Prefers Democratic Party)",
         "Joe Biden and Kamala Harris", 5),
        ("20221108_AllCounties.csv", "Adams", "Congressional District 10", "(Prefers Democratic Party)",
         "Joe Biden and Kamala Harris", 5),
        ("20221108_AllCounties.csv", "Benton", "Advisory Vote No. 32", None, "Maintained", 7),
        ("20221108_AllCounties.csv", None, None, None, None, None),
        ("20221108_AllCounties.csv", "Clark", "Legislative District 3 - State Senator", "DEMOCRATIC",
         "WRITE-IN ", 1),
        ("20221108_AllCounties.csv", "Clark", "  ", "", "", 0),
    ]
    df = spark.createDataFrame(
        rows, "source_file string, county string, race string, party string, candidate string, "
              "votes long")
    got = profile_differences_frame(df, PROFILES["2014"], PROFILES["2020"]).collect()
    assert [(r.county, r.race, r.votes, r.first_office, r.second_office) for r in got] == [
        ("Benton", "Advisory Vote No. 32", 7, "Advisory Vote No. 32", "State Advisory Vote 32")]
    assert [(r.first_party, r.second_party) for r in got] == [(None, None)]
