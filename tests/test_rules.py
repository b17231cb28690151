"""Hand-written cases for every cleaning rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canvass.functions.candidates import clean_candidate, is_counter
from canvass.functions.elections import (
    classify_election, dataset_name, election_type_id, export_feed, output_file,
    parse_election_date, utc_date, whole_days_between)
from canvass.functions.offices import clean_office, is_major_office, split_race_compact
from canvass.functions.parties import (
    clean_party, decode_metro_party, party_from_race, party_or_null)
from canvass.functions.text import fold_spaces, parse_count, parse_decimal_votes


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


OFFICE_CASES = [
    ("Congressional District 3 - U.S. Representative", "U.S. Representative", "3"),
    ("CONGRESSIONAL DISTRICT NO. 6 U.S. Representative  ", "U.S. Representative", "6"),
    ("Congressional District 10", "U.S. Representative", "10"),
    ("Legislative District 45 - State Representative Pos. 1", "State Representative Pos. 1", "45"),
    ("Legislative District No. 12 State Representative Position No. 2",
     "State Representative Pos. 2", "12"),
    ("LEGISLATIVE DISTRICT 9 - STATE SENATOR", "State Senator", "9"),
    ("State Lt. Governor", "Lt. Governor", None),
    ("Lieutenant Governor", "Lt. Governor", None),
    ("Washington State Governor", "Governor", None),
    ("President/Vice President", "President / Vice President", None),
    ("United States U.S. Senator", "U.S. Senator", None),
    ("SECRETARY OF STATE", "Secretary of State", None),
    ("Supreme Court Justice Position 4", "State Supreme Court Justice Pos 4", None),
    ("Advisory Vote No. 32", "State Advisory Vote 32", None),
    ("Port of Glacier Commissioner District 3, Position 2",
     "Port of Glacier Commissioner District 3, Position 2", None),
    ("  Parks &amp; Recreation District  ", "Parks & Recreation District", None),
]


def test_clean_office(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in OFFICE_CASES], "race string")
    office, district = clean_office(F.col("race"))
    got = {r.race: (r.o, r.d) for r in df.select("race", office.alias("o"),
                                                 district.alias("d")).collect()}
    for race, o, d in OFFICE_CASES:
        assert got[race] == (o, d), race


PARTY_CASES = [
    ("(Prefers Democratic Party)", "Democratic"),
    ("(Prefers Republican Party)", "Republican"),
    ("States No Party Preference", "States No Party Preference"),
    ("(States No Party Preference)", "States No Party Preference"),
    ("Democratic Party Nominees", "Democratic"),
    ("(Republican Party Nominees)", "Republican"),
    ("DEMOCRATIC", "Democratic"),
    ("INDEPENDENT REPUBLICAN", "Independent Republican"),
    ("DEMOCRATICS", "DEMOCRATICS"),
    ("(Prefers Indep&#39;t Party)", "Indep't"),
    ("   ", None),
    (None, None),
]


def test_clean_party(spark):
    got = apply(spark, clean_party, [p for p, _ in PARTY_CASES])
    assert got == [want for _, want in PARTY_CASES]


def test_decode_metro_party(spark):
    codes = ["Dem", "Rep", "Lib", "GP", "DPN", "RPN", "NON", "NP", "IND", "CRP", None]
    want = ["Democratic", "Republican", "Libertarian", "Green", "Democratic", "Republican",
            "Independent", None, "IND", "CRP", None]
    assert apply(spark, decode_metro_party, codes) == want


def test_party_or_null(spark):
    labels = ["(Prefers Democratic Party)", "Republican Party Nominees", "States No Party Preference",
              "None", "Non-Partisan", "Indep&#39;t", "Law &amp; Order", "O&#39;Brien Party Nominees"]
    want = ["Democratic", "Republican", None, None, None, "Independent", "Law & Order",
            "O&#39;Brien"]
    assert apply(spark, party_or_null, labels) == want


CANDIDATE_CASES = [
    ("Dana &quot;Orla&quot; Pendergast", 'Dana "Orla" Pendergast'),
    ("Joe Biden and Kamala Harris", "Joe Biden / Kamala Harris"),
    ("Ann and Bo and Cy", "Ann and Bo / Cy"),
    ("WRITE-IN", "Write-in"),
    ("  Quill Muñiz  ", "Quill Muñiz"),
    ("Anderson", "Anderson"),
    (None, None),
]


def test_clean_candidate(spark):
    got = apply(spark, clean_candidate, [c for c, _ in CANDIDATE_CASES])
    assert got == [want for _, want in CANDIDATE_CASES]


def test_split_race_compact(spark):
    races = ["Legislative District 5 State Representative Pos. 1",
             "Congressional District 7 - U.S. Representative", "United States U.S. Senator",
             "Washington State Governor", "Secretary of State",
             "Legislative District No. 36 State Representative Position No. 1"]
    df = spark.createDataFrame([(r,) for r in races], "race string")
    office, district = split_race_compact(F.col("race"))
    got = [(r.o, r.d) for r in df.select(office.alias("o"), district.alias("d")).collect()]
    assert got == [("State Representative", "5-1"), ("- U.S. Representative", "7"),
                   ("U.S. Senator", None), ("Governor", None), ("Secretary of State", None),
                   ("Legislative District No. 36 State Representative Position No. 1", "36-1")]


def test_major_office_and_counters(spark):
    assert apply(spark, is_major_office, ["US PRESIDENT", "Port Commissioner", None]) == [
        True, False, False]
    assert apply(spark, is_counter, ["Registered Voters", "Times Counted", "Timesheet", None]) == [
        True, True, False, False]


def test_counts(spark):
    assert apply(spark, parse_count, ["1,234", " 56 ", "-7", "*", "n/a", "", "12.0", None]) == [
        1234, 56, -7, None, None, None, None, None]
    assert apply(spark, parse_decimal_votes, ["12", "12.0", "12.5", " 3 ", "x", None]) == [
        12, 12, None, 3, None, None]
    assert apply(spark, fold_spaces, ["  Avery   CALLOWAY "]) == ["avery calloway"]


def test_election_dates_and_types(spark):
    assert apply(spark, parse_election_date, ["11/2/1904", "2/29/2000",
                                              "2006-11-08 00:00:00.000000"]) == [
        dt.date(1904, 11, 2), dt.date(2000, 2, 29), dt.date(2006, 11, 8)]
    assert apply(spark, election_type_id, ["1", "NULL", None, "3"]) == [1, 2, None, 3]
    rows = [(1, "x"), (2, "x"), (3, "x"), (None, "2003 Primary"), (None, "Special Election"),
            (None, "General")]
    df = spark.createDataFrame(rows, "t int, d string")
    etype, special = classify_election(F.col("t"), F.col("d"))
    got = [(r.e, r.s) for r in df.select(etype.alias("e"), special.alias("s")).collect()]
    assert got == [("general", False), ("primary", False), ("general", True),
                   ("primary", False), ("general", True), ("general", False)]
    name = dataset_name(F.lit(dt.date(2001, 9, 18)), F.lit(True), F.lit("general"))
    assert spark.range(1).select(name).first()[0] == "20010918__wa__special__general.csv"


def test_unparseable_date_fails(spark):
    df = spark.createDataFrame([("13/45/2001",)], "v string")
    with pytest.raises(Exception, match="unparseable election date"):
        df.select(parse_election_date(F.col("v"))).collect()


def test_export_files(spark):
    names = ["20221108_AllCounties.csv", "20230214_MetroPrecincts.csv"]
    assert apply(spark, output_file, names) == [
        "2022/20221108__wa__general__county.csv",
        "2023/20230214__wa__special__general__precinct.csv"]
    with pytest.raises(Exception, match="unlisted election"):
        apply(spark, output_file, ["20990101_AllCounties.csv"])
    with pytest.raises(Exception, match="unknown export feed"):
        apply(spark, export_feed, ["20221108_Other.csv"])


def test_utc_days(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 11, 5, 23, 59), dt.datetime(2024, 11, 8, 23, 58))],
                               "a timestamp, b timestamp")
    row = df.select(utc_date(F.col("a")), whole_days_between(F.col("a"), F.col("b"))).first()
    assert row[0] == dt.date(2024, 11, 5) and row[1] == 2


def test_presidential_party(spark):
    assert apply(spark, party_from_race, ["Presidential Primary - Democratic Party Nominee  ",
                                          "PRESIDENTIAL PRIMARY - REPUBLICAN PARTY NOMINEE"]) == [
        "Democratic Party", "REPUBLICAN PARTY"]
