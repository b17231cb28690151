"""2012 rules: hand-written cases."""

from pyspark.sql import functions as F

from canvass.functions.offices2012 import (
    canonical_candidate_2012, classify_office_2012, is_partisan_flag, select_district_2012,
    strip_partisan_suffix)
from canvass.plans.metro2012 import metro_2012_fields


def test_offices_and_seats_2012(spark):
    rows = [("STATE OF WASHINGTON Governor", "x", "Governor"),
            ("Lt. Governor", "x", "Lieutenant Governor"), ("Initiative Measure No. 502", "Yes", "Initiative 502"),
            ("Legislative District 9 State Representative Pos. 2", "x", "State Representative Position 2"),
            ("Legislative District 9 State Representative", "Susan Fagan", "State Representative Position 1"),
            ("Legislative District 9 State Representative", "Nobody", "State Representative"),
            ("Supreme Court Justice", "Steve Gonzalez", "Supreme Court Justice Position 8"),
            ("Superior Court Judge Position 3", "x", "Superior Court Judge"),
            ("Public Utility District Commissioner Pos. 2", "x", "PUD Commissioner 2"),
            ("Engrossed Senate Joint Resolution No. 8221", "Approved", "Advisory Vote: SJR 8221"),
            ("Coldwater County Council District 3", "x", "Coldwater County Council District 3")]
    df = spark.createDataFrame(rows, "t string, c string, want string")
    got = df.select(classify_office_2012(F.col("t"), F.col("c"))).collect()
    assert [r[0] for r in got] == [r[2] for r in rows]


def test_candidates_2012(spark):
    rows = [("- Tamsin Ashby", "Governor", "Tamsin Ashby"), ("-Ellis Marchetti", "Governor", "Ellis Marchetti"),
            ("Rob Mckenna (Prefers Republican Party)", "Governor", "Rob McKenna"),
            ("RANDY DORN", "Superintendent", "Randy I. Dorn"), ("Anne Ring-Erickson", "x", "Anne Ring-Erickson"),
            ("Barack Obama", "U.S. President/Vice President", "Barack Obama / Joe Biden"),
            ("Obama", "Mayor", "Obama"), (None, "Mayor", None)]
    df = spark.createDataFrame(rows, "c string, o string, want string")
    got = df.select(canonical_candidate_2012(F.col("c"), F.col("o"))).collect()
    assert [r[0] for r in got] == [r[2] for r in rows]


def test_district_and_flags(spark):
    rows = [("U.S. Representative", "1", "3", "1"), ("State Senator", "1", "3", "3"),
            ("Legislative District 3 State Representative Pos. 1", "1", "3", "3"),
            ("Governor", "1", "3", None), (None, "1", "3", None)]
    df = spark.createDataFrame(rows, "o string, cd string, ld string, want string")
    got = df.select(select_district_2012(F.col("o"), F.col("cd"), F.col("ld")))
    assert [r[0] for r in got.collect()] == [r[3] for r in rows]
    flags = spark.createDataFrame([("TRUE",), ("T",), ("1",), ("yes",), (None,)], "f string")
    assert [r[0] for r in flags.select(is_partisan_flag(F.col("f"))).collect()] == [
        True, True, False, False, False]
    titles = spark.createDataFrame([("Governor  partisan office",), ("Judge nonpartisan office",)], "t string")
    assert [r[0] for r in titles.select(strip_partisan_suffix(F.col("t"))).collect()] == [
        "Governor", "Judge"]


def test_stray_bytes_become_letters(spark):
    lines = spark.createDataFrame([
        ("f", 1, bytearray(b"header")), ("f", 2, bytearray("Pe\u00f1a\tR\t1\t2\tG\t\tNu".encode() + b"\xf1ez\t7\r")),
        ("f", 3, bytearray(b"cut\tshort"))], "file_name string, line_no long, line binary")
    got = metro_2012_fields(lines).orderBy("line_no").collect()
    assert [(r.precinct, r.party, r.candidate, r["count"], r.n_fields) for r in got] == [
        ("Pe\u00f1a", None, "Nu\u00f1ez", "7", 8), ("cut", None, None, None, 2)]
