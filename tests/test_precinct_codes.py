"""Codes in precinct texts, and changes between boundary layers: hand-written cases."""
from canvass.plans.precinct_codes import with_precinct_codes

# rule, text, code
CASES = [
    ("leading_number", "012 Gorman Hill", "012"), ("leading_number", "Gorman Hill 12", "Gorman Hill 12"),
    ("leading_number", "12", "12"), ("leading_number", "12 ", "12 "), ("leading_number", "12 A\nB", "12"),
    ("four_digits", "0031 Zelenko", "0031"), ("four_digits", "031 Zelenko", "031 Zelenko"),
    ("four_digits", "00031 Zelenko", "00031 Zelenko"),
    ("before_dash", "12 - Gorman Hill", "12"), ("before_dash", "12 Gorman Hill", "12 Gorman Hill"),
    ("before_dash", "12 -", "12 -"),
    ("pct_number", "Pct 12", "12"), ("pct_number", "Pct 12 ", "Pct 12 "), ("pct_number", "pct 12", "pct 12"),
    ("last_two", "Gorman Hill 07", "07"), ("last_two", "Gorman Hill 7", "Gorman Hill 7"),
    ("last_two", "Gorman Hill 107", "Gorman Hill 107"), ("last_two", " 07", " 07"),
    ("last_three", "Gorman Hill 107", "100107"), ("last_three", "Gorman Hill", "100Gorman Hill"),
    ("no_zeros", "0012-Gorman", "12"), ("no_zeros", "0120 Gorman", "120"), ("no_zeros", "12 Gorman", "12 Gorman"),
    ("no_zeros", "001 Gorman", "001 Gorman"), ("no_zeros", "0012", "0012"),
    (None, "012 Gorman Hill", "012 Gorman Hill"), ("leading_number", None, None), ("last_three", None, None),
    (None, None, None), ("boundary_code", None, None), ("boundary_code", "Nowhere", None),
    ("boundary_code", " o'rourke  HILL ", "a1"),
]


def test_each_rule_reads_its_own_form(spark):
    rows = spark.createDataFrame([(i, "Adams", text, rule) for i, (rule, text, _) in enumerate(CASES)],
                                 "i int, county string, precinct string, code_rule string")
    boundaries = spark.createDataFrame([
        ("AD", "a1", "O'Rourke Hill"), ("BE", "b1", "O'Rourke Hill"), ("AD", "a2", None),
        ("AD", "t1", "Twin"), ("AD", "t2", "TWIN"), ("AD", "x", "012 Gorman Hill")],
        "county_code string, code string, name string")
    counties = spark.createDataFrame([("AD", "Adams"), ("BE", "Benton")], "county_code string, county_name string")
    got = with_precinct_codes(rows, boundaries, counties).orderBy("i").collect()
    assert [r.precinct_code for r in got] == [code for *_, code in CASES]
    twins = spark.createDataFrame([("Adams", "twin", "boundary_code")], "county string, precinct string, code_rule string")
    assert sorted(r.precinct_code for r in with_precinct_codes(twins, boundaries, counties).collect()) == ["t1", "t2"]
