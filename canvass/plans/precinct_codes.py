"""Precinct codes of the 2012 workbooks.

Counties write the code of a precinct into its text in their own ways. Each workbook row names the rule
of its county, so one scan serves all counties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.lookups import checked_broadcast
from canvass.plans.boundaries import precinct_match_key
from canvass.plans.workbooks import WORKBOOK_CTES
from canvass.sources.tables import Tables
from canvass.sources.workbooks import harmonize_layouts

# The form that a precinct's whole text has under each rule; the group is the code.
CODE_FORMS = {
    "leading_number": r"([0-9]+) .+",
    "four_digits": r"([0-9]{4}) .+",
    "before_dash": r"([0-9]+) -.+",
    "pct_number": r"Pct ([0-9]+)",
    "last_two": r".+ ([0-9]{2})",
    "last_three": r".+ ([0-9]{3})",
    "no_zeros": r"0+([1-9][0-9]+)[ -].+",
}
# Codes of these rules are completed by a fixed beginning, whether or not the text has the form.
CODE_PREFIXES = {"last_three": "100"}
BY_BOUNDARY = "boundary_code"


def code_from_text(precinct: Column, rule: Column) -> Column:
    """Code that ``rule`` reads from a precinct's text; a text of another form is the code itself."""
    found = None
    for name, form in CODE_FORMS.items():
        code = F.regexp_extract(precinct, rf"(?s)\A{form}\z", 1)
        code = F.concat(F.lit(CODE_PREFIXES.get(name, "")), F.when(code != "", code).otherwise(precinct))
        found = F.when(rule == name, code) if found is None else found.when(rule == name, code)
    return found.otherwise(precinct)


def with_precinct_codes(rows: DataFrame, boundaries: DataFrame, counties: DataFrame) -> DataFrame:
    """``rows(county, precinct, code_rule, ...)`` with ``precinct_code``.

    Under the rule ``boundary_code`` it is the code of each of ``boundaries(county_code, code, name)`` in the
    county whose name has the same match key: several give several rows, none gives no code."""
    named = boundaries.where("name is not null").join(checked_broadcast(counties.select(
        "county_code", F.col("county_name").alias("_county"))), "county_code").select(
        "_county", precinct_match_key(F.col("name")).alias("_key"), F.col("code").alias("_code"))
    by_name = F.col("code_rule") == BY_BOUNDARY
    # rows of other rules keep their own texts as keys, which match nothing, so that they stay spread out
    key = F.when(by_name, precinct_match_key(F.col("precinct"))).otherwise(
        F.concat(F.lit("\n"), "precinct"))
    joined = rows.withColumn("_own", key).join(
        checked_broadcast(named), (F.col("county") == F.col("_county")) & (F.col("_own") == F.col("_key")), "left")
    return joined.withColumn("precinct_code", F.when(by_name, F.col("_code")).otherwise(
        code_from_text(F.col("precinct"), F.col("code_rule")))).drop("_own", "_county", "_key", "_code")


def workbook_precinct_code_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precinct code of every 2012 workbook result by the rule of its county."""
    t = Tables(spark, base_dir)
    rows = harmonize_layouts(t.coded_workbook_rows, keep=("code_rule",))
    return with_precinct_codes(rows, t.prior_boundary_vintage, t.dump_counties).select(
        "file_name", "src_row", "county", "precinct", "precinct_code")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
WORKBOOK_PRECINCT_CODE_RULES_SQL = WORKBOOK_CTES.replace("FROM workbook_rows", "FROM coded_workbook_rows") + r""",
ruled AS (SELECT r.*, c.code_rule FROM results r JOIN coded_workbook_rows c USING (file_name, src_row)),
forms(code_rule, form, start) AS (VALUES
  ('leading_number', '^([0-9]+) .+$', ''), ('four_digits', '^([0-9]{4}) .+$', ''),
  ('before_dash', '^([0-9]+) -.+$', ''), ('pct_number', '^Pct ([0-9]+)$', ''),
  ('last_two', '^.+ ([0-9]{2})$', ''), ('last_three', '^.+ ([0-9]{3})$', '100'),
  ('no_zeros', '^0+([1-9][0-9]+)[ -].+$', ''))
SELECT r.file_name, r.src_row, r.county, r.precinct,
       COALESCE(f.start, '') || COALESCE(NULLIF(regexp_extract(r.precinct, f.form, 1), ''), r.precinct) AS precinct_code
FROM ruled r LEFT JOIN forms f USING (code_rule) WHERE r.code_rule IS DISTINCT FROM 'boundary_code'
UNION ALL
SELECT r.file_name, r.src_row, r.county, r.precinct, b.code
FROM ruled r LEFT JOIN dump_counties k ON k.county_name = r.county
LEFT JOIN prior_boundary_vintage b ON b.county_code = k.county_code
  AND trim(regexp_replace(regexp_replace(upper(r.precinct), '[^\pL\p{Nd} ]', '', 'g'), ' +', ' ', 'g'))
    = trim(regexp_replace(regexp_replace(upper(b.name), '[^\pL\p{Nd} ]', '', 'g'), ' +', ' ', 'g'))
WHERE r.code_rule = 'boundary_code'
"""
