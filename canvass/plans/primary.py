"""Presidential primary: county and precinct results with a fixed office and the party taken
from the race title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.candidates import clean_candidate
from canvass.functions.parties import is_presidential_primary_race, party_from_race
from canvass.plans.conversion import COUNTY_FILE_COLUMNS, PRECINCT_FILE_COLUMNS
from canvass.plans.exports import EXPORT_CTES, METRO_COUNTY, metro_rows, state_precinct_rows
from canvass.sources.sinks import write_results_csv
from canvass.sources.tables import Tables

PRIMARY_STAMP = "20240312"
PRIMARY_OFFICE = "US President"
COLUMNS = ["level", "county", "precinct_code", "precinct", "office", "district", "party",
           "candidate", "votes"]


def presidential_primary_results(spark: SparkSession, base_dir: str,
                                 stamp: str = PRIMARY_STAMP) -> DataFrame:
    t = Tables(spark, base_dir)

    def of_primary(df):
        return df.filter(F.col("source_file").startswith(stamp)
                         & is_presidential_primary_race(F.col("race")))

    fixed = {"office": F.lit(PRIMARY_OFFICE), "district": F.lit(None).cast("string"),
             "party": party_from_race(F.col("race"))}
    county = of_primary(t.county_returns).select(
        F.lit("county").alias("level"), "county",
        F.lit(None).cast("string").alias("precinct_code"),
        F.lit(None).cast("string").alias("precinct"),
        fixed["office"].alias("office"), fixed["district"].alias("district"),
        fixed["party"].alias("party"),
        clean_candidate(F.col("candidate")).alias("candidate"), "votes")
    state = state_precinct_rows(of_primary(t.state_precinct_returns), t.dump_counties,
                                keep_race=True)
    state = state.select(F.lit("precinct").alias("level"), "county", "precinct_code",
                         "precinct", fixed["office"].alias("office"),
                         fixed["district"].alias("district"), fixed["party"].alias("party"),
                         "candidate", "votes")
    metro = metro_rows(of_primary(t.metro_precinct_returns)).filter(
        ~F.coalesce(F.col("counter_type").startswith("Times ")
                    | F.col("counter_type").startswith("Registered "), F.lit(False)))
    metro = metro.select(F.lit("precinct").alias("level"), F.lit(METRO_COUNTY).alias("county"),
                         F.col("precinct").alias("precinct_code"), "precinct",
                         fixed["office"].alias("office"), fixed["district"].alias("district"),
                         fixed["party"].alias("party"), "candidate", "votes")
    return county.unionByName(state).unionByName(metro).select(*COLUMNS)


def publish_presidential_primary(spark: SparkSession, base_dir: str, out_dir: str,
                                 stamp: str = PRIMARY_STAMP) -> list[str]:
    """Write the county file and the precinct file of the primary as CSV; returns where they are."""
    results = presidential_primary_results(spark, base_dir, stamp)
    written = []
    for level, columns in (("county", COUNTY_FILE_COLUMNS), ("precinct", PRECINCT_FILE_COLUMNS)):
        written.append(f"{out_dir.rstrip('/')}/{stamp[:4]}/{stamp}__wa__primary__{level}.csv")
        write_results_csv(results.where(F.col("level") == level).select(*columns), written[-1])
    return written


# Reference SQL (DuckDB dialect); EXPORT_CTES defines the cleaning maps and result tables.
PRESIDENTIAL_PRIMARY_RESULTS_SQL = EXPORT_CTES + r""",
pp AS (SELECT race, regexp_replace(regexp_replace(regexp_replace(race, '^\s+|\s+$', '', 'g'),
                     '^Presidential Primary - ', '', 'i'), ' Nominee$', '', 'i') AS party
       FROM races WHERE regexp_matches(regexp_replace(race, '^\s+|\s+$', '', 'g'), '^Presidential Primary - ', 'i'))
SELECT 'county' AS level, r.county, NULL AS precinct_code, NULL AS precinct, 'US President' AS office,
       NULL AS district, pp.party, cm.candidate, r.votes
FROM county_returns r JOIN pp ON r.race = pp.race LEFT JOIN cand_map cm ON r.candidate = cm.candidate_raw
WHERE starts_with(r.source_file, '20240312')
UNION ALL
SELECT 'precinct', s.county, s.precinct_code, s.precinct, 'US President', NULL, pp.party, s.candidate, s.votes
FROM state_rows s JOIN pp ON s.race = pp.race WHERE s.election_date = DATE '2024-03-12'
UNION ALL
SELECT 'precinct', 'Harbor', m.precinct, m.precinct, 'US President', NULL, pp.party, m.candidate, m.votes
FROM metro_rows m JOIN pp ON m.race = pp.race
WHERE starts_with(m.source_file, '20240312')
  AND NOT COALESCE(starts_with(m.counter_type, 'Times ') OR starts_with(m.counter_type, 'Registered '), false)
"""
