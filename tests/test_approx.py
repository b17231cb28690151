"""Approximate reports against brute-force answers on the irregular and the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from canvass.operators.latest import latest_counts, reporting_rows
from canvass.plans import precincts
from canvass.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_candidates_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = {r.county_code: r.n for r in Tables(spark, base).state_precinct_returns.groupBy(
        "county_code").agg(F.count_distinct("candidate").alias("n")).collect()}
    approx = {r.county_code: r.approx_candidates
              for r in precincts.approx_distinct_candidates_per_county(spark, base).collect()}
    assert set(approx) == set(exact)
    for code, n in exact.items():
        assert abs(approx[code] - n) <= 0.05 * n, code


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quantiles_are_group_values_near_their_rank(spark, scale):
    base = data_dir(scale)
    rows = reporting_rows(latest_counts(Tables(spark, base).state_precinct_returns))
    groups = {}
    for r in rows.select("source_file", "race", "votes").collect():
        groups.setdefault((r.source_file, r.race), []).append(r.votes)
    for r in precincts.approx_precinct_vote_quantiles(spark, base).collect():
        values = sorted(groups[(r.source_file, r.race)])
        assert r.n == len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = math.ceil(p * r.n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * r.n)
