"""Reports over the statewide precinct results against reference SQL."""

import pytest

from canvass.plans import analytics
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (analytics.contest_leaders, analytics.CONTEST_LEADERS_SQL),
    (analytics.county_party_share, analytics.COUNTY_PARTY_SHARE_SQL),
    (analytics.write_in_share, analytics.WRITE_IN_SHARE_SQL),
    (analytics.top_precincts_by_candidate, analytics.TOP_PRECINCTS_BY_CANDIDATE_SQL),
    (analytics.election_summary, analytics.ELECTION_SUMMARY_SQL),
    (analytics.measure_results, analytics.MEASURE_RESULTS_SQL),
    (analytics.precinct_swing, analytics.PRECINCT_SWING_SQL),
    (analytics.county_subtotals, analytics.COUNTY_SUBTOTALS_SQL),
    (analytics.precinct_vs_county_reconcile, analytics.PRECINCT_VS_COUNTY_RECONCILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), base, sql) >= 0
