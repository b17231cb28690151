"""Legacy dump jobs against reference SQL on the small and the irregular tables."""

import pytest

from canvass.plans import legacy
from canvass.sources import dump
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (legacy.election_calendar, legacy.ELECTION_CALENDAR_SQL),
    (legacy.elections_since, legacy.ELECTIONS_SINCE_SQL),
    (legacy.contest_totals, legacy.CONTEST_TOTALS_SQL),
    (legacy.vote_share, legacy.VOTE_SHARE_SQL),
    (legacy.county_party_votes, legacy.COUNTY_PARTY_VOTES_SQL),
    (legacy.reconcile_candidate_totals, legacy.RECONCILE_CANDIDATE_TOTALS_SQL),
    (legacy.repeat_candidates, legacy.REPEAT_CANDIDATES_SQL),
    (legacy.load_office_dump, legacy.LOAD_OFFICE_DUMP_SQL),
    (legacy.legacy_results, legacy.LEGACY_RESULTS_SQL),
    (legacy.legacy_election_files, legacy.LEGACY_ELECTION_FILES_SQL),
    (legacy.legacy_contest_winners, legacy.LEGACY_CONTEST_WINNERS_SQL),
    (dump.quarantine_malformed_candidates, dump.QUARANTINE_MALFORMED_CANDIDATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), base, sql) >= 0
