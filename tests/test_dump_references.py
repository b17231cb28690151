"""Loading the whole legacy dump and the references between its tables."""

import os

import pytest

from canvass.plans.dump_references import load_full_dump, reference_report


def test_dangling_references(spark):
    tables = {
        "candidate_dump": spark.createDataFrame(
            [(1, 1, 9, 5), (2, 1, 9, 6), (2, None, 1, 6)],
            "candidate_id long, party_id int, election_id int, office_id long"),
        "dump_votes": spark.createDataFrame([], "candidate_id long, county_id int"),
        "dump_parties": spark.createDataFrame([(1,), (1,)], "party_id int"),
        "dump_elections": spark.createDataFrame([(1,)], "election_id int"),
        "dump_counties": spark.createDataFrame([(1,)], "county_id int"),
        "offices": spark.createDataFrame([(None,)], "office_id long"),
    }
    got = {r.child: (r.parent, r.n_rows, r.n_dangling, r.n_values) for r in reference_report(tables).collect()}
    assert got == {
        "candidate_dump.party_id": ("dump_parties", 3, 1, 0), "candidate_dump.election_id": ("dump_elections", 3, 2, 1),
        "candidate_dump.office_id": ("offices", 3, 3, 2), "dump_votes.candidate_id": ("candidate_dump", 0, 0, 0),
        "dump_votes.county_id": ("dump_counties", 0, 0, 0)}
