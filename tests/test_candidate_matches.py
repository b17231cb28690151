"""Proposed matches of misspelt names against comparisons of all pairs."""

import os
import random

import pytest

from canvass.operators.similar_names import similar_pairs
from canvass.plans.audits import unmatched_candidates
from canvass.plans.candidate_matches import proposed_candidate_matches
from canvass.plans.exports import county_results
from tests.conftest import data_dir


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fold(name):
    return " ".join(name.lower().split())


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_no_similar_pair_is_missed(spark, edits):
    rng = random.Random(edits)
    names = ["", "a", "ab", "ñu", "ane lowe", "ann lowe", "anne lowé", "a" * 30, "a" * 33, "ab" * 15]
    for _ in range(150):
        name = list(rng.choice(names))
        for _ in range(rng.randint(1, 3)):
            at = rng.randint(0, len(name))
            name[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "x"])
        names.append("".join(name))
    left, right = names[::2], names[1::2]
    frames = [spark.createDataFrame([(i % 2, n) for i, n in enumerate(side)], "day int, name string")
              for side in (left, right)]
    got = {tuple(r) for r in similar_pairs(*frames, "name", ["day"], edits).collect()}
    assert got == {(i % 2, a, b, distance(a, b)) for i, a in enumerate(left) for j, b in enumerate(right)
                   if i % 2 == j % 2 and distance(a, b) <= edits}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_proposals_equal_a_comparison_of_all_candidates(spark, scale, scratch_dir):
    base, out = data_dir(scale), os.path.join(scratch_dir, "matches")
    county = {}
    for r in county_results(spark, base).select("election_date", "candidate", "office", "party").distinct().collect():
        county.setdefault(r.election_date, {}).setdefault(r.candidate, []).append((r.office, r.party))
    want, without = set(), set()
    for r in unmatched_candidates(spark, base).collect():
        found = [(r.election_date, r.office, r.candidate, match, d,
                  tuple(sorted({o for o, _ in told if o})), tuple(sorted({p for _, p in told if p})))
                 for match, told in county.get(r.election_date, {}).items()
                 if (d := distance(fold(r.candidate), fold(match))) <= 2]
        want.update(found)
        without.update([] if found else [tuple(r)])
    got = proposed_candidate_matches(spark, base, out).collect()
    assert sorted((*r[:5], tuple(r[5]), tuple(r[6])) for r in got) == sorted(want)
    assert {tuple(r) for r in spark.read.parquet(f"{out}/without_proposal").collect()} == without
