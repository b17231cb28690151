"""County results of all years."""

import os

import pytest

from canvass.plans.all_years import all_years_county_results
from canvass.plans.exports import COUNTY_COLUMNS, county_results
from canvass.plans.legacy import legacy_results
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_no_row_is_lost_or_added(spark, scale, scratch_dir):
    base, path = data_dir(scale), os.path.join(scratch_dir, "years")
    table = all_years_county_results(spark, base, path)
    export = county_results(spark, base)
    old = legacy_results(spark, base, 1800).where("reporting_level = 'county'")
    assert table.where("source = 'export'").select(*COUNTY_COLUMNS).exceptAll(export).isEmpty()
    assert table.count() == old.count() + export.count()
    assert table.where("source = 'dump'").selectExpr("county", "party", "candidate", "votes").exceptAll(
        old.selectExpr("jurisdiction", "partyname", "ballotname", "votes")).isEmpty()
    one = table.where("election_date = '2022-11-08'")
    assert len(one.inputFiles()) > 0 and "PartitionFilters: [isnotnull(election_date" in (
        one._jdf.queryExecution().toString())
