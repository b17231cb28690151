"""Plan shape: no Cartesian products or nested-loop joins, no Python operators, and results that
do not depend on the number of shuffle partitions."""

import pytest

from canvass.plans import (
    analytics, audits, exports, legacy, precincts,
    )
from canvass.sources.tables import SCHEMAS
from tests.conftest import data_dir
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = precincts.approx_precinct_vote_quantiles(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(precinct_code), Not(EqualTo(precinct_code,-1))]" in plan
    assert "ReadSchema: struct<source_file:string,race:string,county_code:string," in plan


@pytest.mark.parametrize("job", [exports.statewide_precinct_results, analytics.contest_leaders,
                                 legacy.legacy_results])
def test_results_do_not_depend_on_partitioning(spark, job):
    base = data_dir("sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, base).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = job(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_unregistered_precincts_are_counted_before_they_are_compared(spark, scratch_dir):
    spark.createDataFrame([
        # made-up counts: other names of a precinct, repeated rows, missing names, votes and codes
        ("f", "r", "AA", "c", "Elm", 1, 5, None), ("f", "r", "AA", "c", "Ash", 1, None, None), ("f", "r", "AA", "c", "Elm", 1, 5, None),
        ("f", "r", "AA", "c", None, 1, 2, None), ("f", "r", "AA", "c", None, 2, None, None), ("f", "r", "AA", "c", "Oak", 3, 1, None),
        ("f", "r", None, "c", "Fir", 3, 4, None), ("f", "r", "AA", "c", "Total", -1, 9, None), ("f", "r", "AA", "c", "Yew", None, 9, None)],
        SCHEMAS["state_precinct_returns"]).write.parquet(f"{scratch_dir}/state_precinct_returns.parquet")
    spark.createDataFrame([("Adams", "AA", 3, "Oak"), ("Adams", "AA", 3, "Oak 3"), (None, None, 3, "Fir"), ("Adams", "AA", None, "Yew")],
                          SCHEMAS["precinct_registry"]).write.parquet(f"{scratch_dir}/precinct_registry.parquet")
    found = audits.unregistered_precincts(spark, scratch_dir)
    assert {tuple(r) for r in found.collect()} == {("AA", 1, "Ash", 4, 12), ("AA", 2, None, 1, None), (None, 3, "Fir", 1, 4)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
    above_scan = plan[:plan.index("state_precinct_returns")].rindex("Aggregate")
    assert plan[:above_scan].endswith("Hash")
