"""Laws of the drop stream and the keyed latest-count table."""

import datetime as dt
import os

import pytest

from canvass.operators.latest import latest_counts
from canvass.session import state_dir
from canvass.sources.tables import SCHEMAS
from canvass.streaming import drops
from canvass.streaming.latest_table import LATEST_COLUMNS, LatestCountTable

T0 = dt.datetime(2024, 11, 5, 20, 0)


def made_up_drops(spark):
    # Made-up cumulative counts: corrections, equal timestamps, repeats and null codes.
    rows = [
        ("20241105_AllStatePrecincts.csv", "Governor", "AA", "Ann", "P1", 1, 10, T0),
        ("20241105_AllStatePrecincts.csv", "Governor", "AA", "Ann", "P1", 1, 12, T0 + dt.timedelta(days=1)),
        ("20241105_AllStatePrecincts.csv", "Governor", "AA", "Ann", "P1", 1, 11, T0 + dt.timedelta(days=1)),
        ("20241105_AllStatePrecincts.csv", "Governor", "AA", "Ann", "P1", 1, 11, T0 + dt.timedelta(days=1)),
        ("20241105_AllStatePrecincts.csv", "Governor", "AA", "Bo", "P1", 1, 7, T0),
        ("20241105_AllStatePrecincts.csv", "Governor", "AA", "Bo", "P1", None, 3, T0),
        ("20241105_AllStatePrecincts.csv", "Governor", "AA", "Bo", "P1", None, 4, T0 + dt.timedelta(days=20)),
        ("20241105_AllStatePrecincts.csv", "Governor", "AA", "Bo", "Total", -1, 99, T0),
    ]
    return spark.createDataFrame(rows, SCHEMAS["state_precinct_returns"])


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merge_is_order_free_and_idempotent(spark, scratch_dir):
    df = made_up_drops(spark)
    want = latest_counts(df).select(*LATEST_COLUMNS)
    one = LatestCountTable(spark, f"{scratch_dir}/one", max_folders=2)
    for part in reversed(df.randomSplit([1.0, 1.0, 1.0], seed=3)):
        one.merge(part)
    assert same(one.read(), want)
    one.merge(df)
    assert same(one.read(), want)


def test_one_merge_for_each_day(spark, scratch_dir):
    df = made_up_drops(spark)
    daily = LatestCountTable(spark, f"{scratch_dir}/daily")
    assert daily.merge_in_order(df, df.received_at.cast("date")) == 3
    assert daily._newest()[0] == 3
    assert same(daily.read(), latest_counts(df).select(*LATEST_COLUMNS))


def test_stop_between_the_steps_of_a_merge(spark, scratch_dir, monkeypatch):
    df = made_up_drops(spark)
    table = LatestCountTable(spark, f"{scratch_dir}/table")
    table.merge(df.limit(2))
    before, files = table.read().collect(), {*os.listdir(f"{scratch_dir}/table/batches")}

    def stop(folders):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "_put_in_force", stop)
        table.merge(df)
    assert table.read().collect() == before
    table.merge(df)
    assert same(table.read(), latest_counts(df).select(*LATEST_COLUMNS))
    assert files < {*os.listdir(f"{scratch_dir}/table/batches")}


def test_stream_over_many_files_and_restart(spark, scratch_dir):
    df = made_up_drops(spark)
    base = f"{scratch_dir}/feed"
    folder = f"{base}/state_precinct_returns.parquet"
    df.repartition(4).write.parquet(folder)
    first = drops.stream_precinct_drops(spark, base, run_id="r1")
    assert same(first, latest_counts(df).select(*LATEST_COLUMNS))
    waiting = LatestCountTable(spark, f"{state_dir(spark, 'precinct_drops', 'r1')}/latest")
    assert waiting._newest()[0] == 1  # files that wait together are merged together
    again = drops.stream_precinct_drops(spark, base, run_id="r1")
    assert same(again, first)
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 4
