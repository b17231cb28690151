"""Checks of standard files before they are published."""

import os

import pytest

from canvass.plans import publishing
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_checks_match_reference_sql_and_failing_rows_are_kept(spark, scale, scratch_dir):
    checks = publishing.published_file_checks(spark, data_dir(scale), os.path.join(scratch_dir, "work"))
    assert assert_same_rows(checks, data_dir(scale), publishing.PUBLISHED_FILE_CHECKS_SQL) > 0
    failed = spark.read.parquet(f"{scratch_dir}/work/failed").groupBy("election_date", "feed", "check").count()
    assert {tuple(r) for r in failed.collect()} == {
        tuple(r)[:4] for r in checks.collect() if r.n_failed}


def test_each_check(spark):
    def row(county="Adams", office="Governor", candidate="A", votes=1, party=None, precinct="Elm", day="2024-11-05"):
        return day, "precinct", county, "1", precinct, office, None, party, candidate, votes
    schema = "election_date string, feed string, county string, precinct_code string, precinct string, " \
        "office string, district string, party string, candidate string, votes long"
    rows = [row(), row(votes=2), row(votes=None), row(candidate="B"), row(county=None), row(candidate="C", votes=-1),
            row(candidate="D "), row(precinct="O&#39;Hara"), row(candidate="\nE", votes=None),
            row(day="2024-08-06", party="X"), row(day="2024-08-06", party="Y")]
    got = {(r.election_date, r.check): r.n_failed for r in publishing.check_files(
        spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("2024-11-05", "repeated_entry"): 3, ("2024-11-05", "missing_value"): 3, ("2024-11-05", "negative_votes"): 1,
        ("2024-11-05", "untidy_text"): 3, ("2024-08-06", "repeated_entry"): 0, ("2024-08-06", "missing_value"): 0,
        ("2024-08-06", "negative_votes"): 0, ("2024-08-06", "untidy_text"): 0}


def test_files_with_failures_are_not_published(spark, scratch_dir, monkeypatch):
    schema = "election_date date, feed string, county string, precinct_code string, precinct string, " \
        "office string, district string, party string, candidate string, votes long"
    rows = spark.createDataFrame([], schema).union(spark.sql("""
        select date'2024-11-05', 'county', 'Adams', null, null, 'Governor', null, null, 'A', 1L
        union all select date'2024-11-05', 'precinct', 'Adams', '1', 'Elm', 'Governor', null, null, 'A', -1L
        union all select date'2024-08-06', 'precinct', 'Adams', '1', 'Elm', 'Governor', null, null, 'A', 4L"""))
    monkeypatch.setattr(publishing, "standard_rows", lambda spark, base_dir: rows)
    held = publishing.publish_checked_files(spark, "", os.path.join(scratch_dir, "out"))
    assert [(str(r.election_date), r.feed) for r in held.collect()] == [("2024-11-05", "precinct")]
    published = spark.read.option("header", True).csv(f"{scratch_dir}/out/precinct")
    assert [(r.dataset, r.votes) for r in published.collect()] == [("20240806__wa__primary__precinct.csv", "4")]
    assert spark.read.option("header", True).csv(f"{scratch_dir}/out/county").count() == 1
    publishing.publish_checked_files(spark, "", os.path.join(scratch_dir, "all"), ("negative_votes",))
    assert spark.read.option("header", True).csv(f"{scratch_dir}/all/precinct").count() == 2


def test_repeated_rows_are_found_without_dealing_out_all_columns(spark):
    schema = "election_date string, feed string, county string, precinct_code string, precinct string, " \
        "office string, district string, party string, candidate string, votes long"
    rows = spark.createDataFrame([
        ("d", "precinct", "A", None, "x", "o", None, None, "c", 1), ("d", "precinct", "A", "x", None, "o", None, None, "c", 1),
        ("d", "precinct", "B", None, "x", "o", None, None, "c", 1), ("d", "precinct", "B", None, "x", "o", None, None, "c", 2)],
        schema)
    # the first two have equal fingerprints, but their texts are in different columns
    assert sorted((r.county, r.votes) for r in publishing.repeated_rows(rows).collect()) == [("B", 1), ("B", 2)]


def test_fingerprints_are_counted_by_tasks_that_grow_in_number_with_the_rows(spark, monkeypatch):
    lookups = []
    monkeypatch.setattr(publishing, "FINGERPRINTS_PER_TASK", 10)
    monkeypatch.setattr(publishing, "written_lookup", lambda table, most: lookups.append(table) or table)
    rows = spark.range(45).selectExpr("'d' as election_date", "'precinct' as feed", "'A' as county", *[
        f"cast(null as string) as {c}" for c in ("precinct_code", "precinct", "office", "district", "party")],
        "cast(id % 40 as string) as candidate", "id as votes")
    assert sorted(r.votes for r in publishing.repeated_rows(rows).collect()) == [0, 1, 2, 3, 4, 40, 41, 42, 43, 44]
    plan = lookups[0]._jdf.queryExecution().executedPlan().toString()
    counted, read = plan.split("Exchange hashpartitioning")
    assert read.startswith("(_print") and ", 5)" in read.splitlines()[0]
    assert "HashAggregate" in counted and "HashAggregate" not in read  # reading tasks don't hold fingerprints
