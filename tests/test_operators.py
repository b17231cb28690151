"""Sampling, graph components, lookups and sinks on made-up rows."""

import glob
import os
import random
import re

from pyspark.sql import functions as F

from canvass.operators import latest
from canvass.operators.graph import connected_components
from canvass.operators.latest import PRECINCT_KEY, reduce_by_key
from canvass.operators.sampling import sample_per_group
from canvass.plans.legacy import LEGACY_COLUMNS, write_legacy_files
from canvass.sources.sinks import write_results_csv


def test_sample_sizes_and_seed(spark):
    rows = [("A", i) for i in range(1, 101)] + [("B", i) for i in range(1, 4)] + [("C", 1)]
    df = spark.createDataFrame(rows, "g string, id long")
    s1 = sample_per_group(df, ["g"], ["id"], 0.02, seed=1)
    counts = {r.g: r["count"] for r in s1.groupBy("g").count().collect()}
    assert counts == {"A": 2, "B": 1, "C": 1}
    assert sorted(s1.collect()) == sorted(sample_per_group(df.repartition(5), ["g"], ["id"], 0.02,
                                                          seed=1).collect())
    picks = {tuple(sorted(sample_per_group(df, ["g"], ["id"], 0.3, seed=s).filter("g = 'A'")
                          .toPandas()["id"])) for s in range(5)}
    assert len(picks) > 1


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 90), rng.randint(1, 90)) for _ in range(60)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    want = {x: find(x) for x in parent if find(x) != x}
    got = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y")
    assert {r.node: r.component for r in got.collect()} == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(3000).selectExpr("(id * 7919) % 3001 AS x", "((id + 1) * 7919) % 3001 AS y")
    got = connected_components(chain, "x", "y")
    assert got.count() == 3000
    assert got.select("component").distinct().collect() == [(0,)]


def test_components_without_edges(spark):
    none = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "x long, y long")
    assert connected_components(none, "x", "y").isEmpty()


def test_csv_round_trip(spark, scratch_dir):
    # Made-up rows with quotes, commas, blanks and nulls.
    rows = [("2024", 'Dana "Orla" Pendergast', "A, B", None, 5), ("2024", " padded ", "", "x", None)]
    df = spark.createDataFrame(rows, "year string, candidate string, office string, party string, votes long")
    write_results_csv(df, f"{scratch_dir}/out", ["year"])
    back = spark.read.option("header", True).option("escape", '"').schema(
        "candidate string, office string, party string, votes long").csv(f"{scratch_dir}/out/year=2024")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [('Dana "Orla" Pendergast', "A, B", None, 5), (" padded ", None, "x", None)], key=str)


def test_legacy_files_crlf_order_and_empty(spark, scratch_dir):
    cols = LEGACY_COLUMNS
    base = ["d1.csv", 1, 7, "F", "L", "F L", "P", "p", "Gov", None, None]
    rows = [tuple(base + ["state", "Washington", 30]), tuple(base + ["county", "Alder", 10]),
            tuple(base + ["county", "Basalt", 20])]
    schema = ("dataset string, election_id int, candidate_id long, firstname string, lastname string, "
              "ballotname string, partyname string, partycode string, officename string, "
              "officeposition string, measuretext string, reporting_level string, "
              "jurisdiction string, votes long")
    results = spark.createDataFrame(rows, schema).select(*cols)
    manifest = spark.createDataFrame([("d1.csv", 3), ("d2.csv", 0)], "dataset string, row_count long")
    write_legacy_files(spark, results, manifest, f"{scratch_dir}/legacy")
    text = open(glob.glob(f"{scratch_dir}/legacy/dataset=d1.csv/*.csv")[0], newline="").read()
    lines = text.split("\r\n")
    assert lines[0].startswith("firstname,lastname") and "\n" not in text.replace("\r\n", "")
    assert [ln.split(",")[-3] for ln in lines[1:4]] == ["county", "county", "state"]
    empty = glob.glob(f"{scratch_dir}/legacy/dataset=d2.csv/*.csv")
    assert len(empty) == 1 and open(empty[0], newline="").read().count("\r\n") == 1


def test_notebook_files_by_year_with_na(spark, scratch_dir):
    from canvass.plans.notebook import write_notebook_files
    from tests.conftest import data_dir

    write_notebook_files(spark, data_dir("sf0.001"), f"{scratch_dir}/nb")
    years = sorted(os.listdir(f"{scratch_dir}/nb/county"))
    assert [y for y in years if y.startswith("year=")] == ["year=2022", "year=2023", "year=2024"]
    text = "".join(open(p).read() for p in glob.glob(f"{scratch_dir}/nb/county/year=*/dataset=*/*.csv"))
    assert ",NA," in text and text.startswith("county,office,district,party,candidate,votes")


def test_sample_matches_brute_force_smallest_keys(spark):
    from pyspark.sql import functions as F

    rows = [("A", i) for i in range(1, 3001)] + [("B", i) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "g string, id long")
    got = sample_per_group(df, ["g"], ["id"], 0.02, seed=9)
    keys = {(r.g, r.id): r.u for r in df.select(
        "g", "id", F.xxhash64(F.lit(9), "g", "id").alias("u")).collect()}
    want = set()
    for g, m in (("A", 3000), ("B", 39)):
        k = max(1, -(-m * 2 // 100))
        ordered = sorted(((u % 2 ** 64, i) for (gg, i), u in keys.items() if gg == g))
        want |= {(g, i) for _, i in ordered[:k]}
    assert {(r.g, r.id) for r in got.collect()} == want


def test_dimension_helpers(spark):
    import pytest

    from canvass.operators.lookups import (
        assert_unique_keys, merge_registries, patch_dimension)

    reg = spark.createDataFrame([("Pine", "PN", 1, "PINE 1"), ("Pine", "PN", 1, "PINE 1")],
                                "county string, county_code string, precinct_code long, "
                                "precinct_name string")
    patched = patch_dimension(reg, [("Pine", "PN", 2, "PINE 2")])
    other = spark.createDataFrame([("Pine", "PN", 2, "PINE 2")], reg.schema)
    assert merge_registries(patched, other).count() == 2
    assert_unique_keys(merge_registries(patched, other), ["county_code", "precinct_name"],
                       "precinct_code")
    clash = patch_dimension(reg, [("Pine", "PN", 3, "PINE 1")])
    with pytest.raises(ValueError):
        assert_unique_keys(clash, ["county_code", "precinct_name"], "precinct_code")


def test_numbered_texts_give_the_same_groups(spark):
    rows = spark.createDataFrame(
        [("f", "AA", 1, "P", "Governor", name, n) for name, n in [("Ann", 3), (None, 4), (None, 9), ("Ann", 5)]]
        + [("f", None, None, None, None, "Ann", 7)],
        "source_file string, county_code string, precinct_code long, precinct_name string, race string, "
        "candidate string, votes long")
    want = sorted(map(str, rows.groupBy(*PRECINCT_KEY).agg(F.max("votes").alias("v")).collect()))
    for limit in (0, 100):
        got = reduce_by_key(rows, PRECINCT_KEY, F.max("votes").alias("v"), max_entries=limit)
        assert sorted(map(str, got.collect())) == want and len(want) == 3


def precinct_counts(spark):
    return spark.sql("""select '20241105_AllStatePrecincts.csv' source_file, 'AD' county_code, id % 50 precinct_code,
        concat('P', id % 50) precinct_name, concat('Race ', id % 4) race, 'Ann' candidate, id votes,
        timestamp'2024-11-05 20:00:00' + make_interval(0, 0, 0, 0, 0, cast(id div 200 as int)) received_at from range(400)
        union all select '20241105_AllStatePrecincts.csv', 'AD', 0, 'P0', 'Race 0', 'Ann', 7, timestamp'2024-11-05 20:01:00'
        union all select '20241105_AllStatePrecincts.csv', 'AD', 1, 'P1', 'Race 1', 'Ann', null, timestamp'2024-11-05 21:00:00'
    """)


def test_tasks_of_latest_counts_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 10)
    counts = latest.latest_counts(precinct_counts(spark))
    assert counts.rdd.getNumPartitions() == 41
    got = {(r.precinct_code, r.race): r.votes for r in counts.collect()}
    assert len(got) == 100 and got[0, "Race 0"] == 300 and got[1, "Race 1"] is None and got[2, "Race 2"] == 302


def test_a_task_reduces_at_most_a_few_hundred_thousand_counts(spark):
    rows = precinct_counts(spark).where("votes < 200").crossJoin(spark.range(20_000)).withColumn(
        "precinct_code", F.col("precinct_code") + 50 * F.col("id"))
    plan = latest.latest_counts(rows)._jdf.queryExecution().executedPlan().toString()
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) >= rows.count() / 250_000


def test_large_registry_is_joined_without_moving_the_counts(spark):
    """Counts stay where they were reduced when they are joined by precinct."""
    counts = latest.latest_counts(precinct_counts(spark), together=["county_code", "precinct_code"])
    registry = spark.createDataFrame([("AD", 1)], "county_code string, precinct_code long").hint("merge")
    plan = counts.join(registry, ["county_code", "precinct_code"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_counts_dealt_out_by_file_move_once_and_never_share_a_task(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 50)
    rows = precinct_counts(spark)
    rows = rows.unionByName(rows.where("precinct_code < 9").withColumn("source_file", F.lit("20231107_AllStatePrecincts.csv")))
    counts = latest.latest_counts(rows, together=["county_code", "precinct_code"], file_by_file=True)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1 + 2  # two are broadcasts
    tasks = counts.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count_distinct("source_file").alias("files"), F.first("source_file").alias("file")).collect()
    assert {t.files for t in tasks} == {1} and len({t.task for t in tasks if t.file.startswith("2024")}) > 4
    want = latest.latest_counts(rows)
    assert counts.exceptAll(want).isEmpty() and want.exceptAll(counts).isEmpty()
    nothing = latest.latest_counts(rows.where("votes < -1"), file_by_file=True)
    assert nothing.isEmpty()
