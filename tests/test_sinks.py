"""Partitioned CSV writes keep every row, give a small folder one file and spread a folder
that is too big for one task over several files."""

import glob
import os

from pyspark.sql import functions as F

from canvass.sources.sinks import write_results_csv


def test_hot_partition_is_split_and_whole(spark, scratch_dir):
    # Made-up rows: election "hot" holds most rows, the others a few each.
    hot = spark.range(200_000).select(F.lit("hot").alias("dataset"), F.col("id").alias("votes"))
    cold = spark.range(30).select(F.concat(F.lit("cold"), (F.col("id") % 3).cast("string")
                                           ).alias("dataset"), F.col("id").alias("votes"))
    df = hot.unionByName(cold)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "256k")
    try:
        write_results_csv(df, scratch_dir, ["dataset"])
    finally:
        spark.conf.set(key, before)
    files = {d: glob.glob(os.path.join(scratch_dir, f"dataset={d}", "*.csv"))
             for d in ["hot", "cold0", "cold1", "cold2"]}
    assert len(files["hot"]) > 1
    assert all(len(files[d]) == 1 for d in ["cold0", "cold1", "cold2"])
    back = spark.read.option("header", "true").csv(scratch_dir)
    assert back.count() == 200_030
    assert back.filter(F.col("dataset") == "hot").select(
        F.sum(F.col("votes").cast("long"))).first()[0] == sum(range(200_000))


def test_empty_election_leaves_results_of_its_dataset(spark, scratch_dir):
    from canvass.plans.legacy import LEGACY_COLUMNS, write_legacy_files

    values = {"dataset": "d1", "candidate_id": 1, "reporting_level": "county", "jurisdiction": "A"}
    template = ", ".join(f"'{values[c]}' AS {c}" if isinstance(values.get(c), str) else
                         f"{values.get(c, 'NULL')} AS {c}" if c in values else f"'x' AS {c}"
                         for c in LEGACY_COLUMNS)
    results = spark.sql(f"SELECT {template} FROM range(4)")
    manifest = spark.createDataFrame([("d1", 4), ("d1", 0), ("d2", 0)], "dataset string, row_count long")
    write_legacy_files(spark, results, manifest, f"{scratch_dir}/legacy")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/legacy/dataset=d1").count() == 4
    assert spark.read.option("header", True).csv(f"{scratch_dir}/legacy/dataset=d2").count() == 0
