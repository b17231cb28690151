"""References between the tables of the legacy dump."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.session import state_dir
from canvass.sources.office_dump import load_office_dump_frame
from canvass.sources.tables import Tables

# Column that refers to another table, that table, and its id.
REFERENCES = [
    ("candidate_dump", "party_id", "dump_parties", "party_id"),
    ("candidate_dump", "election_id", "dump_elections", "election_id"),
    ("candidate_dump", "office_id", "offices", "office_id"),
    ("dump_votes", "candidate_id", "candidate_dump", "candidate_id"),
    ("dump_votes", "county_id", "dump_counties", "county_id"),
]
TABLES = ("dump_counties", "dump_parties", "dump_elections", "candidate_dump", "dump_votes")


def reference_report(tables: dict[str, DataFrame]) -> DataFrame:
    """For each of :data:`REFERENCES`, the rows of the referring table, those whose value is no id of the
    other table (null is none), and how many values these have.

    Each table is read once for all of its references, and its rows are counted by value before
    they meet the ids."""
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame([(f"{child}.{column}", parent) for child, column, parent, _ in REFERENCES],
                                   "child string, parent string")
    values, ids = [], []
    for table in dict.fromkeys(child for child, *_ in REFERENCES):
        columns = [column for child, column, *_ in REFERENCES if child == table]
        values.append(tables[table].select(F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("child"), F.col(c).cast("long").alias("value"))
            for c in columns])).alias("r")).select("r.*"))
    for child, column, parent, key in REFERENCES:
        ids.append(tables[parent].select(F.lit(f"{child}.{column}").alias("child"),
                                         F.col(key).cast("long").alias("value")))
    counted = reduce(DataFrame.union, values).groupBy("child", "value").agg(F.count("*").alias("n"))
    known = reduce(DataFrame.union, ids).where("value is not null").distinct().withColumn("known", F.lit(True))
    dangling = F.col("known").isNull()
    report = counted.join(known, ["child", "value"], "left").groupBy("child").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(dangling, F.col("n"))).alias("n_dangling"),
        F.count(F.when(dangling, F.col("value"))).alias("n_values"))
    return listed.join(report, "child", "left").select("child", "parent", *[
        F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_dangling", "n_values")])


def load_full_dump(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every table of the dump, the offices included, as a typed table under ``out_dir`` (a new folder
    of the shared state if it isn't given), and report on the references between them.

    The office dump is also kept as it landed: one row for each line, bytes unchanged."""
    source = Tables(spark, base_dir)
    out_dir = (out_dir or state_dir(spark, "full-dump")).rstrip("/")
    frames = {name: getattr(source, name) for name in TABLES}
    frames["office_lines"] = source.office_dump_lines
    for name, frame in frames.items():
        frame.write.parquet(f"{out_dir}/{name}.parquet")
    load_office_dump_frame(spark.read.parquet(f"{out_dir}/office_lines.parquet")).write.parquet(
        f"{out_dir}/offices.parquet")
    return reference_report({name: spark.read.parquet(f"{out_dir}/{name}.parquet")
                             for name in (*TABLES, "offices")})


# Reference SQL (DuckDB dialect) over the raw tables, with the typed offices as a view ``offices``.
REFERENCE_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{child}.{column}' AS child, '{parent}' AS parent, count(*) AS n_rows,
       count(*) FILTER (WHERE p.id IS NULL) AS n_dangling,
       count(DISTINCT c.{column}) FILTER (WHERE p.id IS NULL) AS n_values
FROM {child} c LEFT JOIN (SELECT DISTINCT {key} AS id FROM {parent}) p ON c.{column} = p.id
""" for child, column, parent, key in REFERENCES)
