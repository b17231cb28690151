"""Election-night jobs over precinct drops.

``stream_precinct_drops`` reads the state precinct export as a file stream with a fixed schema,
keeps its progress in a checkpoint, and upserts each micro-batch into the keyed latest-count
table; a restart resumes from the checkpoint, and a replayed batch merges to the same table.
``running_contest_leaders`` runs the same stream and refreshes the leader board of the
elections each batch touched. ``upsert_latest_precinct_counts`` merges daily batches in date
order into the same kind of table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from canvass.functions.elections import utc_date
from canvass.operators.latest import reporting_rows
from canvass.plans.exports import (
    EXPORT_CTES, with_clean_candidate, with_clean_race, with_election_date)
from canvass.session import state_dir
from canvass.sources.tables import SCHEMAS, Tables, table_path
from canvass.streaming.latest_table import LATEST_COLUMNS, LatestCountTable, hadoop_path

LEADER_COLUMNS = ["election_date", "office", "district", "candidate", "votes"]
BATCH_BYTES = 1 << 30


def precinct_drop_stream(spark: SparkSession, base_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The state precinct export as a stream of file drops with the export's fixed schema. Drops that are
    waiting together are one batch of up to ``batch_bytes``, so that catching up takes few merges.

    Drops normally land as files in the export's folder; when the export is a single file, its
    folder is streamed with a filter on that file name."""
    path = table_path(base_dir, "state_precinct_returns")
    reader = (spark.readStream.schema(SCHEMAS["state_precinct_returns"])
              .option("maxBytesPerTrigger", batch_bytes))
    p, fs = hadoop_path(spark, path)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def run_drop_stream(spark: SparkSession, stream: DataFrame, checkpoint: str, on_batch) -> None:
    """Process everything available now, batch by batch, with progress in ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_precinct_drops(spark: SparkSession, base_dir: str, run_id: str | None = None
                          ) -> DataFrame:
    """Latest cumulative count per precinct, race and candidate after all drops arrived."""
    root = state_dir(spark, "precinct_drops", run_id)
    table = LatestCountTable(spark, f"{root}/latest")
    run_drop_stream(spark, precinct_drop_stream(spark, base_dir), f"{root}/checkpoint",
                    lambda batch, _id: table.merge(batch))
    return table.read()


def contest_leaders_from_latest(latest: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Leader(s) of every contest from latest counts: totals dropped, race and candidate
    cleaned, votes summed per candidate, the candidates at the contest maximum kept. ``texts`` are rows with
    all races and candidates, if they cost less to read than ``latest``."""
    texts = latest if texts is None else texts
    rows = reporting_rows(latest)
    rows = with_clean_race(with_election_date(rows), texts.select("race"))
    rows = with_clean_candidate(rows, texts.select("candidate")).select(
        "source_file", "election_date", "office", "district",
        F.col("candidate_clean").alias("candidate"), "votes")
    keys = ["source_file", "election_date", "office", "district"]
    sums = rows.groupBy(*keys, "candidate").agg(F.sum("votes").alias("votes"))
    best = sums.withColumn("_max", F.max("votes").over(Window.partitionBy(*keys)))
    return best.filter(F.col("votes") == F.col("_max")).drop("_max")


def running_contest_leaders(spark: SparkSession, base_dir: str, run_id: str | None = None
                            ) -> DataFrame:
    """Leader board kept current as drops stream in; the final board after all drops."""
    root = state_dir(spark, "contest_leaders", run_id)
    table = LatestCountTable(spark, f"{root}/latest")
    board = f"{root}/leaders"

    def on_batch(batch: DataFrame, _id: int) -> None:
        files = table.merge(batch)
        if not files:
            return
        leaders = contest_leaders_from_latest(table.read(files), table.gathered(files)).checkpoint()
        (leaders.hint("rebalance", "source_file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(board))

    run_drop_stream(spark, precinct_drop_stream(spark, base_dir), f"{root}/checkpoint",
                    on_batch)
    try:
        return spark.read.parquet(board).select(*LEADER_COLUMNS)
    except AnalysisException:
        return contest_leaders_from_latest(table.read()).select(*LEADER_COLUMNS)


def upsert_latest_precinct_counts(spark: SparkSession, base_dir: str,
                                  run_id: str | None = None) -> DataFrame:
    """Keyed latest-count table after merging the drops of each UTC day in date order."""
    table = LatestCountTable(spark, f"{state_dir(spark, 'daily_upsert', run_id)}/latest")
    returns = Tables(spark, base_dir).state_precinct_returns
    table.merge_in_order(returns, utc_date(F.col("received_at")))
    return table.read()


# Reference SQL (DuckDB dialect): the final state of the drop stream and of the leader board.
LATEST_PRECINCT_COUNTS_SQL = """
SELECT source_file, county_code, precinct_code, precinct_name, race, candidate, votes, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, county_code, precinct_code, precinct_name, race, candidate
                                   ORDER BY received_at DESC, votes DESC) AS rn
      FROM state_precinct_returns)
WHERE rn = 1
"""

RUNNING_CONTEST_LEADERS_SQL = EXPORT_CTES + """,
sums AS (SELECT election_date, office, district, candidate, CAST(SUM(votes) AS BIGINT) AS votes
         FROM state_rows GROUP BY ALL),
best AS (SELECT *, MAX(votes) OVER (PARTITION BY election_date, office, district) AS m FROM sums)
SELECT election_date, office, district, candidate, votes FROM best WHERE votes = m
"""
