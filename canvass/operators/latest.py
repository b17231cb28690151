"""Latest cumulative count per precinct, race and candidate.

Precinct exports are cumulative: a later row for the same key supersedes earlier ones, and late
corrections arrive weeks after election day. The latest count is the largest one at the last time, so
it is the same for any arrival order or repeated rows, and can be merged batch by batch.

Nearly every key has one row, but few combinations of file, race and candidate exist. So rows travel
with a number for these three texts, and what follows from the texts alone (names, dates, parties) is
worked out once for each number. Rows are dealt out by precinct before they are reduced, to as many
tasks as their count asks for: a task's memory doesn't grow with the table, and rows of a precinct,
which stand together in an export, compress well on their way. A task holds its rows in several hash
tables at once, up to 1 KB a row in all, so it gets ``ROWS_PER_TASK``. Rows dealt out to more than 200 tasks are
first held in memory by the tasks that read them; larger tables therefore fill tasks up to ``MOST_ROWS_PER_TASK``
before there are more than ``DIRECT_TASKS``.

:func:`pack_latest` packs a time and a count into one ``decimal(38,0)`` whose order is the pair's order
(``micros * 10^19 + votes + 5*10^18 + 1``; 0 stands for null votes), for reductions that need both ends.
Votes must then lie within +-5*10^18; rows without ``received_at`` carry no order and are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.lookups import DICTIONARY_LIMIT
from canvass.session import state_dir

PRECINCT_KEY = ["source_file", "county_code", "precinct_code", "precinct_name", "race", "candidate"]
ENTRY = ["source_file", "race", "candidate"]
ROWS_PER_TASK = 200_000
MOST_ROWS_PER_TASK = 500_000
DIRECT_TASKS = 190

_SHIFT = Decimal(10 ** 19)
_OFFSET = Decimal(5 * 10 ** 18 + 1)


def _dec(v) -> Column:
    return F.lit(v).cast("decimal(38,0)")


def pack_latest(received_at: Column, votes: Column) -> Column:
    """Order-preserving ``decimal(38,0)`` code of ``(received_at, votes)``."""
    micros = F.unix_micros(received_at).cast("decimal(38,0)")
    v = F.coalesce(votes.cast("decimal(38,0)") + _dec(_OFFSET), _dec(0))
    return (micros * _dec(_SHIFT) + v).cast("decimal(38,0)")


def unpack_latest(code: Column) -> tuple[Column, Column]:
    """``(received_at, votes)`` of a :func:`pack_latest` code."""
    micros = F.floor(code / _dec(_SHIFT)).cast("long")
    v = (code - micros.cast("decimal(38,0)") * _dec(_SHIFT)).cast("decimal(38,0)")
    votes = F.when(v != 0, (v - _dec(_OFFSET)).cast("long"))
    return F.timestamp_micros(micros), votes


def deal_and_reduce(returns: DataFrame, key: list[str], reduction: Callable[[DataFrame, list[str]], DataFrame],
                    max_entries: int = DICTIONARY_LIMIT,
                    describe: Callable[[DataFrame], DataFrame] | None = None,
                    together: list[str] | None = None, file_by_file: bool = False) -> DataFrame:
    """``reduction(returns, key)`` for keys that are nearly unique. The texts of ``ENTRY`` are numbered if they have at
    most ``max_entries`` combinations. ``describe`` adds columns (and rows, where there are several answers) that
    follow from these texts alone. Rows that agree in ``together`` (columns of the key; by default all but the texts)
    come to the same task, so a later join by these columns needn't move them again. With ``file_by_file`` a task gets
    rows of one source file only (if the texts are numbered), so results can be written by file as they are."""
    describe = describe or (lambda rows: rows)
    texts = [c for c in ENTRY if c in key]
    if not texts:
        return describe(reduction(returns, key))
    spark = returns.sparkSession
    folder = state_dir(spark, "entries")
    returns.groupBy(*texts).agg(F.count("*").alias("_rows")).withColumn(
        "_entry", F.monotonically_increasing_id()).write.parquet(folder)
    entries = spark.read.parquet(folder)
    n_entries, n_rows = entries.agg(F.count("*"), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    tasks = max(spark.sparkContext.defaultParallelism, min(n_rows // ROWS_PER_TASK + 1, DIRECT_TASKS),
                n_rows // MOST_ROWS_PER_TASK + 1)
    places = [c for c in key if c not in texts]
    if n_entries > max_entries:
        return describe(reduction(returns.repartition(tasks, *key), key))
    named = entries.select("_entry", *[F.col(c).alias(f"_{c}") for c in texts])
    by_place = together or places or ["_entry"]
    file_by_file = file_by_file and n_rows > 0
    if file_by_file:
        own_tasks, tasks = _tasks_of_files(entries, n_rows, tasks)
        named = named.withColumn("_tasks", own_tasks[F.coalesce("_source_file", F.lit(""))])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in texts])
    numbered = returns.join(F.broadcast(named), same).drop(*texts, *[f"_{c}" for c in texts])
    if file_by_file:
        task = F.col("_tasks.first") + F.pmod(F.hash(*by_place), F.col("_tasks.number"))
        dealt = numbered.withColumn("_task", task).drop("_tasks").repartitionById(tasks, "_task")
        reduced = reduction(dealt, [*places, "_entry", "_task"]).drop("_task")
    else:
        reduced = reduction(numbered.repartition(tasks, *by_place), [*places, "_entry"])
    return reduced.join(F.broadcast(describe(entries.drop("_rows"))), "_entry").drop("_entry")


def _tasks_of_files(entries: DataFrame, n_rows: int, tasks: int) -> tuple[Column, int]:
    """A map from each source file to its own tasks (the first one and their number), as many as its share of the rows
    asks for, and the number of all tasks."""
    files = entries.groupBy(F.coalesce("source_file", F.lit("")).alias("file")).agg(F.sum("_rows").alias("n")).collect()
    own_tasks, first = [], 0
    for file in files:
        number = -(-file["n"] * tasks // n_rows)
        own_tasks += [F.lit(file["file"]), F.struct(F.lit(first).alias("first"), F.lit(number).alias("number"))]
        first += number
    return F.create_map(*own_tasks), first


def reduce_by_key(returns: DataFrame, key: list[str], *results: Column,
                  max_entries: int = DICTIONARY_LIMIT) -> DataFrame:
    """``returns.groupBy(*key).agg(*results)`` for keys that are nearly unique."""
    reduced = deal_and_reduce(returns, key, lambda rows, by: rows.groupBy(*by).agg(*results), max_entries)
    return reduced.select(*key, *[c for c in reduced.columns if c not in key])


def _last(rows: DataFrame, key: list[str]) -> DataFrame:
    at_once = rows.groupBy(*key, "received_at").agg(F.max("votes").alias("votes"))
    return at_once.groupBy(*key).agg(
        F.max_by("votes", "received_at").alias("votes"), F.max("received_at").alias("received_at"))


def latest_counts(returns: DataFrame, key: list[str] = PRECINCT_KEY,
                  describe: Callable[[DataFrame], DataFrame] | None = None,
                  together: list[str] | None = None, file_by_file: bool = False) -> DataFrame:
    """One row per key (null codes group together): the greatest ``received_at`` and, among
    rows at that time, the largest ``votes``. ``describe``, ``together`` and
    ``file_by_file`` as in :func:`deal_and_reduce`."""
    latest = deal_and_reduce(returns.select(*key, "received_at", "votes"), key, _last, describe=describe,
                             together=together, file_by_file=file_by_file)
    first = [*key, "votes", "received_at"]
    return latest.select(*first, *[c for c in latest.columns if c not in first])


def reporting_rows(latest: DataFrame) -> DataFrame:
    """Drop county total rows (precinct code -1) and rows without a precinct code."""
    return latest.filter(F.col("precinct_code").isNotNull() & (F.col("precinct_code") != -1))
