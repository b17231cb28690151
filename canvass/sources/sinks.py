"""File sinks for standard result tables.

Results are written by Spark, one folder per election (``partitionBy``), with the CSV options
that make the files match the published format: quotes escaped by doubling, no trimming, empty
strings left empty, nulls as empty text (or ``NA`` for the notebook tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.elections import election_type_for_stamp

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def write_results_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      null_text: str = "", line_sep: str = "\n", mode: str = "overwrite",
                      presorted: bool = False) -> None:
    """Write ``df`` as CSV with a header; with ``partition_by`` every partition value gets its
    own folder. Rows are first rebalanced on the partition columns: a folder's rows go to one
    task (one file) unless they are too many for one, in which case adaptive execution splits
    them over several tasks. ``presorted`` input is already clustered and ordered, and is
    written as it is."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by and not presorted else df
    writer = writer_df.write.mode(mode).options(**CSV_OPTIONS).option("nullValue", null_text)
    writer = writer.option("lineSep", line_sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def with_output_file(df: DataFrame, feed: str) -> DataFrame:
    """Add ``year`` and ``dataset`` (the standard file name) from ``election_date``."""
    stamp = F.date_format(F.col("election_date"), "yyyyMMdd")
    return df.withColumns({
        "year": F.year("election_date"),
        "dataset": F.concat(stamp, F.lit("__wa__"), election_type_for_stamp(stamp),
                            F.lit(f"__{feed}.csv")),
    })


def write_per_election(df: DataFrame, root: str, feed: str, columns: list[str],
                       null_text: str = "", mode: str = "overwrite") -> None:
    """One CSV folder per election under ``root/year=YYYY/dataset=<file name>``."""
    out = with_output_file(df, feed).select("year", "dataset", *columns)
    write_results_csv(out, root, ["year", "dataset"], null_text=null_text, mode=mode)


def write_by_year(df: DataFrame, root: str, columns: list[str], null_text: str = "NA",
                  mode: str = "overwrite") -> None:
    """Notebook layout: files under a folder per election year."""
    out = df.withColumns({"year": F.year("election_date"),
                          "dataset": F.date_format("election_date", "yyyyMMdd")})
    write_results_csv(out.select("year", "dataset", *columns), root, ["year", "dataset"],
                      null_text=null_text, mode=mode)

