"""Clean each distinct raw text once and attach the result by a join.

Raw exports repeat a few hundred race titles, a few thousand candidate names and a handful of
party labels and file names over every row. Rather than evaluating a chain of regular
expressions on each of billions of rows, the distinct values are cleaned once (a partial
aggregate per task, so only distinct values are shuffled) and joined back. The dictionary is
written once, so that neither its size check nor the join reads the rows again. It is
broadcast when a bounded count proves it small; beyond the bound the join is a shuffle join,
which adaptive execution splits where a single text is very frequent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.lookups import DICTIONARY_LIMIT, written_lookup


def text_dictionary(values: DataFrame, build: Callable[[Column], dict[str, Column]],
                    max_entries: int = DICTIONARY_LIMIT,
                    facts: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """``(_raw, outputs...)`` for the distinct non-null values of the single column of
    ``values``; broadcast-hinted when it has at most ``max_entries`` rows. ``facts`` are columns of each
    text that are worked out first, for ``build`` to use as often as it likes."""
    raw = values.select(F.col(values.columns[0]).alias("_raw")).filter(
        F.col("_raw").isNotNull()).distinct()
    for name, rule in (facts or {}).items():
        raw = raw.withColumn(name, rule(F.col("_raw")))
    outputs = build(F.col("_raw"))
    return written_lookup(raw.select("_raw", *[c.alias(n) for n, c in outputs.items()]), max_entries)


def join_dictionary(df: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Left join of ``df[column]`` to a :func:`text_dictionary`; the raw key is dropped."""
    return df.join(table, df[column] == table["_raw"], "left").drop("_raw")


def attach_cleaned(df: DataFrame, column: str, values: DataFrame,
                   build: Callable[[Column], dict[str, Column]],
                   max_entries: int = DICTIONARY_LIMIT,
                   facts: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Add the columns of ``build(raw)`` for ``df[column]``, looked up in the dictionary of
    ``values``. ``build`` must map null to nulls; a null or unmatched text gets nulls."""
    return join_dictionary(df, column, text_dictionary(values, build, max_entries, facts))
