"""Texts that differ by a few typing errors, found without comparing all pairs.

Two texts at most ``k`` single-character edits apart share a piece: cut one of them into ``k + 1`` pieces, and one
piece is in the other unchanged, at most ``k`` places away. Pieces are join keys, together with the length of
the text they come from, so a text looks up a fixed number of keys however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: str, i: int, pieces: int) -> tuple[str, str]:
    """SQL of the start and size of piece ``i`` of a text of ``length`` characters."""
    return f"({length} * {i} div {pieces})", f"({length} * {i + 1} div {pieces} - {length} * {i} div {pieces})"


def _own_keys(text: str, edits: int) -> Column:
    n = f"length({text})"
    keys = []
    for i in range(edits + 1):
        start, size = _piece(n, i, edits + 1)
        keys.append(f"struct({n} as n, {i} as i, substring({text}, cast({start} + 1 as int), cast({size} as int)) as piece)")
    return F.expr(f"array({', '.join(keys)})")


def _looked_up_keys(text: str, edits: int) -> Column:
    lengths = f"sequence(greatest(0, length({text}) - {edits}), length({text}) + {edits})"
    found = []
    for i in range(edits + 1):
        start, size = _piece("n", i, edits + 1)
        places = (f"filter(sequence({start} - {edits}, {start} + {edits}), "
                  f"p -> p >= 0 and p + {size} <= length({text}))")
        found.append(f"transform({places}, p -> struct(n as n, {i} as i, "
                     f"substring({text}, cast(p + 1 as int), cast({size} as int)) as piece))")
    return F.expr(f"array_distinct(flatten(transform({lengths}, n -> concat({', '.join(found)}))))")


def similar_pairs(left: DataFrame, right: DataFrame, text: str, within: list[str], edits: int = 2) -> DataFrame:
    """``(*within, left_text, right_text, distance)``: all pairs of distinct texts of the two tables, with equal
    values in ``within``, that are at most ``edits`` insertions, deletions or replacements apart."""
    a = left.select(*within, F.col(text).alias("left_text")).distinct().withColumn(
        "key", F.explode(_looked_up_keys("left_text", edits)))
    b = right.select(*within, F.col(text).alias("right_text")).distinct().withColumn(
        "key", F.explode(_own_keys("right_text", edits)))
    close = a.join(b, [*within, "key"]).select(*within, "left_text", "right_text", F.levenshtein(
        "left_text", "right_text", edits).alias("distance"))
    return close.where("distance >= 0").distinct()
