"""Small text helpers shared by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks, form feeds)."""
    return F.btrim(c, F.lit(" \t\n\r\x0b\x0c"))


def fold_spaces(c: Column) -> Column:
    """Lower-case, trim, and make every inner white-space run one space."""
    return F.regexp_replace(strip_ws(F.lower(c)), r"\s+", " ")


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def contains_ci(c: Column, needle: str) -> Column:
    """Case-insensitive substring test; null stays null."""
    return F.lower(c).contains(needle.lower())


def parse_count(text: Column) -> Column:
    """A count written as text: commas and surrounding white space removed, then parsed as a
    long; null unless the rest is an optional minus sign followed by digits."""
    cleaned = F.regexp_replace(strip_ws(text), ",", "")
    return F.when(cleaned.rlike(r"^-?[0-9]+$"), cleaned.try_cast("long"))


def parse_decimal_votes(text: Column) -> Column:
    """A sheet cell holding a number such as ``12`` or ``12.0``: a long when the value is
    whole, else null."""
    d = strip_ws(text).try_cast("double")
    return F.when(
        d.isNotNull() & ~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)),
        d.cast("long"),
    )
