"""Candidate texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.text import strip_ws

# Ballot-measure choices as they appear among candidates.
MEASURE_YES = ["Yes", "Approved"]
MEASURE_NO = ["No", "Rejected"]


def clean_candidate(name: Column) -> Column:
    """Decode ``&quot;``, turn the last `` and `` into `` / ``, recase ``WRITE-IN``, trim."""
    c = F.replace(name, F.lit("&quot;"), F.lit('"'))
    c = F.regexp_replace(c, r"(?s)^(.*) and ", "$1 / ")
    c = F.replace(c, F.lit("WRITE-IN"), F.lit("Write-in"))
    return strip_ws(c)


def is_counter(candidate: Column) -> Column:
    """Counter rows of precinct results: ``Registered Voters`` and ``Times ...`` rows."""
    return F.coalesce(
        (candidate == F.lit("Registered Voters")) | candidate.startswith("Times "), F.lit(False))


def is_write_in(text: Column) -> Column:
    return F.coalesce(F.lower(text).contains("write-in"), F.lit(False))
