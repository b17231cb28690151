"""Party labels to party names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.rules import rewrite_chain
from canvass.functions.text import strip_ws

# Export party profile: rewrites applied in order, each to the previous result.
_PREFERS = [(r"\(Prefers ([^)]*) Party\)", "$1")]
_NOMINEES = [(r"\(?([^()]*?) Party Nominees\)?", "$1")]
_UPPER_WORDS = [
    (r"\bDEMOCRATIC\b", "Democratic"),
    (r"\bREPUBLICAN\b", "Republican"),
    (r"\bINDEPENDENT\b", "Independent"),
]

# Short party codes of the metro feed and the names they stand for.
METRO_PARTY_CODES = {
    "Dem": "Democratic",
    "Rep": "Republican",
    "Lib": "Libertarian",
    "GP": "Green",
    "DPN": "Democratic",
    "RPN": "Republican",
    "NON": "Independent",
}


def clean_party(label: Column) -> Column:
    """Reduce a preference or nominee label to a bare party name; empty becomes null."""
    p = F.replace(label, F.lit("&#39;"), F.lit("'"))
    p = rewrite_chain(p, _PREFERS)
    p = F.when(p.rlike("States No.*Prefer"), F.lit("States No Party Preference")).otherwise(p)
    p = rewrite_chain(p, _NOMINEES + _UPPER_WORDS)
    p = strip_ws(p)
    return F.when(p != F.lit(""), p)


def decode_metro_party(code: Column) -> Column:
    """Metro party code to name: codes containing ``NP`` mean no party; known codes expand."""
    p = clean_party(code)
    mapping = F.create_map(*[F.lit(x) for kv in METRO_PARTY_CODES.items() for x in kv])
    return F.when(~p.contains("NP"), F.coalesce(F.try_element_at(mapping, p), p))


def party_or_null(label: Column) -> Column:
    """Notebook party cleaning: unwrap the label; no-party labels become null. No trimming."""
    p = F.regexp_replace(label, r"\(Prefers | Party\)| Party Nominees", "")
    p = F.replace(p, F.lit("&amp;"), F.lit("&"))
    p = F.replace(p, F.lit("Indep&#39;t"), F.lit("Independent"))
    return F.when(~p.rlike("No Party|None|Non.Partisan"), p)


def party_from_race(race: Column) -> Column:
    """Party of a presidential-primary title: the trimmed race without its
    ``Presidential Primary - `` prefix and a trailing `` Nominee`` (both matched ignoring case)."""
    t = strip_ws(race)
    t = F.regexp_replace(t, r"(?i)^Presidential Primary - ", "")
    return F.regexp_replace(t, r"(?i) Nominee\z", "")


def is_presidential_primary_race(race: Column) -> Column:
    return F.coalesce(strip_ws(race).rlike(r"(?i)^Presidential Primary - "), F.lit(False))
