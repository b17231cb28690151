"""Race titles to office names and districts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.rules import Rule, first_match
from canvass.functions.text import strip_ws

_LEG = r"(?i)^Legislative District\s+(?:No\.\s*)?([0-9]+)"

# Export-era office profile: ordered rules, first match wins, matching ignores case.
EXPORT_OFFICE_RULES = [
    Rule(r"(?i)^Congressional District\s+(?:No\.\s*)?([0-9]+)", "U.S. Representative", "{1}"),
    Rule(_LEG + r".*Representative.*Pos(?:ition)?(?: No)?\.? ([0-9]+)",
         "State Representative Pos. {2}", "{1}"),
    Rule(_LEG + r".*Senator", "State Senator", "{1}"),
    Rule(r"(?i)Lt\. Governor|Lieutenant Governor", "Lt. Governor"),
    Rule(r"(?i)Governor", "Governor"),
    Rule(r"(?i)President.*Vice President", "President / Vice President"),
    Rule(r"(?i)Senator", "U.S. Senator"),
    Rule(r"(?i)Secretary of State", "Secretary of State"),
    Rule(r"(?i)Attorney General", "Attorney General"),
    Rule(r"(?i)Commissioner of Public Lands", "Commissioner of Public Lands"),
    Rule(r"(?i)State Treasurer", "State Treasurer"),
    Rule(r"(?i)State Auditor", "State Auditor"),
    Rule(r"(?i)Supreme Court.*Pos.*?([0-9]+)", "State Supreme Court Justice Pos {1}"),
    Rule(r"(?i)Advisory Vote.*?([0-9]+)", "State Advisory Vote {1}"),
]

# Federal and state offices kept by the notebook conversion (matched ignoring case).
MAJOR_OFFICE_WORDS = [
    "President", "Senator", "Representative", "Governor", "Secretary of State",
    "State Treasurer", "State Auditor", "Attorney General", "Commissioner of Public Lands",
    "Superintendent of Public Instruction", "Insurance Commissioner",
]


def clean_office(race: Column, rules: list[Rule] = EXPORT_OFFICE_RULES,
                 trimmed: bool = False) -> tuple[Column, Column]:
    """``(office, district)`` of a raw race title; unmatched titles are kept, trimmed, with
    ``&amp;`` decoded. Pass ``trimmed=True`` when ``race`` is already trimmed."""
    t = race if trimmed else strip_ws(race)
    return first_match(t, rules, F.replace(t, F.lit("&amp;"), F.lit("&")))


def with_office(df: DataFrame, race_col: str = "race",
                rules: list[Rule] = EXPORT_OFFICE_RULES) -> DataFrame:
    """Add ``office`` and ``district`` for ``race_col``. The trimmed title is projected once
    before the rule chain, so the trim is not repeated for every rule."""
    staged = df.withColumn("_race_t", strip_ws(F.col(race_col)))
    office, district = clean_office(F.col("_race_t"), rules, trimmed=True)
    return staged.withColumns({"office": office, "district": district}).drop("_race_t")


def is_major_office(race: Column) -> Column:
    pattern = "(?i)" + "|".join(w.replace(".", r"\.") for w in MAJOR_OFFICE_WORDS)
    return F.coalesce(race.rlike(pattern), F.lit(False))


_COMPACT_OFFICE = r"^.*District [0-9]+ ([^0-9]+?)(?: Pos. [0-9]+)?\z"


def split_race_compact(race: Column) -> tuple[Column, Column]:
    """Notebook race parsing: ``(office, district)``.

    The district joins every digit run with ``-`` (district 5, seat 1 gives ``5-1``). The office
    is the text after the last ``District N`` without a trailing seat, with ``United States``
    shortened and ``Washington State`` removed.
    """
    dashed = F.regexp_replace(race, "[^0-9]+", "-")
    dashed = F.regexp_replace(F.regexp_replace(dashed, "^-", ""), "-\\z", "")
    district = F.when(dashed != F.lit(""), dashed)
    office = F.when(race.rlike(_COMPACT_OFFICE), F.regexp_extract(race, _COMPACT_OFFICE, 1)
                    ).otherwise(race)
    office = F.regexp_replace(office, r"United States( U\.S\.)?", "U.S.")
    office = F.replace(office, F.lit("Washington State "), F.lit(""))
    return office, district
