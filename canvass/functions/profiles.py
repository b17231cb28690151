"""How each year's published results name offices and parties.

All years read titles and party texts the same way; a profile only holds the names of its year.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.parties import clean_party

_COMMON = {"us_house": "U.S. Representative", "us_senate": "U.S. Senator",
           "state_senate": "State Senator"}
_BRACKETED = _COMMON | {"state_house": "State Representative (Pos. {n})"}
_PRESIDENTIAL = _BRACKETED | {"president": "U.S. President/Vice President",
                              "lieutenant_governor": "Lieutenant Governor", "governor": "Governor"}

# Names that stand for the same party in the exports.
_SAME_PARTY = {
    "Democrat": "Democratic", "DEM": "Democratic", "Independent Dem": "Independent Democrat",
    "Independent Rep": "Independent Republican", "G.O.P.": "GOP", "GOP/Independent": "Independent GOP",
    "Nonpartisan": "Non Partisan",
}

# Party codes of the metro feed that every year uses, and those of 2014 and 2016.
_CODES = {"Dem": "Democratic", "Rep": "Republican", "Lib": "Libertarian"}
_MORE_CODES = _CODES | {
    "GP": "Green", "CPN": "Constitution", "DPN": "Democratic", "GPN": "Green", "LPN": "Libertarian",
    "RPN": "Republican", "SPN": "Socialism & Liberation", "SWN": "Socialist Workers",
    "DFW": "Democratic / Working Family", "NOP": "States No Party Preference", "PAR": "Non-Partisan",
    "ID": "Independent Democrat",
}


@dataclass(frozen=True)
class YearProfile:
    """Names of a year, and which precinct rows it publishes under which codes.

    ``registered_only``: state precincts must be in the registry and in a known county, and are called as
    there. ``zero_votes``: rows without votes are kept. ``name_as_code``: state precincts carry their name as
    code. ``metro_registry_codes``: metro precincts get the registry's code of their name."""

    offices: dict[str, str]
    metro_codes: dict[str, str] = field(default_factory=lambda: _CODES)
    parties: dict[str, str] = field(default_factory=lambda: _SAME_PARTY)
    registered_only: bool = False
    zero_votes: bool = True
    name_as_code: bool = False
    metro_registry_codes: bool = False
    # metro precincts that are their own code where the registry has none
    metro_own_codes: tuple[str, ...] = ()


_REGISTERED = {"registered_only": True, "metro_registry_codes": True}

PROFILES = {
    "2014": YearProfile(_BRACKETED, _MORE_CODES, zero_votes=False, **_REGISTERED),
    "2016": YearProfile(_PRESIDENTIAL, _MORE_CODES, **_REGISTERED),
    "2017": YearProfile(_BRACKETED, _MORE_CODES, **_REGISTERED),
    "2018": YearProfile(_BRACKETED | {"supreme_court": "Supreme Court - Justice Position {n}"}, name_as_code=True,
                        metro_registry_codes=True, metro_own_codes=("ELECTIONS OFFICE", )),
    "2019": YearProfile(_COMMON | {"state_house": "State Representative Pos. {n}"}, parties={}),
    "2020": YearProfile(_COMMON | {
        "state_house": "State Representative Pos. {n}", "president": "President / Vice President",
        "lieutenant_governor": "Lt. Governor", "governor": "Governor",
        "lands": "Commissioner of Public Lands", "insurance": "Insurance Commissioner",
        "treasurer": "State Treasurer", "auditor": "State Auditor", "secretary": "Secretary of State",
        "attorney": "Attorney General", "schools": "Superintendent of Public Instruction",
        "supreme_court": "State Supreme Court Justice Pos {n}",
        "advisory_vote": "State Advisory Vote {n}", "referendum": "Referendum Measure {n}"}, parties={}),
}


def renamed(value: Column, names: dict[str, str]) -> Column:
    """``value`` by its entry in ``names``, or unchanged."""
    if not names:
        return value
    table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.coalesce(F.try_element_at(table, value), value)


def profile_party(label: Column, profile: YearProfile) -> Column:
    return renamed(clean_party(label), profile.parties)


def profile_metro_party(code: Column, profile: YearProfile) -> Column:
    """Party name of a metro code; codes for no party (containing ``NP``) become null."""
    return F.when(~code.contains("NP"), profile_party(renamed(code, profile.metro_codes), profile))
