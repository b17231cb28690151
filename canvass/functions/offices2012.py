"""Offices, districts and candidate names of the 2012 county workbooks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.contests import contest_kind, contest_office
from canvass.functions.text import strip_ws

OFFICES_2012 = {
    "president": "U.S. President/Vice President", "us_senate": "U.S. Senator",
    "us_house": "U.S. Representative", "governor": "Governor",
    "lieutenant_governor": "Lieutenant Governor", "secretary": "Secretary of State",
    "treasurer": "State Treasurer", "auditor": "State Auditor", "attorney": "Attorney General",
    "lands": "Commissioner of Public Lands", "insurance": "Insurance Commissioner",
    "schools": "Superintendent of Public Instruction", "state_senate": "State Senator",
    "state_house": "State Representative Position {n}",
    "supreme_court": "Supreme Court Justice Position {n}", "initiative": "Initiative {n}",
    "referendum": "Referendum Measure {n}", "advisory_vote": "Advisory Vote {n}",
    "superior_court": "Superior Court Judge", "utility_commissioner": "PUD Commissioner {n}",
    "joint_resolution": "Advisory Vote: SJR {n}",
}

# Seats of candidates whose contest title names no position, by surname.
HOUSE_SEATS = {"Alexander": 1, "DeBolt": 1, "Fagan": 1, "Griffey": 1, "Haigh": 1, "Hartman": 1,
               "Hunt": 2, "MacEwen": 2, "Morgan": 2, "Orcutt": 2, "Reykdal": 1, "Ring-Erickson": 2,
               "Schmick": 2, "Wilcox": 2}
COURT_SEATS = {"Gonzalez": 8, "McCloud": 9, "Owens": 2, "Sanders": 2}

# Presidential tickets by the surname of the first candidate.
TICKETS = {
    "Anderson": "Ross C. (Rocky) Anderson / Luis J. Rodriguez", "Goode": "Virgil Goode / James N. Clymer",
    "Harris": "James Harris / Alyson Kennedy", "Johnson": "Gary Johnson / James P. Gray",
    "Lindsay": "Peta Lindsay / Yari Osorio", "Obama": "Barack Obama / Joe Biden",
    "Romney": "Mitt Romney / Paul Ryan", "Stein": "Jill Stein / Cheri Honkala",
}

# Spellings of names in lower case, and the right ones.
SPELLINGS = {"rob mckenna": "Rob McKenna", "randy dorn": "Randy I. Dorn", "jim mclntire": "Jim McIntire"}


def _by_surname(name: Column, values: dict[str, object]) -> Column:
    """Value of the first word of ``name`` that is one of the surnames, as text."""
    table = F.create_map(*[F.lit(str(x)) for pair in values.items() for x in pair])
    words = F.split(name, r"[\s,/]+")
    return F.try_element_at(table, F.get(F.array_intersect(words, F.map_keys(table)), F.lit(0)))


def classify_office_2012(title: Column, candidate: Column, kind: Column | None = None) -> Column:
    """Office of a contest title; a seat that the title lacks comes from the candidate's surname. ``kind`` is
    a column with the kind of each title, if it is known already."""
    kind = contest_kind(title) if kind is None else kind
    seat = F.when(kind == "state_house", _by_surname(candidate, HOUSE_SEATS)).when(
        kind == "supreme_court", _by_surname(candidate, COURT_SEATS))
    seatless = F.when(kind == "state_house", "State Representative").when(
        kind == "supreme_court", "Supreme Court Justice")
    named = contest_office(title, OFFICES_2012, kind)
    return F.when((named == strip_ws(title)) & seatless.isNotNull(),
                  F.concat_ws(" Position ", seatless, seat)).otherwise(named)


def select_district_2012(office: Column, cd: Column, ld: Column) -> Column:
    """Congressional district for U.S. Representative contests, legislative district for state
    legislators, else null (matching ignores case)."""
    text = F.coalesce(F.lower(office), F.lit(""))
    congress = text.contains("congress") | text.contains("u.s. representative")
    state = (text.contains("legislative") | text.contains("state senator")
             | text.contains("state representative"))
    return F.when(congress, cd).when(state, ld)


def canonical_candidate_2012(name: Column, office: Column) -> Column:
    """Name without leading dashes and bracketed party notes, spelled right; for President the whole
    ticket."""
    plain = F.regexp_replace(name, r"^[\s-]+|\s*\((Prefers|States)\b.*$", "")
    table = F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair])
    plain = F.coalesce(F.try_element_at(table, F.lower(strip_ws(plain))), strip_ws(plain))
    ticket = F.when(office == OFFICES_2012["president"], _by_surname(plain, TICKETS))
    return F.coalesce(ticket, plain)


def is_partisan_flag(text: Column) -> Column:
    """A text flag read as true only for the spellings of TRUE."""
    return F.coalesce(text.isin("TRUE", "True", "true", "T"), F.lit(False))


def strip_partisan_suffix(title: Column) -> Column:
    """Remove ``partisan office`` / ``nonpartisan office`` and the spaces before them."""
    return F.regexp_replace(title, " +(non)?partisan office", "")
