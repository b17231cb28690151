"""What a contest title says: the kind of office, its district and its seat.

Titles come in many wordings, so a kind is recognised by fragments that any wording of it has, and
numbers by the word in front of them. How an office is then called is a matter of labels, which
differ from year to year and are plain data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.text import strip_ws

# Kinds of office and the fragments of their titles; one group of fragments must occur in full. Narrow
# kinds come before the wide ones that share their words.
KINDS: dict[str, tuple[tuple[str, ...], ...]] = {
    "president": (("president/", ), ("president &", ), ("president and", ), ("vice president", )),
    "lieutenant_governor": (("lt. gov", ), ("lieut", )),
    "governor": (("governor", ), ),
    "us_house": (("congress", ), ("u.s. rep", ), ("us rep", )),
    "state_house": (("legislative", " rep"), ("state rep", )),
    "state_senate": (("legislative", "senator"), ("state senator", )),
    "us_senate": (("senator", ), ),
    "lands": (("public lands", ), ),
    "insurance": (("insurance comm", ), ),
    "treasurer": (("state treasurer", ), ),
    "auditor": (("state auditor", ), ),
    "secretary": (("secretary of state", ), ),
    "attorney": (("attorney general", ), ),
    "schools": (("public instruction", ), ),
    "supreme_court": (("supreme court", ), ),
    "superior_court": (("superior court", ), ),
    "utility_commissioner": (("public util", ), ("pud ", )),
    "joint_resolution": (("joint resolution", ), ("sjr", )),
    "advisory_vote": (("advisory vote", ), ),
    "initiative": (("initiative", ), ),
    "referendum": (("referendum", ), ),
}
WITH_DISTRICT = ("us_house", "state_house", "state_senate")
WITH_SEAT = ("state_house", "supreme_court", "utility_commissioner")


def contest_kind(title: Column) -> Column:
    """Key of :data:`KINDS` for a title, or null for local and unknown contests."""
    text, kind = F.lower(title), None
    for name, groups in KINDS.items():
        matches = F.lit(False)
        for fragments in groups:
            full = F.lit(True)
            for fragment in fragments:
                full = full & F.contains(text, F.lit(fragment))
            matches = matches | full
        kind = F.when(matches, name) if kind is None else kind.when(matches, name)
    return kind


def _number_after(title: Column, word: str) -> Column:
    found = F.regexp_extract(F.lower(title), word + r"\D*(\d+)", 1)
    return F.when(found != "", found)


def contest_office(title: Column, labels: Mapping[str, str], kind: Column | None = None) -> Column:
    """Office name of a title by the label of its kind; ``{n}`` in a label is the seat or the number of
    the measure. Without a label, or without the number it needs, the trimmed title is kept.

    ``kind`` is a column that already holds :func:`contest_kind` of the title, so that titles are searched
    once for any number of names."""
    kind = contest_kind(title) if kind is None else kind
    number = F.when(kind.isin(*WITH_SEAT), _number_after(title, "pos")).otherwise(
        _number_after(title, ""))
    label = F.try_element_at(F.create_map(*[F.lit(x) for pair in labels.items() for x in pair]), kind)
    name = F.when(F.contains(label, F.lit("{n}")), F.replace(label, F.lit("{n}"), number)).otherwise(label)
    return F.coalesce(name, strip_ws(F.replace(title, F.lit("&amp;"), F.lit("&"))))


def contest_district(title: Column, kind: Column | None = None) -> Column:
    """District number of a congressional or legislative contest, else null."""
    kind = contest_kind(title) if kind is None else kind
    return F.when(kind.isin(*WITH_DISTRICT), _number_after(title, "district"))
