"""Rule profiles as data.

A profile is an ordered list of :class:`Rule`. ``first_match`` turns it into one ``CASE WHEN``
chain (the first matching rule wins); ``rewrite_chain`` applies every rewrite in turn, each to
the previous result. Templates refer to regex groups as ``{1}``, ``{2}``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_GROUP = re.compile(r"\{(\d+)\}")


@dataclass(frozen=True)
class Rule:
    pattern: str
    office: str
    district: str | None = None


def render(template: str | None, text: Column, pattern: str) -> Column:
    """Build a template such as ``'State Senator {1}'`` from the groups of ``pattern``."""
    if template is None:
        return F.lit(None).cast("string")
    parts: list[Column] = []
    pos = 0
    for m in _GROUP.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.regexp_extract(text, pattern, int(m.group(1))))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def first_match(text: Column, rules: list[Rule], fallback_office: Column,
                fallback_district: Column | None = None) -> tuple[Column, Column]:
    """``(office, district)`` of the first rule whose pattern matches ``text``."""
    office = district = None
    for r in rules:
        cond = text.rlike(r.pattern)
        o = render(r.office, text, r.pattern)
        d = render(r.district, text, r.pattern)
        office = F.when(cond, o) if office is None else office.when(cond, o)
        district = F.when(cond, d) if district is None else district.when(cond, d)
    if fallback_district is None:
        fallback_district = F.lit(None).cast("string")
    return office.otherwise(fallback_office), district.otherwise(fallback_district)


def rewrite_chain(text: Column, rewrites: list[tuple[str, str]]) -> Column:
    """Apply ``regexp_replace`` for every ``(pattern, replacement)`` in order."""
    for pattern, replacement in rewrites:
        text = F.regexp_replace(text, pattern, replacement)
    return text
