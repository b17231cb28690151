"""Election dates, types and dataset names, for the legacy dump and for the export files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Election type of every export-era election, keyed by its date stamp (YYYYMMDD).
EXPORT_ELECTION_TYPES = {
    "20220802": "primary",
    "20221108": "general",
    "20230214": "special__general",
    "20230801": "primary",
    "20231107": "general",
    "20240312": "primary",
    "20240806": "primary",
    "20241105": "general",
}

# File-name suffix of each export feed.
FEED_SUFFIXES = {
    "_AllCounties.csv": "county",
    "_AllStatePrecincts.csv": "state_precinct",
    "_MetroPrecincts.csv": "metro",
}


def parse_election_date(text: Column, fail: bool = True) -> Column:
    """``M/D/YYYY`` (unpadded allowed), else ``YYYY-MM-DD HH:MM:SS.ffffff`` cut to its date.

    With ``fail`` the expression raises on text that matches neither, which aborts the job.
    """
    slash = F.try_to_date(text, "M/d/yyyy")
    stamp = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")))
    parsed = F.coalesce(slash, stamp)
    if not fail:
        return parsed
    return F.when(parsed.isNotNull() | text.isNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable election date: "), text)))


def election_type_id(raw: Column) -> Column:
    """The dump's type id: the text ``NULL`` stands for 2 (primary); null means unknown."""
    return F.when(raw == F.lit("NULL"), F.lit(2)).otherwise(raw.try_cast("int"))


def classify_election(type_id: Column, description: Column) -> tuple[Column, Column]:
    """``(election_type, special)`` of a dump election.

    Types 1 and 3 are general elections and 2 is a primary. Without a type the description
    decides; ``special`` is true for type 3 or a description that says Special.
    """
    desc_primary = F.coalesce(description.contains("Primary"), F.lit(False))
    etype = (
        F.when(type_id.isin(1, 3), F.lit("general"))
        .when(type_id == 2, F.lit("primary"))
        .when(type_id.isNull() & desc_primary, F.lit("primary"))
        .when(type_id.isNull(), F.lit("general"))
    )
    special = F.coalesce(type_id == 3, F.lit(False)) | F.coalesce(
        description.contains("Special"), F.lit(False))
    return etype, special


def dataset_name(date: Column, special: Column, election_type: Column) -> Column:
    """``YYYYMMDD__wa__[special__]<type>.csv``."""
    return F.concat(
        F.date_format(date, "yyyyMMdd"), F.lit("__wa__"),
        F.when(special, F.lit("special__")).otherwise(F.lit("")),
        election_type, F.lit(".csv"),
    )


def export_stamp(source_file: Column) -> Column:
    """Leading eight digits of an export file name."""
    return F.regexp_extract(source_file, r"^([0-9]{8})", 1)


def export_election_date(source_file: Column) -> Column:
    return F.try_to_date(export_stamp(source_file), "yyyyMMdd")


def export_feed(source_file: Column, fail: bool = True) -> Column:
    expr = None
    for suffix, feed in FEED_SUFFIXES.items():
        cond = source_file.endswith(suffix)
        expr = F.when(cond, F.lit(feed)) if expr is None else expr.when(cond, F.lit(feed))
    if fail:
        expr = expr.otherwise(F.raise_error(F.concat(F.lit("unknown export feed: "), source_file)))
    return expr


def export_election_type(source_file: Column, fail: bool = True) -> Column:
    return election_type_for_stamp(export_stamp(source_file), source_file, fail)


def election_type_for_stamp(stamp: Column, label: Column | None = None,
                            fail: bool = True) -> Column:
    """Type of the export-era election with date stamp ``YYYYMMDD``; an unlisted election
    fails the job (``label`` names the offending input in the error)."""
    expr = None
    for day, etype in EXPORT_ELECTION_TYPES.items():
        cond = stamp == F.lit(day)
        expr = F.when(cond, F.lit(etype)) if expr is None else expr.when(cond, F.lit(etype))
    if fail:
        expr = expr.otherwise(
            F.raise_error(F.concat(F.lit("export of an unlisted election: "),
                                   label if label is not None else stamp)))
    return expr


def output_file(source_file: Column, fail: bool = True) -> Column:
    """``YYYY/YYYYMMDD__wa__<type>__county.csv`` or ``...__precinct.csv``."""
    stamp = export_stamp(source_file)
    feed = export_feed(source_file, fail)
    return F.concat(
        F.substring(stamp, 1, 4), F.lit("/"), stamp, F.lit("__wa__"),
        export_election_type(source_file, fail),
        F.when(feed == F.lit("county"), F.lit("__county.csv")).otherwise(F.lit("__precinct.csv")),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("int")
