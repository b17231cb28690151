"""Load the legacy relational dump (tab-separated ``Results_<Table>.txt`` files) into typed
Parquet tables.

Headers of the dump differ from the field names, so columns bind by position. The party named
``NA`` is data, so no text is read as null except empty cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.sources.lines import numbered_lines
from canvass.sources.office_dump import load_office_dump_frame

# Dump file of each table and its columns in file order, with their types.
DUMP_FILES = {
    "dump_counties": ("Results_County.txt",
                      [("county_id", "int"), ("county_name", "string"), ("county_code", "string")]),
    "dump_parties": ("Results_Party.txt",
                     [("party_id", "int"), ("party_name", "string"), ("party_code", "string")]),
    "dump_elections": ("Results_Election.txt",
                       [("election_id", "int"), ("election_date", "string"),
                        ("description", "string"), ("election_type_id", "string")]),
    "candidate_dump": ("Results_Candidate.txt",
                       [("candidate_id", "bigint"), ("first_name", "string"),
                        ("last_name", "string"), ("party_id", "int"), ("election_id", "int"),
                        ("office_id", "bigint"), ("ballot_name", "string"),
                        ("statement", "boolean"), ("ballot_order", "int"),
                        ("candidate_key", "string"), ("votes", "bigint")]),
    "dump_votes": ("Results_Vote.txt",
                   [("candidate_id", "bigint"), ("county_id", "int"), ("votes", "bigint")]),
    "dump_vote_totals": ("Results_VoteTotals.txt",
                         [("office_id", "bigint"), ("election_id", "int"),
                          ("total_votes", "bigint")]),
    "dump_election_types": ("Results_ElectionType.txt",
                            [("election_type_id", "int"), ("election_type", "string")]),
    "dump_office_types": ("Results_OfficeType.txt",
                          [("office_type_id", "int"), ("office_type", "string"),
                           ("display_order", "int")]),
}

# Its records may be broken over several lines, so it is read line by line.
OFFICE_FILE = ("offices", "Results_Office.txt")


def read_dump_table(spark: SparkSession, dump_dir: str, table: str) -> DataFrame:
    """One dump file as a typed DataFrame, columns bound by position."""
    if table == OFFICE_FILE[0]:
        return load_office_dump_frame(numbered_lines(spark, f"{dump_dir.rstrip('/')}/{OFFICE_FILE[1]}"))
    file_name, columns = DUMP_FILES[table]
    raw = (spark.read.option("header", "true").option("sep", "\t").option("nullValue", "")
           .option("quote", "\u0000").csv(f"{dump_dir.rstrip('/')}/{file_name}"))
    typed = [F.col(raw.columns[i]).try_cast(t).alias(name) if t != "string"
             else F.col(raw.columns[i]).alias(name) for i, (name, t) in enumerate(columns)]
    return raw.select(*typed)


def load_dump(spark: SparkSession, dump_dir: str, out_dir: str,
              tables: list[str] | None = None, mode: str = "overwrite") -> list[str]:
    """Write every dump table (or ``tables``) found in ``dump_dir`` as Parquet under
    ``out_dir``; returns the tables written."""
    written = []
    for table in tables or [*DUMP_FILES, OFFICE_FILE[0]]:
        read_dump_table(spark, dump_dir, table).write.mode(mode).parquet(
            f"{out_dir.rstrip('/')}/{table}.parquet")
        written.append(table)
    return written
