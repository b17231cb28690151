"""Round trips through the delimited-text readers with made-up files."""

import os

from canvass.plans.exports import county_results_frame
from canvass.sources.dump_loader import load_dump
from canvass.sources.exports_csv import (
    COUNTY_EXPORT, scan_county_exports, scan_county_files, split_malformed)


def write(path, text, encoding="utf-8", newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline=newline) as fh:
        fh.write(text)


def test_county_export_round_trip(spark, scratch_dir):
    # Made-up export rows: quoted commas, padding, an empty party and a Latin-1 name.
    write(f"{scratch_dir}/in/20221108_AllCounties.csv",
          'County,Race,Party,Candidate,Votes\n'
          'Alder,"Congressional District 3 - U.S. Representative",(Prefers Democratic Party), Ann Muñiz ,12\n'
          'Alder,"Port, Harbor &amp; Docks",,WRITE-IN,\n',
          encoding="latin-1")
    df = scan_county_exports(spark, f"{scratch_dir}/in", encoding="ISO-8859-1")
    rows = sorted(df.collect(), key=lambda r: r.race)
    assert rows[0].candidate == "Ann Muñiz" and rows[0].votes == 12
    assert rows[1].party is None and rows[1].votes is None
    assert rows[1].source_file == "20221108_AllCounties.csv"
    out = {r.office: r for r in county_results_frame(df).collect()}
    assert out["U.S. Representative"].district == "3"
    assert out["U.S. Representative"].party == "Democratic"
    assert out["Port, Harbor & Docks"].candidate == "Write-in"


def test_matching_files_and_county(spark, scratch_dir):
    for county in ["Alder", "Basalt"]:
        write(f"{scratch_dir}/books/{county} 2012Gen Precinct Results.csv",
              "County,Race,Party,Candidate,Votes\nx,Governor,,Ann,1\n")
    write(f"{scratch_dir}/books/notes.csv", "County,Race,Party,Candidate,Votes\nx,y,,z,2\n")
    df = scan_county_files(spark, f"{scratch_dir}/books", "* 2012Gen *.csv",
                           r"^(.*) 2012Gen", COUNTY_EXPORT)
    assert sorted(r.county for r in df.collect()) == ["Alder", "Basalt"]


def test_quarantine(spark, scratch_dir):
    # Made-up rows: one clean, one with a badly quoted field, one with a non-numeric count.
    write(f"{scratch_dir}/q/20221108_AllCounties.csv",
          'County,Race,Party,Candidate,Votes\n'
          'Alder,Governor,,Ann,1\n'
          'Alder,Governor,,"Cy" Z,2\n'
          'Alder,Governor,,Bo,many\n')
    good, rejects = split_malformed(spark, f"{scratch_dir}/q", COUNTY_EXPORT)
    assert [r.candidate for r in good.collect()] == ["Ann"]
    assert rejects.count() == 2


def test_load_dump_keeps_na_party(spark, scratch_dir):
    d = f"{scratch_dir}/dump"
    write(f"{d}/Results_Party.txt", "PartyID\tPartyName\tPartyCode\r\n1\tNA\tNA\r\n2\t\t\r\n",
          newline="")
    write(f"{d}/Results_County.txt", "CountyID\tCountyName\tCountyCode\r\n1\tAlder\tAL\r\n", newline="")
    load_dump(spark, d, f"{scratch_dir}/tables", ["dump_parties", "dump_counties"])
    parties = {r.party_id: r for r in spark.read.parquet(f"{scratch_dir}/tables/dump_parties.parquet").collect()}
    assert parties[1].party_name == "NA" and parties[2].party_name is None
    counties = spark.read.parquet(f"{scratch_dir}/tables/dump_counties.parquet").collect()
    assert counties[0].county_code == "AL"
