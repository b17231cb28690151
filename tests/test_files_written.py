"""Files and tables that jobs leave behind, read back."""

import os

import pytest

from canvass.plans import audits, legacy, primary
from canvass.sources.dump_loader import load_dump
from tests.conftest import data_dir


def read_csv(spark, path):
    return spark.read.option("header", True).csv(path)


def test_primary_files_hold_the_results_of_their_level(spark, scratch_dir):
    base = data_dir("sf0.001")
    results = primary.presidential_primary_results(spark, base)
    county, precinct = primary.publish_presidential_primary(spark, base, scratch_dir)
    assert county.endswith("2024/20240312__wa__primary__county.csv")
    for path, level in ((county, "county"), (precinct, "precinct")):
        got = read_csv(spark, path)
        want = results.where(f"level = '{level}'").select(*got.columns)
        want = want.withColumn("votes", want["votes"].cast("string"))
        assert got.count() == want.count() > 0 and got.select("county", "votes").exceptAll(
            want.select("county", "votes")).isEmpty()


def test_calendar_is_written_in_order(spark, scratch_dir):
    calendar = legacy.election_calendar(spark, data_dir("sf0.001"), f"{scratch_dir}/calendar")
    dates = [r.election_date for r in read_csv(spark, f"{scratch_dir}/calendar").collect()]
    assert dates == sorted(str(r.election_date) for r in calendar.collect())


def test_office_file_of_the_dump_becomes_a_typed_table(spark, scratch_dir):
    # made-up records, one of them broken over two lines
    with open(os.path.join(scratch_dir, "Results_Office.txt"), "wb") as f:
        f.write(b"OfficeID\tName\tPos\tKey\tType\tOrder\tText\r\n1\tCaf\xe9\t\t\t2\t1\t\r\n2\tMeasure\t\t\t6\t2\tone \r\ntwo\r\n")
    load_dump(spark, scratch_dir, f"{scratch_dir}/tables", ["offices"])
    offices = spark.read.parquet(f"{scratch_dir}/tables/offices.parquet").orderBy("office_id").collect()
    assert [(r.office_id, r.office_name, r.measure_text) for r in offices] == [
        (1, "Café", None), (2, "Measure", "one two")]
    written = legacy.load_office_dump(spark, data_dir("sf0.001"), f"{scratch_dir}/offices")
    assert written.exceptAll(legacy.load_office_dump(spark, data_dir("sf0.001"))).isEmpty()


def test_metro_codes_stop_at_duplicate_names_unless_allowed(spark):
    base = data_dir("sf0.01")
    assert not audits.duplicate_metro_precinct_names(spark, base).isEmpty()
    with pytest.raises(ValueError, match="several registry codes"):
        audits.metro_results_with_codes(spark, base)
    assert audits.metro_results_with_every_code(spark, base).count() > 0
