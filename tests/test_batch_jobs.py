"""Tests for the output files and rerun behaviour of the batch jobs."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from staymix.plans.batch.extracts import (
    collect_extract_files,
    load_saved_extracts,
    profile_from_saved_extracts,
    refresh_saved_extracts,
)
from staymix.plans.batch.facility_files import (
    combine_facility_summaries,
    facility_year_manifest,
)
from staymix.plans.batch.landing import store_facility_years
from staymix.plans.batch.profiles import (
    facility_drg_profile_table,
    profile_all_facilities,
)
from staymix.plans.batch.updates import (
    merge_discharge_updates,
    refresh_changed_profiles,
)
from staymix.plans.hospitals.preparation import quarantine_facility_years
from staymix.sources.tables import read_table
from staymix.sources.versions import Versions
from tests.support import collect_sorted_rows


def latest(spark, table_dir):
    return Versions(spark, str(table_dir)).latest()


def test_extract_files_preserve_line_order_across_splits(
    spark, tmp_path, session_setting
):
    lines = [":id,gender", *(f"row-{index},F" for index in range(500))]
    for name in (
        "stays_12_2014.csv",
        "stays_7_2013.csv",
        "notes.csv",
        "totals_7_2013.csv",
    ):
        (tmp_path / name).write_text("\r\n".join(lines))
    session_setting("spark.sql.files.maxPartitionBytes", "1000")
    with pytest.raises(ValueError, match="facility 7 in 2013"):
        collect_extract_files(spark, str(tmp_path))
    expected = [
        (*facility_year, line_no, line)
        for facility_year in [(7, 2013), (12, 2014)]
        for line_no, line in enumerate(lines)
    ]
    assert (
        collect_sorted_rows(collect_extract_files(spark, f"{tmp_path}/[sn]*"))
        == expected
    )


def test_quoted_newlines_do_not_split_records(spark, tmp_path, session_setting):
    # The last record is intentionally truncated.
    records = [
        ":id,note",
        'a,"two\nlines"'.rjust(1500, "a"),
        "b,plain",
        'c,"x\r\n\n""y""\nz"',
        'd,"cut',
    ]
    (tmp_path / "stays_1_2014.csv").write_bytes("\r\n".join(records).encode())
    session_setting("spark.sql.files.maxPartitionBytes", "1000")
    assert collect_sorted_rows(collect_extract_files(spark, str(tmp_path))) == [
        (1, 2014, *line) for line in enumerate(records)
    ]
