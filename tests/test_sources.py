import csv
import io
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staymix.sources.csv_lines import extract_records, join_fields, split_fields
from staymix.sources.store import IncompatibleStore, PartitionStore
from staymix.sources.versions import Versions
from staymix.sources.workspace import materialize, shared_root
from tests.support import get_file_mtimes, collect_sorted_rows

FIELDS = st.lists(st.text(alphabet='a ,"\\\n\r#é', max_size=5), min_size=3, max_size=3)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(lines=st.lists(FIELDS, min_size=40, max_size=60))
def test_split_and_join_fields_match_csv_module(spark, lines):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue()[:-2]

    df = spark.createDataFrame(
        [(fields, to_csv_line(fields)) for fields in lines],
        "fields array<string>, line string",
    )
    for row in df.select(
        "*", split_fields(col("line")), join_fields(col("fields"))
    ).collect():
        assert row[:2] == row[2:]


def test_extract_records_flags_malformed_lines_with_reason(table):
    # Synthetic CSV lines, including malformed ones.
    expected = {
        '0,a,"7.0"': None,
        "1,b": "wrong_field_count",
        '2,c,"7': "bad_quoting",
        '3,"",7': "missing_id",
    }
    csv_lines = [",:id,apr_drg_code", *expected]
    rows = [
        {"facility_id": 1, "line_no": line_no, "csv_line": line}
        for line_no, line in enumerate(csv_lines)
    ]
    rows.append({"facility_id": 2, "line_no": 1, "csv_line": "0,e,7"})
    records_df = extract_records(
        table("saved_extracts", rows), ["apr_drg_code", "gender"]
    )
    assert dict(records_df.select("csv_line", "problem").collect()) == expected | {
        "0,e,7": "no_header"
    }
    assert collect_sorted_rows(
        records_df.where("problem IS NULL").select("row_id", "apr_drg_code", "gender")
    ) == [("a", 7, None)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_publish_leaves_latest_version_unchanged(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    assert versions.latest() is None
    with versions.publish() as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(KeyboardInterrupt), versions.publish() as aborted_path:
        spark.range(2).write.parquet(aborted_path)
        raise KeyboardInterrupt
    assert versions.latest() == first_path
    with versions.publish() as second_path:
        spark.range(3).write.parquet(second_path)
    assert versions.complete() == {1: first_path, 2: second_path}


@pytest.mark.parametrize("folder_keys", [["year", "site"], ["year"]])
def test_store_overwrites_preserves_and_deletes_whole_partitions(
    spark, tmp_path, folder_keys
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "year int, site long, value string")

    store = PartitionStore(
        spark, str(tmp_path), make_df().schema, ["year", "site"], folder_keys
    )
    assert store.read().collect() == []
    store.replace(
        make_df((1, 1, "old"), (1, 1, "old too"), (1, 2, "kept"), (2, 1, "removed"))
    )
    snapshot_df = store.read()
    original_mtimes = get_file_mtimes(tmp_path)
    store.stage(make_df((1, 2, "never committed")))
    store.replace(make_df((1, 1, "new")), cleared=make_df((2, 1, "")))
    store.replace(make_df((3, 1, "added")))

    assert collect_sorted_rows(store.read()) == [
        (1, 1, "new"),
        (1, 2, "kept"),
        (3, 1, "added"),
    ]
    assert collect_sorted_rows(store.missing(make_df((1, 2, "x"), (2, 1, "x")))) == [
        (2, 1, "x")
    ]
    assert snapshot_df.count() == 4
    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_store_rejects_mismatched_schema_or_partition_keys(spark, tmp_path):
    schema = spark.createDataFrame([], "year int, site long").schema
    PartitionStore(spark, str(tmp_path), schema, ["year"])
    for incompatible_args in [(schema[:1], ["year"]), (schema, ["year", "site"])]:
        with pytest.raises(IncompatibleStore):
            PartitionStore(spark, str(tmp_path), *incompatible_args)
