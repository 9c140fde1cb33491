"""Tests that streaming results stay correct after out-of-order input, crashes between writes, and restarts."""

import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from staymix.streaming.aggregates import stream_facility_mortality
from staymix.streaming.corrections import stream_corrected_drg_profile
from staymix.streaming.prescriber_totals import stream_prescriber_totals
from staymix.streaming.upserts import UpsertTable
from tests.support import collect_sorted_rows

STREAMED_TABLES = {
    "stream_portal_ingest": "portal_pages",
    "stream_facility_mortality": "discharges",
    "stream_latest_discharges": "discharge_updates",
    "stream_corrected_drg_profile": "discharge_updates",
    "stream_update_activity": "discharge_updates",
    "stream_prescriber_totals": "prescriptions",
}


def test_compaction_preserves_rows_and_limits_input_file_count(spark, tmp_path):
    def make_updates(batch_id):
        return spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
            "batch", lit(batch_id)
        )

    table = UpsertTable(spark, str(tmp_path), ["id"], compact_every=3)
    for batch_id in range(8):
        table.upsert(make_updates(batch_id), batch_id)
        assert len(table.read().inputFiles()) <= 6
    table.upsert(make_updates(0), 7)
    assert collect_sorted_rows(table.read()) == [(key, min(key, 7)) for key in range(9)]
