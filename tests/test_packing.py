"""Tests that row packing is lossless and compact, and that packed rows are partitioned correctly."""

import re

import pyarrow as pa
from pyspark.sql.functions import col, count_distinct, spark_partition_id, when

from staymix.operators import packing
from staymix.operators.partitioning import repartition_packed
from staymix.plans.batch.facility_files import facility_year_manifest
from tests.support import collect_sorted_rows


def test_pack_compresses_repeated_strings_losslessly():
    table = pa.table(
        {
            "id": range(1000),
            "text": ["A long description of a diagnosis group", None] * 500,
        }
    )
    assert packing.unpack(packing.pack(table)) == table
    assert len(packing.pack(table)) < table.nbytes / 4


def test_repartition_packed_splits_only_skewed_keys(spark):
    df = spark.range(1000).withColumn("key", when(col("id") < 100, col("id") % 2))
    repartitioned_df = repartition_packed(df, ["key"], split_by="id", part_rows=200)
    partition_counts_df = (
        repartitioned_df.withColumn("task", spark_partition_id())
        .groupBy("key")
        .agg(count_distinct("task"))
    )
    assert dict(partition_counts_df.collect()) == {0: 1, 1: 1, None: 5}
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(df)
