"""Jobs that write full stay records must avoid row-level sorts and shuffles, which need many times the on-disk size."""

import pytest
from pyspark.sql.functions import col, lit, nullif
from staymix.operators import joins
from staymix.sources.files import with_concurrent_writers
from tests.support import collect_sorted_rows

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_with_concurrent_writers_preserves_rows_and_original_session_config(
    spark, tmp_path
):
    df = spark.range(200, numPartitions=1).withColumn("folder", col("id") % 70)
    concurrent_df = with_concurrent_writers(df)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert concurrent_df.sparkSession.conf.get(
        "spark.sql.session.timeZone"
    ) == spark.conf.get("spark.sql.session.timeZone")
    concurrent_df.write.partitionBy("folder").parquet(str(tmp_path / "rows"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rows"))
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("words", [4, 1 << 20])
def test_filter_by_keys_is_exact_above_broadcast_threshold(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    facts_df = spark.range(2000).select(
        nullif(col("id") % 1500, lit(0)).cast("string").alias("key"), "id"
    )
    keys_df = facts_df.where("id % 10 = 0").select("key")
    result_df = joins.filter_by_keys(facts_df, keys_df, "key", how, broadcast_bytes=0)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        facts_df.join(keys_df, "key", how)
    )
