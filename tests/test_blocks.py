"""Tests that distance search tasks have bounded memory usage and output size."""

from functools import partial

import pyarrow as pa
from pyspark.sql.functions import col, lit

from staymix.operators import blocks, tiles
from staymix.operators.mixes import build_mixes


def test_tile_processes_queries_in_batches(spark, session_setting):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    schema = pa.schema({"queries": pa.int64(), "targets": pa.int64()})

    def emit_batch_sizes(queries, targets):
        yield pa.record_batch([[len(queries)], [len(targets)]], schema=schema)

    df = spark.range(300).withColumn("tile", lit("only"))
    df = blocks.with_roles(df, query=col("id") >= 30, target=col("id") % 6 == 0)
    query_counts, target_counts = zip(
        *blocks.run_tiles(df, ["tile"], emit_batch_sizes, schema).collect()
    )
    assert (sum(query_counts), max(query_counts), set(target_counts)) == (270, 20, {50})


def test_candidate_count_per_mix_is_bounded(spark):
    claims_df = spark.range(800).selectExpr(
        "id div 2 AS owner", "string(id % 2) AS drug", "1 + id * id % 97 AS claims"
    )
    mix_blocks = blocks.Blocks(
        build_mixes(claims_df, "owner", "drug", col("claims")), block_rows=2
    )
    queries_df = mix_blocks.members.where("id < 5").withColumn("radius", lit(2.0))
    kernel = partial(tiles.nearest, k=2)
    combine = partial(tiles.keep_nearest, k=2)
    candidates_df = mix_blocks.visit_others(
        queries_df, 1.0, kernel, tiles.NEIGHBOURS_SCHEMA, combine
    )
    assert dict(candidates_df.groupBy("id").count().collect()) == dict.fromkeys(
        range(5), 2 * 6
    )
