import math

import numpy as np

from staymix.llm.jobs import nearest_embeddings
from staymix.llm.top_k_search import BlockIndex, quantise_vectors, search_top_k
from tests.llm.support import run_reference_query
from tests.support import collect_sorted_rows, get_sample_dir


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return quantise_vectors(df.withColumn("vector", df.vec_id), 1)


def search_top_k_brute_force(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(int(a) * int(b) for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_job_matches_reference_sql(spark):
    result_df = nearest_embeddings(spark, get_sample_dir("sf0.01"))
    expected = run_reference_query("nearest_embeddings", get_sample_dir("sf0.01"))
    assert result_df.columns == expected.column_names and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(expected)


def test_breaks_ties_consistently_across_shards_and_batches(spark):
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-2, 3, (400, 3)).astype(float).tolist()
        )
    )
    vectors_df = create_vectors_df(spark, rows)
    result_df = search_top_k(
        vectors_df,
        vectors_df.where("vec_id % 10 = 0"),
        7,
        block_rows=2,
        shard_rows=150,
        batch_rows=16,
    )
    assert collect_sorted_rows(result_df) == list(
        search_top_k_brute_force(rows, rows[::10], 7)
    )


def test_prunes_blocks_of_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.integers(-100, 100, (100, 16)), 80, axis=0) + rng.integers(
        -5, 5, (8000, 16)
    )
    index = BlockIndex(np.arange(8000), vectors, 16)
    ids, scores = index.search(vectors[123], 10, 123)
    expected = search_top_k_brute_force(
        list(enumerate(vectors)), [(123, vectors[123])], 10
    )
    assert list(zip(ids, scores)) == [row[2:] for row in expected]
    assert index.blocks_scored < 50


def test_prunes_clusters_with_non_contiguous_ids():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (100, 64))[
        rng.integers(0, 100, 8000)
    ] + rng.integers(-5, 5, (8000, 64))
    index = BlockIndex(np.arange(8000), vectors, 16)
    for query_id in range(20):
        ids, _ = index.search(vectors[query_id], 10, query_id)
        expected = np.argsort(-vectors @ vectors[query_id], kind="stable")
        assert list(ids) == list(expected[expected != query_id][:10])
    assert index.blocks_scored / 20 < 500 / 3


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [-1.0, 0.0, 5.0]),
        (4, [-1.0, 0.0, 5.0]),
        (-5, [2.0**31, 1.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    assert collect_sorted_rows(search_top_k(vectors_df, vectors_df)) == sorted(
        search_top_k_brute_force(valid_rows, valid_rows, 10)
    )


def test_returns_empty_result_without_queries_or_candidates(spark):
    empty_df = create_vectors_df(spark, [])
    single_df = create_vectors_df(spark, [(1, [])])
    assert [
        search_top_k(*inputs).collect()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [[], [], []]
