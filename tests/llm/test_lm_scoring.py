import math
import zlib
from collections import defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from staymix.llm import context_tree
from staymix.llm.jobs import language_model_scores
from staymix.llm.lm_scoring import score_documents
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    run_reference_query,
    load_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit value) for each bit of a text."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - depth : pos][::-1], int(bits[i])) for i in range(8)
        )


def compute_reference_scores(train_texts, texts, depth):
    """Compute each text's log10 probability with a reference implementation of context tree weighting.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for tree, context, bit in (
        decision for text in train_texts for decision in get_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[tree, context[:length]][bit] += 1
            children[tree, context[:length]].add(context[: length + 1])

    @cache
    def weighted_prob(tree, node, context=None, bit=None):
        bits = (
            [0] * counts[tree, node][0]
            + [1] * counts[tree, node][1]
            + [bit] * (context is not None)
        )
        kt_estimate = math.prod(
            (bits[:i].count(value) + 0.5) / (i + 1) for i, value in enumerate(bits)
        )
        if len(node) == depth:
            return kt_estimate
        path_children = {context[: len(node) + 1]} if context else set()
        off_path_probs = [
            weighted_prob(tree, child) for child in children[tree, node] - path_children
        ]
        return (
            kt_estimate
            + math.prod(
                off_path_probs
                + [weighted_prob(tree, child, context, bit) for child in path_children]
            )
        ) / 2

    def log_prob(tree, context, bit):
        return math.log10(
            weighted_prob(tree, b"", context, bit) / weighted_prob(tree, b"")
        )

    return [
        sum(log_prob(*decision) for decision in get_bit_contexts(text, depth))
        for text in texts
    ]


@pytest.mark.parametrize(("depth", "block_bytes"), [(2, 1 << 20), (3, 64), (4, 200)])
def test_scores_match_reference_context_tree_weighting(
    spark, monkeypatch, depth, block_bytes
):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_STEP", 5)
    train_texts = [
        "The cat sat on the mat.",
        "the cat ate the rat",
        "abababababab",
        "",
        "Ça va\n",
        "the cat ate the rat",
    ]
    texts = [*train_texts, "the rat sat", "zebra 日本", None]
    scored_df = score_documents(
        documents(spark, list(enumerate(texts))), col("doc_id") >= 6, depth, block_bytes
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx(compute_reference_scores(train_texts, texts, depth))


def test_word_model_matches_reference_sql_and_held_out_texts_compress(spark):
    doc_ids = [doc_id for doc_id, _ in load_sample_rows()]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [
                zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids
            ],
        }
    )
    expected = run_reference_query(
        "word_model_scores", get_sample_dir("sf0.001"), folds=folds
    )
    actual = language_model_scores(spark, get_sample_dir("sf0.001")).toArrow()
    assert_same_rows(
        collect_sorted_rows(actual.select(expected.column_names)),
        collect_sorted_rows(expected),
    )
    assert actual.filter(actual["held_out"])["bits_per_byte"].to_numpy().mean() < 3.2


def test_scores_edge_case_rows(spark):
    rows = make_edge_case_rows()
    scored_rows = score_documents(documents(spark, rows), col("doc_id") < 0).collect()
    token_counts = sorted(len((text or "").encode().split()) + 1 for _, text in rows)
    assert (
        sorted(row.n_tokens for row in scored_rows)
        == sorted(row.n_known for row in scored_rows)
        == token_counts
    )
    assert all(
        row.train_tokens == sum(token_counts)
        and row.score < 0
        and row.held_out is False
        for row in scored_rows
    )


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(documents(spark, [(1, "two words")]), lit(True)).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )
    assert score_documents(documents(spark, []), lit(False)).collect() == []
