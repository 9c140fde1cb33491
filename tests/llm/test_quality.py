import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from staymix.llm.quality import drop_low_quality, score_quality
from staymix.llm.tables import read_documents, read_table
from staymix.llm.text_features import FEATURES, text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_random_words,
)
from tests.support import get_sample_dir


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_null_host_columns():
    return {"host": lit(None).cast("string"), "path": col("label")}


def test_accuracy_on_held_out_labels(spark):
    docs_df = read_documents(spark, get_sample_dir("sf0.01"))
    labels_df = read_table(spark, get_sample_dir("sf0.01"), "labels")
    scored_df = score_quality(
        docs_df,
        labels_df.where("doc_id % 2 = 0"),
        col("source"),
        col("lang"),
        max_training_rows=150,
    )
    held_out_rows = (
        scored_df.drop("quality")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        assert (
            np.mean(
                [row.keep == quality for row in held_out_rows if row.quality == quality]
            )
            >= min_recall
        )


def test_identical_texts_are_scored_by_site_with_shrinkage_for_sparse_sites(spark):
    sites = [(f"good {n}", path, 0.95, 40) for n in range(6) for path in "ab"]
    sites += [(f"bad {n}", path, 0.05, 40) for n in range(6) for path in "ab"]
    sites += [
        ("good 0", "spam", 0, 40),
        ("tiny", "a", 0, 1),
        ("good 1", "new", 0, 0),
        ("unknown", "a", 0, 0),
    ]
    labelled_rows = [
        (host, path, int(n < rate * size))
        for host, path, rate, size in sites
        for n in range(size)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            labelled_rows + [(*site[:2], None) for site in sites]
        )
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, host string, path string, quality int"
    )
    scored_df = score_quality(
        docs_df.withColumn("text", lit("always the same")),
        docs_df,
        col("host"),
        col("path"),
    )
    scores = {
        rows[row.doc_id][1:3]: row.quality
        for row in scored_df.collect()
        if rows[row.doc_id][3] is None
    }

    assert scores["good 2", "a"] > 0.9 and scores["bad 2", "a"] < 0.1
    assert scores["good 0", "spam"] < 0.3 and scores["good 1", "new"] > 0.85
    assert (
        scores["bad 2", "a"]
        < scores["tiny", "a"]
        < scores["unknown", "a"]
        == pytest.approx(0.48, abs=0.03)
    )


def test_text_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "buy buy buy buy now!",
        "now! now!",
    ]
    batch_features = text_features(pa.array(texts)).to_pylist()
    assert batch_features == [
        text_features(pa.array([text]))[0].as_py() for text in texts
    ]
    spam_features = dict(zip(FEATURES, batch_features[-2]))
    assert [spam_features[name] for name in FEATURES[-5:]] == pytest.approx(
        [0.2, 0.6, 0.6, 0.6, 0.2]
    )


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(0)
    good_rows = [
        (1000 + n, " ".join(generate_random_words(rng, 30))) for n in range(30)
    ]
    spam_rows = [
        (2000 + n, "$$$ | ".join(generate_random_words(rng, 30))) for n in range(30)
    ]
    labels = [(doc_id, 1) for doc_id, _ in good_rows] + [
        (doc_id, 0) for doc_id, _ in spam_rows[1:]
    ]
    labels += [(None, 1), (1, None), (1000, 0), (7777, 1)]
    docs_df = documents(spark, good_rows + spam_rows + make_edge_case_rows())
    filtered_df = drop_low_quality(
        docs_df, create_labels_df(spark, labels), **make_null_host_columns()
    )
    texts = [row.text for row in filtered_df.collect()]
    assert filtered_df.columns == docs_df.columns and {
        text for _, text in good_rows
    } <= set(texts)
    assert (
        all(text and text.strip() and "$" not in text for text in texts)
        and texts.count("the same row") == 2
    )


def test_handles_empty_labels_and_empty_input(spark):
    (row,) = score_quality(
        documents(spark, [(1, "text")]),
        create_labels_df(spark, []),
        **make_null_host_columns(),
    ).collect()
    assert (row.keep, row.quality, row.evidence) == (True, 0.5, 0)
    assert (
        score_quality(
            documents(spark, []),
            create_labels_df(spark, [(1, 1)]),
            **make_null_host_columns(),
        ).collect()
        == []
    )
