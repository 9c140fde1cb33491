"""Tests that the batched LDA topic model matches a per-document reference implementation."""

import math

import numpy as np

from staymix.operators.topics import fit_topics, infer_topic_distributions
from staymix.sources.workspace import materialize

digamma = np.vectorize(lambda x: (math.lgamma(x + 1e-5) - math.lgamma(x - 1e-5)) / 2e-5)


def infer_topics(model, words, counts):
    weights = np.exp(digamma(model) - digamma(model.sum(axis=1, keepdims=True)))[
        :, words
    ]
    gamma, prev_gamma = np.ones(len(model)), np.inf
    while np.abs(gamma - prev_gamma).mean() > 1e-3:
        unnormalized_phi = np.exp(digamma(gamma))[:, None] * weights
        prev_gamma = gamma
        gamma = (unnormalized_phi / unnormalized_phi.sum(axis=0)) @ counts + 1 / len(
            model
        )
    unnormalized_phi = np.exp(digamma(gamma))[:, None] * weights
    return gamma / gamma.sum(), unnormalized_phi / unnormalized_phi.sum(axis=0) * counts


def test_fit_topics_counts_each_document_once_per_pass(spark):
    rng = np.random.default_rng(1)
    doc_sizes = enumerate(range(1, 41))
    rows = [
        (doc_id, rng.permutation(40)[:size].tolist(), rng.uniform(1, 5, size).tolist())
        for doc_id, size in doc_sizes
    ]
    expected = np.random.default_rng(0).gamma(100, 1 / 100, (3, 40))
    for pass_number in (1, 2):
        batch_estimate = np.full_like(expected, 1 / 3)
        for _, words, counts in rows:
            batch_estimate[:, words] += infer_topics(expected, words, counts)[1]
        expected += (1 + pass_number) ** -0.51 * (batch_estimate - expected)

    documents_df = materialize(
        spark.createDataFrame(rows, "id long, words array<int>, counts array<double>")
    )
    model = fit_topics(documents_df, 40, topics=3, passes=2, seed=0)
    np.testing.assert_allclose(model, expected, rtol=1e-3)
    topic_distributions = [
        row.blend
        for row in sorted(infer_topic_distributions(documents_df, model).collect())
    ]
    np.testing.assert_allclose(
        topic_distributions,
        [infer_topics(model, words, counts)[0] for _, words, counts in rows],
        atol=1e-3,
    )
