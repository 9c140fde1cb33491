"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, NIPS 2010).

Each document is a row with two non-empty arrays: ``words`` (vocabulary indices) and ``counts``. Each pass aggregates
one topic-word matrix over all documents. The priors, update rule and tolerance match MLlib's online LDA, which spends
nearly all its time running inference one document at a time. Here, each task vectorizes inference across documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from staymix.operators.mix_models import sum_matrices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
_TOLERANCE = 1e-3
_CELLS_PER_STEP = 1 << 22

# In single precision, products of smaller weights underflow and smaller relative changes are rounding noise.
_MIN_WEIGHT = 1e-15
_PRECISION = 1e-6


def fit_topics(
    documents: DataFrame, vocabulary_size: int, topics: int, passes: int, seed: int
) -> np.ndarray:
    """Fit the topic-word Dirichlet parameters in ``passes`` full passes over the materialized ``documents``."""
    if topics < 2:
        raise ValueError("A topic model needs at least 2 topics.")
    model = np.random.default_rng(seed % 2**64).gamma(
        100, 1 / 100, (topics, vocabulary_size)
    )
    for iteration in range(1, passes + 1):
        e_step = partial(_expected_counts, weights=_word_weights(model))
        counts = sum_matrices(documents.select("words", "counts"), e_step, model.shape)
        model += (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY * (
            counts + 1 / topics - model
        )
    return model


def infer_topic_distributions(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``words`` and ``counts`` with ``blend``, the document's topic distribution as an array summing to 1."""
    weights = _word_weights(model)
    passthrough_schema = documents.drop("words", "counts").schema

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, words, counts in _bucket_and_pad(batch, len(weights)):
                gamma = _infer_topic_parameters(
                    weights.take(words, axis=1), counts
                ).astype(np.float64)
                values = (gamma / gamma.sum(axis=0)).T.ravel()
                distributions = pa.ListArray.from_arrays(
                    np.arange(0, values.size + 1, len(weights)), values
                )
                yield batch.select(passthrough_schema.names).take(
                    row_idx
                ).append_column("blend", distributions)

    return documents.mapInArrow(
        infer_partition,
        StructType(list(passthrough_schema)).add("blend", ArrayType(DoubleType())),
    )


def _expected_counts(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[np.ndarray]:
    for batch in batches:
        for _, words, counts in _bucket_and_pad(batch, len(weights)):
            word_weights = weights.take(words, axis=1)
            topic_weights = _topic_weights(
                _infer_topic_parameters(word_weights, counts)
            )
            word_weights *= topic_weights[:, None, :]
            word_weights *= counts / word_weights.sum(axis=0)
            yield np.array(
                [
                    np.bincount(words.ravel(), topic_counts.ravel(), weights.shape[1])
                    for topic_counts in word_weights
                ]
            )


def _bucket_and_pad(
    batch: pa.RecordBatch, topics: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket documents by length and yield row indices with zero-padded words and counts, one column per document."""
    lengths = np.asarray(pc.list_value_length(batch["words"]))
    words, counts = (
        np.asarray(pc.list_flatten(batch[name])) for name in ("words", "counts")
    )
    offsets = np.cumsum(lengths) - lengths
    buckets = np.ceil(np.log2(np.maximum(lengths, 8)))
    for bucket in np.unique(buckets):
        bucket_rows = np.flatnonzero(buckets == bucket)
        chunk_size = max(
            1, _CELLS_PER_STEP // (topics * int(lengths[bucket_rows].max()))
        )
        for row_idx in np.split(
            bucket_rows, range(chunk_size, len(bucket_rows), chunk_size)
        ):
            positions = np.arange(lengths[row_idx].max())[:, None]
            is_valid = positions < lengths[row_idx]
            flat_idx = offsets[row_idx] + positions * is_valid
            yield row_idx, words[flat_idx].astype(np.intp), (
                counts[flat_idx] * is_valid
            ).astype(np.float32)


def _infer_topic_parameters(word_weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Infer the document-topic Dirichlet parameters (gamma) from weights indexed by (topic, word, document)."""
    topics, _, num_docs = word_weights.shape
    result = np.empty((topics, num_docs), np.float32)
    gamma = np.ones((topics, num_docs), np.float32)
    doc_idx, active = np.arange(num_docs), np.ones(num_docs, bool)
    tolerance = topics * np.maximum(_TOLERANCE, _PRECISION * counts.sum(axis=0))
    while len(doc_idx):
        topic_weights = _topic_weights(gamma)
        scaled_counts = counts / np.einsum("twd,td->wd", word_weights, topic_weights)
        prev_gamma = gamma
        gamma = (
            topic_weights * np.einsum("twd,wd->td", word_weights, scaled_counts)
            + 1 / topics
        )
        converged = active & ~(np.abs(gamma - prev_gamma).sum(axis=0) > tolerance)
        result[:, doc_idx[converged]] = gamma[:, converged]
        active ^= converged
        if 2 * np.count_nonzero(active) <= len(active):
            arrays = (word_weights, counts, gamma, tolerance, doc_idx, active)
            word_weights, counts, gamma, tolerance, doc_idx, active = [
                array.compress(active, axis=-1) for array in arrays
            ]
    return result


def _word_weights(model: np.ndarray) -> np.ndarray:
    """Compute the topic-word weights, exp(E[log beta]), rescaled per word since only ratios between topics matter."""
    log_weights = _digamma(model) - _digamma(model.sum(axis=1, keepdims=True))
    return np.maximum(
        np.exp(log_weights - log_weights.max(axis=0)), _MIN_WEIGHT
    ).astype(np.float32)


def _topic_weights(gamma: np.ndarray) -> np.ndarray:
    return np.maximum(np.exp(_digamma(gamma)), _MIN_WEIGHT)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma to single precision, using the asymptotic series at x + 4 and the recurrence relation."""
    shifted = x + 3.5
    inv_square = 1 / (shifted * shifted)
    series = np.log(shifted) + inv_square * (
        1 / 24 - inv_square * (7 / 960 - inv_square * (31 / 8064))
    )
    return series - (1 / x + 1 / (x + 1) + 1 / (x + 2) + 1 / (x + 3))
