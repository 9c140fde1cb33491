"""Document quality classifier with per-site priors estimated by hierarchical empirical Bayes.

Logistic regression on text features gives each document's *evidence*, the log likelihood ratio of good to bad. The rate
of good documents is then estimated for the corpus, per host (shrunk towards the corpus rate) and per path (shrunk
towards the host rate). Each level is a beta-binomial model whose prior strength is estimated from the between-group
variance, so a site with few documents stays close to its parent. A document's posterior combines its evidence with its
path's rate as the prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    tanh,
    when,
    xxhash64,
)

from staymix.llm.batches import map_texts
from staymix.llm.documents import (
    ROW_KEY,
    row_key_columns,
    sanitized_text,
    exclude_by_row_key,
)
from staymix.llm.text_features import FEATURES, text_features
from staymix.operators.joins import lookup_join
from staymix.sources.workspace import materialize

MAX_TRAINING_ROWS = 50_000
_KNOT_QUANTILES = (0, 0.1, 0.5, 0.8, 0.95)
_RIDGE = 1.0
_TOLERANCE = 1e-7
_MAX_STEPS = 200


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _fit_logistic(design: np.ndarray, is_good: np.ndarray, offset: float) -> np.ndarray:
    """Fit ridge-penalised logistic regression weights by Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = offset + design @ weights
        return (
            np.logaddexp(0, np.where(is_good, -logits, logits)).sum()
            + _RIDGE * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = (1 + np.tanh((offset + design @ weights) / 2)) / 2
        gradient = design.T @ (predicted - is_good) + _RIDGE * weights
        hessian = (design.T * (predicted * (1 - predicted))) @ design + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError("The quality classifier did not converge.")


@dataclass(frozen=True)
class _Classifier:
    """A logistic model that is piecewise linear in each feature, with knots at quantiles of the training data."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _design(
        features: np.ndarray, knots: np.ndarray, scales: np.ndarray
    ) -> np.ndarray:
        return np.hstack(
            [
                np.ones((len(features), 1)),
                *(np.maximum(features - knot, 0) / scales for knot in knots),
            ]
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, is_good: np.ndarray, prior_logit: float
    ) -> _Classifier:
        """Fit the classifier. If either class is missing from the training data, every text gets evidence 0."""
        if is_good.all() or not is_good.any():
            return cls(
                np.empty((0, len(FEATURES))), np.ones(len(FEATURES)), np.zeros(1)
            )
        knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
        scales = np.maximum(features.std(axis=0), 1e-3)
        return cls(
            knots,
            scales,
            _fit_logistic(cls._design(features, knots, scales), is_good, prior_logit),
        )

    def evidence(self, features_col: str) -> Column:
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(
                    (
                        self._design(_to_feature_matrix(batch), self.knots, self.scales)
                        * self.weights
                    ).sum(axis=1)
                )

        return arrow_udf(score_batches, "double")(features_col)


def _sigmoid(logit: Column) -> Column:
    return (1 + tanh(logit / 2)) / 2


def _sample_training_rows(labelled: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` distinct rows with the smallest hashes, prefiltering in each task to limit transfer."""
    deduplicated = labelled.dropDuplicates(list(ROW_KEY))
    uniform_hash = shiftrightunsigned(xxhash64(*ROW_KEY), 1) / 2.0**63
    candidates = deduplicated.where(
        uniform_hash * deduplicated.count() <= 2 * max_rows + 100
    )
    return (
        candidates.orderBy(uniform_hash)
        .limit(max_rows)
        .select("features", "label")
        .toArrow()
    )


def _with_evidence(
    docs: DataFrame,
    labels: DataFrame,
    site_cols: Sequence[Column],
    max_training_rows: int,
) -> DataFrame:
    """Materialize each document's ``evidence`` and ``outcome`` (its label, or the predicted probability if unlabelled)."""
    features = map_texts(docs, text_features, "array<double>").alias("features")
    doc_features = docs.select(
        *row_key_columns(),
        *site_cols,
        features,
        sanitized_text().rlike(r"\S").alias("has_words"),
    )
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    mean_labels = labels_by_doc.agg(
        avg((col("quality") > 0).cast("int")).alias("label")
    ).where(col("label") != 0.5)
    doc_features = lookup_join(
        doc_features,
        materialize(mean_labels.withColumn("label", F.round("label"))),
        ["doc_id"],
        "left",
    )
    doc_features = materialize(doc_features)

    sample = _sample_training_rows(
        doc_features.where("has_words").dropna(subset="label"), max_training_rows
    )
    is_good = sample["label"].to_numpy() > 0
    prior_logit = math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    classifier = _Classifier.fit(
        _to_feature_matrix(sample["features"].combine_chunks()), is_good, prior_logit
    )

    scored = doc_features.withColumn("evidence", classifier.evidence("features"))
    outcome = coalesce("label", _sigmoid(col("evidence") + prior_logit))
    return materialize(scored.withColumn("outcome", outcome).drop("features", "label"))


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the pseudo-count of the parent ``rate`` from the overdispersion of ``good`` out of ``n``."""
    n, rate = col("n"), col("rate")
    overdispersion = (col("good") - n * rate) ** 2 / (n * rate * (1 - rate)) - 1
    # Average the intraclass correlation estimates, downweighting small groups without letting large ones dominate.
    (correlation,) = (
        groups.where(n > 1).agg(F.sum(overdispersion / n) / F.sum(1 - 1 / n)).first()
    )
    return 1 / min(max(correlation or 0, 1e-6), 0.5) - 1


def _with_site_rates(scored: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add each document's leave-one-out posterior rate ``<level>_rate`` for every level."""
    totals = F.sum("n").alias("n"), F.sum("good").alias("good")
    sites = materialize(
        scored.groupBy(*levels).agg(
            count("*").alias("n"), F.sum("outcome").alias("good")
        )
    )
    n, good = (total or 0 for total in sites.agg(*totals).first())
    sites = sites.withColumn("rate", lit((good + 1) / (n + 2)))
    rate_cols = {}
    rate = (good - col("outcome") + 1) / (n + 1)
    for depth, level in enumerate(levels, 1):
        groups = materialize(
            sites.groupBy(*levels[:depth]).agg(*totals, F.max("rate").alias("rate"))
        )
        strength = _estimate_prior_strength(groups)
        groups = groups.withColumn(
            "rate", (col("good") + strength * col("rate")) / (col("n") + strength)
        )
        groups = groups.withColumnsRenamed({"n": f"{level}_n", "good": f"{level}_good"})
        sites = lookup_join(sites.drop("rate"), groups, levels[:depth])
        rate = (col(f"{level}_good") - col("outcome") + strength * rate) / (
            col(f"{level}_n") - 1 + strength
        )
        rate_cols[f"{level}_rate"] = rate
    return lookup_join(scored, materialize(sites), levels).withColumns(rate_cols)


def _compute_posteriors(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float,
    max_training_rows: int,
) -> DataFrame:
    scored = _with_evidence(
        docs, labels, [host.alias("host"), path.alias("path")], max_training_rows
    )
    prior = least(greatest("path_rate", lit(1e-9)), lit(1 - 1e-9))
    quality = when(
        col("has_words"), _sigmoid(col("evidence") + log(prior / (1 - prior)))
    ).otherwise(0.0)
    return _with_site_rates(scored, ["host", "path"]).select(
        *ROW_KEY,
        (quality >= threshold).alias("keep"),
        quality.alias("quality"),
        "evidence",
        "host_rate",
        "path_rate",
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``keep``, the posterior ``quality``, ``evidence``, ``host_rate`` and ``path_rate`` per row.

    ``labels`` maps a subset of ``doc_id`` values to a ``quality`` of 0 or 1. The classifier is trained on at most
    ``max_training_rows`` labelled rows, sampled by hash; site rates use all documents. A row is kept if its quality is
    at least ``threshold``.

    Null, empty or blank text has quality 0. A null host or path forms its own group. Null labels are ignored, and
    conflicting labels are resolved by majority vote, with ties left unlabelled. If either class is missing from the
    labels, the evidence is 0; with no labels at all, the quality is 0.5. Duplicate rows each produce an output row.
    Other columns are ignored.
    """
    return _compute_posteriors(
        docs, labels, host, path, threshold, max_training_rows
    ).drop("text_hash")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all their columns."""
    scored = _compute_posteriors(docs, labels, host, path, threshold, max_training_rows)
    return exclude_by_row_key(
        docs, materialize(scored.where(~col("keep")).select(*ROW_KEY).distinct())
    )
