"""K-means clustering and principal component analysis (PCA) of mixes.

Each pass aggregates one matrix whose size depends on the vocabulary, never on the number of mixes.
In MLlib, only the RDD-based k-means accepts initial centres, and it tests convergence by centre movement rather than
by the number of reassigned rows. MLlib's PCA does not centre the scores.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from staymix.operators.bounded import TooManyRowsError, collect_bounded, distinct_values
from staymix.operators.convergence import ConvergenceError
from staymix.operators.mixes import explode_mixes
from staymix.operators.sparse_rows import SparseRows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_MODEL_CELLS = 1 << 22
MAX_PASSES = 300
_MAX_FEATURES = 100_000
_TREE_REDUCE_FAN_IN = 16
_VARIANCE_EPSILON = 1e-15

# Takes a batch of mixes and their shares as a dense matrix over the vocabulary.
MatrixFunction = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


class Clustering(NamedTuple):
    """K-means model. Mixes are assigned to the nearest of ``seeds``; ``centres`` are the exact cluster means."""

    vocabulary: list[str]
    seeds: np.ndarray
    centres: np.ndarray


class Components(NamedTuple):
    """PCA model: the ``mean`` mix, unit-length principal ``axes`` (one per row) and their explained ``variances``."""

    vocabulary: list[str]
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray


def collect_vocabulary(mixes: DataFrame) -> list[str]:
    """Return the sorted distinct features across all mixes."""
    return distinct_values(explode_mixes(mixes), "feature", _MAX_FEATURES)


def fit_clusters(
    mixes: DataFrame, tolerance: float = 0.01, max_passes: int = MAX_PASSES
) -> Clustering:
    """Fit k-means with Lloyd's algorithm, starting from one cluster per label, including null.

    The within-cluster sum of squares never increases, so the result is at least as compact as grouping by label.
    The fit converges when the fraction of mixes that would be reassigned is at most ``tolerance``.
    """
    vocabulary = collect_vocabulary(mixes)
    label_to_index = {
        label: index
        for index, label in enumerate([None, *distinct_values(mixes, "label")])
    }

    def update_clusters(
        seeds: np.ndarray | None, previous_seeds: np.ndarray | None = None
    ) -> tuple[Clustering, float]:
        """Cluster by ``seeds``, or by label if None. Also return the fraction reassigned since ``previous_seeds``."""
        num_clusters = len(label_to_index if seeds is None else seeds)

        def compute_cluster_sums(
            batch: pa.RecordBatch, shares: np.ndarray
        ) -> np.ndarray:
            if seeds is None:
                assignments = np.array(
                    [label_to_index[label] for label in batch["label"].to_pylist()]
                )
            else:
                assignments = _find_nearest_centres(shares, seeds)
            ones = np.ones(len(shares))
            reassigned = (
                ones
                if previous_seeds is None
                else assignments != _find_nearest_centres(shares, previous_seeds)
            )
            return (np.arange(num_clusters)[:, None] == assignments) @ np.column_stack(
                [ones, reassigned, shares]
            )

        sums = _sum_over_mixes(
            mixes, vocabulary, compute_cluster_sums, (num_clusters, len(vocabulary) + 2)
        )
        non_empty = sums[:, 0] > 0
        centres = sums[non_empty, 2:] / sums[non_empty, :1]
        reassigned_fraction = sums[:, 1].sum() / max(1, sums[:, 0].sum())
        return (
            Clustering(
                vocabulary, centres if seeds is None else seeds[non_empty], centres
            ),
            reassigned_fraction,
        )

    initial_model, _ = update_clusters(None)
    model, _ = update_clusters(initial_model.centres)
    for _ in range(max_passes):
        next_model, reassigned_fraction = update_clusters(model.centres, model.seeds)
        if reassigned_fraction <= tolerance:
            return model
        model = next_model
    raise ConvergenceError(f"Clusters were still changing after {max_passes} passes.")


def assign_clusters(mixes: DataFrame, model: Clustering) -> DataFrame:
    """Return each mix's ``id``, ``label``, ``cluster`` index and ``distance`` from the cluster centre."""

    def assign_batch(_: pa.RecordBatch, shares: np.ndarray) -> np.ndarray:
        assignments = _find_nearest_centres(shares, model.seeds)
        return np.column_stack(
            [assignments, np.linalg.norm(shares - model.centres[assignments], axis=1)]
        )

    cluster = col("values")[0].cast("int")
    distance = col("values")[1]
    assigned_df = _map_mixes(mixes, model.vocabulary, assign_batch)
    return assigned_df.select(
        "id", "label", cluster.alias("cluster"), distance.alias("distance")
    )


def fit_pca(
    mixes: DataFrame,
    num_components: int,
    max_cells: int = MAX_MODEL_CELLS,
    max_passes: int = MAX_PASSES,
) -> Components:
    """Fit the top principal components by subspace iteration. Zero-variance components get an all-zero axis.

    Each pass multiplies the covariance matrix by as many basis vectors as ``max_cells`` allows. For a vocabulary
    of up to about 2,000 features, the basis spans the full space and the first pass is exact.
    """
    vocabulary = collect_vocabulary(mixes)
    num_rows = max(1, mixes.count())
    num_features = len(vocabulary)
    subspace_dim = min(
        num_features, max(2 * num_components, max_cells // max(1, num_features) - 1)
    )
    basis = (
        None
        if subspace_dim == num_features
        else np.linalg.qr(
            np.random.default_rng(0).normal(size=(num_features, subspace_dim))
        )[0]
    )

    for _ in range(max_passes):

        def compute_moments(
            _: pa.RecordBatch, shares: np.ndarray, basis: np.ndarray | None = basis
        ) -> np.ndarray:
            return np.column_stack(
                [
                    shares.sum(axis=0),
                    shares.T @ (shares if basis is None else shares @ basis),
                ]
            )

        moments = (
            _sum_over_mixes(
                mixes, vocabulary, compute_moments, (num_features, subspace_dim + 1)
            )
            / num_rows
        )
        basis = np.eye(num_features) if basis is None else basis
        mean = moments[:, 0]
        covariance_product = moments[:, 1:] - np.outer(mean, mean @ basis)
        variances, rotation = (
            array[..., ::-1][..., :num_components]
            for array in np.linalg.eigh(basis.T @ covariance_product)
        )
        eigenvectors = basis @ rotation
        if np.allclose(
            covariance_product @ rotation, eigenvectors * variances, rtol=0, atol=1e-10
        ):
            break
        basis = np.linalg.qr(covariance_product)[0]
    else:
        raise ConvergenceError(
            f"Components were still changing after {max_passes} passes."
        )

    model = Components(
        vocabulary,
        mean,
        np.zeros((num_components, num_features)),
        np.zeros(num_components),
    )
    for index in np.flatnonzero(variances > _VARIANCE_EPSILON):
        axis = eigenvectors[:, index]
        model.axes[index] = axis * np.sign(axis[np.argmax(np.abs(axis))])
        model.variances[index] = variances[index] * num_rows / (num_rows - 1)
    return model


def project_onto_components(mixes: DataFrame, model: Components) -> DataFrame:
    """Return each mix's ``id``, ``label`` and array of principal component ``scores``."""
    scores_df = _map_mixes(
        mixes, model.vocabulary, lambda _, shares: (shares - model.mean) @ model.axes.T
    )
    return scores_df.withColumnRenamed("values", "scores")


def weights_table(
    spark: SparkSession, matrix: np.ndarray, vocabulary: list[str]
) -> DataFrame:
    """Return the non-zero entries of a model matrix as ``row`` (zero-based), ``feature`` and ``weight``."""
    rows, columns = np.nonzero(matrix)
    features = pa.array(vocabulary, pa.string()).take(columns)
    return spark.createDataFrame(
        pa.table({"row": rows, "feature": features, "weight": matrix[rows, columns]})
    )


def _find_nearest_centres(shares: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * (shares @ centres.T), axis=1)


def _apply_to_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: list[str], func: MatrixFunction
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    feature_names = pa.array(vocabulary, pa.string())
    for batch in batches:
        for row_slice, chunk in SparseRows.of(batch, feature_names).steps(
            len(feature_names)
        ):
            yield batch[row_slice], func(batch[row_slice], chunk.dense())


def _map_mixes(
    mixes: DataFrame, vocabulary: list[str], func: MatrixFunction
) -> DataFrame:
    """Return each mix's ``id``, ``label`` and the ``values`` that ``func`` computes for it."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in _apply_to_batches(batches, vocabulary, func):
            list_array = pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, values.shape[1]), values.ravel()
            )
            yield batch.select(["id", "label"]).append_column("values", list_array)

    input_df = mixes.select("id", "label", "features", "shares")
    return input_df.mapInArrow(
        map_partition, "id long, label string, values array<double>"
    )


def _sum_over_mixes(
    mixes: DataFrame,
    vocabulary: list[str],
    func: MatrixFunction,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices that ``func`` returns for each batch of mixes."""
    if math.prod(shape) > MAX_MODEL_CELLS:
        raise TooManyRowsError(
            f"Expected a model of at most {MAX_MODEL_CELLS:,} weights, not {shape[0]} x {shape[1]}."
        )
    input_df = mixes.select("label", "features", "shares")
    return sum_matrices(
        input_df,
        lambda batches: (
            matrix for _, matrix in _apply_to_batches(batches, vocabulary, func)
        ),
        shape,
    )


def sum_matrices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices that ``func`` yields for a materialized table, per partition and then by tree reduction."""

    def sum_to_batch(matrices: Iterator[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch({"matrix": [sum(matrices, np.zeros(shape)).tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield sum_to_batch(func(batches))

    def merge_partial_sums(table: pa.Table) -> pa.Table:
        return pa.table(
            sum_to_batch(
                np.frombuffer(cell.as_buffer()).reshape(shape)
                for cell in table["matrix"]
            )
        )

    partial_sums = df.mapInArrow(sum_partition, "matrix binary")
    partial_sums = partial_sums.withColumn("branch", spark_partition_id())
    num_branches = df.rdd.getNumPartitions()
    while num_branches > _TREE_REDUCE_FAN_IN:
        num_branches = math.ceil(num_branches / _TREE_REDUCE_FAN_IN)
        grouped = partial_sums.withColumn(
            "branch", pmod("branch", lit(num_branches))
        ).groupBy("branch")
        partial_sums = grouped.applyInArrow(
            lambda table: merge_partial_sums(table).append_column(
                "branch", table["branch"][:1]
            ),
            "matrix binary, branch int",
        )
    # Without orderBy, Spark would evaluate the limit incrementally: one partition, then four, then the rest.
    rows = collect_bounded(
        partial_sums.orderBy("branch"), _TREE_REDUCE_FAN_IN, "partial sums"
    )
    return sum(
        (np.frombuffer(row.matrix).reshape(shape) for row in rows), np.zeros(shape)
    )
