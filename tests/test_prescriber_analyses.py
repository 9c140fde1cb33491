"""Tests for parameters, output files, and prescription analyses that have no SQL definition."""

import random

import numpy as np
import pytest
from staymix.operators.mix_models import fit_pca
from staymix.plans.prescribers import similarity
from staymix.plans.prescribers.claims import build_pooled_mixes
from staymix.plans.prescribers.classifier import specialty_classifier
from staymix.plans.prescribers.wide_tables import export_prescriber_tables
from staymix.sources.tables import read_prescriptions
from staymix.sources.versions import Versions
from tests.brute_force import DenseMixes
from tests.support import collect_sorted_rows, get_sample_dir


@pytest.fixture
def saved(spark, tmp_path):
    """Return a function that resolves an output's path in the latest version under ``tmp_path``."""
    return lambda name: f"{Versions(spark, str(tmp_path)).latest()}/{name}"


def test_approx_nearest_prescribers_prunes_blocks_with_high_recall(spark):
    dense = DenseMixes.read(get_sample_dir("sf0.01"))
    neighbours = np.array(
        collect_sorted_rows(
            similarity.approx_nearest_prescribers(
                spark, get_sample_dir("sf0.01"), block_rows=40
            )
        )
    )
    query_idx, neighbour_idx = (
        np.searchsorted(dense.ids, neighbours[:, column]) for column in (0, 2)
    )
    distances = dense.distances()
    assert neighbours[:, 1].tolist() == list(range(1, 41)) * len(dense.ids)
    assert neighbours[:, 3] == pytest.approx(
        distances[query_idx, neighbour_idx], abs=1e-9
    )
    assert np.lexsort((neighbour_idx, neighbours[:, 3], query_idx)).tolist() == list(
        range(len(neighbours))
    )
    assert (
        0.9 <= np.mean(neighbours[:, 3] <= np.sort(distances)[query_idx, 39] + 1e-9) < 1
    )


def test_pca_is_consistent_across_partition_counts_and_solvers(spark):
    mixes_df = build_pooled_mixes(read_prescriptions(spark, get_sample_dir("sf0.001")))
    direct_pca = fit_pca(mixes_df, 2)
    assert fit_pca(mixes_df.repartition(20), 2).axes == pytest.approx(
        direct_pca.axes, abs=1e-9
    )
    iterative_pca = fit_pca(mixes_df, 2, max_cells=40 * len(direct_pca.vocabulary))
    assert iterative_pca.axes == pytest.approx(direct_pca.axes, abs=1e-6)


def test_classifier_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, tmp_path, saved
):
    dense = DenseMixes.read(get_sample_dir("sf0.01"))
    result_df = specialty_classifier(spark, get_sample_dir("sf0.01"), str(tmp_path))
    _, split, labels, predictions = map(np.array, zip(*collect_sorted_rows(result_df)))
    classes = sorted(set(labels[split == "train"]))
    is_test = split == "test"
    centroids = [
        dense.shares[(split == "train") & (labels == label)].mean(axis=0)
        for label in classes
    ]
    baseline_predictions = np.array(classes)[
        np.argmin(
            [np.linalg.norm(dense.shares - centroid, axis=1) for centroid in centroids],
            axis=0,
        )
    ]
    accuracy, baseline_accuracy = (
        (predicted == labels)[is_test].mean()
        for predicted in (predictions, baseline_predictions)
    )

    assert is_test.sum() >= 100 and accuracy >= baseline_accuracy - 0.03
    report = spark.read.json(saved("report")).first()
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline_accuracy)
    )
