"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted from counts.

A byte is decomposed into eight binary decisions. Each of the 255 possible decisions has a context tree over the
preceding bytes, whose nodes count the zeros and ones observed after their context. A node's weighted probability is the
average of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. This sets the
mixing weight between the node and deeper contexts. KT estimates depend only on counts, so text order is irrelevant.

A *gram* is a byte n-gram packed into an integer: the predicted byte in the lowest bits, then the preceding byte, and so
on. Subtrees below the last two context bytes are independent and are weighted on the executors. Only the two levels
above them, at most 257 x 255 nodes, are combined on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from staymix.llm.shipping import broadcast_model
from staymix.operators.partitioning import deal_by

MIN_DEPTH, MAX_DEPTH = 2, 4
_GRAMS_PER_STEP = 50_000


class TreeLevel(NamedTuple):
    """The nodes at one depth, sorted by ``context << 8 | decision``. ``log_children`` is NaN for leaves."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def log_estimate(self) -> np.ndarray:
        """Return the natural log of the KT probability of each node's observations."""
        gamma_args = np.stack(
            (self.zeros + 0.5, self.ones + 0.5, self.zeros + self.ones + 1)
        )
        unique_args, inverse = np.unique(gamma_args, return_inverse=True)
        log_gammas = np.fromiter(map(math.lgamma, unique_args.tolist()), float)
        lgamma_zeros, lgamma_ones, lgamma_total = log_gammas[inverse].reshape(
            gamma_args.shape
        )
        return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log weighted probability and the mixing weight of its own KT estimate."""
        log_kt = self.log_estimate()
        log_total = np.logaddexp(
            log_kt, np.where(np.isnan(self.log_children), log_kt, self.log_children)
        )
        return log_total - math.log(2), np.exp(log_kt - log_total)


def _merge(nodes: np.ndarray, *measures: np.ndarray) -> tuple[TreeLevel, np.ndarray]:
    """Sum the measures by node, returning the merged level and each input node's index in it."""
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    return (
        TreeLevel(
            node_ids,
            *(np.bincount(inverse, measure, len(node_ids)) for measure in measures),
        ),
        inverse,
    )


def _get_ancestors(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes & ((1 << 8 * (depth + 1)) - 1)


class _Subtrees:
    """Tree levels from the leaves up to depth 1, built from the grams of a batch of complete subtrees."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int):
        shifts = np.arange(7, -1, -1)
        # A decision is encoded as a leading 1 followed by the bits of the byte that are already known.
        decisions = (grams[:, None] & 255 | 256) >> shifts + 1
        self.leaves = (grams[:, None] & ~255 | decisions).ravel()
        self.bits = (grams[:, None] >> shifts & 1).ravel()
        freqs = np.repeat(counts, 8)
        level, indices = _merge(
            self.leaves,
            freqs * (1 - self.bits),
            freqs * self.bits,
            np.full(len(freqs), np.nan),
        )
        self.paths = []
        for parent_depth in range(depth - 1, 0, -1):
            log_weighted, kt_weight = level.weigh()
            self.paths.append((level, kt_weight, indices))
            level, parents = _merge(
                _get_ancestors(level.node, parent_depth),
                level.zeros,
                level.ones,
                log_weighted,
            )
            indices = parents[indices]
        self.part_of_depth_one = level

    def log10_probabilities(
        self, top_levels: list[tuple[TreeLevel, np.ndarray]]
    ) -> np.ndarray:
        """Return log10 P(byte | context) for each gram, given the fully aggregated levels at depths 1 and 0."""
        paths = list(self.paths)
        for depth, (level, kt_weight) in zip((1, 0), top_levels):
            paths.append(
                (
                    level,
                    kt_weight,
                    np.searchsorted(level.node, _get_ancestors(self.leaves, depth)),
                )
            )
        mixed = None
        for level, kt_weight, indices in paths:
            zeros = level.zeros[indices]
            ones = level.ones[indices]
            estimate = (np.where(self.bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            mixed = (
                estimate
                if mixed is None
                else kt_weight[indices] * estimate + (1 - kt_weight[indices]) * mixed
            )
        return np.log10(mixed).reshape(-1, 8).sum(axis=1)


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (gram, count) rows so that no subtree is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            (buffer, [batch["gram"].to_numpy(), batch["count"].to_numpy()])
        )
        if buffer.shape[1] >= _GRAMS_PER_STEP:
            subtree_ids = buffer[0] >> 8 & 0xFFFF
            if split_index := np.searchsorted(subtree_ids, subtree_ids[-1]):
                yield buffer[:, :split_index]
                buffer = buffer[:, split_index:]
    if buffer.size:
        yield buffer


def compute_gram_probabilities(gram_counts: DataFrame, depth: int) -> DataFrame:
    """Fit a context tree on the ``count`` column of a materialized table and return each gram's ``log10_probability``.

    Grams with a count of 0 are scored without affecting the tree. A subtree has at most 256 ** (depth - 1) grams,
    regardless of corpus size.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in _rebatch_by_subtree(batches):
            yield pa.record_batch(
                _Subtrees(grams, counts, depth).part_of_depth_one._asdict()
            )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in _rebatch_by_subtree(batches):
            probabilities = _Subtrees(grams, counts, depth).log10_probabilities(
                top_levels.value
            )
            yield pa.record_batch({"gram": grams, "log10_probability": probabilities})

    subtrees = gram_counts.withColumn(
        "subtree", shiftright("gram", 8).bitwiseAND(0xFFFF)
    )
    subtrees = (
        deal_by(subtrees, ["subtree"])
        .sortWithinPartitions("subtree")
        .select("gram", "count")
    )
    partials = subtrees.mapInArrow(
        compute_partials, "node long, zeros double, ones double, log_children double"
    )
    totals = (
        partials.groupBy("node").sum(*TreeLevel._fields[1:]).toArrow().sort_by("node")
    )
    level_one = TreeLevel(*(column.to_numpy() for column in totals.columns))
    log_weighted, kt_weight = level_one.weigh()
    root, _ = _merge(
        _get_ancestors(level_one.node, 0), level_one.zeros, level_one.ones, log_weighted
    )
    top_levels = broadcast_model(
        gram_counts.sparkSession, [(level_one, kt_weight), (root, root.weigh()[1])]
    )
    return subtrees.mapInArrow(predict, "gram long, log10_probability double")
