"""Mixes: sparse vectors of shares that sum to 1, such as a prescriber's claims by drug.

A mixes DataFrame has one row per ``scope`` and ``id``:

``scope``         string grouping key; mixes are only compared within a scope
``id``            identifier of the entity that the mix describes
``label``         optional category, also used to break ties between equal distances
``total``         sum of the weights before normalization
``features``      sorted feature names
``shares``        normalized weight of each feature
``squared_norm``  sum of the squared shares
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from staymix.operators.joins import lookup_join, with_group_totals
from staymix.operators.partitioning import deal_by
from staymix.operators.projections import filter_not_null
from staymix.operators.tiles import DISTANCE_DECIMALS
from staymix.sources.workspace import materialize

# Squared distances that differ by more than this cannot tie after rounding, because no distance exceeds sqrt(2).
_TIE_MARGIN = 3 * 10.0**-DISTANCE_DECIMALS


def build_mixes(
    df: DataFrame,
    id_col: str,
    feature_col: str,
    weight: Column,
    scope: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Aggregate weighted feature rows into one mix per ``id_col`` and ``scope``.

    The id, scope and feature columns must be non-null, and ``weight`` must be positive. An id with several labels
    gets the smallest. The result is materialized because every consumer reads it several times.
    """
    df = df.select(
        (col(scope) if scope else lit("")).alias("scope"),
        col(id_col).alias("id"),
        (col(label) if label else lit(None).cast("string")).alias("label"),
        col(feature_col).alias("feature"),
        weight.alias("weight"),
    )
    vectors = (
        df.groupBy("id", "scope", "feature", "label")
        .agg(F.sum("weight").alias("weight"))
        .transform(deal_by, ["id", "scope"])
        .groupBy("id", "scope", "feature")
        .agg(F.sum("weight").alias("weight"), F.min("label").alias("label"))
        .groupBy("id", "scope")
        .agg(
            F.min("label").alias("label"),
            F.sum("weight").alias("total"),
            F.sum(col("weight").cast("double") * col("weight")).alias("squares"),
            sort_array(collect_list(struct("feature", "weight"))).alias("entries"),
        )
    )
    return materialize(
        vectors.select(
            "scope",
            "id",
            "label",
            "total",
            col("entries.feature").cast("array<string>").alias("features"),
            transform("entries.weight", lambda weight: weight / col("total")).alias(
                "shares"
            ),
            (col("squares") / col("total") / col("total")).alias("squared_norm"),
        )
    )


def explode_mixes(mixes: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode each mix into one row per ``feature`` and ``share``, keeping ``passthrough_cols``."""
    return mixes.select(
        *passthrough_cols,
        inline(arrays_zip("features", "shares")).alias("feature", "share"),
    )


def mean_mixes(mixes: DataFrame) -> DataFrame:
    """Compute the unweighted centroid of each scope and label, as anchors for :func:`distances_to_anchors`."""
    labelled = filter_not_null(mixes, "label")
    sums = (
        explode_mixes(labelled, "scope", "label")
        .groupBy("scope", "label", "feature")
        .agg(F.sum("share").alias("sum"))
    )
    return sums.join(
        labelled.groupBy("scope", "label").count(), ["scope", "label"]
    ).select(
        "scope",
        col("label").alias("anchor"),
        "feature",
        (col("sum") / col("count")).alias("share"),
    )


def distances_to_anchors(
    mixes: DataFrame, anchors: DataFrame, join_keys: Sequence[str] = ("scope",)
) -> DataFrame:
    """Compute the Euclidean ``distance`` from each mix to each ``anchor`` with the same ``join_keys``.

    Anchors are a small set of reference vectors, given as rows of ``anchor``, ``feature`` and ``share``. The cost is
    linear in the number of mixes: the squared distance is the sum of the squared norms minus twice the dot product
    over the shared features.
    """
    return _compute_distances(
        mixes, anchors, _anchor_norms(anchors, join_keys), join_keys
    )


def nearest_anchors(mixes: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find each mix's nearest ``anchor`` in its scope, and the ``distance`` to it. Ties go to the smallest anchor."""
    min_norm = F.min("anchor_norm").alias("least")
    norms = with_group_totals(
        _anchor_norms(anchors, ["scope"]), ["scope"], min_norm, split_by="anchor"
    )
    # An anchor that shares no feature with a mix can only be the nearest if it has the smallest norm.
    min_norm_anchors = norms.where(
        col("anchor_norm") <= col("least") + _TIE_MARGIN
    ).drop("least")
    return (
        _compute_distances(mixes, anchors, min_norm_anchors, ["scope"])
        .groupBy("id", "scope", "label")
        .agg(F.min(struct("distance", "anchor")).alias("nearest"))
        .select("scope", "id", "label", "nearest.anchor", "nearest.distance")
    )


def _anchor_norms(anchors: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return anchors.groupBy(*join_keys, "anchor").agg(
        F.sum(col("share") * col("share")).alias("anchor_norm")
    )


def _compute_distances(
    mixes: DataFrame,
    anchors: DataFrame,
    required_anchors: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Compute each mix's distance to the anchors that share a feature with it, and to ``required_anchors``.

    Required anchors join to every mix on a null sentinel feature, which is added to both sides and contributes
    nothing to the dot product.
    """
    weights = anchors.join(_anchor_norms(anchors, join_keys), [*join_keys, "anchor"])
    weights = weights.withColumnRenamed("share", "anchor_share")
    weights = materialize(
        weights.unionByName(required_anchors, allowMissingColumns=True)
    )
    padded = mixes.withColumn(
        "features", concat("features", array(lit(None).cast("string")))
    )
    joined = lookup_join(
        explode_mixes(padded, "scope", "id", "label", "squared_norm"),
        weights,
        [*join_keys, "feature"],
    )
    dot_product = F.sum(coalesce(col("share") * col("anchor_share"), lit(0.0)))
    squared_distance = greatest(
        F.max(col("squared_norm") + col("anchor_norm")) - 2 * dot_product, lit(0.0)
    )
    distance = F.round(sqrt(squared_distance), DISTANCE_DECIMALS)
    return joined.groupBy("scope", "id", "label", "anchor").agg(
        distance.alias("distance")
    )
