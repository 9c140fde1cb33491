"""Connected components by alternating star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The iteration count
grows with the logarithm of the component size, not with its diameter, and the edge count never increases. A large
component contracts to a hub with an edge to each of its nodes, so every join is salted to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from staymix.operators.joins import salted_join, with_group_totals
from staymix.sources.workspace import materialize


def connected_components(
    edges: DataFrame, src_col: str, dst_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``. The minimum nodes themselves are omitted.

    Edges connect ``src_col`` and ``dst_col``. Each combination of the non-null ``group_keys`` is a separate graph.
    """
    group_keys = list(group_keys)
    canonical_edges = edges.select(
        *group_keys,
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    )
    canonical_edges = materialize(
        canonical_edges.where(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(canonical_edges, group_keys):
        canonical_edges = materialize(
            _small_star(_large_star(canonical_edges, group_keys), group_keys)
        )
    return canonical_edges.withColumnsRenamed({"high": "node", "low": "component"})


def _large_star(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy(*group_keys, "high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    joined_df = salted_join(
        edges, min_neighbours, [*group_keys, "low"], "left", split_by="high"
    )
    return joined_df.select(
        *group_keys, "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("low") == col("lowest")
    joined_df = with_group_totals(
        edges, [*group_keys, "high"], F.min("low").alias("lowest"), split_by="low"
    )
    high = when(is_min_neighbour, col("high")).otherwise(col("low"))
    return joined_df.select(
        *group_keys, high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame, group_keys: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot(group_keys, ["high", "low"], "end", "node")
    degrees = endpoints.groupBy(*group_keys, "node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("has_lower")
    )
    return degrees.where(col("has_lower") & (col("links") > 1)).isEmpty()
