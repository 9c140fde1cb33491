"""Euclidean search over the mixes of each scope: k-nearest neighbours, radius search and single-linkage clustering."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from staymix.operators import tiles
from staymix.operators.blocks import BLOCK_ROWS, Blocks
from staymix.operators.components import connected_components
from staymix.operators.joins import lookup_join
from staymix.operators.ranking import top_k
from staymix.sources.workspace import materialize

CALIBRATION_QUERIES = 1000

# A tile that emits pairs may have to emit all of them, so it is kept smaller than a tile that aggregates them.
_PAIR_BLOCK_ROWS = 640


def nearest_neighbours(
    mixes: DataFrame,
    k: int,
    recall: float | None = None,
    block_rows: int = BLOCK_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each mix within its scope, including the mix itself.

    Returns ``scope``, ``id``, ``rank``, ``neighbour``, ``neighbour_label`` and ``distance``. Ties are broken by label
    (nulls last), then by id. Each mix's own block is searched first, and the k-th distance there is its search radius.

    The result is exact unless ``recall`` is set. In that case, an exact search on a sample of about
    ``calibration_queries`` mixes estimates the fraction of the radius needed to achieve that recall, and blocks
    beyond it are pruned.
    """
    blocks = Blocks(mixes, max(block_rows, k), skip_repeats=True)
    kernel = partial(tiles.nearest, k=k)
    combine = partial(tiles.keep_nearest, k=k)
    local_neighbours = blocks.stay_home(
        {"radius": lit(math.inf), "reach": lit(0.0)}, kernel, tiles.NEIGHBOURS_SCHEMA
    )
    if not blocks.is_split:
        return local_neighbours.drop("reach")

    local_neighbours = materialize(local_neighbours)
    radii = local_neighbours.where(col("rank") == k).select(
        "scope", "id", col("distance").alias("radius")
    )
    queries = blocks.members.join(radii, ["id", "scope"], "left").fillna(
        {"radius": math.inf}
    )

    def search(query_filter: Column, max_reach: float) -> DataFrame:
        cross_block_neighbours = blocks.visit_others(
            queries.where(query_filter),
            max_reach,
            kernel,
            tiles.NEIGHBOURS_SCHEMA,
            combine,
        )
        order_by = ["distance", asc_nulls_last("neighbour_label"), "neighbour"]
        return top_k(
            local_neighbours.where(query_filter).unionByName(cross_block_neighbours),
            ["id", "scope"],
            order_by,
            k,
            "rank",
        )

    radius_fraction = 1.0
    if recall is not None:
        sample_modulus = max(1, blocks.largest_scope // calibration_queries)
        ground_truth = search(pmod(xxhash64("id"), lit(sample_modulus)) == 0, 1.0)
        radius_fraction = ground_truth.agg(
            coalesce(percentile_approx("reach", recall), lit(1.0))
        ).first()[0]
    return search(lit(True), radius_fraction).drop("reach")


def nearest_neighbours_excluding_self(
    mixes: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run an exact :func:`nearest_neighbours` search, excluding self-matches."""
    neighbours = nearest_neighbours(mixes, k + 1, block_rows=block_rows).where(
        col("id") != col("neighbour")
    )
    return top_k(neighbours, ["id", "scope"], ["rank"], k, "rank")


def pairs_within_radius(
    mixes: DataFrame,
    radius: float = math.inf,
    block_rows: int = _PAIR_BLOCK_ROWS,
    count_shared: bool = True,
) -> DataFrame:
    """Find all pairs of mixes in the same scope that are at most ``radius`` apart.

    Returns ``scope``, ``id_a``, ``id_b`` and ``distance``, where ``id_a < id_b``. If ``count_shared`` is set, also
    returns ``shared``, the number of features in common.
    """
    pairs = Blocks(mixes, block_rows).meet_once(
        radius, partial(tiles.pairs, count_shared=count_shared), tiles.PAIRS_SCHEMA
    )
    return pairs if count_shared else pairs.drop("shared")


def single_linkage_clusters(
    mixes: DataFrame, radius: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster mixes into connected components, where an edge joins two mixes at most ``radius`` apart.

    Returns ``scope``, ``id``, ``group`` (the lowest id in the cluster) and ``links`` (the node degree). Identical
    mixes are deduplicated before the search, and tiles emit a spanning forest instead of pairs, so the edges of a
    large clique are never listed in full.
    """
    dedup_keys = ["scope", "features", "shares"]
    mix_counts = mixes.groupBy(*dedup_keys).agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    members = materialize(
        lookup_join(
            mixes, materialize(mix_counts.where(col("copies") > 1)), dedup_keys, "left"
        ).withColumns(
            {"node": coalesce("node", "id"), "copies": coalesce("copies", lit(1))}
        )
    )
    blocks = Blocks(
        members.where(col("id") == col("node")), block_rows, carried=["copies"]
    )
    forest = materialize(blocks.meet_once(radius, tiles.links, tiles.LINKS_SCHEMA))
    nodes = materialize(
        forest.groupBy("scope", col("id").alias("node"))
        .agg(F.sum("links").alias("links"))
        .join(
            connected_components(forest, "id", "linked_to", ["scope"]),
            ["scope", "node"],
            "left",
        )
    )
    return lookup_join(
        members.select("scope", "id", "node", "copies"),
        nodes,
        ["scope", "node"],
        "left",
    ).select(
        "scope",
        "id",
        coalesce("component", "node").alias("group"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
    )
