"""Prescriber similarity search and peer grouping.

Prescribers are compared by the Euclidean distance between their claim shares per generic, so practices with the same
mix are at distance 0 regardless of volume. A *probe* is the query prescriber in a nearest-neighbour search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, lit, size

from staymix.operators.blocks import BLOCK_ROWS
from staymix.operators.joins import lookup_join
from staymix.operators.mixes import distances_to_anchors, explode_mixes
from staymix.operators.neighbours import (
    CALIBRATION_QUERIES,
    single_linkage_clusters,
    nearest_neighbours,
    pairs_within_radius,
)
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import first_per_key, number_rows, top_k
from staymix.plans.prescribers.claims import (
    DEFAULT_STATE,
    MIX_COLUMN_NAMES,
    PSYCHIATRY,
    STATE,
    filter_valid_claims,
    with_matrix_position,
    build_pooled_mixes,
    build_state_mixes,
)
from staymix.plans.prescribers.profiles import get_top_generics
from staymix.session import run_concurrently
from staymix.sources.files import write_csv
from staymix.sources.tables import only, file_row_index, read_prescriptions
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

NEIGHBOURS = 40
CLOSE_DISTANCE = 0.1

# With fewer generics than this, two mixes are often equal by chance.
MIN_GENERICS = 5

_PROBE_KEYS = [STATE, "npi"]


def get_top_psychiatrists(prescribers: DataFrame) -> DataFrame:
    """Return the psychiatrist with the most claims in each scope.

    Expects the columns ``scope``, ``id``, ``label`` and ``total``.
    """
    psychiatrists = prescribers.where(col("label") == PSYCHIATRY)
    return materialize(first_per_key(psychiatrists, ["scope"], [desc("total"), "id"]))


def select_probe_rows(
    prescriptions: DataFrame, npis: Sequence[int] | None
) -> DataFrame:
    """Materialize all rows for ``npis``, or for each state's top psychiatrist by claims if ``npis`` is None."""
    probe_rows = filter_not_null(only(prescriptions, "npi", npis), STATE)
    if npis is None:
        claims = F.sum("total_claim_count").alias("claims")
        by_specialty = (
            filter_valid_claims(probe_rows)
            .groupBy(*_PROBE_KEYS, "specialty_desc")
            .agg(claims)
        )
        totals = by_specialty.groupBy(*_PROBE_KEYS).agg(
            F.min("specialty_desc"), F.sum("claims")
        )
        probes = get_top_psychiatrists(totals.toDF("scope", "id", "label", "total"))
        probe_rows = lookup_join(
            probe_rows,
            probes.select("scope", "id").toDF(*_PROBE_KEYS),
            _PROBE_KEYS,
            "left_semi",
        )
    return materialize(probe_rows)


def rank_probe_rows(probe_rows: DataFrame) -> DataFrame:
    """Sort each probe's rows by descending claim count. The input must be file-backed."""
    return probe_rows.orderBy(
        *_PROBE_KEYS,
        desc_nulls_last("total_claim_count"),
        "drug_name",
        file_row_index(),
    )


def compute_probe_distances(mixes: DataFrame, probes: DataFrame) -> DataFrame:
    """Compute the distance from each probe to every prescriber in the same scope, including the probe itself."""
    distances = distances_to_anchors(
        mixes, explode_mixes(probes, "scope", col("id").alias("anchor"))
    )
    return distances.withColumnsRenamed({**MIX_COLUMN_NAMES, "anchor": "probe_npi"})


def find_probe_neighbours(
    mixes: DataFrame, probes: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Return each probe's ``k`` nearest neighbours, breaking ties by distance matrix order."""
    order_by = ["distance", asc_nulls_last("specialty_desc"), "npi"]
    nearest = top_k(
        compute_probe_distances(mixes, probes),
        [STATE, "probe_npi"],
        order_by,
        k,
        "neighbour_rank",
    )
    return nearest.select(
        STATE, "probe_npi", "neighbour_rank", "npi", "specialty_desc", "distance"
    )


def build_distance_profile(mixes: DataFrame, probe: DataFrame) -> DataFrame:
    """Return one probe's row of the distance matrix, with each prescriber's matrix index and distance rank."""
    indexed = with_matrix_position(compute_probe_distances(mixes, probe))
    rank = (col("place") + 1).alias("distance_rank")
    ranked = number_rows(indexed, ["distance", "matrix_position"], "place")
    return ranked.select(
        "npi", "probe_npi", "specialty_desc", "matrix_position", "distance", rank
    )


def find_close_pairs(
    mixes: DataFrame,
    max_distance: float = CLOSE_DISTANCE,
    min_generics: int = MIN_GENERICS,
) -> DataFrame:
    """Find all same-state prescriber pairs within ``max_distance``, with their number of shared generics."""
    pairs = pairs_within_radius(
        mixes.where(size("features") >= min_generics), max_distance
    )
    return pairs.toDF(STATE, "npi_a", "npi_b", "distance", "shared_generics")


def build_peer_groups(
    mixes: DataFrame,
    max_distance: float = CLOSE_DISTANCE,
    min_generics: int = MIN_GENERICS,
) -> DataFrame:
    """Group prescribers into connected components of :func:`find_close_pairs`. Unlinked prescribers are singletons."""
    is_eligible = size("features") >= min_generics
    singletons = mixes.where(~is_eligible).select(
        "scope", "id", col("id").alias("group"), lit(0).alias("links")
    )
    members = materialize(
        single_linkage_clusters(mixes.where(is_eligible), max_distance).unionByName(
            singletons
        )
    )
    group_sizes = materialize(
        members.groupBy("scope", "group").count().where(col("count") > 1)
    )
    joined = lookup_join(members, group_sizes, ["scope", "group"], "left").fillna(
        {"count": 1}
    )
    return joined.select("scope", "id", "group", "count", "links").toDF(
        STATE, "npi", "group_npi", "group_size", "links"
    )


def similar_prescribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
    probe_npis: Sequence[int] | None = None,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Find each probe's nearest neighbours in its state. Probes default to each state's top psychiatrist by claims.

    Saves two CSV tables that explain the result: ``probe_generics``, each probe's top generics by claim count, and
    ``probe_rows``, its source rows sorted by descending claim count.
    """
    prescriptions = read_prescriptions(spark, data_dir, states)
    mixes, probe_rows = run_concurrently(
        spark,
        lambda: build_state_mixes(prescriptions),
        lambda: select_probe_rows(prescriptions, probe_npis),
    )
    with new_run(spark, output_dir) as run_dir:
        nearest, *_ = run_concurrently(
            spark,
            lambda: find_probe_neighbours(
                mixes, build_state_mixes(probe_rows), neighbours
            ),
            lambda: write_csv(
                get_top_generics(probe_rows, _PROBE_KEYS), f"{run_dir}/probe_generics"
            ),
            lambda: write_csv(rank_probe_rows(probe_rows), f"{run_dir}/probe_rows"),
        )
    return nearest


def probe_top_generics(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    probe_npis: Sequence[int] | None = None,
) -> DataFrame:
    """List each probe's top generics by claim count, to show what it has in common with its neighbours."""
    return get_top_generics(
        select_probe_rows(read_prescriptions(spark, data_dir, states), probe_npis),
        _PROBE_KEYS,
    )


def probe_claim_rows(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    probe_npis: Sequence[int] | None = None,
) -> DataFrame:
    """List each probe's source rows by descending claim count, to break its generics down by product."""
    return rank_probe_rows(
        select_probe_rows(read_prescriptions(spark, data_dir, states), probe_npis)
    )


def probe_distance_profile(
    spark: SparkSession,
    data_dir: str,
    probe_npi: int | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Compute the distance from one probe to every prescriber nationwide.

    The probe defaults to the psychiatrist in ``state`` with the most claims.
    """
    mixes = build_pooled_mixes(read_prescriptions(spark, data_dir))
    state_npis = (
        filter_valid_claims(read_prescriptions(spark, data_dir, [state]))
        .select(col("npi").alias("id"))
        .distinct()
    )
    probe = (
        get_top_psychiatrists(mixes.join(state_npis, "id"))
        if probe_npi is None
        else only(mixes, "id", [probe_npi])
    )
    return build_distance_profile(mixes, probe)


def nearest_prescribers_in_state(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Find each prescriber's exact nearest neighbours within the same state."""
    nearest = nearest_neighbours(
        build_state_mixes(read_prescriptions(spark, data_dir, states)), neighbours
    )
    return nearest.toDF(
        STATE,
        "npi",
        "neighbour_rank",
        "neighbour_npi",
        "neighbour_specialty",
        "distance",
    )


def approx_nearest_prescribers(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = NEIGHBOURS,
    recall: float = 0.95,
    block_rows: int = BLOCK_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Find each prescriber's approximate nearest neighbours nationwide, targeting the given ``recall``.

    Blocks of ``block_rows`` similar prescribers are pruned beyond a distance threshold, which is calibrated by
    running an exact search for about ``calibration_queries`` prescribers.
    """
    unlabelled = build_pooled_mixes(read_prescriptions(spark, data_dir)).withColumn(
        "label", lit(None).cast("string")
    )
    nearest = nearest_neighbours(
        unlabelled, neighbours, recall, block_rows, calibration_queries
    )
    return nearest.drop("scope", "neighbour_label").toDF(
        "npi", "neighbour_rank", "neighbour_npi", "distance"
    )


def close_prescriber_pairs(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    max_distance: float = CLOSE_DISTANCE,
) -> DataFrame:
    """List all same-state prescriber pairs whose mixes are within ``max_distance``."""
    return find_close_pairs(
        build_state_mixes(read_prescriptions(spark, data_dir, states)), max_distance
    )


def prescriber_peer_groups(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    max_distance: float = CLOSE_DISTANCE,
) -> DataFrame:
    """Group each state's prescribers by single-linkage clustering of their mixes, with threshold ``max_distance``."""
    return build_peer_groups(
        build_state_mixes(read_prescriptions(spark, data_dir, states)), max_distance
    )
