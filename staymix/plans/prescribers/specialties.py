"""Comparisons of declared specialties with observed prescribing patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    try_divide,
    when,
)

from staymix.operators.distributions import box_stats, histogram
from staymix.operators.label_distances import (
    PANEL_ROWS,
    estimate_label_distances,
    mean_label_distances,
)
from staymix.operators.mixes import distances_to_anchors, mean_mixes, nearest_anchors
from staymix.operators.neighbours import nearest_neighbours_excluding_self
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import top_k
from staymix.plans.prescribers.claims import (
    DEFAULT_STATE,
    MIX_COLUMN_NAMES,
    PSYCHIATRY,
    STATE,
    compute_claim_totals,
    sum_claims_by_generic,
    with_matrix_position,
    build_pooled_mixes,
)
from staymix.plans.prescribers.profiles import TOP_GENERICS
from staymix.plans.prescribers.similarity import NEIGHBOURS
from staymix.sources.tables import only, read_prescriptions
from staymix.sources.workspace import materialize

# One broad specialty (Internal Medicine) and two narrow ones.
COMPARED_SPECIALTIES = ("Cardiology", "Internal Medicine", PSYCHIATRY)

_PAIR_NAMES = {"label_a": "specialty_a", "label_b": "specialty_b"}


def compute_drug_count_box_stats(prescriptions: DataFrame) -> DataFrame:
    """Compute box-plot statistics of the drug row count per prescriber, by state and specialty."""
    keys = [STATE, "specialty_desc"]
    counts = histogram(
        compute_claim_totals(prescriptions, [*keys, "npi"]), keys, "drug_count"
    )
    return (
        box_stats(counts, keys, "drug_count")
        .withColumnRenamed("rows", "prescribers")
        .drop("upper_fence")
    )


def rank_generics_by_specialty(
    prescriptions: DataFrame, k: int = TOP_GENERICS
) -> DataFrame:
    """Return each specialty's top ``k`` generics by claim count.

    ``lift`` is the generic's share within the specialty divided by its share across all specialties.
    """
    totals = materialize(
        sum_claims_by_generic(prescriptions, ["specialty_desc", "npi"])
        .groupBy("specialty_desc", "generic_name")
        .agg(F.sum("claims").alias("claims"), count("*").alias("prescribers"))
    )
    share = col("claims") / F.sum("claims").over(Window.partitionBy("specialty_desc"))
    overall_share = (
        F.sum("claims").over(Window.partitionBy("generic_name"))
        / totals.agg(F.sum("claims")).scalar()
    )
    scored = totals.withColumns({"share": share, "lift": share / overall_share})
    ranked = top_k(
        scored, ["specialty_desc"], [desc("claims"), "generic_name"], k, "generic_rank"
    )
    return ranked.select(
        "specialty_desc",
        "generic_rank",
        "generic_name",
        "claims",
        "prescribers",
        "share",
        "lift",
    )


def compute_peer_agreement(mixes: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each specialty, compute the fraction of its prescribers' ``k`` nearest neighbours with that specialty."""
    labelled = filter_not_null(mixes, "label")
    return (
        labelled.select("scope", "id", "label")
        .join(nearest_neighbours_excluding_self(labelled, k), ["scope", "id"], "left")
        .groupBy(col("label").alias("specialty_desc"))
        .agg(
            count_distinct("id").alias("prescribers"),
            count("neighbour").alias("peers"),
            count_if(col("neighbour_label") == col("label")).alias("same_specialty"),
        )
        .withColumn("agreement", try_divide("same_specialty", "peers"))
    )


def compare_with_specialty_centroids(mixes: DataFrame) -> DataFrame:
    """Return each prescriber's distance to their specialty's centroid, and the specialty with the nearest centroid."""
    labelled = filter_not_null(mixes, "label")
    centroids = materialize(mean_mixes(mixes))
    own_distances = distances_to_anchors(
        labelled, centroids.withColumn("label", col("anchor")), ["scope", "label"]
    )
    own_distances = own_distances.select(
        "scope", "id", col("distance").alias("own_distance")
    )
    is_atypical = (col("distance") < col("own_distance")) & (
        col("anchor") != col("specialty_desc")
    )
    return (
        nearest_anchors(labelled, centroids)
        .join(own_distances, ["scope", "id"])
        .withColumnsRenamed(MIX_COLUMN_NAMES)
        .select(
            "npi",
            "specialty_desc",
            "own_distance",
            when(is_atypical, col("anchor"))
            .otherwise(col("specialty_desc"))
            .alias("nearest_specialty"),
            col("distance").alias("nearest_distance"),
            is_atypical.alias("is_atypical"),
        )
    )


def downsample_distance_matrix(mixes: DataFrame, pixels: int) -> DataFrame:
    """Downsample the specialty-ordered distance matrix to at most ``pixels`` rows and columns by block averaging.

    Specialties with similar prescribing appear as dark blocks along the diagonal. The matrix is symmetric, so only the
    upper triangle (``pixel_row <= pixel_column``) is returned. Self-distances are excluded.
    """
    indexed = with_matrix_position(
        mixes.withColumnsRenamed(MIX_COLUMN_NAMES).select("npi", "specialty_desc")
    )
    pixel_index = expr(f"matrix_position * {pixels} div {max(pixels, mixes.count())}")
    relabelled = mixes.drop("label").join(
        indexed.select("npi", pixel_index.cast("string")).toDF("id", "label"), "id"
    )
    coords = [col(label_col).cast("int") for label_col in _PAIR_NAMES]
    return mean_label_distances(materialize(relabelled)).select(
        least(*coords).alias("pixel_row"),
        greatest(*coords).alias("pixel_column"),
        "pairs",
        "mean_distance",
    )


def specialty_drug_count_boxes(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    specialties: Sequence[str] = COMPARED_SPECIALTIES,
) -> DataFrame:
    """Compute per-state box-plot statistics of prescriber drug counts for the given specialties."""
    return compute_drug_count_box_stats(
        only(read_prescriptions(spark, data_dir, states), "specialty_desc", specialties)
    )


def specialty_top_generics(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    list_length: int = TOP_GENERICS,
) -> DataFrame:
    """List each specialty's top generics by claim count, with their lift relative to all prescribers."""
    return rank_generics_by_specialty(
        read_prescriptions(spark, data_dir, states), list_length
    )


def specialty_peer_agreement(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    peers: int = NEIGHBOURS,
) -> DataFrame:
    """Measure how often prescribers in one state share a specialty with their nearest neighbours."""
    return compute_peer_agreement(
        build_pooled_mixes(read_prescriptions(spark, data_dir, [state])), peers
    )


def atypical_prescribers(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Measure each prescriber's distance to their specialty's centroid, and find the nearest specialty."""
    return compare_with_specialty_centroids(
        build_pooled_mixes(read_prescriptions(spark, data_dir, states))
    )


def specialty_distance_heatmap(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Aggregate one state's distance matrix to the exact mean distance for every pair of specialties."""
    mixes = build_pooled_mixes(read_prescriptions(spark, data_dir, [state]))
    return mean_label_distances(mixes).withColumnsRenamed(_PAIR_NAMES)


def distance_matrix_picture(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE, pixels: int = 48
) -> DataFrame:
    """Downsample one state's distance matrix to heatmap pixels, which also show structure within specialties.

    Each pixel is the exact mean of its pairwise distances, so the cost is quadratic in the state's prescriber count.
    """
    return downsample_distance_matrix(
        build_pooled_mixes(read_prescriptions(spark, data_dir, [state])), pixels
    )


def approx_specialty_distances(
    spark: SparkSession, data_dir: str, panel_rows: int = PANEL_ROWS
) -> DataFrame:
    """Estimate the nationwide mean distance for every pair of specialties.

    Each prescriber is compared with a sample of ``panel_rows`` to ``2 * panel_rows`` members of every specialty, or
    with all members of smaller specialties. Larger samples cost more but improve precision.
    """
    mixes = build_pooled_mixes(read_prescriptions(spark, data_dir))
    return estimate_label_distances(mixes, panel_rows).withColumnsRenamed(_PAIR_NAMES)
