"""Drug-level claim analyses: totals, brand shares, distributions and co-prescribing."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    translate,
    trim,
    when,
)

from staymix.functions.arithmetic import sum_or_zero
from staymix.operators.cooccurrence import count_cooccurrences
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import top_k
from staymix.plans.prescribers.claims import STATE, filter_valid_claims
from staymix.sources.tables import only, read_prescriptions
from staymix.sources.workspace import materialize

_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Relative percentile rank error is at most 1 / accuracy; HyperLogLog error with 2 ** 13 registers is about 1.2%.
_PERCENTILE_ACCURACY = 1000
_SKETCH_BITS = 13


def total_claims_by_drug(prescriptions: DataFrame) -> DataFrame:
    """Total the claims and distinct prescribers per state and drug, with each drug's national claim total."""
    return (
        filter_not_null(prescriptions, "drug_name")
        .groupBy(STATE, "drug_name")
        .agg(
            sum_or_zero("total_claim_count").alias("claims"),
            count_distinct("npi").alias("prescribers"),
        )
        .withColumn(
            "national_claims", F.sum("claims").over(Window.partitionBy("drug_name"))
        )
    )


def compute_brand_shares(prescriptions: DataFrame) -> DataFrame:
    """Compute brand claim share and top brand per state and generic. Any name other than the generic's is a brand."""

    def normalize_name(col_name: str) -> Column:
        return translate(trim(col_name), string.ascii_lowercase, string.ascii_uppercase)

    claims = col("product_claims")
    is_brand = col("is_brand")
    brand_claims = sum_or_zero(when(is_brand, claims))
    return (
        filter_not_null(prescriptions, STATE, "drug_name", "generic_name")
        .where(col("total_claim_count") > 0)
        .groupBy(STATE, "generic_name", "drug_name")
        .agg(F.sum("total_claim_count").alias("product_claims"))
        .withColumn(
            "is_brand", normalize_name("drug_name") != normalize_name("generic_name")
        )
        .groupBy(STATE, "generic_name")
        .agg(
            count("*").alias("products"),
            F.sum(claims).alias("claims"),
            brand_claims.alias("brand_claims"),
            (brand_claims / F.sum(claims)).alias("brand_share"),
            F.min(when(is_brand, struct(-claims, "drug_name")))["drug_name"].alias(
                "top_brand"
            ),
        )
    )


def find_co_prescribed_generics(
    prescriptions: DataFrame, partners: int = 10
) -> DataFrame:
    """Return each generic's top co-prescribed generics, ranked by Jaccard similarity of their prescriber sets."""
    prescriber_generics = materialize(
        filter_valid_claims(prescriptions).select("npi", "generic_name").distinct()
    )
    prescriber_counts = prescriber_generics.groupBy("generic_name").count()
    shared = col("shared")
    symmetric_pairs = array(
        array("feature_a", "feature_b"), array("feature_b", "feature_a")
    )
    pairs = (
        count_cooccurrences(prescriber_generics, "npi", "generic_name")
        .join(prescriber_counts.toDF("feature_a", "size_a"), "feature_a")
        .join(prescriber_counts.toDF("feature_b", "size_b"), "feature_b")
        .withColumn("pair", explode(symmetric_pairs))
        .select(
            col("pair")[0].alias("generic_name"),
            col("pair")[1].alias("partner_name"),
            shared.alias("shared_prescribers"),
            (shared / (col("size_a") + col("size_b") - shared)).alias("jaccard"),
        )
    )
    ranked = top_k(
        pairs,
        ["generic_name"],
        [desc("jaccard"), "partner_name"],
        partners,
        "partner_rank",
    )
    return ranked.select(
        "generic_name", "partner_rank", "partner_name", "shared_prescribers", "jaccard"
    )


def estimate_claim_percentiles(prescriptions: DataFrame) -> DataFrame:
    """Estimate claim count percentiles per generic. Counts are unbounded, so this uses a sketch, not a histogram."""
    fractions = [percent / 100 for percent in _PERCENTILES]
    estimates = percentile_approx("total_claim_count", fractions, _PERCENTILE_ACCURACY)
    columns = (
        estimates[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(_PERCENTILES)
    )
    claims = filter_not_null(prescriptions, "generic_name", "total_claim_count")
    return claims.groupBy("generic_name").agg(count("*").alias("claim_rows"), *columns)


def estimate_prescriber_counts(prescriptions: DataFrame) -> DataFrame:
    """Estimate prescribers per generic and state, merging the HyperLogLog sketches into a national row (null state)."""
    state_sketches = (
        filter_not_null(prescriptions, "npi", "generic_name", STATE)
        .groupBy("generic_name", STATE)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("npi", _SKETCH_BITS).alias("sketch"),
        )
    )
    return state_sketches.groupingSets(
        [["generic_name", STATE], ["generic_name"]], "generic_name", STATE
    ).agg(
        F.sum("rows").alias("claim_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_prescribers"),
    )


def drug_claim_totals(
    spark: SparkSession, data_dir: str, drugs: Sequence[str] | None = None
) -> DataFrame:
    """Total the claims per drug, by state and nationally, optionally filtered to ``drugs``."""
    return total_claims_by_drug(
        only(read_prescriptions(spark, data_dir), "drug_name", drugs)
    )


def brand_share_by_generic(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Compute the brand-name share of each generic's claims per state."""
    return compute_brand_shares(read_prescriptions(spark, data_dir, states))


def generic_co_prescribing(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    partners: int = 10,
) -> DataFrame:
    """For each generic, find the other generics with the highest prescriber overlap."""
    return find_co_prescribed_generics(
        read_prescriptions(spark, data_dir, states), partners
    )


def approx_claim_percentiles(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Estimate seven claim count percentiles for each generic."""
    return estimate_claim_percentiles(read_prescriptions(spark, data_dir, states))


def approx_prescribers_per_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct prescribers of each generic, per state and nationally."""
    return estimate_prescriber_counts(read_prescriptions(spark, data_dir))
