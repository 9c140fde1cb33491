"""Prescriber profiles: claim totals, drugs, shares, count vectors and registry records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    get,
    row_number,
    sort_array,
    struct,
    when,
)

from staymix.functions.arithmetic import sum_or_zero
from staymix.functions.vectors import dense_counts
from staymix.operators.joins import lookup_join
from staymix.operators.partitioning import deal_by
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import first_per_key, top_k
from staymix.plans.prescribers.claims import (
    STATE,
    compute_claim_totals,
    filter_valid_claims,
    sum_claims_by_generic,
    with_matrix_position,
)
from staymix.sources.files import save_parquet
from staymix.sources.tables import read_prescriptions, read_table
from staymix.sources.versions import new_run

TOP_GENERICS = 16


def profile_prescribers(prescriptions: DataFrame) -> DataFrame:
    """Compute totals per state, prescriber and specialty, with the prescriber's claims per drug in that state."""
    drug_entry = when(col("drug_name").isNotNull(), struct("drug_name", "claims"))
    drug_claims = (
        filter_not_null(prescriptions, STATE, "npi")
        .groupBy("npi", STATE, "drug_name")
        .agg(sum_or_zero("total_claim_count").alias("claims"))
        .groupBy("npi", STATE)
        .agg(sort_array(collect_list(drug_entry)).alias("drugs"))
    )
    return compute_claim_totals(prescriptions, [STATE, "npi", "specialty_desc"]).join(
        drug_claims, [STATE, "npi"]
    )


def compute_generic_shares(prescriptions: DataFrame) -> DataFrame:
    """Compute each generic's share of a prescriber's total claims."""
    total = F.sum("claims").over(Window.partitionBy("npi"))
    return sum_claims_by_generic(prescriptions).withColumns(
        {"prescriber_claims": total, "share": col("claims") / total}
    )


def get_top_generics(
    prescriptions: DataFrame, keys: Sequence[str] = ("npi",), count: int = TOP_GENERICS
) -> DataFrame:
    """Return the top ``count`` generics by claims for each ``keys`` group, breaking ties by name."""
    ranked = top_k(
        sum_claims_by_generic(prescriptions, keys),
        keys,
        [desc("claims"), "generic_name"],
        count,
        "generic_rank",
    )
    return ranked.select(*keys, "generic_rank", "generic_name", "claims")


def build_state_vocabularies(prescriptions: DataFrame) -> DataFrame:
    """Return each state's distinct generics, with a zero-based ``position`` by name and the ``vocabulary_size``."""
    state_window = Window.partitionBy(STATE)
    generics = (
        filter_not_null(filter_valid_claims(prescriptions), STATE)
        .select(STATE, "generic_name")
        .distinct()
    )
    position = row_number().over(state_window.orderBy("generic_name")) - 1
    return generics.withColumns(
        {"position": position, "vocabulary_size": F.count("*").over(state_window)}
    )


def build_count_vectors(prescriptions: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Build a dense vector of claim counts per state and prescriber, indexed by that state's vocabulary."""
    indexed = lookup_join(
        filter_valid_claims(prescriptions), vocabularies, [STATE, "generic_name"]
    )
    vector = dense_counts(
        col("entries.position"), col("entries.claims"), col("vocabulary_size")
    )
    return (
        indexed.groupBy("npi", STATE, "vocabulary_size", "position")
        .agg(F.sum("total_claim_count").alias("claims"))
        .transform(deal_by, ["npi"])
        .groupBy("npi", STATE, "vocabulary_size")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.count("*").alias("generics"),
            sort_array(collect_list(struct("position", "claims"))).alias("entries"),
        )
        .select(STATE, "npi", "total_claims", "generics", vector.alias("claim_counts"))
    )


def join_registry(prescriptions: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join each prescriber's claim total to their latest registry record.

    Registry records are self-reported, so ``state_agrees`` checks the registry state against the claims data.
    """
    latest_records = first_per_key(
        registry, ["npi"], [desc_nulls_last("updated_at"), desc("record_id")]
    ).select(
        "npi",
        "record_id",
        "provider_name.first_name",
        "provider_name.last_name",
        "provider_name.credential",
        "practice_address.city",
        col("practice_address.state").alias("registry_state"),
        get("specialties", 0).alias("main_specialty"),
    )
    prescribers = (
        filter_not_null(prescriptions, "npi")
        .groupBy("npi", STATE)
        .agg(F.sum("total_claim_count").alias("claims"))
        .groupBy("npi")
        .agg(
            sum_or_zero("claims").alias("total_claims"),
            collect_list(STATE).alias("states"),
        )
    )
    state_matches = array_contains("states", col("registry_state"))
    return (
        prescribers.join(latest_records, "npi", "left")
        .withColumn("state_agrees", state_matches)
        .drop("states")
    )


def prescriber_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Profile each state's prescribers by specialty, claims and drugs, and save the table as ``profiles``."""
    with new_run(spark, output_dir) as run_dir:
        return save_parquet(
            profile_prescribers(read_prescriptions(spark, data_dir, states)),
            f"{run_dir}/profiles",
        )


def prescriber_generic_shares(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Normalise every prescriber's claims per generic to fractions of their total."""
    return compute_generic_shares(read_prescriptions(spark, data_dir, states))


def prescriber_top_generics(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    list_length: int = TOP_GENERICS,
) -> DataFrame:
    """List each prescriber's top generics by claim count."""
    return get_top_generics(
        read_prescriptions(spark, data_dir, states), count=list_length
    )


def prescriber_generic_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Build each state's prescriber-by-generic count matrix, and save the ``vocabulary`` that labels its columns."""
    prescriptions = read_prescriptions(spark, data_dir, states)
    with new_run(spark, output_dir) as run_dir:
        vocabularies = save_parquet(
            build_state_vocabularies(prescriptions), f"{run_dir}/vocabulary"
        )
    return build_count_vectors(prescriptions, vocabularies)


def state_generic_vocabulary(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """List each state's generics with their column indices in the count matrix."""
    return build_state_vocabularies(read_prescriptions(spark, data_dir, states))


def prescriber_positions(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Assign each prescriber a row index in the distance matrix, ordered by specialty and NPI."""
    totals = compute_claim_totals(
        read_prescriptions(spark, data_dir, states), ["npi", "specialty_desc"]
    )
    return with_matrix_position(totals).select("matrix_position", *totals.columns)


def prescriber_registry_lookup(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Join each prescriber's latest registry record: name, credential, practice location and primary specialty."""
    registry = read_table(spark, data_dir, "provider_registry")
    return join_registry(read_prescriptions(spark, data_dir, states), registry)
