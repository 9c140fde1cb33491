"""Shared definitions of a valid claim row and a prescriber's drug mix.

A prescriber is identified by an NPI, the ten-digit National Provider Identifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from staymix.functions.arithmetic import sum_or_zero
from staymix.operators.mixes import build_mixes
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import number_rows

STATE = "nppes_provider_state"
PSYCHIATRY = "Psychiatry & Neurology"

# Default state for single-state analyses.
DEFAULT_STATE = "DC"

# Maps mix table columns to their prescriber-specific names.
MIX_COLUMN_NAMES = {"scope": STATE, "id": "npi", "label": "specialty_desc"}


def filter_valid_claims(prescriptions: DataFrame) -> DataFrame:
    """Keep rows with a non-null NPI, a non-null generic name and a positive claim count."""
    return filter_not_null(prescriptions, "npi", "generic_name").where(
        col("total_claim_count") > 0
    )


def sum_claims_by_generic(
    prescriptions: DataFrame, keys: Sequence[str] = ("npi",)
) -> DataFrame:
    """Sum ``claims`` by ``keys`` and generic, across all products of each generic."""
    valid_claims = filter_not_null(filter_valid_claims(prescriptions), *keys)
    return valid_claims.groupBy(*keys, "generic_name").agg(
        F.sum("total_claim_count").alias("claims")
    )


def compute_claim_totals(prescriptions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``total_claim_count`` and ``drug_count`` (rows, not distinct drugs) per non-null ``keys``."""
    totals = [
        sum_or_zero("total_claim_count").alias("total_claim_count"),
        count("*").alias("drug_count"),
    ]
    return filter_not_null(prescriptions, *keys).groupBy(*keys).agg(*totals)


def build_pooled_mixes(prescriptions: DataFrame) -> DataFrame:
    """Compute each prescriber's claim shares by generic, pooled across states and labeled with the specialty."""
    valid_claims = filter_valid_claims(prescriptions)
    return build_mixes(
        valid_claims,
        "npi",
        "generic_name",
        col("total_claim_count"),
        label="specialty_desc",
    )


def build_state_mixes(prescriptions: DataFrame) -> DataFrame:
    """Compute drug mixes like :func:`build_pooled_mixes`, but scoped by state."""
    valid_claims = filter_not_null(filter_valid_claims(prescriptions), STATE)
    return build_mixes(
        valid_claims,
        "npi",
        "generic_name",
        col("total_claim_count"),
        scope=STATE,
        label="specialty_desc",
    )


def with_matrix_position(prescribers: DataFrame) -> DataFrame:
    """Add a zero-based ``matrix_position`` by specialty and NPI, so specialties form blocks in a distance matrix."""
    return number_rows(
        prescribers, [asc_nulls_last("specialty_desc"), "npi"], "matrix_position"
    )
