"""Data quality checks for claims: validation against the published rules, and extract sizes per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, greatest, lit, when

from staymix.operators.joins import lookup_join
from staymix.operators.projections import filter_not_null
from staymix.plans.prescribers.claims import STATE
from staymix.sources.files import save_parquet
from staymix.sources.tables import read_prescriptions
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

# To protect patient privacy, a drug is published only if its claim count exceeds this threshold.
SUPPRESSION_THRESHOLD = 11

# Maximum number of rows the portal returns per request.
MAX_ROWS_PER_REQUEST = 50_000

_FLAGS = ["bad_npi", "bad_count", "missing_text", "repeated_key"]


def flag_rule_violations(prescriptions: DataFrame) -> DataFrame:
    """Add the non-null boolean flags ``bad_npi``, ``bad_count``, ``missing_text`` and ``repeated_key``."""
    keys = ["npi", "drug_name"]
    duplicate_keys = materialize(
        filter_not_null(prescriptions, *keys)
        .groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
    )
    blank_checks = (
        coalesce(col, lit("")) == ""
        for col in (STATE, "specialty_desc", "drug_name", "generic_name")
    )
    return lookup_join(prescriptions, duplicate_keys, keys, "left").select(
        *prescriptions.columns,
        (~F.col("npi").between(10**9, 10**10 - 1).eqNullSafe(True)).alias("bad_npi"),
        (~(F.col("total_claim_count") > SUPPRESSION_THRESHOLD).eqNullSafe(True)).alias(
            "bad_count"
        ),
        greatest(*blank_checks).alias("missing_text"),
        F.col("count").isNotNull().alias("repeated_key"),
    )


def compute_state_sizes(
    prescriptions: DataFrame, request_rows: int = MAX_ROWS_PER_REQUEST
) -> DataFrame:
    """Count each state's rows and its distinct prescribers, drugs and generics (its matrix dimensions)."""
    dimensions = {
        "prescribers": "npi",
        "drugs": "drug_name",
        "generics": "generic_name",
    }
    sizes = prescriptions.groupBy(STATE).agg(
        count("*").alias("claim_rows"),
        *(count_distinct(col).alias(name) for name, col in dimensions.items()),
    )
    return sizes.withColumn(
        "fits_one_request",
        F.col(STATE).isNotNull() & (F.col("claim_rows") < request_rows),
    )


def validate_prescriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rows that fail validation against the published rules.

    A valid row has a ten-digit NPI, more than 11 claims, no missing text fields and a unique prescriber and drug key.
    Saves every row under ``rows/outcome=passed`` or ``rows/outcome=failed``.
    """
    outcome = when(greatest(*_FLAGS), "failed").otherwise("passed")
    flagged = flag_rule_violations(read_prescriptions(spark, data_dir)).withColumn(
        "outcome", outcome
    )
    with new_run(spark, output_dir) as run_dir:
        return (
            save_parquet(flagged, f"{run_dir}/rows", ["outcome"])
            .where(F.col("outcome") == "failed")
            .drop("outcome")
        )


def state_extract_sizes(
    spark: SparkSession, data_dir: str, request_rows: int = MAX_ROWS_PER_REQUEST
) -> DataFrame:
    """Compute each state's extract size and matrix dimensions, and flag the states that fit in a single request."""
    return compute_state_sizes(read_prescriptions(spark, data_dir), request_rows)
