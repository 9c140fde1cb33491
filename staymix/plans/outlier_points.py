"""Box plot outliers: the stays and prescribers that fall outside the whiskers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from staymix.operators.distributions import outlier_points
from staymix.plans.hospitals.cohorts import KIDNEY_TRANSPLANT, assign_stay_ranges
from staymix.plans.prescribers.claims import STATE, compute_claim_totals
from staymix.plans.prescribers.specialties import COMPARED_SPECIALTIES
from staymix.sources.tables import only, read_discharges, read_prescriptions
from staymix.sources.workspace import materialize

_BOX_PLOT_KEYS = ["chart", "group_value", "subgroup_value"]


def box_plot_outlier_points(
    spark: SparkSession,
    data_dir: str,
    procedure_code: int = KIDNEY_TRANSPLANT,
    specialties: Sequence[str] = COMPARED_SPECIALTIES,
) -> DataFrame:
    """List the box plot outliers among a procedure cohort's stays and the given specialties' prescribers."""
    cohort = only(
        read_discharges(spark, data_dir), "ccs_procedure_code", [procedure_code]
    )
    stays = assign_stay_ranges(cohort).select(
        concat(lit("stay_"), "stay_range"),
        col("discharge_year").cast("string"),
        lit(""),
        "row_id",
        "length",
    )
    claims = only(read_prescriptions(spark, data_dir), "specialty_desc", specialties)
    prescribers = compute_claim_totals(claims, [STATE, "specialty_desc", "npi"]).select(
        lit("drug_count"),
        STATE,
        "specialty_desc",
        col("npi").cast("string"),
        "drug_count",
    )
    return outlier_points(
        materialize(stays.union(prescribers).toDF(*_BOX_PLOT_KEYS, "member", "value")),
        _BOX_PLOT_KEYS,
        "value",
    )
