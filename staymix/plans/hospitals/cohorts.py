"""Cohort analyses for a single procedure (kidney transplant by default), within and across years.

A long stay after a transplant indicates complications, so length of stay is the main metric for a programme.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from staymix.functions.labels import format_code_label
from staymix.functions.stays import known_days, stay_days
from staymix.operators.distributions import box_stats, histogram, kernel_density
from staymix.operators.projections import mask_rows, stack_sections
from staymix.plans.hospitals.crosstabs import (
    PUBLISHED_YEARS,
    aggregate_facility_years,
    tabulate_years,
)
from staymix.sources.files import write_csv
from staymix.sources.tables import read_discharges
from staymix.sources.versions import new_run

# Clinical Classifications Software (CCS) procedure code.
KIDNEY_TRANSPLANT = 105


def _group_columns(
    group: Column | str, subgroup: Column | str | None = None
) -> dict[str, Column]:
    group, subgroup = (
        col(key) if isinstance(key, str) else key for key in (group, subgroup)
    )
    return {
        "group_value": group,
        "subgroup_value": lit("") if subgroup is None else subgroup,
    }


def _group_within_max_days(max_days: int, group: Column) -> Column:
    return when(col("days") <= max_days, group)


def describe_cohort(cohort: DataFrame) -> DataFrame:
    """Compute yearly volume and mean length of stay.

    Results are reported overall and by facility, age, disposition, weekday, and disposition-facility pair.
    """
    sections = {
        "all": _group_columns(lit("all")),
        "facility": _group_columns(format_code_label("facility_id", "facility_name")),
        "age": _group_columns("age_group"),
        "disposition": _group_columns("patient_disposition"),
        "weekday": _group_columns("admit_day_of_week"),
        "disposition_facility": _group_columns("patient_disposition", "facility_name"),
    }
    return (
        stack_sections(cohort.withColumn("days", stay_days()), "section", sections)
        .groupBy("discharge_year", "section", "group_value", "subgroup_value")
        .agg(
            count("*").alias("stays"),
            count("days").alias("stays_with_days"),
            avg("days").alias("mean_days"),
        )
    )


def nullify_long_stays(cohort: DataFrame, max_days: int = 40) -> DataFrame:
    """Set every output column to null for stays longer than ``max_days`` or of unknown length."""
    output_columns = [
        "row_id",
        "discharge_year",
        "facility_id",
        "facility_name",
        "age_group",
        "gender",
        "patient_disposition",
    ]
    return mask_rows(
        cohort.select(*output_columns, stay_days().alias("days")),
        col("days") <= max_days,
    )


def assign_stay_ranges(cohort: DataFrame, short_stay_days: int = 20) -> DataFrame:
    """Emit each stay of known ``length`` once per matching ``stay_range``: all, and up to ``short_stay_days``."""
    ranges = {
        "all": {"length": col("days")},
        f"up_to_{short_stay_days}": {
            "length": _group_within_max_days(short_stay_days, col("days"))
        },
    }
    return stack_sections(cohort.withColumn("days", known_days()), "stay_range", ranges)


def compute_yearly_box_stats(cohort: DataFrame, short_stay_days: int = 20) -> DataFrame:
    """Compute yearly length-of-stay box plot statistics for all stays and for those up to ``short_stay_days``."""
    keys = ["discharge_year", "stay_range"]
    stats = box_stats(
        histogram(assign_stay_ranges(cohort, short_stay_days), keys, "length"),
        keys,
        "length",
    )
    return stats.withColumnRenamed("rows", "stays").drop("upper_fence")


def compute_yearly_densities(
    cohort: DataFrame, short_stay_days: int = 20, max_days: int = 40
) -> DataFrame:
    """Compute yearly kernel density estimates of length of stay for violin plots.

    Curves are computed by age and gender, by facility with and without outliers, and overall for short stays.
    """
    facility = col("facility_id").cast("string")
    charts = {
        "age_gender": _group_columns("age_group", "gender"),
        "facility": _group_columns(facility),
        f"facility_up_to_{max_days}": _group_columns(
            _group_within_max_days(max_days, facility)
        ),
        f"year_up_to_{short_stay_days}": _group_columns(
            _group_within_max_days(short_stay_days, lit(""))
        ),
    }
    keys = ["discharge_year", "chart", "group_value", "subgroup_value"]
    stays = stack_sections(cohort.withColumn("days", stay_days()), "chart", charts)
    return kernel_density(histogram(stays, keys, "days"), keys, "days").drop("rows")


def _read_cohort(
    spark: SparkSession, data_dir: str, procedure_code: int, years: Sequence[int] | None
) -> DataFrame:
    """Read the stays with the given principal procedure."""
    return read_discharges(spark, data_dir, years).where(
        col("ccs_procedure_code") == procedure_code
    )


def transplant_cohort_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    procedure_code: int = KIDNEY_TRANSPLANT,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Summarise each year's cohort by facility, age, disposition and weekday.

    Writes the cohort's stays as CSV to ``cohort``, partitioned by year.
    """
    cohort = _read_cohort(spark, data_dir, procedure_code, years)
    with new_run(spark, output_dir) as run_dir:
        write_csv(
            cohort.withColumn("year", col("discharge_year")),
            f"{run_dir}/cohort",
            ["year"],
        )
    return describe_cohort(cohort)


def transplant_cohort_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    procedure_code: int = KIDNEY_TRANSPLANT,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the cohort's volume and mean and median length of stay by facility and year, with marginal totals.

    Writes the stays of all years to a single CSV table, ``cohort``.
    """
    cohort = _read_cohort(spark, data_dir, procedure_code, years)
    with new_run(spark, output_dir) as run_dir:
        write_csv(cohort, f"{run_dir}/cohort")
    return aggregate_facility_years(cohort)


def transplant_year_crosstab(
    spark: SparkSession,
    data_dir: str,
    procedure_code: int = KIDNEY_TRANSPLANT,
    year_columns: Sequence[int] = PUBLISHED_YEARS,
) -> DataFrame:
    """Pivot the cohort's volume and mean and median length of stay by year, with row and column totals."""
    return tabulate_years(
        _read_cohort(spark, data_dir, procedure_code, None), year_columns
    )


def mask_long_stays(
    spark: SparkSession,
    data_dir: str,
    procedure_code: int = KIDNEY_TRANSPLANT,
    years: Sequence[int] | None = None,
    max_days: int = 40,
) -> DataFrame:
    """Mask the cohort's long stays with nulls, preserving the row count."""
    return nullify_long_stays(
        _read_cohort(spark, data_dir, procedure_code, years), max_days
    )


def transplant_stay_boxes(
    spark: SparkSession,
    data_dir: str,
    procedure_code: int = KIDNEY_TRANSPLANT,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return the cohort's yearly length-of-stay box plot statistics, for all stays and for those up to 20 days."""
    return compute_yearly_box_stats(
        _read_cohort(spark, data_dir, procedure_code, years)
    )


def transplant_stay_densities(
    spark: SparkSession,
    data_dir: str,
    procedure_code: int = KIDNEY_TRANSPLANT,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return the cohort's length-of-stay density curves for violin plots by age and gender, facility and year."""
    return compute_yearly_densities(
        _read_cohort(spark, data_dir, procedure_code, years)
    )
