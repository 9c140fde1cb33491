"""Crosstabs of case mix by DRG and of facilities by year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from staymix.functions.stays import known_days
from staymix.operators.crosstab import category_counts, with_margins
from staymix.operators.distributions import (
    histogram_count,
    histogram,
    histogram_mean,
    histogram_median,
)
from staymix.operators.projections import filter_not_null
from staymix.sources.schemas import FACILITY_YEAR
from staymix.sources.tables import read_discharges

PUBLISHED_YEARS = (2009, 2010, 2011, 2012, 2013, 2014)

# Maps each case-mix dimension to (column prefix, {column suffix: published category}).
_CASE_MIX = {
    "age_group": (
        "age",
        {
            "0_17": "0 to 17",
            "18_29": "18 to 29",
            "30_49": "30 to 49",
            "50_69": "50 to 69",
            "70_up": "70 or Older",
        },
    ),
    "apr_severity_of_illness_code": (
        "severity",
        {str(code): code for code in range(5)},
    ),
    "apr_risk_of_mortality": (
        "risk",
        {
            risk.lower(): risk
            for risk in ("Minor", "Moderate", "Major", "Extreme", "Unknown")
        },
    ),
    "gender": ("gender", {"f": "F", "m": "M", "u": "U"}),
}


def tabulate_case_mix(discharges: DataFrame) -> DataFrame:
    """Count stays in each age, severity, mortality risk and gender category per facility, year and DRG."""
    count_exprs = [count("*").alias("stays")]
    for column, (prefix, categories) in _CASE_MIX.items():
        categories_by_alias = {
            f"{prefix}_{suffix}": category for suffix, category in categories.items()
        }
        count_exprs += category_counts(column, categories_by_alias, f"{prefix}_other")
    return (
        filter_not_null(discharges, "facility_id", "apr_drg_code")
        .groupBy(*FACILITY_YEAR, "apr_drg_code")
        .agg(*count_exprs)
    )


def aggregate_facility_years(discharges: DataFrame) -> DataFrame:
    """Compute volume and mean and median length of stay by facility name and year, with marginal totals.

    ``level`` is ``cell``, ``facility`` (across years), ``year`` (across facilities) or ``all``. Top-coded stays count
    towards volume but are excluded from means and medians because their exact length is unknown.
    """
    stay_histogram = histogram(
        filter_not_null(discharges, "facility_name"),
        ["facility_name", "discharge_year"],
        known_days().alias("days"),
        count("length_of_stay").alias("reported"),
    )
    aggregates = with_margins(
        stay_histogram,
        "facility_name",
        "discharge_year",
        F.sum("rows").alias("stays"),
        F.sum("reported").alias("stays_reported"),
        histogram_count("days").alias("stays_with_days"),
        histogram_mean("days").alias("mean_days"),
        histogram_median("days").alias("median_days"),
    )
    is_all_facilities = col("all_rows")
    is_all_years = col("all_columns")
    level = (
        when(is_all_facilities & is_all_years, "all")
        .when(is_all_facilities, "year")
        .when(is_all_years, "facility")
        .otherwise("cell")
    )
    return aggregates.select(level.alias("level"), "*").drop("all_rows", "all_columns")


def tabulate_years(
    discharges: DataFrame, year_columns: Sequence[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Pivot :func:`aggregate_facility_years` by year, with ``count``, ``mean`` and ``median`` rows per facility.

    ``all_years`` also includes years not in ``year_columns``. Total rows are named ``All`` and flagged ``is_total``.
    """
    aggregates = aggregate_facility_years(discharges).select(
        col("facility_name").isNull().alias("is_total"),
        coalesce("facility_name", lit("All")).alias("facility_name"),
        "discharge_year",
        col("stays").cast("double").alias("count"),
        col("mean_days").alias("mean"),
        col("median_days").alias("median"),
    )
    unpivoted = aggregates.unpivot(
        ["is_total", "facility_name", "discharge_year"], None, "measure", "value"
    )
    fill_value = when(col("measure") == "count", 0.0)
    years_by_alias = {f"y{year}": year for year in year_columns} | {"all_years": None}
    return unpivoted.groupBy("measure", "is_total", "facility_name").agg(
        *(
            coalesce(
                F.max(when(col("discharge_year").eqNullSafe(year), col("value"))),
                fill_value,
            ).alias(name)
            for name, year in years_by_alias.items()
        )
    )


def drg_case_mix_crosstab(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Cross-tabulate each facility's DRGs by age, severity, mortality risk and gender."""
    return tabulate_case_mix(read_discharges(spark, data_dir, years))


def facility_year_crosstab(
    spark: SparkSession, data_dir: str, year_columns: Sequence[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Tabulate volume and mean and median length of stay by facility and year, with row and column totals."""
    return tabulate_years(read_discharges(spark, data_dir), year_columns)
