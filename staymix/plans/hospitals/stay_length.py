"""Length-of-stay analyses stratified by DRG and severity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from staymix.functions.stays import stay_days
from staymix.operators.distributions import box_stats, histogram, kernel_density
from staymix.operators.joins import lookup_join
from staymix.operators.projections import filter_not_null
from staymix.sources.tables import read_discharges
from staymix.sources.workspace import materialize

_STRATUM = ["apr_drg_code", "apr_severity_of_illness_code"]


def _filter_classified_stays(discharges: DataFrame) -> DataFrame:
    return filter_not_null(discharges, *_STRATUM).withColumn("days", stay_days())


def find_long_stay_outliers(discharges: DataFrame) -> DataFrame:
    """Return stays whose length exceeds the upper box-plot fence for their DRG and severity."""
    stays = _filter_classified_stays(discharges).select(
        "row_id", "discharge_year", "facility_id", *_STRATUM, "days"
    )
    fences = box_stats(histogram(stays, _STRATUM, "days"), _STRATUM, "days").select(
        *_STRATUM, "upper_fence"
    )
    excess = col("days") - col("upper_fence")
    return (
        lookup_join(stays, materialize(fences), _STRATUM)
        .withColumn("excess_days", excess)
        .where(excess > 0)
    )


def compute_stratum_densities(discharges: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of length of stay for each DRG and severity."""
    counts = histogram(_filter_classified_stays(discharges), _STRATUM, "days")
    return kernel_density(counts, _STRATUM, "days").withColumnRenamed("rows", "stays")


def fit_facility_effects(discharges: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Model length of stay as a baseline per DRG and severity multiplied by a facility factor.

    Baselines and factors are updated alternately to match their observed total days (iterative proportional fitting).
    A ``stay_factor`` above 1 means longer stays than the case mix explains. ``first_factor`` is the first iteration's
    result, equivalent to indirect standardisation. Stays are scanned once, and iterations run on the aggregated counts.
    """
    stays = (
        filter_not_null(discharges, "facility_id")
        .withColumn("days", stay_days())
        .where(col("days") > 0)
    )
    aggregated = stays.groupBy("facility_id", *_STRATUM).agg(
        count("*").alias("stays"), F.sum("days").alias("days")
    )
    counts = materialize(aggregated)
    facility_window = Window.partitionBy("facility_id")

    def fit_baselines(with_factors: DataFrame) -> DataFrame:
        baseline = F.sum("days") / F.sum(col("stays") * col("factor"))
        return lookup_join(
            counts,
            materialize(with_factors.groupBy(*_STRATUM).agg(baseline.alias("base"))),
            _STRATUM,
        )

    total_days = F.sum("days")
    expected_days = F.sum(col("stays") * col("base"))
    fitted = fit_baselines(counts.withColumn("factor", lit(1.0)))
    initial_fit = fitted.groupBy("facility_id").agg(
        F.sum("stays").alias("stays"),
        total_days.alias("total_days"),
        (total_days / expected_days).alias("first_factor"),
    )
    for _ in range(num_iterations - 1):
        fitted = fit_baselines(
            fitted.withColumn(
                "factor",
                total_days.over(facility_window) / expected_days.over(facility_window),
            )
        )
    return initial_fit.join(
        fitted.groupBy("facility_id").agg(
            (total_days / expected_days).alias("stay_factor")
        ),
        "facility_id",
    )


def long_stay_outliers(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """List stays that are unusually long for their diagnosis group and severity, which may indicate complications."""
    return find_long_stay_outliers(read_discharges(spark, data_dir, years))


def drg_stay_densities(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Compute length-of-stay density curves for violin plots, per diagnosis group and severity."""
    return compute_stratum_densities(read_discharges(spark, data_dir, years))


def facility_stay_effects(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    sweeps: int = 10,
) -> DataFrame:
    """Estimate each facility's effect on length of stay, adjusted for case mix."""
    return fit_facility_effects(read_discharges(spark, data_dir, years), sweeps)
