"""Cohort analyses for all procedures: facility volumes, and length-of-stay differences and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    try_divide,
    when,
)

from staymix.functions.arithmetic import zero_if_negligible
from staymix.functions.stays import stay_days
from staymix.operators.distributions import histogram, histogram_mean, histogram_median
from staymix.operators.joins import lookup_join, with_group_totals
from staymix.operators.projections import filter_not_null
from staymix.plans.hospitals.measures import (
    build_stay_histogram,
    stay_and_death_aggregates,
)
from staymix.sources.tables import read_discharges
from staymix.sources.workspace import materialize

_PROCEDURE = "ccs_procedure_code"


def _build_procedure_histogram(discharges: DataFrame, *keys: str) -> DataFrame:
    """Build a histogram of ``days`` by procedure and ``keys``, dropping rows with a null in any of these columns."""
    stays = filter_not_null(
        discharges.withColumn("days", stay_days()), _PROCEDURE, *keys, "days"
    )
    return histogram(stays, [_PROCEDURE, *keys], "days")


def compare_with_cohorts(discharges: DataFrame) -> DataFrame:
    """Compute each facility's measures and share per procedure-year cohort, with the cohort's median length of stay."""
    keys = [_PROCEDURE, "discharge_year"]
    counts = materialize(
        build_stay_histogram(
            filter_not_null(discharges, _PROCEDURE, "facility_id"),
            [*keys, "facility_id"],
        )
    )
    facility_stats = counts.groupBy(*keys, "facility_id").agg(
        *stay_and_death_aggregates(),
        histogram_mean("days").alias("mean_days"),
        histogram_median("days").alias("median_days"),
    )
    cohort_stats = (
        counts.groupBy(*keys, "days")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("cohort_stays"),
            histogram_median("days").alias("cohort_median_days"),
        )
        .join(
            counts.groupBy(*keys).agg(
                count_distinct("facility_id").alias("cohort_facilities")
            ),
            keys,
        )
    )
    share = (col("stays") / col("cohort_stays")).alias("cohort_share")
    joined = lookup_join(facility_stats, materialize(cohort_stats), keys)
    return joined.select(
        *facility_stats.columns, share, "cohort_facilities", "cohort_median_days"
    )


def fit_stay_trends(discharges: DataFrame) -> DataFrame:
    """Fit the least-squares slope of length of stay for each procedure, in days per year, with its standard error.

    For numerical stability, values are mean-centred and residuals are computed before squaring. The one-pass formula
    subtracts large sums, which leaves floating-point cancellation error even when the fit is exact.
    """
    weight = col("rows")
    year_offset = col("year_offset")
    days_offset = col("days_offset")

    def weighted_sum(value: Column) -> Column:
        return F.sum(weight * value).over(Window.partitionBy(_PROCEDURE))

    def subtract_mean(column: str) -> Column:
        return col(column) - weighted_sum(col(column)) / weighted_sum(lit(1))

    fits = (
        _build_procedure_histogram(discharges, "discharge_year")
        .withColumns(
            {
                "year_offset": subtract_mean("discharge_year"),
                "days_offset": subtract_mean("days"),
            }
        )
        .withColumn(
            "slope",
            try_divide(
                weighted_sum(year_offset * days_offset),
                weighted_sum(year_offset * year_offset),
            ),
        )
        .groupBy(_PROCEDURE)
        .agg(
            F.sum(weight).alias("stays"),
            count_distinct("discharge_year").alias("years"),
            histogram_mean("days").alias("mean_days"),
            F.max("slope").alias("slope"),
            F.sum(weight * (days_offset - col("slope") * year_offset) ** 2).alias(
                "residual"
            ),
            F.sum(weight * year_offset * year_offset).alias("spread"),
        )
    )
    standard_error = sqrt(try_divide("residual", (col("stays") - 2) * col("spread")))
    estimates = {"slope": col("slope"), "slope_error": standard_error}
    estimates = {
        name: when(col("years") > 1, zero_if_negligible(value, 1e-6))
        for name, value in estimates.items()
    }
    return fits.withColumns(estimates).drop("residual", "spread")


def _compute_rank_sums(discharges: DataFrame) -> DataFrame:
    """Compute ``stays`` and the length-of-stay ``rank_sum`` and ``rank_squares`` per procedure and facility.

    Ranks are centred on zero within each procedure. Stays of equal length share a midrank derived from the histogram,
    which avoids ranking individual stays.
    """
    counts = materialize(_build_procedure_histogram(discharges, "facility_id"))
    procedure_window = Window.partitionBy(_PROCEDURE)
    weight, rank = col("rows"), col("rank")
    shorter_stay_count = F.sum(weight).over(procedure_window.orderBy("days")) - weight
    centred_rank = (
        shorter_stay_count + (weight - F.sum(weight).over(procedure_window)) / 2
    )
    pooled_counts = counts.groupBy(_PROCEDURE, "days").agg(F.sum(weight).alias("rows"))
    ranks = materialize(
        pooled_counts.select(_PROCEDURE, "days", centred_rank.alias("rank"))
    )
    return (
        lookup_join(counts, ranks, [_PROCEDURE, "days"])
        .groupBy(_PROCEDURE, "facility_id")
        .agg(
            F.sum(weight).alias("stays"),
            F.sum(weight * rank).alias("rank_sum"),
            F.sum(weight * rank * rank).alias("rank_squares"),
        )
    )


def kruskal_wallis_by_procedure(discharges: DataFrame) -> DataFrame:
    """Compute the tie-corrected Kruskal-Wallis statistic for length of stay across facilities, per procedure."""
    between_group_ss = F.sum(col("rank_sum") ** 2 / col("stays"))
    statistic = (F.sum("stays") - 1) * try_divide(
        between_group_ss, F.sum("rank_squares")
    )
    by_procedure = _compute_rank_sums(discharges).groupBy(_PROCEDURE)
    return by_procedure.agg(
        F.sum("stays").alias("stays"),
        count("*").alias("facilities"),
        when(count("*") > 1, zero_if_negligible(statistic, 1e-9)).alias("h_statistic"),
    )


def mann_whitney_by_facility(discharges: DataFrame) -> DataFrame:
    """Run a Mann-Whitney test of each facility's length of stay against all others that perform the procedure.

    ``longer_share`` is the probability that a stay at the facility is longer than one elsewhere (ties count as half).
    ``z_score`` is its difference from 0.5 in standard errors. Both are null if the procedure has only one facility.
    """
    totals = [
        F.sum("stays").alias("all_stays"),
        F.sum("rank_squares").alias("all_squares"),
    ]
    stays = col("stays")
    all_stays = col("all_stays")
    pair_count = stays.cast("double") * (all_stays - stays)
    variance = try_divide(pair_count * col("all_squares") / all_stays, all_stays - 1)
    return with_group_totals(
        materialize(_compute_rank_sums(discharges)),
        [_PROCEDURE],
        *totals,
        split_by="facility_id",
    ).select(
        _PROCEDURE,
        "facility_id",
        "stays",
        (all_stays - stays).alias("other_stays"),
        (0.5 + try_divide("rank_sum", pair_count)).alias("longer_share"),
        try_divide("rank_sum", sqrt(variance)).alias("z_score"),
    )


def procedure_cohorts_by_facility(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Report each facility's share, deaths and length of stay alongside cohort statistics for every procedure."""
    return compare_with_cohorts(read_discharges(spark, data_dir, years))


def procedure_stay_trend(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Estimate the yearly trend in length of stay for each procedure."""
    return fit_stay_trends(read_discharges(spark, data_dir, years))


def procedure_program_differences(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Test whether length of stay differs between facilities for each procedure."""
    return kruskal_wallis_by_procedure(read_discharges(spark, data_dir, years))


def procedure_program_contrasts(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Compare each facility's length of stay with that of all other facilities for each procedure."""
    return mann_whitney_by_facility(read_discharges(spark, data_dir, years))
