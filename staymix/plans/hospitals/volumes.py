"""Stay volumes by disposition, facility, weekday, diagnosis and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping,
    lag,
    lit,
    posexplode,
    try_divide,
    when,
)

from staymix.functions.stays import stay_days
from staymix.operators.distributions import histogram_median
from staymix.operators.joins import null_safe_join, with_group_totals
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import top_k
from staymix.plans.hospitals.measures import (
    count_stays,
    death_rate,
    build_stay_histogram,
    stay_and_death_aggregates,
)
from staymix.sources.schemas import FACILITY_YEAR
from staymix.sources.tables import read_discharges

# Admission weekdays as published, in calendar order.
WEEKDAYS = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]

_DIAGNOSIS_LEVELS = ["apr_mdc_code", "apr_drg_code", "apr_severity_of_illness_code"]


def count_dispositions(discharges: DataFrame) -> DataFrame:
    """Count stays per year and disposition (including null), with each count's share of the yearly total."""
    counts = discharges.groupBy("discharge_year", "patient_disposition").agg(
        count("*").alias("stays")
    )
    year_stays = F.sum("stays").alias("year_stays")
    counts = with_group_totals(
        counts, ["discharge_year"], year_stays, split_by="patient_disposition"
    )
    return counts.withColumn("share", col("stays") / col("year_stays"))


def rank_by_size(discharges: DataFrame, list_length: int = 5) -> DataFrame:
    """Return each year's top facilities by stays and its facility count. Redacted (null) IDs count as one facility."""
    stay_counts = discharges.groupBy(*FACILITY_YEAR).agg(count("*").alias("stays"))
    order = [desc("stays"), asc_nulls_last("facility_id")]
    largest = top_k(stay_counts, ["discharge_year"], order, list_length, "size_rank")
    totals = stay_counts.groupBy("discharge_year").agg(
        count_if(col("stays") > 0).alias("facilities")
    )
    joined = null_safe_join(largest, totals, ["discharge_year"])
    return joined.select(
        "discharge_year", "size_rank", "facility_id", "stays", "facilities"
    )


def count_weekdays(discharges: DataFrame) -> DataFrame:
    """Count admissions in seven rows per procedure, Sunday to Saturday. Values not in ``WEEKDAYS`` are ignored."""
    weekday = col("admit_day_of_week")
    return (
        filter_not_null(discharges, "ccs_procedure_code")
        .groupBy("ccs_procedure_code")
        .agg(
            array(*(count_if(weekday == day) for day in WEEKDAYS)).alias("by_day"),
            count_if(weekday.isin(WEEKDAYS)).alias("whole_week"),
        )
        .select("*", posexplode("by_day").alias("day", "admissions"))
        .select(
            "ccs_procedure_code",
            (col("day") + 1).alias("day_position"),
            get(lit(WEEKDAYS), "day").alias("admit_day_of_week"),
            "admissions",
            try_divide("admissions", "whole_week").alias("share"),
        )
    )


def roll_up_diagnoses(discharges: DataFrame) -> DataFrame:
    """Aggregate yearly measures at ``depth`` 0 (all stays), 1 (category), 2 (DRG) and 3 (severity)."""
    keys = ["discharge_year", *_DIAGNOSIS_LEVELS]
    grouping_sets = [keys[:length] for length in range(1, len(keys) + 1)]
    depth = (
        sum(1 - grouping(code) for code in _DIAGNOSIS_LEVELS).cast("int").alias("depth")
    )

    def roll_up(df: DataFrame, *measures: Column) -> DataFrame:
        return df.groupingSets(grouping_sets, *keys).agg(depth, *measures)

    # Grouping by both days and facility would barely reduce the row count, so aggregate them separately.
    measures = roll_up(
        build_stay_histogram(discharges, keys),
        *stay_and_death_aggregates(),
        histogram_median("days").alias("median_days"),
    )
    distinct_facilities = discharges.select(*keys, "facility_id").distinct()
    facility_counts = roll_up(
        distinct_facilities, count_distinct("facility_id").alias("facilities")
    )
    return null_safe_join(measures, facility_counts, [*keys, "depth"]).select(
        "discharge_year",
        "depth",
        *_DIAGNOSIS_LEVELS,
        "stays",
        "deaths",
        death_rate().alias("death_rate"),
        "facilities",
        "median_days",
    )


def compare_year_over_year(discharges: DataFrame) -> DataFrame:
    """Return yearly measures per facility and DRG with the prior year's values, or null if that year had no stays."""
    keys = ["facility_id", "apr_drg_code"]
    measures = ["stays", "death_rate", "mean_days"]
    yearly = count_stays(
        filter_not_null(discharges, *keys),
        [*keys, "discharge_year"],
        avg(stay_days()).alias("mean_days"),
    )
    window = Window.partitionBy(*keys).orderBy("discharge_year")
    is_consecutive = lag("discharge_year").over(window) == col("discharge_year") - 1
    return (
        yearly.withColumn("death_rate", death_rate())
        .select(*keys, "discharge_year", *measures)
        .withColumns(
            {
                f"previous_{name}": when(is_consecutive, lag(name).over(window))
                for name in measures
            }
        )
        .withColumn("volume_ratio", col("stays") / col("previous_stays"))
    )


def disposition_counts(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Count each year's discharges in total and by patient disposition."""
    return count_dispositions(read_discharges(spark, data_dir, years))


def largest_facilities(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    list_length: int = 5,
) -> DataFrame:
    """List each year's largest facilities and the number of facilities."""
    return rank_by_size(read_discharges(spark, data_dir, years), list_length)


def admissions_by_weekday(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Count each procedure's admissions per weekday, in calendar order."""
    return count_weekdays(read_discharges(spark, data_dir, years))


def diagnosis_rollup(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Compute statewide volume, mortality and length of stay at each level from diagnostic category to severity."""
    return roll_up_diagnoses(read_discharges(spark, data_dir, years))


def facility_drg_year_change(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Compute year-over-year change in volume, mortality and length of stay per facility and diagnosis group."""
    return compare_year_over_year(read_discharges(spark, data_dir, years))
