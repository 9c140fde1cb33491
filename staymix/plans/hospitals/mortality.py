"""Crude in-hospital mortality by facility and by diagnosis-related group (DRG).

These rates are not risk-adjusted, so hospices will rank high and maternity hospitals low.
See :mod:`staymix.plans.hospitals.risk_adjustment` for comparisons that account for case mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number, try_divide

from staymix.functions.labels import format_code_label
from staymix.functions.stays import stay_days
from staymix.operators.joins import with_group_totals
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import number_rows, rank_descending
from staymix.plans.hospitals.measures import count_stays, death_rate
from staymix.sources.tables import only, read_discharges


def rank_facilities(
    discharges: DataFrame, list_length: int = 25, min_discharges: int = 1000
) -> DataFrame:
    """Rank facility names with at least one death by deaths per discharge, highest first.

    ``in_top_<list_length>`` flags the top-ranked rows and ``is_large`` those with at least ``min_discharges`` stays.
    """
    rates = (
        count_stays(discharges, ["facility_name"])
        .where(col("deaths") > 0)
        .withColumn("rate", death_rate())
    )
    return number_rows(
        rates, [desc("rate"), asc_nulls_last("facility_name")], "position"
    ).select(
        "facility_name",
        col("stays").alias("discharge_count"),
        col("deaths").alias("expired_count"),
        col("rate").alias("expired_rate_per_discharge"),
        (col("position") + 1).alias("rate_rank"),
        (col("position") < list_length).alias(f"in_top_{list_length}"),
        (col("stays") >= min_discharges).alias("is_large"),
    )


def rank_drgs_by_hospital(discharges: DataFrame, min_discharges: int = 10) -> DataFrame:
    """Rank each hospital's DRGs by death rate, keeping those with at least one death and ``min_discharges`` stays."""
    stays = filter_not_null(
        discharges.withColumn("days", stay_days()),
        "facility_name",
        "apr_drg_code",
        "days",
    )
    drg_label = format_code_label("apr_drg_code", "apr_drg_description", width=3).alias(
        "apr_drg_with_code"
    )
    rank_window = Window.partitionBy("facility_name").orderBy(
        death_rate().desc(), "apr_drg_with_code"
    )
    return (
        count_stays(
            stays, ["facility_name", drg_label], F.sum("days").alias("total_days")
        )
        .where((col("stays") >= min_discharges) & (col("deaths") > 0))
        .select(
            "facility_name",
            "apr_drg_with_code",
            col("stays").alias("discharges"),
            "total_days",
            (col("total_days") / col("stays")).alias("mean_length_of_stay"),
            col("deaths").alias("number_of_in_hospital_deaths"),
            death_rate().alias("number_hospital_deaths_per_discharge"),
            try_divide("deaths", "total_days").alias(
                "number_hospital_deaths_per_patient_days"
            ),
            row_number().over(rank_window).cast("long").alias("rate_rank"),
        )
    )


def compare_with_peers(discharges: DataFrame, min_stays: int = 10) -> DataFrame:
    """Compare each facility's death rate per DRG with that of all others, including those below ``min_stays``."""
    keys = ["apr_drg_code", "facility_id"]
    totals = [F.sum("stays").alias("all_stays"), F.sum("deaths").alias("all_deaths")]
    peer_stays = col("all_stays") - col("stays")
    peer_deaths = col("all_deaths") - col("deaths")
    peer_rate = try_divide(peer_deaths, peer_stays)
    counts = count_stays(filter_not_null(discharges, *keys), keys)
    peer_comparison = (
        with_group_totals(counts, ["apr_drg_code"], *totals, split_by="facility_id")
        .where(col("stays") >= min_stays)
        .select(
            *keys,
            "stays",
            "deaths",
            death_rate().alias("rate"),
            peer_stays.alias("peer_stays"),
            peer_deaths.alias("peer_deaths"),
            peer_rate.alias("peer_rate"),
            try_divide(death_rate(), peer_rate).alias("rate_ratio"),
        )
    )
    return rank_descending(
        peer_comparison, "rate", "rate_rank", ["apr_drg_code"], "facility_id"
    )


def facility_mortality_ranking(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    list_length: int = 25,
    min_discharges: int = 1000,
) -> DataFrame:
    """Rank facilities by crude in-hospital mortality, flagging top-ranked and high-volume facilities."""
    return rank_facilities(
        read_discharges(spark, data_dir, years), list_length, min_discharges
    )


def hospital_drg_mortality(
    spark: SparkSession,
    data_dir: str,
    hospitals: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    min_discharges: int = 10,
) -> DataFrame:
    """Rank each hospital's diagnosis groups by deaths per discharge, and report deaths per patient-day."""
    discharges = only(
        read_discharges(spark, data_dir, years), "facility_name", hospitals
    )
    return rank_drgs_by_hospital(discharges, min_discharges)


def drg_mortality_against_peers(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    min_stays: int = 10,
) -> DataFrame:
    """Compare each facility's death rate in a diagnosis group with that of all other facilities."""
    return compare_with_peers(read_discharges(spark, data_dir, years), min_stays)
