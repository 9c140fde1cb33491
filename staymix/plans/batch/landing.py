"""Incremental loading of stays by facility-year, so that later runs fetch only missing partitions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from staymix.functions.arithmetic import sum_or_zero
from staymix.functions.stays import stay_days
from staymix.operators.bounded import distinct_values
from staymix.operators.joins import lookup_join
from staymix.operators.partitioning import repartition_by_key
from staymix.operators.projections import filter_not_null
from staymix.plans.hospitals.measures import count_stays
from staymix.sources.files import save_parquet
from staymix.sources.schemas import DISCHARGES, FACILITY_YEAR
from staymix.sources.store import PartitionStore
from staymix.sources.tables import only, read_discharges
from staymix.sources.versions import new_run, output_root
from staymix.sources.workspace import materialize

# An interrupted run has to reprocess at most this many years; each commit costs one scan of the source.
YEARS_PER_COMMIT = 3

log = logging.getLogger(__name__)


def open_stay_store(spark: SparkSession, root: str) -> PartitionStore:
    """Open the stay store under a job's root directory, partitioned by facility-year."""
    return PartitionStore(spark, f"{root}/stays", DISCHARGES, FACILITY_YEAR)


def get_facility_years(stays: DataFrame) -> DataFrame:
    """Return the distinct facility-years, excluding those with a redacted (null) facility ID."""
    return filter_not_null(stays, "facility_id").select(*FACILITY_YEAR).distinct()


def filter_by_facility_years(stays: DataFrame, facility_years: DataFrame) -> DataFrame:
    """Return the rows that belong to the given ``facility_years``."""
    return lookup_join(
        stays, facility_years.select(*FACILITY_YEAR), FACILITY_YEAR, "left_semi"
    )


def manifest_key() -> Column:
    """Build the manifest key for a facility-year, such as ``1456_2014``."""
    return concat_ws("_", "facility_id", "discharge_year").alias("manifest_key")


def store_missing_stays(
    store: PartitionStore,
    stays: DataFrame,
    facility_years: DataFrame,
    years_per_commit: int = YEARS_PER_COMMIT,
) -> DataFrame:
    """Load the ``facility_years`` that are missing from the store and return their keys."""
    missing_keys = materialize(store.missing(facility_years))
    years = distinct_values(missing_keys, "discharge_year")
    for start in range(0, len(years), years_per_commit):
        batch_years = years[start : start + years_per_commit]
        batch_stays = filter_by_facility_years(
            only(stays, "discharge_year", batch_years), missing_keys
        )
        store.replace(repartition_by_key(batch_stays, FACILITY_YEAR))
        log.info("Stored the stays of %s.", batch_years)
    return missing_keys


def backfill_store(
    discharges: DataFrame, root: str, years_per_commit: int = YEARS_PER_COMMIT
) -> DataFrame:
    """Backfill the store under ``root`` from ``discharges``, then write ``totals`` and ``manifest`` under ``runs``.

    Progress is derived from the store alone, so rerunning this resumes an interrupted run. Each row of the
    totals indicates whether its facility-year was ``reused`` or ``fetched``.
    """
    spark = discharges.sparkSession
    store = open_stay_store(spark, root)
    fetched_keys = store_missing_stays(
        store,
        discharges,
        get_facility_years(discharges),
        years_per_commit=years_per_commit,
    )
    action = coalesce("action", lit("reused")).alias("action")
    totals = (
        count_stays(
            store.read(), FACILITY_YEAR, sum_or_zero(stay_days()).alias("total_days")
        )
        .join(fetched_keys.withColumn("action", lit("fetched")), FACILITY_YEAR, "left")
        .select(*FACILITY_YEAR, action, "stays", "deaths", "total_days")
    )
    with new_run(spark, f"{root}/runs") as run_dir:
        totals = save_parquet(totals, f"{run_dir}/totals")
        path_columns = [
            col("path").alias("detail_path"),
            lit(f"{run_dir}/totals").alias("summary_path"),
        ]
        store.partitions().select(
            manifest_key(), *FACILITY_YEAR, *path_columns
        ).write.json(f"{run_dir}/manifest")
    return totals


def store_facility_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
    years_per_commit: int = YEARS_PER_COMMIT,
) -> DataFrame:
    """Store the stays of every facility-year, resuming from where a previous run stopped."""
    return backfill_store(
        read_discharges(spark, data_dir, years),
        output_root(spark, output_dir),
        years_per_commit,
    )
