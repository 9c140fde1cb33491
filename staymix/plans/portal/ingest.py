"""Ingestion of raw portal responses into typed stays, cohorts and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from staymix.functions.labels import safe_folder_name
from staymix.functions.stays import stay_days
from staymix.operators.distributions import (
    histogram_mean,
    histogram_percentile,
    histogram_sum,
)
from staymix.operators.joins import lookup_join
from staymix.operators.partitioning import deal_by
from staymix.operators.ranking import first_per_key
from staymix.plans.hospitals.cohorts import KIDNEY_TRANSPLANT
from staymix.plans.hospitals.measures import (
    build_stay_histogram,
    stay_and_death_aggregates,
)
from staymix.sources.files import read_csv, save_parquet, write_csv
from staymix.sources.json_pages import (
    latest_records,
    newest_first,
    page_records,
    rejected_records,
)
from staymix.sources.schemas import DISCHARGES, FACILITY_YEAR
from staymix.sources.tables import only, read_portal_pages, read_table
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

COHORT_COLUMNS = (
    "facility_id",
    "facility_name",
    "age_group",
    "gender",
    "length_of_stay",
    "admit_day_of_week",
    "patient_disposition",
)
_PERCENTILES = (5, 25, 50, 75, 95)
_DATASET_TAG_PATTERN = "[a-z0-9-]{1,32}"


def land_pages(pages: DataFrame, run_dir: str) -> DataFrame:
    """Write deduplicated stays to ``stays``, partitioned by dataset, and invalid records to ``quarantine``."""
    records = materialize(page_records(pages, DISCHARGES.names[1:]))
    rejected_records(records).write.parquet(f"{run_dir}/quarantine")
    stays = latest_records(records).select(
        *DISCHARGES.names, "dataset_tag", "response_id"
    )
    stays = stays.withColumn(
        "dataset", safe_folder_name(col("dataset_tag"), _DATASET_TAG_PATTERN)
    )
    return save_parquet(stays, f"{run_dir}/stays", ["dataset"]).drop("dataset")


def extract_cohort(
    pages: DataFrame,
    catalog: DataFrame,
    field: str,
    value: object,
    columns: Sequence[str] = COHORT_COLUMNS,
) -> DataFrame:
    """Return the stays where ``field`` equals ``value`` across all cataloged datasets, with the catalog's year.

    The filter applies to the latest record of a stay, since a refetch may have moved it into or out of the cohort.
    """
    fields = [
        name
        for name in dict.fromkeys([*columns, field])
        if name not in ("row_id", "discharge_year")
    ]
    records = page_records(
        lookup_join(pages, catalog, ["dataset_tag"]), fields, carried=["discharge_year"]
    )
    return (
        latest_records(records)
        .where(col(field) == value)
        .select("row_id", "discharge_year", *columns)
    )


def profile_pages(pages: DataFrame, catalog: DataFrame, run_dir: str) -> DataFrame:
    """Write DRG statistics per facility-year to ``summaries``, and rejected records with reasons to ``set_aside``."""
    fields = ["facility_id", "apr_drg_code", "length_of_stay", "patient_disposition"]
    records = page_records(
        lookup_join(pages, catalog, ["dataset_tag"], "left"),
        fields,
        carried=["discharge_year"],
    )
    dataset_error = when(col("discharge_year").isNull(), "unknown_dataset")
    records = records.withColumn("problem", coalesce("problem", dataset_error))

    field_error = (
        when(col("facility_id").isNull(), "bad_facility_id")
        .when(col("apr_drg_code").isNull(), "bad_apr_drg_code")
        .when(stay_days().isNull(), "bad_length_of_stay")
    )
    # Give each invalid record a unique key, so a single pass deduplicates valid records and retains all rejects.
    records = records.withColumn(
        "place", when(col("problem").isNotNull(), struct("response_id", "record_no"))
    )
    latest = first_per_key(records, ["row_id", "place"], newest_first())
    stays = materialize(
        latest.withColumn("problem", coalesce("problem", field_error)).drop(
            "row_id", "place"
        )
    )
    rejected_records(stays).write.parquet(f"{run_dir}/set_aside")

    keys = [*FACILITY_YEAR, "apr_drg_code"]
    percentiles = histogram_percentile(
        "days", [percent / 100 for percent in _PERCENTILES]
    )
    histogram = deal_by(
        build_stay_histogram(stays.where(col("problem").isNull()), keys), FACILITY_YEAR
    )
    summaries = histogram.groupBy(*keys).agg(
        *stay_and_death_aggregates(),
        histogram_mean("days").alias("mean_days"),
        histogram_sum("days").alias("total_days"),
        *(
            percentiles[index].alias(f"p{percent:02d}_days")
            for index, percent in enumerate(_PERCENTILES)
        ),
    )
    return save_parquet(summaries, f"{run_dir}/summaries", FACILITY_YEAR)


def ingest_portal_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the portal's paginated JSON responses into a typed, deduplicated table of stays. A rerun replaces it."""
    with new_run(spark, output_dir) as run_dir:
        return land_pages(read_portal_pages(spark, data_dir), run_dir)


def cohort_extract_across_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    procedure_code: int = KIDNEY_TRANSPLANT,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Filter every cataloged dataset by procedure code and save the combined ``cohort`` as CSV."""
    catalog = only(
        read_table(spark, data_dir, "dataset_catalog"), "discharge_year", years
    )
    cohort = extract_cohort(
        read_portal_pages(spark, data_dir),
        catalog,
        "ccs_procedure_code",
        procedure_code,
    )
    with new_run(spark, output_dir) as run_dir:
        write_csv(cohort, f"{run_dir}/cohort")
    return read_csv(spark, f"{run_dir}/cohort", cohort.schema)


def portal_facility_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute volume, deaths and length-of-stay percentiles per facility and diagnosis group from raw portal pages."""
    with new_run(spark, output_dir) as run_dir:
        return profile_pages(
            read_portal_pages(spark, data_dir),
            read_table(spark, data_dir, "dataset_catalog"),
            run_dir,
        )
