"""End-to-end portal batch job: download the missing facility-years, then profile all facility-years.

The output directory contains two stores and the results of each run:

``downloaded_stays``  prepared stays from every complete, valid download
``partial_pages``     pages fetched so far for interrupted downloads
``runs``              ``report``, ``summaries``, ``manifest`` and ``combined``
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, lit, posexplode, when

from staymix.operators.bounded import distinct_values
from staymix.operators.distributions import histogram_mean, histogram_median
from staymix.operators.joins import lookup_join
from staymix.operators.partitioning import repartition_by_key
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import first_per_key
from staymix.plans.batch.profiles import write_manifest, write_summaries
from staymix.plans.hospitals.measures import (
    build_stay_histogram,
    stay_and_death_aggregates,
)
from staymix.plans.hospitals.preparation import validate_facility_years, prepare_stays
from staymix.sources.facility_pages import LivePages, PageSource, RecordedPages
from staymix.sources.fields import portal_name, typed_field
from staymix.sources.files import empty_table
from staymix.sources.json_pages import parse_text_pages
from staymix.sources.paging import DOWNLOAD, follow_pages
from staymix.sources.portal import HttpPortal
from staymix.sources.schemas import DISCHARGES, FACILITY_YEAR, PORTAL_PAGES
from staymix.sources.store import PartitionStore
from staymix.sources.tables import only, read_portal_pages, read_table
from staymix.sources.versions import new_run, output_root
from staymix.sources.workspace import materialize

_KEYS = [*FACILITY_YEAR, "dataset_tag"]
# Facility and year come from the download request, overriding the values in the record.
_FIELDS = [name for name in DISCHARGES.names if name not in FACILITY_YEAR]
_MAX_CODE_DIGITS = 9


def _select_valid_pages(responses: DataFrame) -> DataFrame:
    """Return the first valid response for each page, with its ``records`` and record count (``objects``)."""
    valid = parse_text_pages(responses, _FIELDS).where(col("problem").isNull())
    first = first_per_key(valid, [*DOWNLOAD, "page_offset"], ["response_id"])
    return first.select(
        *DOWNLOAD,
        "page_offset",
        "page_limit",
        "records",
        array_size("records").alias("objects"),
    )


def _parse_latest_stays(pages: DataFrame) -> DataFrame:
    """Parse pages into typed rows, keeping the last record read for each stay in a download."""
    records = pages.select(
        *_KEYS, "page_offset", posexplode("records").alias("record_no", "record")
    )
    typed_columns = (
        typed_field(name, col("record")[portal_name(name)], _MAX_CODE_DIGITS)
        for name in _FIELDS
    )
    records = filter_not_null(
        records.select(*_KEYS, "page_offset", "record_no", *typed_columns), "row_id"
    )
    latest = first_per_key(
        records, ["row_id", *DOWNLOAD], [desc("page_offset"), desc("record_no")]
    )
    return latest.select(*DISCHARGES.names, "dataset_tag")


def open_stores(
    spark: SparkSession, root: str
) -> tuple[PartitionStore, PartitionStore]:
    """Open the partition stores for downloaded stays and partial pages."""
    pages = _select_valid_pages(empty_table(spark, PORTAL_PAGES)).withColumn(
        "discharge_year", lit(0)
    )
    return (
        PartitionStore(
            spark,
            f"{root}/downloaded_stays",
            prepare_stays(_parse_latest_stays(pages)).schema,
            _KEYS,
            FACILITY_YEAR,
        ),
        PartitionStore(
            spark, f"{root}/partial_pages", pages.schema, _KEYS, ["discharge_year"]
        ),
    )


def _download(
    source: PageSource,
    pending: DataFrame,
    saved_pages: DataFrame,
    stay_store: PartitionStore,
    page_store: PartitionStore,
) -> DataFrame:
    """Resume ``pending`` downloads after their ``saved_pages``, store the results, and return the failed downloads."""
    start_offsets = saved_pages.groupBy(*DOWNLOAD).agg(
        F.max(col("page_offset") + col("page_limit")).alias("start")
    )
    requests = materialize(
        pending.join(start_offsets, DOWNLOAD, "left").fillna({"start": 0})
    )
    pages = materialize(
        _select_valid_pages(source.responses(requests)).unionByName(
            saved_pages.drop("discharge_year")
        )
    )

    expected_pages = materialize(follow_pages(requests, pages.drop("records")))
    is_gap = col("objects").isNull() | (col("page_limit") < 1)
    gaps = expected_pages.where(is_gap).select(
        *DOWNLOAD, col("page_offset").alias("resume_offset")
    )
    progress = materialize(requests.select(*_KEYS).join(gaps, DOWNLOAD, "left"))
    fetched_pages = lookup_join(
        pages.join(
            expected_pages.where(~is_gap), [*DOWNLOAD, "page_offset"], "left_semi"
        ),
        progress,
        DOWNLOAD,
    )

    downloaded_stays = materialize(
        _parse_latest_stays(fetched_pages.where(col("resume_offset").isNull()))
    )
    accepted, rejected = validate_facility_years(downloaded_stays, _KEYS)
    valid_stays = repartition_by_key(
        lookup_join(downloaded_stays, accepted, _KEYS, "left_semi"), FACILITY_YEAR
    )
    # A crash between these writes leaves both stays and stale pages; the next run simply completes the download again.
    stay_store.replace(prepare_stays(valid_stays), sizes=accepted)
    page_store.replace(
        filter_not_null(fetched_pages, "resume_offset"), cleared=progress
    )

    status = (
        when(col("resume_offset").isNotNull(), "incomplete")
        .when(col("reasons").isNotNull(), "rejected")
        .otherwise("empty")
    )
    failed = progress.join(accepted, _KEYS, "left_anti").join(
        rejected.select(*_KEYS, "reasons"), _KEYS, "left"
    )
    return materialize(failed.withColumn("status", status))


def run_portal_batch(
    source: PageSource, catalog: DataFrame, root: str, refresh: bool = False
) -> DataFrame:
    """Sync the stays under ``root`` with the source's cataloged datasets and write their profiles.

    Returns one row for each download whose ``status`` is ``incomplete``, ``rejected`` or ``empty``. All others are
    marked ``profiled`` and have one row per DRG with stays, deaths, and mean and median length of stay.
    """
    spark = catalog.sparkSession
    stay_store, page_store = open_stores(spark, root)
    downloads = source.downloads(spark, distinct_values(catalog, "dataset_tag"))
    pending = downloads = materialize(downloads.join(catalog, "dataset_tag"))
    saved_pages = empty_table(spark, page_store.schema)
    if not refresh:
        pending = downloads.join(
            page_store.missing(stay_store.partitions()), _KEYS, "left_anti"
        )
        saved_pages = page_store.read().join(downloads, _KEYS, "left_semi")
    failed = _download(source, pending, saved_pages, stay_store, page_store)
    profiled = materialize(downloads.select(*_KEYS).join(failed, _KEYS, "left_anti"))
    prepared = lookup_join(stay_store.read(), profiled, _KEYS, "left_semi")
    with new_run(spark, f"{root}/runs") as run_dir:
        failed.write.json(f"{run_dir}/report")
        write_summaries(prepared, run_dir)
        write_manifest(stay_store, profiled, run_dir)

    keys = [*_KEYS, "apr_drg_code"]
    measures = [
        *stay_and_death_aggregates(),
        histogram_mean("days").alias("mean_days"),
        histogram_median("days").alias("median_days"),
    ]
    by_drg = (
        build_stay_histogram(prepared, keys)
        .groupBy(*keys)
        .agg(*measures)
        .withColumn("status", lit("profiled"))
    )
    failure_rows = failed.select(
        "dataset_tag", *FACILITY_YEAR, "status", "resume_offset"
    )
    return failure_rows.unionByName(by_drg, allowMissingColumns=True)


def portal_to_profile_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portal_url: str | None = None,
    years: Sequence[int] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Download missing facility-years, resuming interrupted downloads, then profile all facility-years.

    Without ``portal_url``, the responses recorded in the ``portal_pages`` table are replayed.
    """
    source = (
        LivePages(HttpPortal(portal_url))
        if portal_url
        else RecordedPages(read_portal_pages(spark, data_dir))
    )
    catalog = only(
        read_table(spark, data_dir, "dataset_catalog"), "discharge_year", years
    )
    return run_portal_batch(source, catalog, output_root(spark, output_dir), refresh)
