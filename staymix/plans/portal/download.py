"""Jobs that download stays and claims.

``portal`` is a base URL or a mirror directory. Downloads are saved under their input table names, so the new
version's directory can be used as the ``data_dir`` of other jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from staymix.functions.stays import died
from staymix.operators.bounded import distinct_values
from staymix.operators.joins import lookup_join
from staymix.operators.projections import filter_not_null
from staymix.sources.files import save_parquet
from staymix.sources.portal import (
    PAGE_SIZE,
    open_portal,
    parse_conditions,
    scan_datasets,
)
from staymix.sources.schemas import DISCHARGES, PRESCRIPTIONS
from staymix.sources.tables import only, read_table
from staymix.sources.versions import new_run


def build_page_log(records: DataFrame) -> DataFrame:
    """Return each scanned page's record count, ID range and death count, for reconciliation with the portal."""
    return records.groupBy("dataset_tag", "page_offset").agg(
        count("row_id").alias("records"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        count_if(died()).alias("deaths"),
    )


def download_discharges(
    spark: SparkSession,
    data_dir: str,
    portal: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
    where: Sequence[str] = (),
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Download the stays matching all ``where`` conditions from the cataloged datasets and return the page log.

    A condition can filter on any field, e.g. ``facility_id=4`` or ``facility_name=General Hospital``.
    The discharge year comes from the catalog, overriding the value in the record.
    """
    catalog = only(
        read_table(spark, data_dir, "dataset_catalog"), "discharge_year", years
    )
    columns = [
        name for name in DISCHARGES.names if name not in ("row_id", "discharge_year")
    ]
    datasets = distinct_values(catalog, "dataset_tag")
    records = scan_datasets(
        spark,
        open_portal(portal),
        datasets,
        columns,
        page_size,
        parse_conditions(where),
    )
    stays = lookup_join(filter_not_null(records, "row_id"), catalog, ["dataset_tag"])
    with new_run(spark, output_dir) as run_dir:
        stays.select(*DISCHARGES.names).write.parquet(f"{run_dir}/discharges.parquet")
    return build_page_log(records)


def download_prescriptions(
    spark: SparkSession,
    portal: str,
    dataset_tag: str,
    output_dir: str | None = None,
    state: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Download a dataset's claim rows, optionally filtered to one state, with no row limit."""
    where = None if state is None else {"nppes_provider_state": state}
    records = scan_datasets(
        spark, open_portal(portal), [dataset_tag], PRESCRIPTIONS.names, page_size, where
    )
    with new_run(spark, output_dir) as run_dir:
        return save_parquet(
            filter_not_null(records, "row_id").select(*PRESCRIPTIONS.names),
            f"{run_dir}/prescriptions.parquet",
        )
