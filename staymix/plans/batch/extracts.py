"""Load, reuse and refresh previously downloaded CSV extracts, one file per facility-year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from staymix.functions.stays import stay_days
from staymix.operators.partitioning import repartition_by_key
from staymix.operators.ranking import first_per_key
from staymix.plans.batch.landing import (
    get_facility_years,
    filter_by_facility_years,
    open_stay_store,
    store_missing_stays,
)
from staymix.plans.hospitals.measures import count_stays
from staymix.sources.csv_lines import extract_records, read_extract_files
from staymix.sources.files import save_parquet
from staymix.sources.schemas import DISCHARGES, FACILITY_YEAR
from staymix.sources.store import PartitionStore
from staymix.sources.tables import read_discharges, read_saved_extracts
from staymix.sources.versions import new_run, output_root
from staymix.sources.workspace import materialize

# Facility and year are derived from each line's source file.
_LINE_COLUMNS = [
    name for name in DISCHARGES.names if name not in ("row_id", *FACILITY_YEAR)
]

# Columns used for change detection: hospitals correct these after first reporting a stay.
_COMPARED_COLUMNS = ["length_of_stay", "patient_disposition", "source_of_payment_1"]


def _parse_valid_lines(
    lines: DataFrame, columns: Sequence[str], max_digits: int | None = None
) -> DataFrame:
    return extract_records(lines, columns, max_digits).where(col("problem").isNull())


def summarise_reusing_extracts(
    discharges: DataFrame, lines: DataFrame, store: PartitionStore
) -> DataFrame:
    """Compute stay count, deaths and mean length of stay per DRG for each facility-year in ``discharges``.

    A facility-year with a saved extract is read from it, even if stale (``source`` is ``saved``). The others are
    fetched into ``store`` if not already present, and read from there (``source`` is ``portal``).
    """
    required_columns = ["apr_drg_code", "length_of_stay", "patient_disposition"]
    extract_keys = get_facility_years(lines).withColumn("is_saved", lit(True))
    requested_keys = materialize(
        get_facility_years(discharges).join(extract_keys, FACILITY_YEAR, "left")
    )
    unsaved_keys = requested_keys.where(col("is_saved").isNull()).drop("is_saved")
    store_missing_stays(store, discharges, unsaved_keys)

    saved_stays = _parse_valid_lines(
        filter_by_facility_years(lines, requested_keys), required_columns, max_digits=9
    ).withColumn("source", lit("saved"))
    fetched_stays = filter_by_facility_years(store.read(), unsaved_keys).withColumn(
        "source", lit("portal")
    )
    stays = saved_stays.select(*FACILITY_YEAR, "source", *required_columns).union(
        fetched_stays.select(*FACILITY_YEAR, "source", *required_columns)
    )
    return count_stays(
        stays,
        [*FACILITY_YEAR, "apr_drg_code", "source"],
        avg(stay_days()).alias("mean_days"),
    )


def refresh_extracts(
    discharges: DataFrame, lines: DataFrame, store: PartitionStore
) -> DataFrame:
    """Overwrite each saved facility-year in ``store`` with its current stays and return change counts.

    Extracts missing from the store are loaded first, deduplicated by keeping the last line for each stay.
    Facility-years that are no longer in ``discharges`` are left unchanged.
    """
    extract_keys = materialize(get_facility_years(lines))
    saved_stays = _parse_valid_lines(store.missing(lines), _LINE_COLUMNS)
    store.replace(
        repartition_by_key(
            first_per_key(saved_stays, ["row_id", *FACILITY_YEAR], [desc("line_no")]),
            FACILITY_YEAR,
        )
    )

    def read_snapshot(alias: str) -> DataFrame:
        compared_values = struct(
            *(coalesce(column, lit("")).alias(column) for column in _COMPARED_COLUMNS)
        )
        return store.read().select(
            *FACILITY_YEAR, "row_id", compared_values.alias(alias)
        )

    previous_snapshot = read_snapshot("before")
    written_partitions = store.replace(
        repartition_by_key(
            filter_by_facility_years(discharges, extract_keys), FACILITY_YEAR
        )
    )
    before, after = col("before"), col("after")
    change_counts = (
        previous_snapshot.join(
            read_snapshot("after"), ["row_id", *FACILITY_YEAR], "full"
        )
        .groupBy(*FACILITY_YEAR)
        .agg(
            count(before).alias("stays_before"),
            count(after).alias("stays_after"),
            count_if(before.isNull()).alias("added"),
            count_if(after.isNull()).alias("removed"),
            count_if(before != after).alias("changed"),
        )
    )
    refresh_status = extract_keys.join(
        written_partitions.select(*FACILITY_YEAR, lit(True).alias("refreshed")),
        FACILITY_YEAR,
        "left",
    )
    return (
        refresh_status.join(change_counts, FACILITY_YEAR, "left")
        .fillna(False)
        .fillna(0)
    )


def collect_extract_files(
    spark: SparkSession, files: str, output_dir: str | None = None
) -> DataFrame:
    """Combine CSV files named ``..._<facility>_<year>.csv`` into the input table ``saved_extracts.parquet``.

    ``files`` is a directory or a glob pattern.
    """
    with new_run(spark, output_dir) as run_dir:
        return save_parquet(
            read_extract_files(spark, files), f"{run_dir}/saved_extracts.parquet"
        )


def load_saved_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load saved CSV extracts with differing headers into one typed table.

    Writes valid lines to ``lines/outcome=loaded``, and invalid lines with their raw text and ``problem`` to
    ``lines/outcome=quarantined``.
    """
    is_valid = col("problem").isNull()
    records = extract_records(
        read_saved_extracts(spark, data_dir), _LINE_COLUMNS
    ).withColumns(
        {
            "csv_line": when(~is_valid, col("csv_line")),
            "outcome": when(is_valid, "loaded").otherwise("quarantined"),
        }
    )
    with new_run(spark, output_dir) as run_dir:
        saved_records = save_parquet(records, f"{run_dir}/lines", ["outcome"])
    valid_records = saved_records.where(col("outcome") == "loaded")
    return valid_records.select(
        "facility_id", "discharge_year", "line_no", "row_id", *_LINE_COLUMNS
    )


def profile_from_saved_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Summarise every facility-year, reusing its saved extract where one exists and fetching only the others."""
    root = output_root(spark, output_dir)
    lines = read_saved_extracts(spark, data_dir)
    summaries = summarise_reusing_extracts(
        read_discharges(spark, data_dir, years), lines, open_stay_store(spark, root)
    )
    with new_run(spark, f"{root}/runs") as run_dir:
        return save_parquet(summaries, f"{run_dir}/summaries")


def refresh_saved_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each saved facility-year with the portal's current stays and report what changed."""
    root = output_root(spark, output_dir)
    lines = read_saved_extracts(spark, data_dir)
    changes = refresh_extracts(
        read_discharges(spark, data_dir), lines, open_stay_store(spark, root)
    )
    with new_run(spark, f"{root}/runs") as run_dir:
        return save_parquet(changes, f"{run_dir}/changes")
