"""CSV exports per facility-year, for analysts who work with one hospital at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_values,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from staymix.operators.partitioning import deal_by, repartition_packed
from staymix.operators.projections import filter_not_null
from staymix.plans.batch.landing import manifest_key
from staymix.sources.csv_lines import (
    join_fields,
    read_small_files,
    with_headers,
    write_small_files,
)
from staymix.sources.files import partition_path, read_csv, save_json, write_csv
from staymix.sources.schemas import FACILITY_YEAR
from staymix.sources.tables import read_discharges
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

# Maps column names in the combined table to the published payer categories.
PAYER_COLUMNS = {
    "medicare": "Medicare",
    "medicaid": "Medicaid",
    "private_insurance": "Private Health Insurance",
    "blue_cross": "Blue Cross/Blue Shield",
    "self_pay": "Self-Pay",
    "managed_care": "Managed Care, Unspecified",
    "government": "Federal/State/Local/VA",
    "corrections": "Department of Corrections",
    "miscellaneous": "Miscellaneous/Other",
}

# Partition by copies of the keys so that the original columns remain in the data files.
_PARTITION_COLUMNS = ["year", "facility"]


def write_facility_files(discharges: DataFrame, run_dir: str) -> DataFrame:
    """Write ``details`` and ``summaries`` per facility-year, then read them back to build the ``manifest``."""
    stays = filter_not_null(discharges, "facility_id")
    partition_exprs = dict(zip(_PARTITION_COLUMNS, map(col, FACILITY_YEAR)))
    summaries = (
        stays.groupBy(*FACILITY_YEAR, "apr_drg_code")
        .agg(F.count("*").alias("stays"))
        .withColumns(partition_exprs)
    )

    def write_and_count(
        df: DataFrame, path: str, count_column: str, path_column: str
    ) -> DataFrame:
        write_csv(df, path, _PARTITION_COLUMNS)
        row_counts = (
            read_csv(df.sparkSession, path, df.schema)
            .groupBy(*_PARTITION_COLUMNS)
            .agg(F.count("*").alias(count_column))
        )
        return row_counts.withColumn(
            path_column, partition_path(lit(path), _PARTITION_COLUMNS)
        )

    details = repartition_packed(stays, FACILITY_YEAR, split_by="row_id").withColumns(
        partition_exprs
    )
    details = write_and_count(
        details, f"{run_dir}/details", "detail_rows", "facility_csv"
    )
    summaries = deal_by(summaries, _PARTITION_COLUMNS)
    summaries = write_and_count(
        summaries, f"{run_dir}/summaries", "summary_rows", "apr_drg_facility_csv"
    )
    entries = details.join(summaries, _PARTITION_COLUMNS).withColumnsRenamed(
        dict(zip(_PARTITION_COLUMNS, FACILITY_YEAR))
    )
    columns = [
        "facility_id",
        "discharge_year",
        "detail_rows",
        "summary_rows",
        "facility_csv",
        "apr_drg_facility_csv",
    ]
    return save_json(entries.select(manifest_key(), *columns), f"{run_dir}/manifest")


def build_payer_summary_lines(discharges: DataFrame) -> DataFrame:
    """Build the CSV lines of each facility-year's DRG-by-payer table, with columns only for its own payers."""
    stays = filter_not_null(
        discharges, "facility_id", "apr_drg_code", "source_of_payment_1"
    )
    counts = stays.groupBy(
        *FACILITY_YEAR, "apr_drg_code", col("source_of_payment_1").alias("payer")
    ).count()
    file_window = Window.partitionBy(*FACILITY_YEAR)
    drg_rows = (
        deal_by(counts, FACILITY_YEAR)
        .groupBy("apr_drg_code", *FACILITY_YEAR)
        .agg(map_from_entries(collect_list(struct("payer", "count"))).alias("by_payer"))
        .withColumn("line_no", row_number().over(file_window.orderBy("apr_drg_code")))
    )
    payers_per_file = counts.groupBy(*FACILITY_YEAR).agg(
        sort_array(collect_set("payer")).alias("payers")
    )

    payer_counts = transform(
        "payers", lambda payer: coalesce(try_element_at("by_payer", payer), lit(0))
    )
    data_line = struct(
        "line_no",
        concat_ws(",", "apr_drg_code", payer_counts.cast("array<string>")).alias(
            "csv_line"
        ),
    )
    header_text = join_fields(array_prepend("payers", "apr_drg_code"))
    header_line = struct(lit(0).alias("line_no"), header_text.alias("csv_line"))
    lines = when(col("line_no") == 1, array(header_line, data_line)).otherwise(
        array(data_line)
    )
    return drg_rows.join(payers_per_file, FACILITY_YEAR).select(
        *FACILITY_YEAR, inline(lines)
    )


def align_payer_summaries(lines: DataFrame) -> DataFrame:
    """Union DRG-by-payer tables by column name. Payer columns missing from a file are null, not 0."""
    payers, payer_counts = (
        F.slice(column, 2, col("width")) for column in ("header", "fields")
    )
    counts_by_payer = map_from_arrays(payers, payer_counts.cast("array<long>"))
    drg_rows = with_headers(lines, FACILITY_YEAR).withColumn(
        "by_payer", counts_by_payer
    )
    unlisted_counts = map_values(
        map_filter(
            "by_payer", lambda payer, _: ~payer.isin(list(PAYER_COLUMNS.values()))
        )
    )
    unlisted_total = aggregate(
        unlisted_counts,
        lit(None).cast("long"),
        lambda total, count: coalesce(total + count, count),
    )
    return drg_rows.select(
        *FACILITY_YEAR,
        col("fields")[0].cast("int").alias("apr_drg_code"),
        *(
            try_element_at("by_payer", lit(payer)).alias(name)
            for name, payer in PAYER_COLUMNS.items()
        ),
        unlisted_total.alias("unlisted"),
    )


def facility_year_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Write stays and their summary per facility-year and record both paths in a manifest."""
    with new_run(spark, output_dir) as run_dir:
        return write_facility_files(read_discharges(spark, data_dir, years), run_dir)


def combine_facility_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Write each facility-year's DRG-by-payer table to ``summaries`` and their union to ``combined``."""
    lines = build_payer_summary_lines(read_discharges(spark, data_dir, years))
    with new_run(spark, output_dir) as run_dir:
        write_small_files(lines, f"{run_dir}/summaries", FACILITY_YEAR)
        written_lines = materialize(
            read_small_files(
                spark, f"{run_dir}/summaries", lines.select(*FACILITY_YEAR).schema
            )
        )
        combined = align_payer_summaries(written_lines)
        write_csv(combined, f"{run_dir}/combined")
    return read_csv(spark, f"{run_dir}/combined", combined.schema)
