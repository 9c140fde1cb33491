"""Validation and preparation of discharge records for analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_or, col, greatest, when

from staymix.functions.arithmetic import sum_or_zero
from staymix.functions.labels import format_code_label
from staymix.functions.stays import died, stay_days
from staymix.operators.joins import lookup_join
from staymix.sources.files import with_concurrent_writers
from staymix.sources.schemas import FACILITY_YEAR
from staymix.sources.tables import read_discharges
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

# Maps each code column to its description column and the code width used in its label.
_LABELLED_CODES = {
    "facility_id": ("facility_name", 4),
    "apr_drg_code": ("apr_drg_description", 4),
    "apr_mdc_code": ("apr_mdc_description", 4),
    "apr_severity_of_illness_code": ("apr_severity_of_illness_description", 1),
}


def prepare_stays(discharges: DataFrame) -> DataFrame:
    """Add numeric length of stay, a ``<code>_with_description`` label for four code columns, and the mortality flag."""
    labels = {
        f"{code}_with_description": format_code_label(code, *spec)
        for code, spec in _LABELLED_CODES.items()
    }
    return discharges.withColumns(
        {
            "length_of_stay_number": stay_days(),
            **labels,
            "in_hospital_mortality": died(),
        }
    )


def _validation_failures() -> dict[str, Column]:
    """Return the validation failure condition for each required column, sorted by column name."""
    failures = {code: col(code).isNull() for code in _LABELLED_CODES} | {
        "length_of_stay": stay_days().isNull()
    }
    return dict(sorted(failures.items()))


def validate_facility_years(
    discharges: DataFrame, keys: Sequence[str] = FACILITY_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Return the keys and ``stays`` of valid facility-years, and a report of rejected ones with ``reasons``.

    One invalid stay rejects the entire facility-year, because rates over only the valid stays would be silently biased.
    """
    failures = _validation_failures()
    flags = {name: f"bad_{name}" for name in failures}
    # min() on a string column forces a sort-based aggregate, so first collapse each group's valid stays into one row.
    bad_row_id = when(greatest(*failures.values()), col("row_id")).alias("row_id")
    counts = discharges.groupBy(
        *keys, bad_row_id, *(failures[name].alias(flags[name]) for name in flags)
    ).count()
    results = counts.groupBy(*keys).agg(
        F.sum("count").alias("stays"),
        F.sum(when(greatest(*flags.values()), col("count"))).alias("bad_stays"),
        array_compact(
            array(*(when(bool_or(flags[name]), name) for name in flags))
        ).alias("reasons"),
        F.min("row_id").alias("first_bad_row_id"),
    )
    results = materialize(results)
    is_valid = col("bad_stays").isNull()
    return results.where(is_valid).select(*keys, "stays"), results.where(~is_valid)


def compute_column_completeness(discharges: DataFrame) -> DataFrame:
    """Count non-null, empty-string and distinct values per year and column."""

    def count_values(columns: Sequence[str]) -> DataFrame:
        as_strings = discharges.select(
            "discharge_year", *(col(name).cast("string") for name in columns)
        )
        unpivoted = as_strings.unpivot(
            "discharge_year", list(columns), "column_name", "value"
        )
        return unpivoted.groupBy("discharge_year", "column_name", "value").count()

    # Count row_id separately: its unique values would fill the map-side hash table and hurt partial aggregation of the rest.
    non_unique_cols = [
        name for name in discharges.columns if name not in ("discharge_year", "row_id")
    ]
    value, count = col("value"), col("count")
    return (
        count_values(non_unique_cols)
        .union(count_values(["row_id"]))
        .groupBy("discharge_year", "column_name")
        .agg(
            F.sum(count).alias("stays"),
            sum_or_zero(when(value.isNotNull(), count)).alias("present"),
            sum_or_zero(when(value == "", count)).alias("empty_text"),
            F.count(value).alias("distinct_values"),
        )
        .withColumn("present_share", col("present") / col("stays"))
    )


def prepare_discharges(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Return all discharges with numeric length of stay, code labels and a mortality flag."""
    return prepare_stays(read_discharges(spark, data_dir, years))


def quarantine_facility_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Quarantine facility-years that fail validation, report the reasons, and accept the rest.

    Saves the report as ``rejected``, and all stays under ``stays/outcome=accepted`` or ``stays/outcome=quarantined``.
    """
    discharges = read_discharges(spark, data_dir, years)
    _, rejected = validate_facility_years(discharges)
    with new_run(spark, output_dir) as run_dir:
        rejected.write.parquet(f"{run_dir}/rejected")
        stays = lookup_join(
            discharges,
            rejected.select(*FACILITY_YEAR, "reasons"),
            FACILITY_YEAR,
            "left",
        )
        outcome = when(col("reasons").isNull(), "accepted").otherwise("quarantined")
        with_concurrent_writers(stays.withColumn("outcome", outcome)).write.partitionBy(
            "outcome"
        ).parquet(f"{run_dir}/stays")
    return rejected


def discharge_column_completeness(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Profile a data load by counting non-null, empty and distinct values per column and year."""
    return compute_column_completeness(read_discharges(spark, data_dir, years))
