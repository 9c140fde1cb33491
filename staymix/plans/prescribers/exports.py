"""Prescription exports: sorted CSV files, pivot tables and a matrix bundle."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from staymix.functions.arithmetic import sum_or_zero
from staymix.functions.labels import safe_folder_name
from staymix.functions.vectors import dense_counts
from staymix.operators.bounded import distinct_values, create_indexed_table
from staymix.operators.joins import lookup_join
from staymix.operators.mixes import explode_mixes
from staymix.operators.neighbours import pairs_within_radius
from staymix.operators.partitioning import deal_by
from staymix.operators.projections import with_column_evaluated_once, filter_not_null
from staymix.operators.ranking import number_rows
from staymix.plans.prescribers.claims import (
    DEFAULT_STATE,
    MIX_COLUMN_NAMES,
    STATE,
    sum_claims_by_generic,
    with_matrix_position,
    build_pooled_mixes,
)
from staymix.session import run_concurrently
from staymix.sources.files import read_csv, save_parquet, write_csv
from staymix.sources.tables import file_row_index, read_prescriptions
from staymix.sources.versions import new_run

_EXPORT_ORDER = [
    "specialty_desc",
    "npi",
    "drug_name",
    "generic_name",
    "total_claim_count",
]


def write_sorted_states(prescriptions: DataFrame, path: str) -> DataFrame:
    """Write a file-backed DataFrame as CSV partitioned by state, and read it back.

    Read in filename order, each partition is sorted by specialty, prescriber and drug, and indexed by ``row_position``.
    """
    valid_df = filter_not_null(prescriptions, STATE).withColumn(
        "copy", file_row_index()
    )
    numbered = number_rows(
        valid_df, [*map(asc_nulls_last, _EXPORT_ORDER), "copy"], "row_position", [STATE]
    )
    projected = numbered.select(
        STATE,
        "row_position",
        *(name for name in prescriptions.columns if name != STATE),
    )
    output_df = projected.withColumn("state", safe_folder_name(col(STATE), "[A-Z]{2}"))
    write_csv(output_df.orderBy("state", "row_position"), path, ["state"])
    return read_csv(prescriptions.sparkSession, path, output_df.schema).drop("state")


def write_drug_pivot(
    prescriptions: DataFrame, run_dir: str, pivot_col: str = "drug_name"
) -> None:
    """Write the zero-filled prescriber-by-drug pivot to ``table`` and its column-to-drug mapping to ``columns``.

    Some drug names differ only by case, so they cannot be used directly as column names. Columns get a positional
    prefix instead, e.g. ``d0012_abilify``. The pivot uses ORC, which Spark writes faster than Parquet at this width.
    """
    valid_df = filter_not_null(prescriptions, "npi", pivot_col)
    drugs = distinct_values(valid_df, pivot_col)
    names = [
        f"d{index:04d}_{re.sub('[^a-z0-9]+', '_', drug.lower())[:40]}"
        for index, drug in enumerate(drugs)
    ]
    mapping_df = create_indexed_table(
        valid_df.sparkSession,
        "column_position",
        column_name=names,
        **{pivot_col: drugs},
    )
    mapping_df.write.parquet(f"{run_dir}/columns")

    sparse_df = (
        lookup_join(valid_df, mapping_df.drop("column_name"), [pivot_col])
        .groupBy("npi", "column_position")
        .agg(sum_or_zero("total_claim_count").alias("claims"))
        .transform(deal_by, ["npi"])
        .groupBy("npi")
        .agg(
            sort_array(collect_list(struct("column_position", "claims"))).alias(
                "entries"
            )
        )
    )
    cells = dense_counts(
        col("entries.column_position"), col("entries.claims"), lit(len(drugs))
    )
    pivot_exprs = [f"get(cells, {index}) AS {name}" for index, name in enumerate(names)]
    with_column_evaluated_once(sparse_df, "cells", cells).selectExpr(
        "npi", *pivot_exprs
    ).write.orc(f"{run_dir}/table")


def sum_pivot_columns(spark: SparkSession, run_dir: str) -> DataFrame:
    """Sum each drug column of the pivot table written by :func:`write_drug_pivot`."""
    pivot_df = spark.read.orc(f"{run_dir}/table")
    mapping_df = spark.read.parquet(f"{run_dir}/columns")
    cells = expr(f"array({', '.join(pivot_df.columns[1:])})").cast("array<long>")
    nonzero = array_compact(
        transform(cells, lambda cell, index: when(cell != 0, struct(index, cell)))
    )
    totals = (
        pivot_df.select(inline(nonzero).alias("column_position", "cell"))
        .groupBy("column_position")
        .agg(
            count("*").alias("nonzero_cells"),
            F.sum("cell").alias("total_claims"),
            F.max("cell").alias("largest"),
        )
    )
    row_count = lit(pivot_df.count()).cast("long")
    max_value = greatest("largest", when(col("nonzero_cells") < row_count, 0))
    metrics = [
        row_count.alias("table_rows"),
        "nonzero_cells",
        "total_claims",
        max_value.alias("largest_cell"),
    ]
    totals = mapping_df.join(totals, "column_position", "left").fillna(0)
    return totals.select(mapping_df.columns[-1], "column_position", *metrics)


def write_matrix_bundle(prescriptions: DataFrame, run_dir: str) -> None:
    """Write ``identifiers``, ``generic_names``, ``raw_counts``, ``shares`` and ``distances``.

    Both matrices use sparse coordinate format. Each entry stores its indices and labels together to keep them
    aligned. ``distances`` has one row per pair of prescribers, so this is intended for a single state.
    """
    spark = prescriptions.sparkSession
    mixes = build_pooled_mixes(prescriptions)
    shares = explode_mixes(mixes, col("id").alias("npi")).withColumnRenamed(
        "feature", "generic_name"
    )
    prescribers = mixes.withColumnsRenamed(MIX_COLUMN_NAMES).select(
        "npi", "specialty_desc"
    )
    generic_names = shares.select("generic_name").distinct()
    pair_cols = ["npi_a", "npi_b", "distance"]

    def save(df: DataFrame, table_name: str) -> DataFrame:
        return save_parquet(df, f"{run_dir}/{table_name}")

    identifiers, generics, _ = run_concurrently(
        spark,
        lambda: save(with_matrix_position(prescribers), "identifiers"),
        lambda: save(
            number_rows(generic_names, ["generic_name"], "generic_position"),
            "generic_names",
        ),
        lambda: save(
            pairs_within_radius(mixes, count_shared=False)
            .drop("scope")
            .toDF(*pair_cols),
            "distances",
        ),
    )

    def build_sparse_matrix(df: DataFrame, value_col: str) -> DataFrame:
        indexed = lookup_join(df.join(identifiers, "npi"), generics, ["generic_name"])
        return indexed.select(
            "matrix_position", "generic_position", "npi", "generic_name", value_col
        )

    run_concurrently(
        spark,
        lambda: save(
            build_sparse_matrix(sum_claims_by_generic(prescriptions), "claims"),
            "raw_counts",
        ),
        lambda: save(build_sparse_matrix(shares, "share"), "shares"),
    )


def read_bundle_distances(spark: SparkSession, run_dir: str) -> DataFrame:
    """Read the pairwise distances from a saved bundle and join both prescribers' specialties."""
    pairs = spark.read.parquet(f"{run_dir}/distances")
    identifiers = spark.read.parquet(f"{run_dir}/identifiers").select(
        "npi", "specialty_desc"
    )
    for side in "ab":
        pairs = pairs.join(
            identifiers.toDF(f"npi_{side}", f"specialty_{side}"), f"npi_{side}"
        )
    return pairs.select("npi_a", "npi_b", "specialty_a", "specialty_b", "distance")


def export_state_prescriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Export each state's prescriptions as sorted CSV under ``states``, and read them back losslessly."""
    with new_run(spark, output_dir) as run_dir:
        return write_sorted_states(
            read_prescriptions(spark, data_dir, states), f"{run_dir}/states"
        )


def prescriber_drug_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Write the prescriber-by-drug pivot table, with one zero-filled column per drug, and return column totals."""
    with new_run(spark, output_dir) as run_dir:
        write_drug_pivot(read_prescriptions(spark, data_dir, states), run_dir)
    return sum_pivot_columns(spark, run_dir)


def prescriber_generic_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Write the prescriber-by-generic pivot table, aggregating products by generic, and return column totals."""
    with new_run(spark, output_dir) as run_dir:
        write_drug_pivot(
            read_prescriptions(spark, data_dir, states), run_dir, "generic_name"
        )
    return sum_pivot_columns(spark, run_dir)


def prescriber_matrix_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Compute pairwise distances between one state's prescribers, and save them with counts, shares and labels."""
    with new_run(spark, output_dir) as run_dir:
        write_matrix_bundle(read_prescriptions(spark, data_dir, [state]), run_dir)
    return read_bundle_distances(spark, run_dir)
