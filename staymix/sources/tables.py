"""Readers for the input tables, each stored as a ``<table>.parquet`` file or directory in a shared data directory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from staymix.session import get_source_bytes
from staymix.sources.schemas import TABLES

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def only(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Keep rows where ``column`` is in ``values``, or all rows if it is None. The filter is pushed down to the scan."""
    return df if values is None else df.where(col(column).isin(list(values)))


def file_row_index() -> Column:
    """Return the row's index within its source Parquet file.

    As a final sort key, it mitigates skew from duplicate rows and is deterministic across task retries.
    """
    return col("_metadata.row_index")


def read_discharges(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Read discharge records, optionally filtered by year."""
    return only(read_table(spark, data_dir, "discharges"), "discharge_year", years)


def read_prescriptions(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None
) -> DataFrame:
    """Read prescription claims, optionally filtered by state."""
    return only(
        read_table(spark, data_dir, "prescriptions"), "nppes_provider_state", states
    )


def read_portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded portal responses."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "portal_pages"), "response_id"
    )


def read_saved_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the saved CSV files."""
    return repartition_for_parsing(
        read_table(spark, data_dir, "saved_extracts"), "facility_id", "line_no"
    )


def repartition_for_parsing(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition input with few splits across all cores, as highly compressed text is small but costly to parse."""
    num_cores = raw_df.sparkSession.sparkContext.defaultParallelism
    num_splits = math.ceil(get_source_bytes(raw_df) / _MIN_SPLIT_BYTES)
    return (
        raw_df.repartition(num_cores, *keys) if 2 * num_splits <= num_cores else raw_df
    )
