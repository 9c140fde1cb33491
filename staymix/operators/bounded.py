"""The single entry point for collecting rows to the driver, always with an explicit row limit."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

MAX_CATEGORIES = 20_000


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as column names or model weights, exceeds its size limit."""


def collect_bounded(df: DataFrame, bound: int, description: str) -> list[Row]:
    """Collect ``df``. Raise if it has more than ``bound`` rows, rather than truncate or run out of memory."""
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise TooManyRowsError(f"Expected at most {bound:,} {description}.")
    return rows


def distinct_values(df: DataFrame, column: str, bound: int = MAX_CATEGORIES) -> list:
    """Return the sorted, distinct, non-null values of a categorical column."""
    distinct_df = df.where(col(column).isNotNull()).select(column).distinct()
    return sorted(
        row[0] for row in collect_bounded(distinct_df, bound, f"values of {column}")
    )


def create_indexed_table(
    spark: SparkSession, position: str, **columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from equal-length string lists, with a zero-based index column named by ``position``."""
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    indices = pa.array(range(len(next(iter(columns.values())))), pa.int32())
    return spark.createDataFrame(pa.table({position: indices, **arrays}))
