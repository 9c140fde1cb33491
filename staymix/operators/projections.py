"""Row-level filters and projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, inline, lit, struct, when


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def mask_rows(df: DataFrame, keep_condition: Column) -> DataFrame:
    """Set every column to null in rows where ``keep_condition`` is false or null, preserving the row count."""
    return df.select(
        *(when(keep_condition, col(column)).alias(column) for column in df.columns)
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter on it, but never inlines a generator.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def stack_sections(
    df: DataFrame, section_col: str, sections: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per report section, adding the section's columns and its title in ``section_col``.

    All sections must define the same columns. A row is dropped from a section if any of those columns is null.
    """
    section_structs = [
        struct(
            lit(title).alias(section_col),
            *(expr.alias(column) for column, expr in columns.items()),
        )
        for title, columns in sections.items()
    ]
    return filter_not_null(
        df.select("*", inline(array(*section_structs))), *next(iter(sections.values()))
    )
