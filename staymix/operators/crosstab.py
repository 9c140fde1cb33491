"""Cross-tabulation helpers: category counts, margins and dynamic pivots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    grouping,
    lit,
    map_from_entries,
    map_keys,
    try_element_at,
)

from staymix.operators.bounded import distinct_values


def category_counts(
    column: str, categories: Mapping[str, object], other_alias: str
) -> list[Column]:
    """Build one count aggregate per category, aliased by its key in ``categories``.

    ``other_alias`` names the count of the remaining non-null values. Counts for several columns can share one ``agg``,
    which puts their cross-tabulations side by side without a join.
    """
    value = col(column)
    count_exprs = [
        count_if(value == category).alias(name) for name, category in categories.items()
    ]
    return [
        *count_exprs,
        count_if(~value.isin(list(categories.values()))).alias(other_alias),
    ]


def with_margins(
    df: DataFrame, row_key: str, column_key: str, *measures: Column
) -> DataFrame:
    """Aggregate per cell, with row margins, column margins and a grand total.

    Margins are computed from ``df`` rather than from the cells, which matters for means and medians. The ``all_rows``
    and ``all_columns`` flags mark which key was rolled up, so no data value can be mistaken for a total.
    """
    return df.cube(row_key, column_key).agg(
        (grouping(row_key) == 1).alias("all_rows"),
        (grouping(column_key) == 1).alias("all_columns"),
        *measures,
    )


def deduplicate_column_names(
    names: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier or ``reserved`` name, ignoring case as Spark does."""
    seen = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name} ({suffix})"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def pivot_counts(df: DataFrame, entries_col: str) -> DataFrame:
    """Pivot an array of (name, count) entries into one column per distinct name, filling missing counts with zero."""
    counts_df = df.withColumn(entries_col, map_from_entries(entries_col))
    passthrough_columns = [column for column in df.columns if column != entries_col]
    names = distinct_values(
        counts_df.select(explode(map_keys(entries_col)).alias("name")), "name"
    )
    pivot_columns = [
        coalesce(try_element_at(entries_col, lit(name)), lit(0)).alias(column)
        for name, column in zip(
            names, deduplicate_column_names(names, passthrough_columns)
        )
    ]
    return counts_df.select(*passthrough_columns, *pivot_columns)
