"""Ranking and row numbering without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from staymix.operators.joins import lookup_join, with_group_totals
from staymix.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, group_keys: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, so this is safe for skewed groups.
    """
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given sort order."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame,
    order_by: SortOrder,
    position_col: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive zero-based row numbers in ``position_col``, either globally or per group.

    Rows are range-partitioned, and each partition is sorted and counted independently. A row's number is its index
    in its partition plus the row counts of the preceding partitions. Rows that tie on ``order_by`` share a
    partition, so ``order_by`` should end with a unique column to avoid skew.
    """
    order_by = [*group_keys, *order_by]
    # Range boundaries are sampled, so materialize to ensure that both uses below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_table": lit(0),
                "_slice": spark_partition_id(),
                "_row": monotonically_increasing_id(),
            }
        )
    )
    # This window sees one row per range partition. The constant ``_table`` is its key when there are no group keys.
    cumulative_window = Window.partitionBy("_table", *group_keys).orderBy("_slice")
    offset = F.sum("_rows").over(cumulative_window) - col("_rows") - col("_first")
    partition_offsets = (
        partitioned.groupBy("_table", *group_keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(*group_keys, "_slice", offset.alias("_shift"))
    )
    if group_keys:
        with_offsets = lookup_join(
            partitioned, materialize(partition_offsets), [*group_keys, "_slice"]
        )
    else:
        # Safe to broadcast: without groups there is at most one row per shuffle partition.
        with_offsets = partitioned.join(broadcast(partition_offsets), "_slice")
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(position_col)
    )


def rank_descending(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    group_keys: Sequence[str],
    unique_col: str,
) -> DataFrame:
    """Rank the rows of each group by ``value_col`` descending, starting at 1. Ties share a rank, as in SQL ``RANK``.

    ``unique_col`` identifies rows within a group, which lets a large set of tied rows span several partitions.
    """
    numbered = number_rows(df, [desc(value_col), unique_col], "_position", group_keys)
    min_rank = (F.min("_position") + 1).alias(rank_col)
    return with_group_totals(
        numbered, [*group_keys, value_col], min_rank, split_by=unique_col
    ).drop("_position")
