"""Repartitioning strategies for workloads where the default of equal bytes per task is a poor fit."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from staymix.operators.joins import lookup_join
from staymix.operators.packing import shuffle_packed
from staymix.session import task_count_for
from staymix.sources.workspace import materialize

ROWS_PER_PART = 250_000


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows by key, splitting skewed keys across tasks. Use for partitioned writes with keys of any size."""
    return rows.hint("rebalance", *keys)


def repartition_packed(
    rows: DataFrame, keys: Sequence[str], split_by: str, part_rows: int = ROWS_PER_PART
) -> DataFrame:
    """Repartition a wide, materialized table like :func:`repartition_by_key`, packing rows to reduce shuffle size.

    Rows are first counted per key, and skewed keys are salted by ``split_by`` into parts of about ``part_rows`` rows.
    """
    key_counts = materialize(rows.groupBy(*keys).agg(count("*").alias("_rows")))
    num_partitions = max(
        task_count_for(rows),
        math.ceil((key_counts.agg(F.sum("_rows")).first()[0] or 0) / part_rows),
    )
    salt = pmod(xxhash64(split_by), ceil(col("_rows") / part_rows))
    partition_id = pmod(F.hash(*keys) + salt, lit(num_partitions))
    return shuffle_packed(
        lookup_join(rows, key_counts, keys), partition_id, num_partitions
    ).drop("_rows")


def deal_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by key across all cores, regardless of data size. Use for small, compute-heavy groups."""
    return rows.repartition(task_count_for(rows), *keys)
