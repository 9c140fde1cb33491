"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from staymix.session import task_count_for
from staymix.sources.workspace import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
_MAX_HOT_KEYS = 1000
_KEY_SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 4
_MAX_SALTS = 4096
_BITMAP_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join where null keys match. The key columns come from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _with_salt(rows: DataFrame, split_by: str) -> DataFrame:
    """Add a deterministic ``_salt`` by hashing ``split_by``, so that retried tasks partition rows identically."""
    num_salts = min(_SALTS_PER_TASK * task_count_for(rows), _MAX_SALTS)
    return rows.withColumn(
        "_salt", pmod(xxhash64(split_by), lit(num_salts)).cast("int")
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, split_by: str
) -> DataFrame:
    """Add group-level aggregates to each row. ``split_by`` should distinguish the rows within a group.

    A window would send each group to a single task. Instead, the aggregates are combined map-side, each group is
    salted by ``split_by``, and its aggregates are replicated to each salt.
    """
    rows = _with_salt(rows, split_by)
    aggregated_df = rows.groupBy(*keys).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    return null_safe_join(
        rows, aggregated_df.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    split_by: str,
) -> DataFrame:
    """Perform a :func:`null_safe_join`, salting ``facts`` by ``split_by`` to spread each key across tasks.

    ``lookup`` rows are replicated only to the salts that occur for their key, so the replicas never outnumber the
    joined rows. No sampling or size estimate is needed, which suits iterative jobs, and keys that are small in bytes
    but expensive to process are split too. ``facts`` is scanned twice.
    """
    facts = _with_salt(facts, split_by)
    salted_lookup = null_safe_join(
        facts.select(*keys, "_salt").distinct(), lookup, keys
    )
    return null_safe_join(facts, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a large fact table to a lookup table with few rows per key; null keys match.

    ``lookup`` is scanned first to estimate its size, so it should be materialized. If it fits in ``broadcast_bytes``,
    it is broadcast and ``facts`` is not shuffled. Otherwise only its rows for hot keys are broadcast. ``how`` accepts
    the same join types as :func:`null_safe_join`.
    """
    if fits_broadcast(lookup, broadcast_bytes):
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return _skew_join(facts, lookup, keys, how, broadcast_bytes)


def broadcast_if_small(
    rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits. This is enough for joins that cannot have hot keys."""
    return broadcast(rows) if fits_broadcast(rows, broadcast_bytes) else rows


def filter_by_keys(
    facts: DataFrame,
    listed: DataFrame,
    key: str,
    how: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Filter ``facts`` by a ``left_semi`` or ``left_anti`` join with a small, materialized subset of its keys.

    If ``listed`` is too large to broadcast, a fixed-size Bloom filter of its keys is broadcast instead. This rules out
    most rows map-side, so only possible matches are shuffled for the exact join. An anti join then scans ``facts``
    twice.
    """
    listed = listed.select(key)
    if fits_broadcast(listed, broadcast_bytes):
        return facts.join(broadcast(listed), key, how)

    word_index = pmod(xxhash64(key), lit(_BITMAP_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = materialize(
        listed.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    probed_df = facts.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined_df = probed_df.where(may_match).select(*facts.columns).join(listed, key, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(probed_df.where(~may_match).select(*facts.columns))
    )


def fits_broadcast(rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan a table and return whether its estimated in-memory size is at most ``broadcast_bytes``."""
    row_bytes = lit(8 * (len(rows.columns) + 2)).cast("long")
    for field in rows.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes


def _skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    broadcast_bytes: int,
) -> DataFrame:
    """Use a broadcast join for hot keys and a shuffle join for the rest.

    Hot keys are detected by sampling, which affects only the join strategy, never the result.
    """
    sample_counts = materialize(
        facts.select(*keys).sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    samples_per_task = (
        sample_counts.agg(F.sum("count")).first()[0] or 0
    ) / task_count_for(facts)
    hot_keys = (
        sample_counts.where(col("count") > max(2, samples_per_task / 4))
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = materialize(hot_keys.drop("count"))
    if hot_keys.isEmpty():
        return null_safe_join(facts, lookup, keys, how)

    hot_keys = broadcast_if_small(hot_keys, broadcast_bytes)
    hot_lookup = broadcast_if_small(
        materialize(null_safe_join(lookup, hot_keys, keys, "left_semi")),
        broadcast_bytes,
    )
    hot_joined_df = null_safe_join(
        null_safe_join(facts, hot_keys, keys, "left_semi"), hot_lookup, keys, how
    )
    cold_joined_df = null_safe_join(
        null_safe_join(facts, hot_keys, keys, "left_anti"), lookup, keys, how
    )
    return hot_joined_df.unionByName(cold_joined_df)
