"""Statewide totals per DRG, maintained incrementally as stays are corrected and withdrawn.

A streaming aggregate does not support retractions. To retract a stay's contribution, a *ledger* in Spark's state store
holds each stay's current entry. The ledger is hash-partitioned by stay id into compressed pages, which keeps both the
number of state keys and the cost of a single update small. A micro-batch loads only the pages of the stays it contains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staymix.functions.stays import died, stay_days
from staymix.operators.packing import pack, unpack
from staymix.plans.hospitals.measures import death_rate
from staymix.sources.filesystem import read_or_create_text
from staymix.sources.tables import read_discharges
from staymix.sources.versions import output_root
from staymix.streaming.feed import FeedConfig
from staymix.streaming.upserts import NO_BATCH_ID, UpsertTable

_GROUP_KEYS = ["discharge_year", "apr_drg_code"]
_MEASURES = ["stays", "deaths", "total_days"]
_CONTRIBUTION_COLUMNS = ["year", "has_drg", "drg", *_MEASURES]
_ENTRY_COLUMNS = ["updated_at", "update_id", *_CONTRIBUTION_COLUMNS]
_LEDGER_SCHEMA = pa.schema(
    {"row_id": pa.string()} | dict.fromkeys(_ENTRY_COLUMNS, pa.int64())
)
_STAYS_PER_PAGE = 4000
_INITIAL_LOAD_SENTINEL = -(2**63)


def _contribution() -> list[Column]:
    """Return a stay's contribution as non-null longs: year, whether it has a DRG, the DRG, and the three measures."""
    drg = col("apr_drg_code")
    values = [col("discharge_year"), drg.isNotNull(), drg, lit(1), died(), stay_days()]
    return [coalesce(value.cast("long"), lit(0)) for value in values]


def _as_totals(contribution: Sequence[Column]) -> list[Column]:
    year, has_drg, drg, *measures = contribution
    values = [year.cast("int"), when(has_drg == 1, drg).cast("int"), *measures]
    return [
        value.alias(name) for value, name in zip(values, [*_GROUP_KEYS, *_MEASURES])
    ]


def build_ledger_entries(discharges: DataFrame, updates: DataFrame) -> DataFrame:
    """Build ledger entries: ``row_id``, update time and id, and the contribution, which is all zeros for a withdrawal.

    Each Arrow batch is deduplicated map-side to the latest update per stay, so a hot key cannot overload a task.
    """

    def keep_latest_per_stay(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(
                [("updated_at", "descending"), ("update_id", "descending")]
            )
            yield batch.filter(~batch["row_id"].to_pandas().duplicated().to_numpy())

    contribution = (
        when(col("withdrawn"), 0).otherwise(value) for value in _contribution()
    )
    update_entries = updates.select(
        "row_id", unix_micros("updated_at"), "update_id", *contribution
    ).toDF(*_LEDGER_SCHEMA.names)
    initial_entries = discharges.select(
        "row_id", *[lit(_INITIAL_LOAD_SENTINEL)] * 2, *_contribution()
    )
    return update_entries.mapInArrow(
        keep_latest_per_stay, from_arrow_schema(_LEDGER_SCHEMA)
    ).union(initial_entries)


def compute_ledger_deltas(entries: DataFrame, num_pages: int) -> DataFrame:
    """Apply a stream of entries to the ledger and emit deltas to the totals. ``is_opening`` flags initial loads."""

    def mark_first_per_stay(stay_codes: np.ndarray, order: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(stay_codes), bool)
        mask[order[np.diff(stay_codes[order], prepend=-1) != 0]] = True
        return mask

    def update_ledger(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        ledger = unpack(state.get[0]) if state.exists else _LEDGER_SCHEMA.empty_table()
        incoming = (
            [pa.array(chunk[field.name], field.type) for field in _LEDGER_SCHEMA]
            for chunk in chunks
        )
        page = pa.concat_tables(
            [
                ledger,
                *(pa.table(columns, schema=_LEDGER_SCHEMA) for columns in incoming),
            ]
        )
        stay_codes = (
            page["row_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        updated_at, update_id, *contribution = (
            page[name].to_numpy() for name in _ENTRY_COLUMNS
        )
        is_new = np.arange(len(page)) >= len(ledger)

        # Sort each stay's entries latest first. On a version tie, keep the entry already in the ledger.
        order = np.lexsort(
            [*reversed(contribution), is_new, ~update_id, ~updated_at, stay_codes]
        )
        is_current = mark_first_per_stay(stay_codes, order)
        was_current = mark_first_per_stay(
            stay_codes, order[(~is_new | (updated_at == _INITIAL_LOAD_SENTINEL))[order]]
        )
        state.update((pack(page.filter(is_current)),))

        is_active = page["stays"].to_numpy() > 0
        initial_indices = np.flatnonzero(was_current & is_new)
        changed_indices = np.flatnonzero((is_current != was_current) & is_active)
        indices = np.r_[initial_indices, changed_indices]
        signs = np.r_[
            np.ones_like(initial_indices), np.where(is_current[changed_indices], 1, -1)
        ]
        deltas = {
            name: values[indices] * (signs if name in _MEASURES else 1)
            for name, values in zip(_CONTRIBUTION_COLUMNS, contribution)
        }
        yield pd.DataFrame(
            {"is_opening": np.arange(len(indices)) < len(initial_indices), **deltas}
        )

    by_page = entries.withColumn(
        "page", pmod(xxhash64("row_id"), lit(num_pages))
    ).groupBy("page")
    schema = ", ".join(
        ["is_opening boolean", *(f"{name} long" for name in _CONTRIBUTION_COLUMNS)]
    )
    deltas = by_page.applyInPandasWithState(
        update_ledger, schema, "entries binary", "update", GroupStateTimeout.NoTimeout
    )
    return deltas.select(
        "is_opening", *_as_totals([col(name) for name in _CONTRIBUTION_COLUMNS])
    )


def apply_deltas(deltas: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``deltas`` to ``totals`` and return only the affected groups."""
    return (
        deltas.withColumn("moved", lit(True))
        .unionByName(totals, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in _MEASURES),
            bool_or("moved").alias("moved"),
        )
        .where("moved")
        .drop("moved")
    )


def stream_corrected_drg_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
    expected_stays: int | None = None,
) -> DataFrame:
    """Maintain statewide totals per diagnosis group as corrections stream in.

    The first run bootstraps the ``totals`` table from the stored stays and sizes the ledger for ``expected_stays``, by
    default the stay count at that time. A withdrawal leaves a tombstone, so an older update cannot restore the stay.
    """
    root = output_root(spark, output_dir)
    discharges = read_discharges(spark, data_dir)
    initial_deltas = discharges.select(_as_totals(_contribution()))
    totals = UpsertTable(spark, f"{root}/totals", _GROUP_KEYS, initial_deltas.schema)
    if not totals.has_batch(NO_BATCH_ID):
        totals.upsert(apply_deltas(initial_deltas, totals.read()), NO_BATCH_ID)
    num_pages = (expected_stays or discharges.count()) // _STAYS_PER_PAGE + 1
    num_pages = int(read_or_create_text(spark, f"{root}/_ledger_pages", str(num_pages)))

    def upsert_totals(deltas: DataFrame, batch_id: int) -> None:
        # The first batch also loads the stored stays into the ledger, but the totals already include them.
        deltas = deltas.where(~col("is_opening")) if batch_id == 0 else deltas
        totals.upsert(apply_deltas(deltas, totals.read()), batch_id)

    initial_loads = FeedConfig().read(spark, data_dir, "discharges")
    entries = build_ledger_entries(
        initial_loads, feed.read(spark, data_dir, "discharge_updates")
    )
    feed.run_stateful(
        compute_ledger_deltas(entries, num_pages), root, totals, upsert_totals
    )
    nonempty_totals = totals.read().where(col("stays") > 0)
    return nonempty_totals.select(
        *_GROUP_KEYS, "stays", "deaths", death_rate().alias("death_rate"), "total_days"
    )
