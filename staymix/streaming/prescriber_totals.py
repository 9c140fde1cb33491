"""Running totals and top generic drug per prescriber, updated as claim rows arrive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staymix.operators.packing import pack, unpack
from staymix.operators.projections import filter_not_null
from staymix.sources.filesystem import read_or_create_text
from staymix.sources.tables import read_table
from staymix.sources.versions import output_root
from staymix.streaming.feed import FeedConfig
from staymix.streaming.upserts import UpsertTable

_TOTALS_COLUMN_TYPES = {
    "npi": "long",
    "total_claim_count": "long",
    "drug_count": "long",
    "top_generic": "string",
}
_GENERIC_SUMS_SCHEMA = pa.schema(
    {
        "npi": pa.int64(),
        "generic_name": pa.string(),
        "claims": pa.int64(),
        "rows": pa.int64(),
    }
)
_PRESCRIBERS_PER_PAGE = 200
_MIN_PAGES = 256


def compute_running_totals(
    prescriptions: DataFrame, num_pages: int = _MIN_PAGES
) -> DataFrame:
    """Emit the updated totals and top generic for each prescriber in a micro-batch.

    Any generic may rank first later, so the state store keeps a prescriber's sums for all of them. A state key costs
    far more than a row, so prescribers are hash-partitioned into ``num_pages`` pages, and a batch loads only the pages
    it affects. Rows are pre-aggregated map-side, so a hot key cannot overload a task.
    """

    def sum_by_prescriber_generic(table: pa.Table) -> pa.Table:
        groups = table.group_by(["npi", "generic_name"], use_threads=False)
        sums = groups.aggregate([("claims", "sum"), ("rows", "sum")])
        return sums.select(
            ["npi", "generic_name", "claims_sum", "rows_sum"]
        ).rename_columns(_GENERIC_SUMS_SCHEMA.names)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sum_by_prescriber_generic(pa.table(batch)).to_batches()

    def update_totals(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        page = (
            unpack(state.get[0]) if state.exists else _GENERIC_SUMS_SCHEMA.empty_table()
        )
        updated_npis = np.empty(0, np.int64)
        for chunk in chunks:
            incoming = pa.table(
                [
                    pa.array(chunk[field.name], field.type)
                    for field in _GENERIC_SUMS_SCHEMA
                ],
                schema=_GENERIC_SUMS_SCHEMA,
            )
            page = sum_by_prescriber_generic(pa.concat_tables([page, incoming]))
            updated_npis = np.union1d(updated_npis, chunk.npi)
        page = page.sort_by(
            [
                ("npi", "ascending"),
                ("claims", "descending"),
                ("generic_name", "ascending"),
            ]
        )
        state.update((pack(page),))

        updated_sums = page.filter(np.isin(page["npi"], updated_npis))
        group_offsets = np.searchsorted(updated_sums["npi"].to_numpy(), updated_npis)
        totals = [
            np.add.reduceat(updated_sums[name].to_numpy(), group_offsets)
            for name in ("claims", "rows")
        ]
        non_null_sums = updated_sums.drop_null()
        top_generics = non_null_sums["generic_name"].take(
            pc.index_in(updated_npis, non_null_sums["npi"].combine_chunks())
        )
        yield pd.DataFrame(
            dict(
                zip(
                    _TOTALS_COLUMN_TYPES,
                    [updated_npis, *totals, top_generics.to_numpy()],
                )
            )
        )

    claim_count = coalesce("total_claim_count", lit(0)).alias("claims")
    row_count = lit(1).alias("rows")
    sums = filter_not_null(prescriptions, "npi").select(
        "npi", "generic_name", claim_count, row_count
    )
    sums = sums.mapInArrow(pre_aggregate, from_arrow_schema(_GENERIC_SUMS_SCHEMA))
    by_page = sums.withColumn("page", pmod(xxhash64("npi"), lit(num_pages))).groupBy(
        "page"
    )
    return by_page.applyInPandasWithState(
        update_totals,
        ", ".join(map(" ".join, _TOTALS_COLUMN_TYPES.items())),
        "sums binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def stream_prescriber_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
    expected_prescribers: int | None = None,
) -> DataFrame:
    """Maintain each prescriber's claim totals, top generic and provider registry status.

    Each batch upserts only its own prescribers into the ``totals`` table. The first run sizes the state for
    ``expected_prescribers``, by default the registry's row count at that time.
    """
    root = output_root(spark, output_dir)
    registry = read_table(spark, data_dir, "provider_registry").select(
        "npi", lit(True).alias("is_registered")
    )

    def add_registration_flag(prescribers: DataFrame) -> DataFrame:
        return prescribers.join(registry.distinct(), "npi", "left").fillna(
            {"is_registered": False}
        )

    num_pages = max(
        _MIN_PAGES, (expected_prescribers or registry.count()) // _PRESCRIBERS_PER_PAGE
    )
    num_pages = int(read_or_create_text(spark, f"{root}/_state_pages", str(num_pages)))
    updated_totals = compute_running_totals(
        feed.read(spark, data_dir, "prescriptions"), num_pages
    )
    totals = UpsertTable(
        spark, f"{root}/totals", ["npi"], add_registration_flag(updated_totals).schema
    )
    feed.run_stateful(
        updated_totals,
        root,
        totals,
        lambda batch_df, batch_id: totals.upsert(
            add_registration_flag(batch_df), batch_id
        ),
    )
    return totals.read()
