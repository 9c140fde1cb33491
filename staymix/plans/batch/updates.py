"""Apply corrections, late-arriving records and withdrawals to stored stays and their summaries.

Each update contains the full new row. Only the latest update per stay applies, and any update supersedes the
initial load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.types import StructType

from staymix.operators.bounded import distinct_values
from staymix.operators.distributions import histogram_median
from staymix.operators.joins import filter_by_keys
from staymix.operators.projections import filter_not_null
from staymix.operators.ranking import first_per_key
from staymix.plans.batch.landing import get_facility_years, filter_by_facility_years
from staymix.plans.hospitals.measures import (
    build_stay_histogram,
    stay_and_death_aggregates,
)
from staymix.sources.files import with_concurrent_writers
from staymix.sources.schemas import DISCHARGE_UPDATES, DISCHARGES, FACILITY_YEAR
from staymix.sources.store import PartitionStore
from staymix.sources.tables import only, read_discharges, read_table
from staymix.sources.versions import output_root
from staymix.sources.workspace import materialize

_PARTITION_COLUMNS = ["discharge_year", "withdrawn"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per stay by ``updated_at``, not arrival time. The higher ``update_id`` breaks ties."""
    return first_per_key(updates, ["row_id"], [desc("updated_at"), desc("update_id")])


def _filter_updated_stays(stays: DataFrame, latest_updates: DataFrame) -> DataFrame:
    return filter_by_keys(stays, latest_updates, "row_id", "left_semi")


def _exclude_updated_stays(stays: DataFrame, latest_updates: DataFrame) -> DataFrame:
    return filter_by_keys(stays, latest_updates, "row_id", "left_anti")


def _select_active_stays(latest_updates: DataFrame) -> DataFrame:
    return latest_updates.where(~col("withdrawn")).select(*DISCHARGES.names)


def open_yearly_store(spark: SparkSession, root: str) -> PartitionStore:
    """Open the store of merged stays, partitioned by year and withdrawal status.

    ``origin`` is ``unchanged``, ``replaced`` or ``added``, relative to the initial load. Each row records the update
    that produced it, and ``withdrawn`` stays are kept as tombstones in separate partitions, so an out-of-order
    update can neither overwrite a newer one nor restore a withdrawn stay.
    """
    schema = StructType(
        [field for field in DISCHARGE_UPDATES if field.name != "received_at"]
    ).add("origin", "string")
    return PartitionStore(spark, f"{root}/merged_stays", schema, _PARTITION_COLUMNS)


def load_stays(store: PartitionStore, discharges: DataFrame) -> None:
    """Run the initial load of a store from :func:`open_yearly_store`, marking every stay ``unchanged``."""
    null_update_columns = {
        name: lit(None).cast(store.schema[name].dataType)
        for name in ("updated_at", "update_id")
    }
    stays = discharges.withColumns(
        {**null_update_columns, "withdrawn": lit(False), "origin": lit("unchanged")}
    )
    store.replace(with_concurrent_writers(stays))


def merge_updates(store: PartitionStore, updates: DataFrame) -> None:
    """Upsert into a store from :func:`open_yearly_store`, rewriting only the affected partitions.

    Updates that are not newer than the stored row are ignored.
    """
    latest_updates = materialize(get_latest_updates(updates))
    stored_stays = store.read()
    matched_stays = _filter_updated_stays(stored_stays, latest_updates)
    matched_stays = matched_stays.select(
        "row_id",
        struct("updated_at", "update_id", "origin", *_PARTITION_COLUMNS).alias("known"),
    )
    is_newer = struct("updated_at", "update_id") > struct(
        "known.updated_at", "known.update_id"
    )
    origin = when(
        col("known.origin").isin("unchanged", "replaced"), "replaced"
    ).otherwise("added")
    upserts = materialize(
        latest_updates.join(matched_stays, "row_id", "left")
        .where(is_newer)
        .withColumn("origin", origin)
    )

    previous_partitions = filter_not_null(upserts, "known").select(
        *(f"known.{key}" for key in _PARTITION_COLUMNS)
    )
    affected_partitions = materialize(
        upserts.select(*_PARTITION_COLUMNS).union(previous_partitions).distinct()
    )
    if years := distinct_values(affected_partitions, "discharge_year"):
        stays_to_rewrite = only(stored_stays, "discharge_year", years).join(
            affected_partitions, _PARTITION_COLUMNS, "left_semi"
        )
        merged_stays = _exclude_updated_stays(stays_to_rewrite, upserts).unionByName(
            upserts.select(*stored_stays.columns)
        )
        store.replace(with_concurrent_writers(merged_stays), affected_partitions)


def summarise_by_drg(stays: DataFrame, recomputed: bool) -> DataFrame:
    """Compute stay count, deaths and median length of stay per facility, year and DRG."""
    keys = [*FACILITY_YEAR, "apr_drg_code"]
    measures = [
        *stay_and_death_aggregates(),
        histogram_median("days").alias("median_days"),
        lit(recomputed).alias("recomputed"),
    ]
    return (
        build_stay_histogram(filter_not_null(stays, *keys), keys)
        .groupBy(*keys)
        .agg(*measures)
    )


def refresh_summaries(
    store: PartitionStore, discharges: DataFrame, updates: DataFrame
) -> None:
    """Recompute the stored summaries for the old and new facility-year of each updated stay.

    Medians cannot be updated incrementally, so each affected facility-year is recomputed from all its stays.
    ``updates`` must contain every update since the ``discharges`` snapshot. A stay may have changed facility-year
    again since an earlier refresh, so previously recomputed facility-years are also treated as affected.
    """
    latest_updates = materialize(get_latest_updates(updates))
    affected_keys = get_facility_years(
        _filter_updated_stays(discharges, latest_updates)
    ).union(get_facility_years(_select_active_stays(latest_updates)))
    affected_keys = materialize(
        affected_keys.union(
            get_facility_years(store.read().where("recomputed"))
        ).distinct()
    )
    stays_in_affected_years = only(
        discharges, "discharge_year", distinct_values(affected_keys, "discharge_year")
    )
    unchanged_stays = _exclude_updated_stays(
        filter_by_facility_years(stays_in_affected_years, affected_keys), latest_updates
    )
    store.replace(
        summarise_by_drg(
            unchanged_stays.unionByName(_select_active_stays(latest_updates)),
            recomputed=True,
        ),
        cleared=affected_keys,
    )


def merge_discharge_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections, late-arriving records and withdrawals into the stored stays.

    The first run performs the initial load. The merge is idempotent, and update batches may be applied in any order.
    """
    store = open_yearly_store(spark, output_root(spark, output_dir))
    if not store.exists():
        load_stays(store, read_discharges(spark, data_dir))
    merge_updates(store, read_table(spark, data_dir, "discharge_updates"))
    return store.read().where(~col("withdrawn")).select(*DISCHARGES.names, "origin")


def refresh_changed_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored summaries for only the facility-years affected by updates."""
    discharges = read_discharges(spark, data_dir)
    initial_summaries = summarise_by_drg(discharges, recomputed=False)
    root = f"{output_root(spark, output_dir)}/summaries"
    store = PartitionStore(
        spark,
        root,
        initial_summaries.schema,
        FACILITY_YEAR,
        folder_keys=["discharge_year"],
    )
    if not store.exists():
        store.replace(initial_summaries)
    refresh_summaries(
        store, discharges, read_table(spark, data_dir, "discharge_updates")
    )
    return store.read()
