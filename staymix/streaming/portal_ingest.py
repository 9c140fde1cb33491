"""Streaming ingestion of portal responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staymix.sources.json_pages import (
    latest_records,
    newest_first,
    page_records,
    rejected_records,
)
from staymix.sources.versions import output_root
from staymix.streaming.feed import FeedConfig
from staymix.streaming.upserts import UpsertTable

INGESTED_COLUMNS = (
    "facility_id",
    "apr_drg_code",
    "length_of_stay",
    "patient_disposition",
)


def stream_portal_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
    columns: Sequence[str] = INGESTED_COLUMNS,
) -> DataFrame:
    """Ingest portal pages as they arrive, deduplicating stays across retries and restarts.

    Maintains the ``stays`` and ``quarantine`` tables. A stay's latest record is determined by its response rather than
    its micro-batch, so a late-arriving page cannot overwrite newer data.
    """
    root = output_root(spark, output_dir)
    records = page_records(feed.read(spark, data_dir, "portal_pages"), columns)
    stays = UpsertTable(
        spark,
        f"{root}/stays",
        ["row_id"],
        records.drop("problem").schema,
        prefer=newest_first(),
    )
    quarantine_keys = ["response_id", "record_no"]
    quarantine = UpsertTable(
        spark, f"{root}/quarantine", quarantine_keys, rejected_records(records).schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            quarantine.upsert(
                rejected_records(batch_df).dropDuplicates(quarantine_keys), batch_id
            )
            stays.upsert(latest_records(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    feed.run(records, root, upsert_batch)
    return stays.read().select("row_id", "response_id", "dataset_tag", *columns)
