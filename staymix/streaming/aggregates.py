"""Streaming aggregations with Spark-managed state: running mortality, latest stay versions, and feed activity.

None uses a watermark. Corrections arrive weeks late and must still be counted, so state must never be evicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    struct,
    unix_micros,
)

from staymix.plans.hospitals.measures import count_stays, death_rate
from staymix.sources.schemas import FACILITY_YEAR
from staymix.sources.versions import output_root
from staymix.streaming.feed import FeedConfig
from staymix.streaming.upserts import UpsertTable

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_id``, however far apart the duplicates arrive.

    A streaming ``dropDuplicates`` shuffles every duplicate of a key to the same task. Nearby duplicates are dropped
    map-side first, so a producer stuck in a retry loop costs only one shuffled row per input task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_ids = np.empty(0, np.int64)
        for batch in batches:
            ids, first_indices = np.unique(batch["update_id"], return_index=True)
            yield batch.take(first_indices[~np.isin(ids, previous_ids)])
            previous_ids = ids

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def aggregate_mortality(discharges: DataFrame) -> DataFrame:
    """Compute the discharge count, death count and mortality rate per facility-year."""
    counts = count_stays(discharges, FACILITY_YEAR).withColumn(
        "expired_rate_per_discharge", death_rate()
    )
    return counts.withColumnsRenamed(
        {"stays": "discharge_count", "deaths": "expired_count"}
    )


def aggregate_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each stay's latest update, which may be a withdrawal, with its update count and first update time."""
    value_columns = [
        "withdrawn",
        "discharge_year",
        "facility_id",
        "length_of_stay",
        "patient_disposition",
    ]
    latest_columns = (
        f"newest.{name}" for name in ["update_id", "updated_at", *value_columns]
    )
    return (
        _deduplicate_updates(
            updates.select("row_id", "update_id", "updated_at", *value_columns)
        )
        .groupBy("row_id")
        .agg(
            F.max(struct("updated_at", "update_id", *value_columns)).alias("newest"),
            count("*").alias("versions"),
            F.min("updated_at").alias("first_updated_at"),
        )
        .select("row_id", *latest_columns, "versions", "first_updated_at")
    )


def aggregate_daily_activity(updates: DataFrame) -> DataFrame:
    """Aggregate updates by UTC event date and discharge year. An update is late if delayed by more than 24 hours."""
    updated_micros = unix_micros("updated_at")
    day = date_from_unix_date(
        floor(updated_micros / _MICROS_PER_DAY).cast("int")
    ).alias("update_day")
    delay = (unix_micros("received_at") - updated_micros).alias("delay")
    return (
        _deduplicate_updates(
            updates.select("update_id", day, "discharge_year", "withdrawn", delay)
        )
        .groupBy("update_day", "discharge_year")
        .agg(
            count("*").alias("updates"),
            count_if("withdrawn").alias("withdrawals"),
            count_if(col("delay") > _MICROS_PER_DAY).alias("late_updates"),
            floor(F.max("delay") / _MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )


def maintain_current_table(
    aggregate: DataFrame, keys: Sequence[str], output_dir: str | None, feed: FeedConfig
) -> DataFrame:
    """Upsert a streaming aggregate into the ``current`` table, and return the table once the stream has caught up."""
    spark = aggregate.sparkSession
    root = output_root(spark, output_dir)
    table = UpsertTable(spark, f"{root}/current", keys, aggregate.schema)
    feed.run_stateful(aggregate, root, table, table.upsert)
    return table.read()


def stream_facility_mortality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Maintain running discharge and death counts per facility and year as stays arrive."""
    return maintain_current_table(
        aggregate_mortality(feed.read(spark, data_dir, "discharges")),
        FACILITY_YEAR,
        output_dir,
        feed,
    )


def stream_latest_discharges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Track the latest version of every stay in a feed with duplicates, late arrivals and withdrawals."""
    return maintain_current_table(
        aggregate_latest_updates(feed.read(spark, data_dir, "discharge_updates")),
        ["row_id"],
        output_dir,
        feed,
    )


def stream_update_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: FeedConfig = FeedConfig(),
) -> DataFrame:
    """Monitor the update feed per day: volume, withdrawals and late arrivals."""
    activity = aggregate_daily_activity(feed.read(spark, data_dir, "discharge_updates"))
    return maintain_current_table(
        activity, ["update_day", "discharge_year"], output_dir, feed
    )
