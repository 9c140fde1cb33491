"""Read a directory of incoming files as a stream and run streaming queries over it."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staymix.session import task_count, temporary_settings
from staymix.sources.schemas import TABLES
from staymix.streaming.upserts import UpsertTable

# State is never evicted, so use RocksDB to keep it off the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config when it starts, so query startup is serialized across threads.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class FeedConfig:
    """Source, trigger and state settings for a Parquet file stream.

    ``feed_dir`` defaults to the table's path in the data directory. With ``every_seconds`` a job polls for new files
    at that interval until stopped; without it, the job processes available files and exits, which suits a scheduler.
    ``state_partitions`` is fixed by the first run, so choose it for the eventual state size. It defaults to the
    session's shuffle partition count or core count, whichever is larger.
    """

    feed_dir: str | None = None
    files_per_batch: int | None = None
    every_seconds: int | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame with its declared schema."""
        reader = spark.readStream.schema(TABLES[table]).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source rejects a single-file path, but accepts a glob that matches one file.
        return reader.parquet(self.feed_dir or f"{data_dir}/{{{table}.parquet}}")

    def run(
        self,
        stream: DataFrame,
        root: str,
        apply_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``apply_batch``, resuming from the checkpoint under ``root``.

        After a failure, the last batch is replayed with the same batch id.
        """
        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{root}/checkpoint"
        )
        spark = stream.sparkSession
        config_key = "spark.sql.shuffle.partitions"
        num_partitions = self.state_partitions or max(
            task_count(spark), int(spark.conf.get(config_key))
        )
        with _STREAM_START_LOCK, temporary_settings(
            spark, _ROCKSDB_STATE_CONFIG | {config_key: str(num_partitions)}
        ):
            query = writer.foreachBatch(apply_batch).trigger(**trigger).start()
        query.awaitTermination()

    def run_stateful(
        self,
        stream: DataFrame,
        root: str,
        table: UpsertTable,
        apply_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Run a stateful stream with :meth:`run`. ``apply_batch`` must consume every row and write to ``table``."""

        def apply_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Spark commits a batch's state only while computing its rows, so a replay must still be evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                apply_batch(batch_df, batch_id)

        self.run(stream, root, apply_idempotently)
