"""A keyed Parquet table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from staymix.operators.ranking import first_per_key
from staymix.sources.files import empty_table
from staymix.sources.filesystem import list_names
from staymix.sources.versions import Versions

# Batch id for rows loaded into a table before the stream starts.
NO_BATCH_ID = -1


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only the changed rows.

    With copy-on-write, random keys would touch every file. Instead, each batch adds a version with its ``changes``,
    and readers take the latest row per key, or the first in ``prefer`` order if given. Every ``compact_every``
    batches, a version also gets a compacted snapshot in ``all``, so readers can skip earlier versions.

    Readers can omit ``schema`` once the first batch has been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        prefer: Sequence[Column] = (),
        compact_every: int = 16,
    ):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._schema = schema
        self._keys = keys
        self._order = [*prefer, desc("_version")]
        self._compact_every = compact_every

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has already been applied."""
        return batch_id + 1 <= max(self._versions.complete(), default=-1)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. Replaying a batch is a no-op."""
        version = batch_id + 1
        if not self.has_batch(batch_id):
            with self._versions.publish(version) as version_dir:
                batch_df.write.parquet(f"{version_dir}/changes")
                paths = {**self._parts(), version: f"{version_dir}/changes"}
                if len(paths) > self._compact_every:
                    self._merge(paths).write.parquet(f"{version_dir}/all")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        paths = self._parts()
        if paths:
            return self._merge(paths)
        if self._schema is None:
            raise FileNotFoundError(
                f"No batch has been written to {self._versions.root} yet."
            )
        return empty_table(self._spark, self._schema)

    def _parts(self) -> dict[int, str]:
        paths = {}
        for version, version_dir in reversed(self._versions.complete().items()):
            if "all" in list_names(self._spark, version_dir):
                return {**paths, version: f"{version_dir}/all"}
            paths[version] = f"{version_dir}/changes"
        return paths

    def _merge(self, paths: dict[int, str]) -> DataFrame:
        scans = (
            self._scan(path).withColumn("_version", lit(version))
            for version, path in paths.items()
        )
        combined_df = reduce(DataFrame.union, scans)
        return (
            first_per_key(combined_df, self._keys, self._order)
            if len(paths) > 1
            else combined_df
        ).drop("_version")

    def _scan(self, path: str) -> DataFrame:
        reader = self._spark.read
        return (
            reader if self._schema is None else reader.schema(self._schema)
        ).parquet(path)
