"""A versioned Parquet table with atomic partition overwrites."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat, lit
from pyspark.sql.types import StructType

from staymix.operators.bounded import collect_bounded
from staymix.operators.joins import lookup_join
from staymix.sources.files import empty_table, partition_path
from staymix.sources.filesystem import read_or_create_text
from staymix.sources.versions import Versions


class IncompatibleStore(ValueError):
    """Raised when an existing store's schema or keys differ from those the job requires."""


class PartitionStore:
    """A table partitioned by non-null ``keys``, the first of which has low cardinality, such as a year.

    Each commit creates a version containing only the partitions it writes, plus an index mapping every partition
    of the table to its version. Files of other partitions are left untouched, and partial writes are never visible
    to readers. Spark's dynamic partition overwrite cannot guarantee that, and cannot delete partitions either.

    ``folder_keys`` are the keys used for directory partitioning, by default all. Use fewer when partitions are small,
    so that many share a file. The schema and keys are recorded when a store is first opened and cannot change.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        folder_keys: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._folder_keys = self.keys if folder_keys is None else list(folder_keys)
        self._versions = Versions(spark, root)
        self._index_schema = (
            StructType([schema[key] for key in keys])
            .add("rows", "long")
            .add("version", "string")
        )
        self._scans: dict[str, DataFrame] = {}
        layout = json.dumps(
            {
                "columns": schema.simpleString(),
                "keys": self.keys,
                "folder_keys": self._folder_keys,
            }
        )
        if (
            stored_layout := read_or_create_text(spark, f"{root}/_layout.json", layout)
        ) != layout:
            raise IncompatibleStore(
                f"{root} holds {stored_layout}, but {layout} is needed. Choose another folder."
            )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.latest() is not None

    def partitions(self) -> DataFrame:
        """Return one row per stored partition: its keys, ``rows``, the ``version`` that wrote it and its ``path``."""
        data_dir = concat(lit(f"{self._versions.root}/"), "version", lit("/data"))
        return self._index().withColumn(
            "path", partition_path(data_dir, self._folder_keys)
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        version_dirs = list(self._versions.complete().values())
        if not version_dirs:
            return empty_table(self.spark, self.schema)
        latest_version = basename(version_dirs[-1])
        latest_df = self._scan(latest_version)
        if len(version_dirs) == 1:
            return latest_df

        # Filter on the first key so that scans of older versions prune fully superseded directories.
        retained_index = (
            self._index(version_dirs[-1])
            .where(col("version") != latest_version)
            .drop("rows")
        )
        active_versions = retained_index.groupBy("version").agg(
            collect_set(self.keys[0])
        )
        older_dfs = [
            self._scan(version)
            .where(col(self.keys[0]).isin(key_values))
            .withColumn("version", lit(version))
            for version, key_values in collect_bounded(
                active_versions, len(version_dirs), "versions"
            )
        ]
        if not older_dfs:
            return latest_df
        retained_df = lookup_join(
            reduce(DataFrame.union, older_dfs),
            retained_index,
            [*self.keys, "version"],
            "left_semi",
        )
        return latest_df.unionByName(retained_df.drop("version"))

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose partition is not stored yet."""
        if not self.exists():
            return df
        return lookup_join(df, self._index().select(*self.keys), self.keys, "left_anti")

    def replace(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the partitions in ``df`` and return their metadata. Other partitions in ``cleared`` are deleted.

        Pass ``sizes``, the keys and row counts of exactly the written partitions, to avoid rescanning the new files.
        """
        return self.commit(self.stage(df), cleared, sizes)

    def stage(self, df: DataFrame) -> str:
        """Write an uncommitted version, invisible to readers, and return its directory. Phase 1 of :meth:`replace`."""
        version_dir = self._versions.begin()
        df.select(*self.schema.names).write.partitionBy(*self._folder_keys).parquet(
            f"{version_dir}/data"
        )
        return version_dir

    def commit(
        self,
        version_dir: str,
        cleared: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Publish the staged partitions by pointing the index at them. Phase 2 of :meth:`replace`."""
        version = basename(version_dir)
        sizes = (
            self._scan(version).groupBy(*self.keys).count() if sizes is None else sizes
        )
        index = sizes.toDF(*self.keys, "rows").withColumn("version", lit(version))
        if self.exists():
            retained_index = self._index().join(index, self.keys, "left_anti")
            index = index.unionByName(
                retained_index
                if cleared is None
                else retained_index.join(cleared, self.keys, "left_anti")
            )
        index.write.parquet(f"{version_dir}/index")
        self._versions.commit(version_dir)
        return self.partitions().where(col("version") == version)

    def _index(self, version_dir: str | None = None) -> DataFrame:
        version_dir = version_dir or self._versions.latest()
        if version_dir is None:
            return empty_table(self.spark, self._index_schema)
        return self.spark.read.schema(self._index_schema).parquet(
            f"{version_dir}/index"
        )

    def _scan(self, version: str) -> DataFrame:
        # Versions are immutable, so their files only need to be listed once.
        if version not in self._scans:
            df = self.spark.read.schema(self.schema).parquet(
                f"{self._versions.root}/{version}/data"
            )
            self._scans[version] = df.select(*self.schema.names)
        return self._scans[version]
