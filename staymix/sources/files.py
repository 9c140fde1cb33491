"""Parquet, CSV and JSON readers and writers that round-trip data losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from staymix.sources.filesystem import list_names

# Standard CSV: quotes are doubled, whitespace is preserved, null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's CSV reader also parses "" as null unless nullValue is set to something else.
_NULL_SENTINEL = uuid.uuid4().hex

_OPEN_FILES_PER_TASK = 64


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
    )


def partition_path(root: Column, partition_keys: Sequence[str]) -> Column:
    """Build the path of a row's partition directory under ``root``. Key values must be non-null numbers."""
    return concat(
        root,
        *(concat(lit(f"/{key}="), col(key).cast("string")) for key in partition_keys),
    )


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``df``, so each task keeps one file open per partition directory.

    By default a task sorts its rows by partition key and spills many times the bytes it writes. A task that exceeds
    the open file limit still sorts its remaining rows. Changing this setting on a shared session would break writes
    running in other threads, so the returned DataFrame is bound to an isolated session.
    """
    spark = df.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # Application-level settings cannot be set per session.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
    )
    df.createGlobalTempView(view)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def save_parquet(
    df: DataFrame, path: str, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.partitionBy(*partition_keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_json(df: DataFrame, path: str) -> DataFrame:
    """Write a new JSON Lines table and read it back."""
    df.write.json(path)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def read_whole_files(
    spark: SparkSession, path: str, partition_schema: StructType
) -> DataFrame:
    """Read a partitioned text table as one row per file, with its partition columns and its contents in ``value``."""
    schema = StructType(list(partition_schema)).add("value", "string")
    if not any("=" in name for name in list_names(spark, path)):
        return empty_table(spark, schema)
    return spark.read.schema(schema).text(path, wholetext=True)


def write_csv(df: DataFrame, path: str, partition_keys: Sequence[str] = ()) -> None:
    """Write a new CSV table, with a header in every file."""
    df.write.options(**_CSV_DIALECT).partitionBy(*partition_keys).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, including multiline values."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST")
