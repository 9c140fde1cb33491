"""Compressed columnar serialization of rows, for shuffles and streaming state.

Spark shuffles and stores data row by row, so wide rows with repeated strings take many times their size in Parquet.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PACK_BUFFER_BYTES = 48 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


def pack(table: pa.Table) -> bytes:
    """Serialize a small table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as stream, pa.ipc.new_stream(
        stream, table.schema
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> pa.Table:
    """Deserialize a table serialized by :func:`pack`."""
    return pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd")
    ).read_all()


def shuffle_packed(
    df: DataFrame,
    partition_id: Column,
    num_partitions: int,
    process_partition: Callable[[Batches], Batches] = iter,
    schema: StructType | None = None,
) -> DataFrame:
    """Shuffle each row to its zero-based ``partition_id``, compressing rows with the same destination together.

    ``process_partition`` is applied to the batches of each output partition. Pass ``schema`` if it changes the schema.
    """

    def pack_batches(batches: Batches) -> Batches:
        for table in _coalesce_batches(batches):
            order = np.argsort(table["_task"].to_numpy(), kind="stable")
            partition_ids, offsets = np.unique(
                table["_task"].to_numpy()[order], return_index=True
            )
            payloads = [
                pack(table.take(indices).drop_columns("_task"))
                for indices in np.split(order, offsets[1:])
            ]
            yield pa.record_batch({"task": partition_ids, "pack": payloads})

    def unpack_batches(batches: Batches) -> Batches:
        tables = (
            unpack(payload.as_py()) for batch in batches for payload in batch["pack"]
        )
        yield from process_partition(
            batch for table in tables for batch in table.to_batches()
        )

    packed = df.withColumn("_task", partition_id.cast("int")).mapInArrow(
        pack_batches, "task int, pack binary"
    )
    return packed.repartitionById(num_partitions, "task").mapInArrow(
        unpack_batches, schema or df.schema
    )


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= _PACK_BUFFER_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffer_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
