"""Store token ids in length-delimited record files, with a separate index for random access.

::

    folder/records/part-<partition>-<number>-<attempt>.rec     records, sorted by ascending doc_id
    folder/index/                                              Parquet, one row per record

Each record is little-endian and consists of the payload length (8 bytes), the masked checksum of that length (4), the
payload, and its masked checksum (4). The payload holds the token ids, 2 bytes each if the vocabulary fits, otherwise 4.
Checksums are CRC-32, masked by rotating and adding a constant so that data with embedded checksums cannot self-validate.

Each task attempt writes its own files, and Spark commits the index rows of only one attempt. Files not referenced by
the index are orphans from a lost executor and are not part of the output.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    first,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from staymix.llm.batches import flatten_bytes, slice_by_size
from staymix.llm.documents import ROW_KEY, row_key_columns, sanitized_text
from staymix.llm.shipping import broadcast_model
from staymix.llm.token_encoder import TokenEncoder
from staymix.llm.word_cache import WORD_SLICE_BYTES
from staymix.session import task_count
from staymix.sources.files import save_parquet
from staymix.sources.filesystem import full_uri, list_names
from staymix.sources.workspace import materialize

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_MASK_DELTA = 0xA282EAD8
_LOCATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "part": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "id_bytes": pa.int32(),
    }
)
_LOCATIONS_PER_BATCH = 10_000


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    masked = ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def encode_record(payload: bytes) -> bytes:
    """Frame ``payload`` as a record with a length prefix and checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def decode_record(record: bytes) -> bytes:
    """Validate a record and return its payload."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if encode_record(payload) != record:
        raise CorruptRecordError("A token record is damaged or cut short.")
    return payload


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class _Record(NamedTuple):
    doc_id: int | None
    start: int
    n_tokens: int
    file_number: int
    offset: int
    data: bytes


def _records(
    batches: Iterable[pa.RecordBatch],
    encoder: TokenEncoder,
    eos_id: int,
    id_bytes: int,
    file_bytes: int,
) -> Iterator[_Record]:
    """Yield a partition's records, each with its partition-local token offset, file number and byte offset."""
    eos_bytes = eos_id.to_bytes(id_bytes, "little")
    token_offset = file_number = byte_offset = 0
    for batch in batches:
        for rows in slice_by_size(
            batch, pc.binary_length(batch["text"]), WORD_SLICE_BYTES
        ):
            encoded = encoder.encode(rows["text"])
            sequences = np.split(
                encoded.values.to_numpy().astype(f"<u{id_bytes}"),
                encoded.offsets.to_numpy()[1:-1],
            )
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), sequences):
                data = encode_record(ids.tobytes() + eos_bytes)
                if byte_offset and byte_offset + len(data) > file_bytes:
                    file_number, byte_offset = file_number + 1, 0
                yield _Record(
                    doc_id, token_offset, len(ids) + 1, file_number, byte_offset, data
                )
                token_offset += len(ids) + 1
                byte_offset += len(data)


def _write_files(
    records: Iterable[_Record], uri: str, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:8]
    locations = []
    for file_number, file_records in groupby(
        records, lambda record: record.file_number
    ):
        file_name = f"part-{partition_id:07d}-{file_number:05d}-{attempt_id}.rec"
        with fs.open_output_stream(
            f"{folder}/{file_name}", buffer_size=1 << 20
        ) as file:
            for record in file_records:
                file.write(record.data)
                location = {
                    "part": partition_id,
                    "file": file_name,
                    "length": len(record.data),
                    "id_bytes": id_bytes,
                }
                locations.append(record._replace(data=b"")._asdict() | location)
                if len(locations) == _LOCATIONS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(locations, _LOCATION_SCHEMA)
                    locations = []
    yield pa.RecordBatch.from_pylist(locations, _LOCATION_SCHEMA)


def _with_global_offsets(locations: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. The window and broadcast only handle one row per partition."""
    totals = locations.groupBy("part").agg(
        F.sum("n_tokens").alias("ids"), first("id_bytes").alias("id_bytes")
    )
    partition_offset = F.sum("ids").over(
        Window.partitionBy("id_bytes").orderBy("part")
    ) - col("ids")
    joined = locations.join(
        broadcast(totals.select("part", partition_offset.alias("before"))), "part"
    )
    return joined.withColumn("start", col("start") + col("before")).drop(
        "part", "before"
    )


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write the records to a new ``folder`` and return the index.

    Index columns are ``doc_id``, ``start`` (total tokens in all preceding records), ``n_tokens``, ``file``, ``offset``,
    ``length`` and ``id_bytes``. Executors need access to the folder through Arrow: a shared mount, HDFS, S3 or GCS.

    Null or empty text produces a record containing only ``eos_id``. Every row produces a record: null ``doc_id`` values
    sort first, and ties are broken by text hash. Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    id_bytes = 2 if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    encoder = broadcast_model(spark, TokenEncoder(tokenizer))
    uri = full_uri(spark, f"{folder}/records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_files(
            _records(batches, encoder.value, eos_id, id_bytes, file_bytes),
            uri,
            id_bytes,
        )

    # Use the source partition id as the last range key so heavily duplicated rows can span partitions, limiting skew.
    keyed = docs.select(
        *row_key_columns(),
        spark_partition_id().alias("origin"),
        sanitized_text().alias("text"),
    )
    ordered = keyed.repartitionByRange(
        task_count(spark), *ROW_KEY, "origin"
    ).sortWithinPartitions(*ROW_KEY)
    locations = materialize(
        ordered.select("doc_id", "text").mapInArrow(
            write, from_arrow_schema(_LOCATION_SCHEMA)
        )
    )
    return save_parquet(_with_global_offsets(locations), f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder written by :func:`write_token_records`."""
    return spark.read.parquet(f"{folder}/index")


def _read_payloads(uri: str, entries: pa.RecordBatch) -> pa.Array:
    """Read each index entry's token ids as 32-bit integers. Each file is opened once, regardless of entry order."""
    fs, folder = _resolve_filesystem(uri)
    columns = (
        entries[name].to_pylist() for name in ("file", "offset", "length", "id_bytes")
    )
    sorted_locations = sorted(zip(*columns, range(len(entries))))
    payloads = [b""] * len(entries)
    for file_name, locations in groupby(sorted_locations, lambda location: location[0]):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            for _, offset, length, id_bytes, row_index in locations:
                ids = np.frombuffer(
                    decode_record(file.read_at(length, offset)), f"<u{id_bytes}"
                )
                payloads[row_index] = ids.astype("<u4").tobytes()
    return pa.array(payloads, pa.binary())


def read_token_records(
    entries: DataFrame, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids`` for the given index entries, preserving their order.

    ``token_ids`` is an array, or a binary of little-endian int32 values if ``packed``. A corrupt record fails the read.
    """
    uri = full_uri(entries.sparkSession, f"{folder}/records")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch, batch["length"]):
                ids = _read_payloads(uri, rows)
                if not packed:
                    data, offsets = flatten_bytes(ids)
                    ids = pa.ListArray.from_arrays(
                        pa.array(offsets // 4, pa.int32()), data.view("<i4")
                    )
                yield rows.select(["doc_id", "start"]).append_column("token_ids", ids)

    locations = entries.select(
        "doc_id", "start", "file", "offset", "length", "id_bytes"
    )
    return locations.mapInArrow(
        read,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read all records in a pseudo-random order determined by ``seed``. Only the index is sorted."""
    return read_token_records(
        read_index(spark, folder).orderBy(xxhash64("start", lit(seed)), "start"), folder
    )
