"""Shuffle billions of small integer records at a few bytes each.

As Spark rows they would take about 30 bytes each. Instead, each task sorts its records by target
shard and emits one compressed payload per shard. Spark still performs the shuffle itself.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from filmmart.llm.arrays import to_binary_array, binary_to_numpy, mix64, run_offsets
from filmmart.llm.runtime import Batches, Columns, map_groups

PAYLOAD_SCHEMA = "shard int, parcel binary"
_RECORDS_PER_BATCH = 2**19


def serialize_columns(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns as int64, split into byte planes for better compression."""
    table = np.stack([column.astype(np.int64) for column in columns])
    planes = table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    chunks = [bytes([len(columns)])]
    for plane in planes.reshape(8 * len(columns), -1):
        chunks.append(compressor.compress(plane.tobytes()))
        if len(plane) >= 256:
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def deserialize_columns(payload: bytes) -> np.ndarray:
    """Deserialize a payload into an int64 matrix with one row per original column."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    table = np.empty((payload[0], planes.shape[2], 8), np.uint8)
    for byte in range(8):
        table[:, :, byte] = planes[:, byte]
    return table.view(np.int64)[:, :, 0]


def partition_columns(shards: np.ndarray, *columns: np.ndarray) -> Columns:
    """Partition records into one ``PAYLOAD_SCHEMA`` row per shard, preserving their order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shards[order])
    groups = (order[start:end] for start, end in zip(offsets, offsets[1:]))
    payloads = [
        serialize_columns(*(column[indices] for column in columns))
        for indices in groups
    ]
    return shards[order[offsets[:-1]]], payloads


def partition_batches(tables: Iterable[Columns]) -> Iterator[Columns]:
    """Buffer the inputs to :func:`partition_columns` across batches to produce larger payloads."""
    buffer, num_records = [], 0
    for table in tables:
        buffer.append(table)
        num_records += len(table[0])
        if num_records >= _RECORDS_PER_BATCH:
            yield partition_columns(*map(np.concatenate, zip(*buffer)))
            buffer, num_records = [], 0
    if num_records:
        yield partition_columns(*map(np.concatenate, zip(*buffer)))


def partition_records(
    shards: int, dtype: np.dtype, keys: np.ndarray, *columns: np.ndarray
) -> Columns:
    """Hash-partition records by key into ``PAYLOAD_SCHEMA`` rows. Records are stored uncompressed
    as the structured ``dtype``, so even a single-record payload costs no more than a Spark row.
    """
    shard_ids = (mix64(keys.view(np.uint64)) % shards).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    records = np.empty(len(keys), dtype)
    for name, column in zip(dtype.names, (keys, *columns)):
        records[name] = column[order]
    offsets = run_offsets(shard_ids[order])
    return shard_ids[order[offsets[:-1]]], to_binary_array(records, offsets)


def deserialize_records(batches: Batches, dtype: np.dtype) -> np.ndarray:
    """Deserialize the output of :func:`partition_records`. Requires at least one payload."""
    return np.concatenate(
        [binary_to_numpy(batch["parcel"])[0] for batch in batches]
    ).view(dtype)


def shuffle_and_map(
    payloads_df: DataFrame,
    shards: int,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Shuffle payloads by shard and stream each shard through ``func`` in its own task."""
    shuffled_df = payloads_df.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", *order
    )
    return map_groups(shuffled_df, "shard", func, schema)


def deserialize_batches(batches: Batches) -> Iterator[np.ndarray]:
    """Lazily deserialize the columns of each payload."""
    return (
        deserialize_columns(payload.as_py())
        for batch in batches
        for payload in batch["parcel"]
    )


def reduce_tables(
    tables: Iterable[np.ndarray], combine: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Aggregate one or more tables, buffering at most about twice the size of the result."""
    buffer, num_records, limit = [], 0, 2**19
    for table in tables:
        buffer.append(table)
        num_records += table.shape[1]
        if num_records > limit:
            buffer = [np.hstack(buffer)]
            buffer = [combine(buffer.pop())]
            num_records = buffer[0].shape[1]
            limit = max(limit, 2 * num_records)
    buffer = [np.hstack(buffer)]
    return combine(buffer.pop())
