"""Streaming deduplication, regardless of how often or how far apart duplicates arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, event_time: str, lateness: str | None = None
) -> DataFrame:
    """Emit the first occurrence of each distinct row in a stream.

    Without ``lateness``, state is kept indefinitely. A value such as ``"14 days"`` sets the
    watermark delay: older state is evicted and rows that arrive behind the watermark are dropped.
    """
    return (
        stream.withWatermark(event_time, lateness) if lateness else stream
    ).dropDuplicates()


def pre_deduplicate(stream: DataFrame) -> DataFrame:
    """Deduplicate map-side, within each Arrow batch, to reduce skew. Requires a flat schema.

    Spark's streaming deduplication would shuffle every duplicate of a hot row to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
