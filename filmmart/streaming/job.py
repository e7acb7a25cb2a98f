"""Base class for streaming jobs: output folder, checkpoint location and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from filmmart.sources.folders import exists
from filmmart.sources.tables import from_records

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State can be unbounded, so keep it on disk unless the session configures its own provider.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store for both sides of a join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one shared folder.

    Restarting a job on the same folder resumes from the checkpoint. Every job applies each batch
    exactly once, even if it is interrupted mid-batch.
    """

    inputs: ClassVar[dict[str, StructType]]
    """The input tables to stream, in order, mapped to the schema the job requires from each."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's writer from its input streams without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available data and stop.

        ``partitions`` overrides the session's shuffle partition count for this job. The number of
        state partitions is fixed the first time the job starts.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*streams).trigger(**trigger)
        with _START_LOCK, _temporary_query_conf(self.spark, partitions):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams, partitions=partitions).awaitTermination()
        return self.result()

    def _appending(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Build a writer for Spark's file sink, whose commit log ensures exactly-once output."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        if not exists(self.spark, f"{self.folder}/{name}"):
            return from_records(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


@contextmanager
def _temporary_query_conf(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Override the session config temporarily. A query copies it at startup and keeps the values."""
    overrides = (
        {}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_STATE_CONF)
    )
    if partitions is not None:
        overrides["spark.sql.shuffle.partitions"] = str(partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
