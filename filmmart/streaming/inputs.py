"""Streaming sources: watch a landing folder or replay a stored table."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmmart.session import run_concurrently, new_work_folder
from filmmart.sources.folders import get_size_in_bytes
from filmmart.sources.tables import get_table_path
from filmmart.streaming.job import StreamJob

_BYTES_PER_PARTITION = 32 * 2**20


def watch_folder(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they land in ``folder``, which may be a glob pattern."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the latest file it has read.
    return reader.option("maxFileAge", "36500d").parquet(folder).select(schema.names)


def replayed(
    spark: SparkSession, path: str, schema: StructType, num_batches: int
) -> DataFrame:
    """Replay a Parquet table as a stream of at least ``num_batches`` batches, in arbitrary order.

    Batches consist of whole files, so a table with too few files is first split into more. Rows
    are hash-partitioned by file name and row index, which spreads duplicates across batches.
    """
    read_parquet = spark.read.schema(schema).parquet
    if len(read_parquet(path).inputFiles()) < max(num_batches, 2):
        partition_id = F.pmod(
            F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(num_batches)
        )
        replay_df = read_parquet(path).withColumn("delivery", partition_id)
        path = new_work_folder(spark, "replay")
        replay_df.write.partitionBy("delivery").parquet(path)
    num_files = len(read_parquet(path).inputFiles())
    files_per_batch = math.ceil(num_files / num_batches)
    if files_per_batch * (num_batches - 1) >= num_files:
        files_per_batch -= 1
    return watch_folder(spark, path, schema, max(files_per_batch, 1))


def backfill(job: StreamJob, data_dir: str, num_batches: int = 3) -> DataFrame:
    """Backfill a new job from stored tables, using the same code path as live data.

    Each state store partition has a fixed overhead, so small tables get only one partition
    per core.
    """
    spark = job.spark
    schemas = {
        get_table_path(data_dir, name): schema for name, schema in job.inputs.items()
    }
    target_partitions = (
        sum(get_size_in_bytes(spark, path) for path in schemas) // _BYTES_PER_PARTITION
    )
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = min(
        max(target_partitions, spark.sparkContext.defaultParallelism), max_partitions
    )
    replays = (
        partial(replayed, spark, path, schema, num_batches)
        for path, schema in schemas.items()
    )
    return job.catch_up(*run_concurrently(spark, replays), partitions=partitions)
