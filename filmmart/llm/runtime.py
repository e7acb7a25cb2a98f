"""Spark helpers for the corpus operators: Arrow tasks, materialized tables and surrogate keys.

A join on a potentially skewed key reads both sides from materialized tables or directly from task
output, never from an aggregation on that key. Adaptive query execution needs this plan shape to
split a skewed join.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmmart.llm.arrays import run_offsets
from filmmart.session import get_java_class, make_importable, new_work_folder
from filmmart.sources.folders import get_size_in_bytes

Batches = Iterator[pa.RecordBatch]
# One array or list per column of a task's output schema.
Columns = Sequence[object]

BATCH_BYTES = 2**20
_FEW_FILES, _BYTES_PER_CORE = 16, 16 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap Arrow batches at ``BATCH_BYTES``.

    A task's arrays are many times larger than its input batch, so this cap bounds its memory use.
    """
    make_importable(spark)
    spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of non-empty Arrow batches."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_each_batch(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch independently."""
    return map_batches(rows, lambda batches: map(func, batches), schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each group's batches through ``func``. Each group must be in a single partition,
    and each partition must be sorted by the integer column ``key``.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            offsets = run_offsets(keys).tolist()
            for start, end in zip(offsets, offsets[1:]):
                yield keys[start], batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(map(itemgetter(1), group))

    return map_batches(rows, process_partition, schema)


def coalesce_batches(
    batches: Batches, target_bytes: int, keep_together: Sequence[str] = ()
) -> Batches:
    """Concatenate batches into blocks of about ``target_bytes`` bytes.

    Consecutive rows with equal values in the integer columns ``keep_together`` stay in one block.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes < target_bytes:
            continue
        block = pa.concat_batches(buffer)
        keys = [block[name].to_numpy() for name in keep_together]
        end = run_offsets(*keys)[-2] if keys else len(block)
        if end:
            yield block.slice(0, end)
        buffer = [block.slice(end)] if keys else []
        buffered_bytes = 0
    if buffer:
        yield pa.concat_batches(buffer)


def spread(rows: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a small table with too few files to use all cores. Return others unchanged."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) <= min(cores // 2, _FEW_FILES):
        return rows
    is_small = (
        sum(get_size_in_bytes(spark, unquote(file)) for file in files)
        < cores * _BYTES_PER_CORE
    )
    return rows.repartition(cores, partition_column) if is_small else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_tasks(spark: SparkSession, rows: int, min_rows_per_task: int) -> int:
    """Return a task count of at least one per core, growing up to the number of shuffle partitions.

    Extra tasks are added only while each gets ``min_rows_per_task`` rows, because even an empty
    Python task has overhead.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(cores, min(get_shuffle_partitions(spark), rows // min_rows_per_task))


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid conflicts with other input columns."""
    return docs_df.select(F.col("doc_id").cast("bigint"), text_or_empty())


def with_surrogate_key(rows: DataFrame, id_column: str, name: str = "key") -> DataFrame:
    """Add a unique bigint key that preserves the order of ``id_column``, with null ids last.

    The id itself is used when possible. Keys are generated only if there are duplicate or null
    ids, which requires materializing a copy of the table.
    """
    num_rows, num_distinct_ids = rows.agg(
        F.count("*"), F.count_distinct(id_column)
    ).first()
    if num_rows == num_distinct_ids:
        return rows.withColumn(name, F.col(id_column).cast("bigint"))
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    sorted_df = rows.withColumn(
        name, F.struct(row_hash, F.spark_partition_id())
    ).orderBy(F.asc_nulls_last(id_column), name)
    return materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id()), "numbered"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they survive executor loss."""
    return _write_table(rows, new_work_folder(rows.sparkSession, purpose))


class Scratch:
    """Context manager that stores intermediate tables in a new shared folder, deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_work_folder(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        path = get_java_class(self._spark, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is only readable inside the ``with`` block."""
        return _write_table(rows, f"{self._folder}/{next(self._numbers)}")


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, freeing shuffle files as soon as it is safe."""
    spark = rows.sparkSession
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.option("parquet.block.size", 32 * 2**20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)
