"""SparkSession setup and helpers for scratch space, checkpointing, caching and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from py4j.java_gateway import JavaClass
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def build_session(app_name: str = "filmmart") -> SparkSession:
    """Build the CLI's SparkSession. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class, for the file system and JDBC calls that PySpark doesn't expose."""
    return getattr(spark._jvm, name)


def make_importable(spark: SparkSession) -> None:
    """Default the workers' PYTHONPATH to this source tree, in case it isn't installed or shipped."""
    spark.sparkContext.environment.setdefault(
        "PYTHONPATH", str(Path(__file__).parents[1])
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="filmmart-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for output with no caller-specified location."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/filmmart-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
