"""File, folder and commit marker utilities for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from filmmart.session import get_java_class

_FINISHED_MARKER = "_FINISHED"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM; one Py4J call per entry takes minutes for a large folder.
    statuses = file_system.listStatus(path)
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        child.rpartition("/")[2] for child in joined_paths.split("\0") if child
    )


def get_size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = _resolve_path(spark, location)
    file_system.create(path, False).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a folder's commit marker. This single step makes its contents visible to readers."""
    create_marker(spark, f"{folder}/{_FINISHED_MARKER}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has a commit marker."""
    return exists(spark, f"{folder}/{_FINISHED_MARKER}")


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
