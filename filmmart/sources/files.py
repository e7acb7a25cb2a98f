"""Write CSV, JSON and Parquet datasets with options that preserve values on a round trip.

A dataset is a named folder of part files inside an output folder. Overwriting it replaces only its
existing part files.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmmart.functions.csv_text import plain_decimal
from filmmart.functions.missing import replace_nans_with_null
from filmmart.sources.folders import list_child_names

log = logging.getLogger(__name__)

_CSV_WRITE_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files aren't splittable (one task reads each file), so keep them small.
    "maxRecordsPerFile": 1_000_000,
}
_DATASET_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-.*|_SUCCESS(\.crc)?)|_temporary")


@dataclass(frozen=True)
class Dataset:
    """The name, output path and row count of a written dataset."""

    name: str
    path: str
    row_count: int


def write_csv(rows: DataFrame, folder: str, name: str) -> Dataset:
    """Write UTF-8 CSV with a header, quotes escaped by doubling and no scientific notation.

    Part file names sort in row order.
    """
    decimal_cols = {
        name: plain_decimal(F.col(name))
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    rows, options = replace_nans_with_null(rows).withColumns(decimal_cols), dict(
        _CSV_WRITE_OPTIONS
    )
    if len(rows.columns) == 1:
        # Quote empty values in single-column output, or they become blank lines and get dropped.
        rows = rows.select(rows[0].cast("string")).fillna("")
        options["emptyValue"] = '""'
    return _write(rows, folder, name, "csv", **options)


def write_json(rows: DataFrame, folder: str, name: str) -> Dataset:
    """Write UTF-8 JSON Lines, including null fields."""
    return _write(
        replace_nans_with_null(rows), folder, name, "json", ignoreNullFields=False
    )


def write_parquet(rows: DataFrame, folder: str, name: str) -> Dataset:
    """Write Parquet, the interchange format between jobs."""
    return _write(rows, folder, name, "parquet")


def store(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
    dataset = write_parquet(rows, folder, name)
    return rows.sparkSession.read.schema(rows.schema).parquet(dataset.path)


def _write(
    rows: DataFrame, folder: str, name: str, file_format: str, **options: object
) -> Dataset:
    path = _get_safe_overwrite_path(rows.sparkSession, folder, name)
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.format(file_format).options(**options).mode("overwrite").save(
        path
    )
    dataset = Dataset(name, path, observation.get["rows"])
    log.info("wrote %d rows to %s", dataset.row_count, path)
    return dataset


def _get_safe_overwrite_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the dataset path after validating that it is new or contains only Spark output."""
    if not _DATASET_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} can't be the name of a dataset")
    path = f"{folder}/{name}"
    unexpected = [
        child
        for child in list_child_names(spark, path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(child)
    ]
    if unexpected:
        raise FileExistsError(
            f"won't replace {path}: {unexpected[0]} is not part of a dataset"
        )
    return path
