"""Incrementally update working copies of individual warehouse tables between full loads.

Each job initialises its copy from the warehouse table on the first run in a folder, and updates
that copy on later runs. All jobs are safe to interrupt and rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.plans.changes import merge_movies
from filmmart.plans.star_schema import (
    KEEP_FIRST,
    KEEP_LATEST,
    to_dim_date,
    get_valid_rows,
    deduplicate_movies,
    assign_new_date_keys,
    get_rejected_rows,
)
from filmmart.schemas import MOVIE_ATTRIBUTES
from filmmart.sources.batch_tables import AppendOnlyTable
from filmmart.sources.files import store, write_parquet
from filmmart.sources.snapshots import SnapshotStore


def append_movies(base_df: DataFrame, raw_df: DataFrame, folder: str) -> DataFrame:
    """Append the first row for each new movie and return the updated working copy.

    Appended rows are flagged with ``is_new``. Rejected rows are written to ``quarantine``.
    """
    movies_table = _create_working_copy(
        base_df.select("movie_id", *MOVIE_ATTRIBUTES), f"{folder}/movies"
    )
    existing_ids_df = movies_table.read().select("movie_id")
    write_parquet(
        get_rejected_rows(raw_df, KEEP_FIRST, skipped_ids=existing_ids_df),
        folder,
        "quarantine",
    )
    _append(
        movies_table,
        get_valid_rows(raw_df, KEEP_FIRST).join(
            existing_ids_df, "movie_id", "left_anti"
        ),
    )
    return movies_table.read()


def extend_dates(base_df: DataFrame, raw_df: DataFrame, folder: str) -> DataFrame:
    """Append new release dates, flagged with ``is_new``, and return the updated working copy."""
    dates_table = _create_working_copy(to_dim_date(base_df), f"{folder}/dim_date")
    _append(dates_table, to_dim_date(assign_new_date_keys(raw_df, dates_table.read())))
    return dates_table.read()


def upsert_movies(base_df: DataFrame, raw_df: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest row for each crawled movie and return the updated working copy."""
    spark = raw_df.sparkSession
    snapshots = SnapshotStore(spark, folder)
    previous = snapshots.current()
    movies_df = (
        base_df if previous is None else spark.read.parquet(f"{previous}/movies")
    )
    with snapshots.publish() as snapshot:
        merged_df = store(
            merge_movies(movies_df, deduplicate_movies(raw_df, KEEP_LATEST)),
            snapshot,
            "movies",
        )
    return merged_df


def _create_working_copy(base_df: DataFrame, table_path: str) -> AppendOnlyTable:
    initial_df = base_df.withColumn("is_new", F.lit(False))
    table = AppendOnlyTable(base_df.sparkSession, table_path, initial_df.schema)
    table.add(initial_df, 0)
    return table


def _append(table: AppendOnlyTable, df: DataFrame) -> None:
    table.add(df.withColumn("is_new", F.lit(True)), table.next_batch_id())
