"""Load jobs that build the star schema from flat rows, validate it and publish it atomically."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmmart.plans.changes import rekeyed, upsert_movies
from filmmart.plans.quality import (
    count_fact_violations,
    require_no_violations,
    count_violations,
)
from filmmart.plans.star_schema import (
    KEEP_FIRST,
    KEEP_LATEST,
    to_dim_date,
    to_facts,
    clean_movies,
    assign_new_date_keys,
    validate_rows,
    split_genres,
    with_date_id,
)
from filmmart.session import cached, run_concurrently
from filmmart.sources.files import store, write_parquet
from filmmart.sources.snapshots import SnapshotStore
from filmmart.sources.tables import read_flat_movies, read_genres
from filmmart.warehouse import Warehouse


def load(
    spark: SparkSession,
    source_path: str,
    warehouse_path: str,
    file_format: str = "parquet",
    genres_folder: str | None = None,
) -> Warehouse:
    """Rebuild the warehouse from the CSV or Parquet files at ``source_path``."""
    raw_df, corrupt_df = read_flat_movies(spark, source_path, file_format)
    return full_refresh(
        raw_df, read_genres(spark, genres_folder), warehouse_path, corrupt_df
    )


def full_refresh(
    raw_df: DataFrame,
    genres_df: DataFrame,
    warehouse_path: str,
    corrupt_df: DataFrame | None = None,
) -> Warehouse:
    """Overwrite the warehouse, keeping the first row for each movie in ``raw_df``.

    ``corrupt_df`` holds records that failed to parse; they are added to the quarantine table.
    """
    with cached(validate_rows(raw_df, KEEP_FIRST)) as validated_df:
        movies_df, rejected_df = clean_movies(
            validated_df.filter("reason = ''")
        ), validated_df.filter("reason <> ''")
        if corrupt_df is not None:
            rejected_df = rejected_df.unionByName(corrupt_df, allowMissingColumns=True)
        resolve_date_keys = partial(with_date_id, movies_df)
        return _publish_snapshot(
            warehouse_path,
            genres_df,
            assign_new_date_keys(raw_df),
            resolve_date_keys,
            quarantine=rejected_df,
        )


def update(current: Warehouse, raw_df: DataFrame, warehouse_path: str) -> Warehouse:
    """Upsert the latest row for each movie in ``raw_df`` into ``current`` and publish the result.

    Unlike a full refresh, this preserves movies that weren't recrawled, all date keys, and stored
    values where the latest row is null. Rows older than the stored version are ignored. Orphaned
    date keys are resolved again and reported in ``dangling_dates``.
    """
    existing_keys_df = current.dates.select("date_id", "full_date")
    date_keys_df = existing_keys_df.unionByName(
        assign_new_date_keys(raw_df, existing_keys_df)
    )
    fact_dates_df = current.facts.select("movie_id", "date_id", "release_date").dropna(
        subset="date_id"
    )
    with cached(validate_rows(raw_df, KEEP_LATEST)) as validated_df:
        movies_df = upsert_movies(
            current.facts_with_recency, clean_movies(validated_df.filter("reason = ''"))
        )
        return _publish_snapshot(
            warehouse_path,
            current.genres,
            date_keys_df,
            partial(rekeyed, movies_df, existing_keys_df),
            quarantine=validated_df.filter("reason <> ''"),
            dangling_dates=fact_dates_df.join(existing_keys_df, "date_id", "left_anti"),
        )


def validate(warehouse: Warehouse) -> None:
    """Raise if a primary key is null or duplicated, or a movie references a missing date key."""
    require_no_violations(
        count_fact_violations(warehouse.facts, warehouse.dates, "fact_movies")
        .unionByName(count_violations(warehouse.dates, "dim_date", "date_id"))
        .unionByName(count_violations(warehouse.genres, "dim_genre", "genre_id"))
    )


def _publish_snapshot(
    warehouse_path: str,
    genres_df: DataFrame,
    date_keys_df: DataFrame,
    resolve_date_keys: Callable[[DataFrame], DataFrame],
    **audit_tables: DataFrame,
) -> Warehouse:
    """Write the star schema and ``audit_tables`` to a snapshot, published only after validation.

    ``resolve_date_keys`` takes the written date dimension and returns the movies with ``date_id``.
    """
    spark = genres_df.sparkSession
    genres_df, audit_tables["genre_quarantine"] = split_genres(genres_df)
    with SnapshotStore(spark, warehouse_path).publish() as snapshot:

        def write_dates_and_facts() -> tuple[DataFrame, DataFrame]:
            dim_date = store(to_dim_date(date_keys_df), snapshot, "dim_date")
            return (
                store(to_facts(resolve_date_keys(dim_date)), snapshot, "fact_movies"),
                dim_date,
            )

        write_tasks = [
            write_dates_and_facts,
            partial(store, genres_df, snapshot, "dim_genre"),
            *(
                partial(write_parquet, df, snapshot, name)
                for name, df in audit_tables.items()
            ),
        ]
        (fact_movies, dim_date), dim_genre, *_ = run_concurrently(spark, write_tasks)
        warehouse = Warehouse.of(fact_movies, dim_date, dim_genre)
        validate(warehouse)
    return warehouse
