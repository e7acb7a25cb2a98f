"""Merges, upserts, diffs and version history for crawled movie records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.functions.missing import replace_blanks_with_null
from filmmart.operators.broadcasts import broadcast_if_small
from filmmart.operators.ordered import OrderedRows
from filmmart.plans.star_schema import (
    KEEP_FIRST,
    RECENCY_COLUMNS,
    clean_movies,
    deduplicate_movies,
    with_date_id,
    with_known_date,
)
from filmmart.schemas import MOVIE_ATTRIBUTES

TRACKED_COLUMNS = ["vote_average", "status", "budget", "revenue"]


def merge_movies(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` (one row per movie) into ``existing`` and record each row's ``origin``.

    A null in an update usually indicates a failed lookup, so the existing value is preserved.
    """
    merged_cols = [
        F.coalesce(f"new.{name}", f"old.{name}").alias(name)
        for name in MOVIE_ATTRIBUTES
    ]
    origin = _choose_by_presence(new_only="inserted", old_only="kept", both="updated")
    return _join_old_and_new(existing, updates).select(
        "movie_id", origin.alias("origin"), *merged_cols
    )


def upsert_movies(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per movie), ignoring any that are older than the existing row.

    Both inputs have ``RECENCY_COLUMNS``, which are null for existing rows of unknown age. Nulls in
    an update don't overwrite existing values. ``is_redated`` flags movies whose ``date_id`` is
    stale. If the updated ids fit in a broadcast, the remaining movies aren't shuffled.
    """
    update_ids = broadcast_if_small(updates.select("movie_id"))
    columns = [*MOVIE_ATTRIBUTES, *RECENCY_COLUMNS]
    matched, unmatched = (
        existing.join(update_ids, "movie_id", how) for how in ("left_semi", "left_anti")
    )
    new_recency, old_recency = (
        F.struct([f"{side}.{n}" for n in RECENCY_COLUMNS]) for side in ("new", "old")
    )
    joined = updates.select("movie_id", F.struct(*columns).alias("new")).join(
        matched.select("movie_id", F.struct(*columns).alias("old"), "date_id"),
        "movie_id",
        "left",
    )
    old_date = F.col("old.release_date")
    has_date_changed = ~F.coalesce("new.release_date", old_date).eqNullSafe(old_date)
    merged = joined.withColumn(
        "new", F.when(new_recency >= old_recency, F.col("new"))
    ).select(
        "movie_id",
        "date_id",
        *(F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in columns),
        has_date_changed.alias("is_redated"),
    )
    return merged.union(unmatched.select("movie_id", "date_id", *columns, F.lit(False)))


def rekeyed(
    movies: DataFrame, existing_keys: DataFrame, date_keys: DataFrame
) -> DataFrame:
    """Reassign ``date_id`` where ``is_redated`` is set or the id isn't in ``existing_keys``."""
    flagged = with_known_date(movies, existing_keys).withColumnRenamed(
        "date_id", "stored_id"
    )
    is_stale = F.col("is_redated") | (
        F.col("stored_id").isNotNull() & ~F.col("has_known_date")
    )
    date_id = F.when(is_stale, F.col("date_id")).otherwise(F.col("stored_id"))
    return with_date_id(flagged, date_keys).withColumn("date_id", date_id)


def compute_refresh_diff(existing: DataFrame, raw: DataFrame) -> DataFrame:
    """List movies a full refresh from ``raw`` would add, remove or change, with changed columns."""
    column_diffs = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in MOVIE_ATTRIBUTES
    ]
    change_type = _choose_by_presence(
        new_only="added", old_only="removed", both="changed"
    )
    changed_columns = F.when(change_type == "changed", F.concat_ws(",", *column_diffs))
    return (
        _join_old_and_new(
            replace_blanks_with_null(existing), deduplicate_movies(raw, KEEP_FIRST)
        )
        .withColumns({"change_type": change_type, "changed_columns": changed_columns})
        .drop("old", "new")
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def build_movie_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each movie's rating, status, budget and revenue."""
    tracked_values = F.struct(*TRACKED_COLUMNS).alias("values")
    is_new_version = ~F.col("values").eqNullSafe(F.col("previous"))
    snapshots = clean_movies(raw).select("movie_id", *RECENCY_COLUMNS, tracked_values)
    versioned = (
        OrderedRows.splitting_hot_keys(snapshots, "movie_id", RECENCY_COLUMNS)
        .with_last_before("previous", F.col("values"))
        .with_totals_before(versions_before=is_new_version.cast("int"))
        .rows.withColumn(
            "own_version", F.col("versions_before") + is_new_version.cast("int")
        )
    )

    # A row that starts a version is also emitted for the previous version, to set its valid_to.
    version_no = F.explode(
        F.sequence(F.greatest("versions_before", F.lit(1)), "own_version")
    )
    is_own_version = F.col("version_no") == F.col("own_version")
    return (
        versioned.withColumn("version_no", version_no)
        .withColumn(
            "values",
            F.when(is_own_version, F.col("values")).otherwise(F.col("previous")),
        )
        .groupBy(
            "movie_id",
            "version_no",
            *(F.col("values")[name].alias(name) for name in TRACKED_COLUMNS),
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("times_seen"),
        )
    )


def _join_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join on ``movie_id`` into ``old`` and ``new`` structs, null for a missing side."""
    old_structs, new_structs = (
        df.select("movie_id", F.struct(*MOVIE_ATTRIBUTES).alias(name))
        for name, df in (("old", old_df), ("new", new_df))
    )
    return old_structs.join(new_structs, "movie_id", "full")


def _choose_by_presence(new_only: str, old_only: str, both: str) -> Column:
    return (
        F.when(F.col("old").isNull(), new_only)
        .when(F.col("new").isNull(), old_only)
        .otherwise(both)
    )
