"""Transform flat crawled rows into star schema tables.

The raw rows contain duplicate movies. ``ingest_seq`` is their ingestion order, which determines
both the row kept during deduplication and the order in which date keys are assigned.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmmart.functions.categories import budget_category, rating_category
from filmmart.functions.dates import decade_of, parse_date
from filmmart.functions.missing import replace_blanks_with_null
from filmmart.operators.dedup import DedupStrategy
from filmmart.operators.genres import explode_genres
from filmmart.schemas import DERIVED_TEXT_SIZES, TABLE_SCHEMAS, TEXT_LIMITS

# Recency is determined by fetch time, with ingestion order as the tiebreaker.
RECENCY_COLUMNS = ["fetched_at", "ingest_seq"]
KEEP_FIRST = DedupStrategy(["ingest_seq"])
KEEP_LATEST = DedupStrategy(RECENCY_COLUMNS, last=True)
NULL_ID = "null_id"


def clean_movies(raw: DataFrame) -> DataFrame:
    """Drop null ids, rename ``id`` to ``movie_id``, replace blanks with null and parse dates."""
    rows = replace_blanks_with_null(
        raw.filter(F.col("id").isNotNull())
    ).withColumnRenamed("id", "movie_id")
    if "release_date" not in rows.columns:
        return rows
    return rows.withColumn("release_date", parse_date(F.col("release_date")))


def deduplicate_movies(raw: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Return one cleaned row per movie, selected by ``KEEP_FIRST`` or ``KEEP_LATEST``."""
    return strategy.per_key(clean_movies(raw), ["movie_id"])


def length_rules() -> dict[str, Column]:
    """Map each length rule's name to a predicate that is true if its column exceeds the limit."""
    return {
        f"{name}_length": F.length(name) > limit for name, limit in TEXT_LIMITS.items()
    }


def violated_length_rules() -> Column:
    """Return the comma-separated names of the length rules a row violates; empty if none."""
    return F.concat_ws(
        ",",
        *(F.when(is_violated, rule) for rule, is_violated in length_rules().items()),
    )


def get_valid_rows(raw: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Deduplicate movies, then keep the rows that satisfy the length rules.

    If a movie's selected row is invalid, there is no fallback to one of its duplicates.
    """
    return deduplicate_movies(raw, strategy).filter(violated_length_rules() == "")


def get_rejected_rows(
    raw: DataFrame, strategy: DedupStrategy, skipped_ids: DataFrame | None = None
) -> DataFrame:
    """Return null-id rows and deduplicated rows that violate a length rule, with a ``reason``.

    Rows are otherwise unchanged, and movies in ``skipped_ids`` are excluded. Only oversized rows
    are shuffled in full; deduplication uses just the id and ordering columns.
    """
    null_id_rows = raw.filter(F.col("id").isNull()).withColumn("reason", F.lit(NULL_ID))
    selected_positions = raw.groupBy("id").agg(
        strategy.winning_position().alias("position")
    )
    if skipped_ids is not None:
        selected_positions = selected_positions.join(
            skipped_ids.toDF("id"), "id", "left_anti"
        )
    oversized_rows = (
        raw.withColumns(
            {"reason": violated_length_rules(), "position": strategy.position}
        )
        .filter(F.col("reason") != "")
        .join(selected_positions, ["id", "position"], "left_semi")
    )
    return null_id_rows.unionByName(oversized_rows.drop("position"))


def validate_rows(raw: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Return deduplicated rows and null-id rows, unchanged apart from an added rejection
    ``reason``, which is empty for valid rows.
    """
    deduplicated = strategy.per_key(raw.filter(F.col("id").isNotNull()), ["id"])
    null_id_rows = raw.filter(F.col("id").isNull()).withColumn("reason", F.lit(NULL_ID))
    return deduplicated.withColumn("reason", violated_length_rules()).unionByName(
        null_id_rows
    )


def split_genres(genres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split genres by the name length limit into valid rows and rejected rows with a ``reason``."""
    is_too_long = F.coalesce(
        F.length("genre_name") > DERIVED_TEXT_SIZES["genre_name"], F.lit(False)
    )
    rejected = genres.filter(is_too_long).withColumn(
        "reason", F.lit("genre_name_length")
    )
    return genres.filter(~is_too_long), rejected


def assign_new_date_keys(
    raw: DataFrame, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Return ``date_id`` and ``full_date`` for valid release dates not in ``existing_keys``.

    Surrogate keys continue from the highest existing key, in order of first appearance. The window
    runs in a single task, but only over distinct dates, so its input is bounded.
    """
    new_dates = (
        raw.groupBy("release_date")
        .agg(F.min("ingest_seq").alias("first_seq"))
        .select(parse_date(F.col("release_date")).alias("full_date"), "first_seq")
        .filter(F.col("full_date").isNotNull())
    )
    max_key = F.lit(0).cast("bigint")
    if existing_keys is not None:
        new_dates = new_dates.join(existing_keys, "full_date", "left_anti")
        max_key = F.coalesce(existing_keys.agg(F.max("date_id")).scalar(), max_key)
    date_id = max_key + F.row_number().over(Window.orderBy("first_seq"))
    return new_dates.select(date_id.alias("date_id"), "full_date")


def to_dim_date(date_keys: DataFrame) -> DataFrame:
    """Add the calendar columns derived from ``full_date``."""
    return date_keys.withColumns(
        {
            "release_year": F.year("full_date"),
            "release_month": F.month("full_date"),
            "release_day": F.dayofmonth("full_date"),
            "decade": decade_of("full_date"),
        }
    )


def with_date_id(movies: DataFrame, date_keys: DataFrame) -> DataFrame:
    """Add the ``date_id`` for each movie's ``release_date``; null if the movie has no date."""
    # At most one row per calendar date, which bounds the broadcast size.
    date_lookup = date_keys.groupBy(F.col("full_date").alias("release_date")).agg(
        F.min("date_id").alias("date_id")
    )
    return movies.join(F.broadcast(date_lookup), "release_date", "left")


def with_known_date(movies: DataFrame, date_keys: DataFrame) -> DataFrame:
    """Add ``has_known_date``: whether the movie's ``date_id`` exists in ``date_keys``."""
    known_dates = date_keys.select("date_id", F.lit(True).alias("has_known_date"))
    return movies.join(known_dates, "date_id", "left").fillna({"has_known_date": False})


def to_facts(movies: DataFrame) -> DataFrame:
    """Project to ``fact_movies``: stored columns plus year, month, budget and rating categories.

    Recency columns are preserved when present so that later updates can compare against them.
    """
    recency_columns = (
        RECENCY_COLUMNS if set(RECENCY_COLUMNS) <= set(movies.columns) else []
    )
    return movies.select(*_fact_columns(), *recency_columns)


@cache
def _fact_columns() -> list[Column]:
    return [
        *map(F.col, TABLE_SCHEMAS["movies"].names),
        F.year("release_date").alias("release_year"),
        F.month("release_date").alias("release_month"),
        budget_category(F.col("budget")).alias("budget_category"),
        rating_category(F.col("vote_average")).alias("rating_category"),
    ]


def build_genre_bridge(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Build the movie-genre bridge table. Weights sum to 1 per movie, for allocating measures."""
    weight = (1 / F.col("genre_count")).alias("weight")
    movie_genres = explode_genres(movies, genres)
    return movie_genres.select(
        "movie_id", "genre_id", "genre_name", "genre_order", weight
    )
