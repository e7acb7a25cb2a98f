"""Reports for all slices (saved dashboard filters), computed in one pass over the movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.functions.genre_codes import code_items
from filmmart.functions.measures import RATING, movie_count, total
from filmmart.operators.broadcasts import broadcast_if_small
from filmmart.operators.top_k import top_k_per_group
from filmmart.plans.reports import director_sort_order, get_established_directors

_CATEGORICAL_FILTERS = ["original_language", "budget_category"]


def match_movies_to_slices(facts: DataFrame, slices: DataFrame) -> DataFrame:
    """Return one row per movie and matching ``slice_id``.

    Each movie is exploded into four join keys: its language or a wildcard, combined with its budget
    category or a wildcard. Each slice has exactly one key, so an equi-join finds the candidate
    slices before the remaining filters are applied.
    """
    keyed_movies = facts.withColumn("codes", code_items("genre_ids"))
    join_keys = {}
    for name in _CATEGORICAL_FILTERS:
        # Prefix actual values so that they cannot collide with the wildcard.
        exact_key = F.concat(F.lit("="), name)
        wildcard = F.lit("*")
        keyed_movies = keyed_movies.withColumn(
            f"{name}_pick", F.explode(F.array(exact_key, wildcard))
        )
        join_keys[f"{name}_pick"] = F.coalesce(exact_key, wildcard)

    any_codes = F.when(
        F.size("any_genres") > 0, F.col("any_genres").cast("array<string>")
    )
    keyed_slices = slices.withColumns({**join_keys, "any_codes": any_codes}).drop(
        *_CATEGORICAL_FILTERS
    )
    return (
        keyed_movies.join(broadcast_if_small(keyed_slices), list(join_keys))
        .filter(
            F.col("year_from").isNull() | (F.col("release_year") >= F.col("year_from"))
        )
        .filter(F.col("year_to").isNull() | (F.col("release_year") <= F.col("year_to")))
        .filter(F.col("any_codes").isNull() | F.arrays_overlap("codes", "any_codes"))
        .select("slice_id", *facts.columns)
    )


def summarize_slices(facts: DataFrame, slices: DataFrame) -> DataFrame:
    """Return summary metrics for every slice, including empty slices."""
    metrics = (
        match_movies_to_slices(facts, slices)
        .groupBy("slice_id")
        .agg(
            movie_count(),
            F.count_distinct("director").alias("director_count"),
            RATING.of_rows().alias("avg_rating"),
            total("revenue"),
        )
    )
    all_slices = slices.select("slice_id").join(metrics, "slice_id", "left")
    return all_slices.fillna(0, ["movie_count", "director_count", "total_revenue"])


def top_directors(facts: DataFrame, slices: DataFrame, k: int = 10) -> DataFrame:
    """Return the top directors report for each slice."""
    directors = get_established_directors(
        match_movies_to_slices(facts, slices), "slice_id"
    )
    return top_k_per_group(directors, ["slice_id"], director_sort_order(), k).select(
        "slice_id", "place", "director", "movie_count", "avg_rating"
    )
