"""The standard analytical reports.

Rankings use the displayed (rounded) value. Null metrics sort first so that they get noticed, and
ties are broken by id or name to keep the results deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmmart.functions.measures import (
    avg_rating,
    avg_revenue,
    has_budget_and_revenue,
    movie_count,
    profit,
    rounded_roi,
)
from filmmart.operators.genres import MatchMode, explode_genres
from filmmart.operators.top_k import top_k
from filmmart.warehouse import Warehouse


def get_top_rated(
    warehouse: Warehouse, votes_above: int = 100, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-rated movies with more than ``votes_above`` votes."""
    eligible_movies = warehouse.facts.filter(F.col("vote_count") > votes_above).select(
        "movie_id", "title", "vote_average", "vote_count", "release_year", "director"
    )
    return top_k(
        eligible_movies, [F.desc_nulls_first("vote_average"), F.asc("movie_id")], k
    )


def count_movies_by_genre(
    warehouse: Warehouse, match: MatchMode = MatchMode.SUBSTRING
) -> DataFrame:
    """Count movies per genre, omitting empty genres. A movie counts toward each of its genres."""
    return (
        explode_genres(warehouse.facts, warehouse.genres, match)
        .groupBy("genre_name")
        .agg(movie_count())
        .orderBy(F.desc("movie_count"), "genre_name")
    )


def summarize_by_year(warehouse: Warehouse) -> DataFrame:
    """Return the mean rating and movie count per release year, latest first."""
    return (
        warehouse.facts.filter(F.col("release_date").isNotNull())
        .groupBy("release_year")
        .agg(avg_rating(), F.count("*").alias("total_movies"))
        .orderBy(F.desc("release_year"))
    )


def summarize_by_budget(warehouse: Warehouse) -> DataFrame:
    """Return the movie count, mean rating and mean revenue per budget category."""
    return (
        warehouse.facts.groupBy("budget_category")
        .agg(movie_count(), avg_rating(), avg_revenue())
        .orderBy(F.desc("movie_count"), "budget_category")
    )


def get_popular_in_decade(
    warehouse: Warehouse, decade: str = "2020s", k: int = 10
) -> DataFrame:
    """Return the ``k`` most popular movies in the given decade of the date dimension."""
    movies = (
        warehouse.facts_with_decade()
        .filter(F.col("decade") == decade)
        .select("movie_id", "title", "popularity", "vote_average", "decade")
    )
    return top_k(movies, [F.desc_nulls_first("popularity"), F.asc("movie_id")], k)


def top_directors(
    warehouse: Warehouse, votes_above: int = 50, min_movies: int = 2, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-rated directors who meet the vote and movie count thresholds."""
    directors = get_established_directors(
        warehouse.facts, votes_above=votes_above, min_movies=min_movies
    )
    return top_k(directors, director_sort_order(), k)


def get_established_directors(
    facts: DataFrame, *group_keys: str, votes_above: int = 50, min_movies: int = 2
) -> DataFrame:
    """Return the movie count and mean rating per director within ``group_keys``.

    Only movies with more than ``votes_above`` votes are included. Directors with fewer than
    ``min_movies`` such movies are dropped.
    """
    return (
        facts.filter(
            F.col("director").isNotNull() & (F.col("vote_count") > votes_above)
        )
        .groupBy(*group_keys, "director")
        .agg(movie_count(), avg_rating())
        .filter(F.col("movie_count") >= min_movies)
    )


def director_sort_order() -> list[Column]:
    """Return the sort order shared by all director rankings."""
    return [F.desc_nulls_first("avg_rating"), F.asc("director")]


def compute_rating_share(warehouse: Warehouse) -> DataFrame:
    """Return the count and percentage of movies per rating category."""
    grand_total = F.sum("total").over(Window.partitionBy())
    percentage = F.round((F.col("total") * 100).cast("decimal(19,0)") / grand_total, 1)
    return (
        warehouse.facts.groupBy("rating_category")
        .agg(F.count("*").alias("total"))
        .withColumn("percentage", percentage.cast("double"))
        .orderBy(F.desc("total"), "rating_category")
    )


def top_roi(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the ``k`` movies with the highest return on investment (ROI)."""
    movies = with_profit_and_roi(warehouse.facts).select(
        "movie_id", "title", "budget", "revenue", "profit", "roi"
    )
    return top_k(movies, [F.desc("roi"), F.asc("movie_id")], k)


def with_profit_and_roi(facts: DataFrame) -> DataFrame:
    """Filter to movies with a reported budget and revenue; add ``profit`` and rounded ``roi``."""
    return facts.filter(has_budget_and_revenue()).withColumns(
        {"profit": profit(), "roi": rounded_roi()}
    )


def summarize_by_decade(warehouse: Warehouse) -> DataFrame:
    """Return the movie count and mean rating per decade of the date dimension."""
    by_decade = warehouse.facts_with_decade().groupBy("decade")
    return by_decade.agg(movie_count(), avg_rating()).orderBy("decade")


def get_top_languages(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the most common original languages and their mean ratings. Null is its own group."""
    languages = warehouse.facts.groupBy("original_language").agg(
        movie_count(), avg_rating()
    )
    return top_k(
        languages, [F.desc("movie_count"), F.asc_nulls_last("original_language")], k
    )
