"""Genre metrics: share by decade, co-occurrence, rating lift and top movies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmmart.functions.dates import decade_of
from filmmart.functions.measures import RATING, is_rated, movie_count, positive_or_zero
from filmmart.functions.statistics import (
    sum_aggregates,
    rollup_sums,
    has_multiple_values,
)
from filmmart.operators.genres import explode_genres, with_genre_list
from filmmart.operators.top_k import top_k_per_group
from filmmart.warehouse import Warehouse


def compute_rating_lift(warehouse: Warehouse) -> DataFrame:
    """Compare each genre's mean rating with that of all other rated movies.

    ``correlation`` is the point-biserial (Pearson) correlation between genre membership and rating.
    It is derived from counts and means, which avoids a cross join of movies and genres.
    """
    rated_movies = explode_genres(
        warehouse.facts.filter(is_rated()), warehouse.genres, with_overall=True
    )
    genre_stats = rated_movies.groupBy("genre_name").agg(
        movie_count(),
        RATING.of_rows().alias("avg_rating"),
        F.when(has_multiple_values("vote_average"), F.stddev_pop("vote_average")).alias(
            "spread"
        ),
    )
    rating_diff = F.col("avg_rating") - _get_overall_metric("avg_rating")
    odds = F.try_divide(
        "movie_count", _get_overall_metric("movie_count") - F.col("movie_count")
    )
    return genre_stats.select(
        "genre_name",
        "movie_count",
        "avg_rating",
        (_get_overall_metric("avg_rating") - rating_diff * odds).alias("avg_other"),
        F.try_divide(rating_diff * F.sqrt(odds), _get_overall_metric("spread")).alias(
            "correlation"
        ),
    ).filter(F.col("genre_name").isNotNull())


def compute_share_by_decade(warehouse: Warehouse) -> DataFrame:
    """Compute each genre's share of movies, allocated revenue and rank within each decade."""
    genre_stats = (
        explode_genres(
            _get_dated_movies(warehouse), warehouse.genres, with_overall=True
        )
        .groupBy("decade", "genre_name")
        .agg(
            movie_count(),
            F.sum(F.try_divide(positive_or_zero("revenue"), "genre_count")).alias(
                "allocated_revenue"
            ),
        )
    )
    rank = F.rank().over(Window.partitionBy("decade").orderBy(F.desc("movie_count")))
    return (
        genre_stats.withColumn(
            "movie_share",
            F.col("movie_count") / _get_overall_metric("movie_count", "decade"),
        )
        .filter(F.col("genre_name").isNotNull())
        .withColumn("place", rank)
        .select(
            "decade",
            "genre_name",
            "movie_count",
            "movie_share",
            "allocated_revenue",
            "place",
        )
    )


def pairs(warehouse: Warehouse) -> DataFrame:
    """Return co-occurring genre pairs. A ``lift`` above 1 means more often than expected by chance.

    Movies are pre-aggregated by genre combination, so pairs are generated per distinct combination
    rather than per movie. The size of the genre list bounds the number of combinations.
    """
    measures = {"movie_count": F.lit(1), **RATING.parts}
    combinations = (
        with_genre_list(warehouse.facts, warehouse.genres)
        .groupBy(F.sort_array("genre_list").alias("mix"))
        .agg(*sum_aggregates(measures))
    )
    pair_keys = ["genre_a", "genre_b"]
    for key in pair_keys:
        genre_names = warehouse.genres.select(
            "genre_id", F.col("genre_name").alias(key)
        )
        exploded = combinations.withColumn("genre_id", F.explode("mix"))
        combinations = exploded.join(genre_names, "genre_id").drop("genre_id")
    pair_totals = combinations.groupBy(pair_keys).agg(*rollup_sums(measures))

    # A genre's self-pair holds its total movie count.
    genre_total = F.max(
        F.when(F.col("genre_a") == F.col("genre_b"), F.col("movie_count"))
    )
    count_a, count_b = (genre_total.over(Window.partitionBy(key)) for key in pair_keys)
    total_movies = warehouse.facts.agg(F.count("*")).scalar()
    return pair_totals.select(
        *pair_keys,
        "movie_count",
        (F.col("movie_count") / count_a * total_movies / count_b).alias("lift"),
        RATING.of_parts().alias("avg_rating"),
    ).filter(F.col("genre_a") < F.col("genre_b"))


def get_top_movies(
    warehouse: Warehouse, votes_above: int = 100, k: int = 10
) -> DataFrame:
    """Return the ``k`` top-rated movies with over ``votes_above`` votes per genre and decade."""
    group_keys = ["genre_name", "decade"]
    output_columns = ["movie_id", "title", "vote_average"]
    candidates = explode_genres(
        _get_dated_movies(warehouse).filter(is_rated(votes_above)), warehouse.genres
    )
    order_by = [F.desc("vote_average"), F.asc("movie_id")]
    top_movies = top_k_per_group(
        candidates.select(*group_keys, *output_columns), group_keys, order_by, k
    )
    return top_movies.select(*group_keys, "place", *output_columns)


def _get_dated_movies(warehouse: Warehouse) -> DataFrame:
    dated_movies = warehouse.facts.filter(F.col("release_date").isNotNull())
    return dated_movies.withColumn("decade", decade_of("release_date"))


def _get_overall_metric(name: str, *partition_by: str) -> Column:
    """Read a metric from the overall (null genre) row, using a window over the few genre rows."""
    overall_value = F.when(F.col("genre_name").isNull(), F.col(name))
    return F.max(overall_value).over(Window.partitionBy(*partition_by))
