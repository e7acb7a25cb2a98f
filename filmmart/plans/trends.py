"""Trends in movie counts, ratings and popularity over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmmart.functions.dates import utc_day
from filmmart.functions.measures import RATING
from filmmart.functions.missing import all_not_null
from filmmart.functions.statistics import sum_aggregates
from filmmart.operators.top_k import top_k_per_group
from filmmart.plans.star_schema import KEEP_LATEST, RECENCY_COLUMNS


def compute_yearly_change_by_language(facts: DataFrame) -> DataFrame:
    """Compute yearly movie counts and ratings per language, filling gaps between release years.

    The windows run over yearly aggregates rather than individual movies, so a dominant language
    does not cause partition skew.
    """
    measures = {"movie_count": F.lit(1), **RATING.parts}
    yearly_totals = (
        facts.filter(all_not_null("original_language", "release_date"))
        .groupBy("original_language", F.col("release_year").alias("year_with_movies"))
        .agg(*sum_aggregates(measures))
    )
    language_window = Window.partitionBy("original_language")
    gap_end_year = (
        F.lead("year_with_movies").over(language_window.orderBy("year_with_movies")) - 1
    )
    has_movies = F.col("release_year") == F.col("year_with_movies")
    gap_filled = (
        yearly_totals.withColumn("until", F.coalesce(gap_end_year, "year_with_movies"))
        .withColumn("release_year", F.explode(F.sequence("year_with_movies", "until")))
        .withColumns(
            {name: F.when(has_movies, F.col(name)).otherwise(0) for name in measures}
        )
    )

    running_window = language_window.orderBy("release_year")
    five_year_window = running_window.rowsBetween(-4, 0)
    return gap_filled.select(
        "original_language",
        "release_year",
        "movie_count",
        (F.col("movie_count") - F.lag("movie_count").over(running_window)).alias(
            "count_change"
        ),
        F.sum("movie_count").over(running_window).alias("running_count"),
        RATING.of_parts().alias("avg_rating"),
        RATING.of_parts(over=five_year_window).alias("avg_rating_5y"),
    )


def daily_popularity_chart(raw: DataFrame, k: int = 20) -> DataFrame:
    """Return each day's top ``k`` movies by end-of-day popularity, with the previous day's rank."""
    observations = raw.filter(
        all_not_null("id", "popularity") & ~F.isnan("popularity")
    ).select(
        utc_day("fetched_at").alias("fetch_day"),
        F.col("id").alias("movie_id"),
        "title",
        "popularity",
        *RECENCY_COLUMNS,
    )
    latest_per_day = KEEP_LATEST.per_key(observations, ["fetch_day", "movie_id"]).drop(
        *RECENCY_COLUMNS
    )
    ranked = top_k_per_group(
        latest_per_day, ["fetch_day"], [F.desc("popularity"), F.asc("movie_id")], k
    )
    movie_window = Window.partitionBy("movie_id").orderBy(F.unix_date("fetch_day"))
    previous_day_window = movie_window.rangeBetween(-1, -1)
    previous_rank = F.first("place").over(previous_day_window).alias("previous_place")
    return ranked.select(
        "fetch_day", "place", "movie_id", "title", "popularity", previous_rank
    )
