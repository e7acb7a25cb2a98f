"""Director metrics: rating consistency, prior track record and year-adjusted ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmmart.functions.measures import RATING, is_rated, movie_count, positive_or_zero
from filmmart.functions.missing import all_not_null
from filmmart.functions.statistics import sum_aggregates
from filmmart.operators.effects import fit_member_effects
from filmmart.operators.lookup_join import lookup_join
from filmmart.operators.ordered import OrderedRows


def compute_consistency(
    facts: DataFrame,
    votes_above: int = 50,
    min_movies: int = 2,
    min_good_rating: float = 7.0,
) -> DataFrame:
    """Compute each director's rating spread and longest streak of good movies.

    Only movies with more than ``votes_above`` votes are included.
    """
    movies = facts.filter(all_not_null("director") & is_rated(votes_above)).select(
        "director",
        F.col("release_date").isNull().alias("is_undated"),
        "release_date",
        "movie_id",
        "vote_average",
    )
    order_by = ["is_undated", "release_date", "movie_id"]
    ordered_movies = OrderedRows.splitting_hot_keys(movies, "director", order_by)
    is_good = F.col("vote_average") >= min_good_rating

    # Gaps and islands: good movies in one streak have the same count of earlier low-rated movies.
    streaks = (
        ordered_movies.with_totals_before(misses=(~is_good).cast("int"))
        .rows.groupBy("director", "misses")
        .agg(F.count_if(is_good).alias("length"))
        .groupBy("director")
        .agg(F.max("length").alias("longest_good_run"))
    )
    director_stats = movies.groupBy("director").agg(
        movie_count(),
        RATING.of_rows().alias("avg_rating"),
        F.min("vote_average").alias("min_rating"),
        F.stddev_samp("vote_average").alias("rating_stddev"),
        F.avg(is_good.cast("int")).alias("good_share"),
    )
    return director_stats.filter(F.col("movie_count") >= min_movies).join(
        streaks, "director"
    )


def compute_track_record(facts: DataFrame) -> DataFrame:
    """Return each dated movie with its director's cumulative metrics before the release date.

    The window runs over daily aggregates rather than movies, so partition size is bounded by the
    number of distinct dates.
    """
    day_keys = ["director", "release_date"]
    movies = facts.filter(all_not_null(*day_keys))
    measures = {
        "count": F.lit(1),
        "revenue": positive_or_zero("revenue"),
        **RATING.parts,
    }
    daily_totals = movies.groupBy(day_keys).agg(*sum_aggregates(measures))

    director_window = Window.partitionBy("director").orderBy("release_date")
    prior_window = director_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_stats = daily_totals.select(
        *day_keys,
        F.coalesce(F.sum("count").over(prior_window), F.lit(0)).alias("prior_movies"),
        RATING.of_parts(over=prior_window).alias("prior_avg_rating"),
        F.coalesce(F.sum("revenue").over(prior_window), F.lit(0)).alias(
            "prior_revenue"
        ),
        F.datediff("release_date", F.lag("release_date").over(director_window)).alias(
            "days_since_previous"
        ),
    )
    enriched = lookup_join(
        movies.select("movie_id", *day_keys), prior_stats, day_keys, ["movie_id"]
    )
    return enriched.drop("release_date")


def compute_adjusted_ratings(facts: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate each director's rating, controlling for release-year effects.

    ``penalty`` shrinks the estimate as if the director had that many extra movies of average
    rating, so a single high rating doesn't outrank a long career.
    """
    movies = facts.filter(is_rated() & all_not_null("director", "release_date"))
    effects = fit_member_effects(
        movies, "director", "release_year", "vote_average", penalty
    )
    return effects.toDF("director", "movie_count", "adjusted_rating")
