"""Financial analysis: budget correlations and deciles, ROI outliers and revenue regression."""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.functions.dates import decade_of, decade_or_unknown
from filmmart.functions.measures import (
    RATING,
    has_budget_and_revenue,
    is_rated,
    movie_count,
    roi,
)
from filmmart.functions.statistics import correlation, has_multiple_values
from filmmart.operators.huber import fit_huber_regression
from filmmart.operators.lookup_join import join_group_stats
from filmmart.operators.ranks import (
    compute_exact_quantiles,
    compute_order_statistics,
    rank_values,
)
from filmmart.sources.tables import from_records

# Reference budget at which the revenue regression's intercept is evaluated.
_TYPICAL_BUDGET = 10_000_000


def compute_budget_correlations(facts: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of budget with rating, revenue and ROI."""
    outcomes = {
        "rating": F.when(is_rated(), F.col("vote_average")),
        "revenue": F.when(has_budget_and_revenue(), F.col("revenue").cast("double")),
        "roi": F.when(has_budget_and_revenue(), roi()),
    }
    observations = (
        facts.filter(F.col("budget") > 0)
        .select(
            "movie_id",
            "budget",
            *(value.alias(name) for name, value in outcomes.items()),
        )
        .unpivot(["movie_id", "budget"], list(outcomes), "outcome", "value")
        .filter(F.col("value").isNotNull())
    )
    ranked = observations
    for column in ("budget", "value"):
        ranks = rank_values(observations, ["outcome"], column)
        mean_rank = F.col("rows_below") + (F.col("count") + 1) / 2
        rank_stats = ranks.select(
            "outcome", column, "count", mean_rank.alias(f"{column}_rank")
        )
        ranked = join_group_stats(
            ranked, rank_stats, ["outcome", column], ["movie_id"]
        ).drop("count")

    correlations = ranked.groupBy("outcome").agg(
        movie_count(),
        correlation("budget", "value").alias("pearson"),
        correlation("budget_rank", "value_rank").alias("spearman"),
    )
    outcome_rows = [[name] for name in outcomes]
    all_outcomes = from_records(facts.sparkSession, outcome_rows, "outcome string")
    return all_outcomes.join(correlations, "outcome", "left").fillna(0, ["movie_count"])


def compute_budget_deciles(facts: DataFrame) -> DataFrame:
    """Compute average rating, median ROI and share of profitable movies per budget decile.

    Tied budgets fall in the same decile, so a very common budget can leave later deciles empty.
    """

    def get_boundary_indices(row_count: Column) -> list[Column]:
        return [F.ceil(row_count * decile / 10) - 1 for decile in range(1, 10)]

    movies = facts.filter(has_budget_and_revenue()).withColumn("roi", roi())
    order_stats = compute_order_statistics(
        movies, [], "budget", get_boundary_indices
    ).first()
    bounds = order_stats.found if order_stats else []
    above_bound_flags = [(F.col("budget") > bound).cast("int") for bound in bounds]
    binned_movies = movies.withColumn("decile", sum(above_bound_flags, F.lit(1)))

    decile_stats = binned_movies.groupBy("decile").agg(
        movie_count(),
        F.min("budget").alias("min_budget"),
        F.max("budget").alias("max_budget"),
        RATING.of_rows().alias("avg_rating"),
        F.avg((F.col("revenue") > F.col("budget")).cast("int")).alias(
            "profitable_share"
        ),
    )
    medians = compute_exact_quantiles(
        binned_movies, ["decile"], "roi", {"median_roi": 0.5}
    )
    *leading_columns, last_column = decile_stats.columns
    return decile_stats.join(medians, "decile").select(
        *leading_columns, "median_roi", last_column
    )


def find_roi_outliers(facts: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return movies with log ROI over ``iqr_multiplier`` IQRs outside their decade's quartiles."""
    movies = facts.filter(has_budget_and_revenue()).select(
        "movie_id",
        decade_or_unknown("release_date").alias("decade"),
        "budget",
        "revenue",
        roi().alias("roi"),
    )
    quartiles = compute_exact_quantiles(
        movies, ["decade"], "roi", {"q1": 0.25, "q3": 0.75}, scale=F.log
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    direction = F.when(F.log("roi") < F.col("q1") - margin, "low").when(
        F.log("roi") > F.col("q3") + margin, "high"
    )
    # Safe to broadcast: there is only one row per decade.
    return (
        movies.join(F.broadcast(quartiles), "decade")
        .select(*movies.columns, direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def fit_revenue_regression(facts: DataFrame, min_movies: int = 30) -> DataFrame:
    """Fit a Huber regression of log revenue on log budget for each decade.

    A ``slope`` of 1 means that revenue is proportional to budget. Decades with fewer than
    ``min_movies`` movies or only one distinct budget are omitted.
    """
    movies = facts.filter(
        has_budget_and_revenue() & F.col("release_date").isNotNull()
    ).withColumn("decade", decade_of("release_date"))
    is_eligible = (F.count("*") >= min_movies) & has_multiple_values("budget")
    eligible_decades = (
        movies.groupBy("decade").agg(is_eligible.alias("is_fit")).filter("is_fit")
    )
    # Safe to broadcast: there is only one row per decade.
    observations = movies.join(F.broadcast(eligible_decades), "decade", "left_semi")
    log_budget = F.log(F.col("budget") / _TYPICAL_BUDGET)
    models = fit_huber_regression(observations, "decade", log_budget, F.log("revenue"))
    return from_records(
        facts.sparkSession,
        sorted((decade, *astuple(model)) for decade, model in models.items()),
        "decade string, movie_count bigint, intercept double, slope double",
    )
