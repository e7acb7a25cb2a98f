"""Shared business metrics over movie columns, so that all reports use the same definitions.

Larger expressions are cached because each Column operator requires a call to the JVM.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmmart.functions.rounding import round_half_away, round_to_whole
from filmmart.functions.statistics import Mean

RATING = Mean("vote_average")
POPULARITY = Mean("popularity")


def has_budget_and_revenue() -> Column:
    """Return whether both budget and revenue were reported."""
    return (F.col("budget") > 0) & (F.col("revenue") > 0)


def is_rated(vote_threshold: int = 0) -> Column:
    """Return whether the movie has a rating based on more than ``vote_threshold`` votes."""
    return (F.col("vote_count") > vote_threshold) & F.col("vote_average").isNotNull()


def coverage_flags() -> dict[str, Column]:
    """Return presence flags for a crawled row's enrichment fields, keyed by count column name."""
    return {
        "with_director": F.col("director") != "",
        "with_money": has_budget_and_revenue(),
        "with_runtime": F.col("runtime").isNotNull(),
    }


def profit() -> Column:
    """Return revenue minus budget, which is negative for a loss."""
    return F.col("revenue") - F.col("budget")


def roi() -> Column:
    """Return the unrounded revenue-to-budget ratio, or null if the budget is zero."""
    return F.try_divide("revenue", "budget")


@cache
def rounded_roi() -> Column:
    """Return ROI rounded to two decimal places for reporting."""
    return round_half_away(roi())


def positive_or_zero(col_name: str) -> Column:
    """Return the column's value if positive, otherwise zero, for use in totals."""
    return F.when(F.col(col_name) > 0, F.col(col_name)).otherwise(0)


def movie_count() -> Column:
    """Count the movies in a group."""
    return F.count("*").alias("movie_count")


@cache
def avg_rating() -> Column:
    """Return a group's mean rating to two decimal places, including zeros and ignoring nulls."""
    return round_half_away(RATING.of_rows()).alias("avg_rating")


@cache
def avg_popularity() -> Column:
    """Return a group's mean popularity to two decimal places."""
    return round_half_away(POPULARITY.of_rows()).alias("avg_popularity")


@cache
def avg_revenue() -> Column:
    """Return mean revenue as an integer. Uses decimals because the sum exceeds double precision."""
    mean = F.try_divide(
        F.sum(F.col("revenue").cast("decimal(19,0)")), F.count("revenue")
    )
    return round_to_whole(mean).alias("avg_revenue")


def total(col_name: str) -> Column:
    """Sum a group's positive values as ``total_<col_name>``; zero if there are none."""
    return F.sum(positive_or_zero(col_name)).alias(f"total_{col_name}")
