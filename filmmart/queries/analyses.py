"""Analytical queries on genres, financials, trends, directors and crews."""

from pyspark.sql import DataFrame, SparkSession

from filmmart.plans import (
    credits,
    crews,
    directors,
    genre_analysis,
    identities,
    money,
    trends,
)
from filmmart.sources.tables import read_landed, read_table
from filmmart.warehouse import Warehouse


def genre_rating_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's mean rating with that of movies outside the genre."""
    return genre_analysis.compute_rating_lift(Warehouse.open(spark, data_dir))


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of movies and revenue per decade."""
    return genre_analysis.compute_share_by_decade(Warehouse.open(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and ratings for each pair of genres."""
    return genre_analysis.pairs(Warehouse.open(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per genre and decade."""
    return genre_analysis.get_top_movies(Warehouse.open(spark, data_dir))


def budget_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of budget with rating, revenue and ROI."""
    return money.compute_budget_correlations(Warehouse.open(spark, data_dir).facts)


def budget_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating, median ROI and share of profitable movies per budget decile."""
    return money.compute_budget_deciles(Warehouse.open(spark, data_dir).facts)


def robust_revenue_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of revenue on budget per decade that is robust to data entry errors."""
    return money.fit_revenue_regression(Warehouse.open(spark, data_dir).facts)


def yearly_change_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly movie counts and ratings per language, with a five-year rolling mean."""
    return trends.compute_yearly_change_by_language(
        Warehouse.open(spark, data_dir).facts
    )


def daily_popularity_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top twenty movies by popularity, with the previous day's rank."""
    return trends.daily_popularity_chart(read_table(spark, data_dir, "raw_movies"))


def director_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's rating consistency and longest streak of well-rated movies."""
    return directors.compute_consistency(Warehouse.open(spark, data_dir).facts)


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie with its director's track record as of the day before release."""
    return directors.compute_track_record(Warehouse.open(spark, data_dir).facts)


def director_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each director's rating, adjusted for release year and career length."""
    return directors.compute_adjusted_ratings(Warehouse.open(spark, data_dir).facts)


def director_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each movie's director to a person, merging name variants and separating namesakes."""
    return identities.resolve_director_persons(Warehouse.open(spark, data_dir).facts)


def director_credit_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve directing credits to persons, merging typos and disambiguating namesakes by crew."""
    return credits.resolve_credit_persons(
        read_table(spark, data_dir, "director_credits")
    )


def top_director_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated directors, grouped by resolved identity rather than name."""
    return identities.get_top_persons(Warehouse.open(spark, data_dir).facts)


def crew_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's connected component in the collaboration graph."""
    return crews.find_crew_components(read_landed(spark, data_dir, "credit_responses"))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's centrality in the director-crew graph."""
    return crews.compute_influence(read_landed(spark, data_dir, "credit_responses"))
