"""Queries that run the standard reports individually, as a batch or through SQL."""

from pyspark.sql import DataFrame, SparkSession

from filmmart.jobs import analysis
from filmmart.jobs.reporting import deliver_reports, digest
from filmmart.plans import reports
from filmmart.session import checkpoint_rows, new_work_folder
from filmmart.warehouse import Warehouse

SEASONAL_REVENUE_SQL = """
    SELECT decade, d.release_month, count(*) AS movie_count, sum(revenue) AS total_revenue
    FROM fact_movies JOIN dim_date d USING (date_id)
    WHERE revenue > 0
    GROUP BY ALL
    ORDER BY decade, release_month
"""


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies with more than 100 votes."""
    return reports.get_top_rated(Warehouse.open(spark, data_dir))


def movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in each genre."""
    return reports.count_movies_by_genre(Warehouse.open(spark, data_dir))


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and movie count per release year."""
    return reports.summarize_by_year(Warehouse.open(spark, data_dir))


def budget_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, mean rating and mean revenue per budget category."""
    return reports.summarize_by_budget(Warehouse.open(spark, data_dir))


def popular_in_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular movies of the 2020s."""
    return reports.get_popular_in_decade(Warehouse.open(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated directors who have at least two movies with over 50 votes."""
    return reports.top_directors(Warehouse.open(spark, data_dir))


def rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of movies per rating category."""
    return reports.compute_rating_share(Warehouse.open(spark, data_dir))


def top_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the highest ROI."""
    return reports.top_roi(Warehouse.open(spark, data_dir))


def movies_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and mean rating per decade."""
    return reports.summarize_by_decade(Warehouse.open(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten languages with the most movies."""
    return reports.get_top_languages(Warehouse.open(spark, data_dir))


def report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five standard reports and return all their rows in a single digest."""
    return digest(
        deliver_reports(
            Warehouse.open(spark, data_dir), new_work_folder(spark, "reports")
        )
    )


def analytical_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard analysis script and return the size of each statement's output."""
    warehouse = Warehouse.open(spark, data_dir)
    script = analysis.read_script(spark)
    return analysis.run_script(warehouse, script, new_work_folder(spark, "analysis"))


def adhoc_sql_export(
    spark: SparkSession, data_dir: str, sql: str = SEASONAL_REVENUE_SQL
) -> DataFrame:
    """Export the result of an ad hoc SQL query to CSV, log its row count and return the result.

    The default query computes total revenue by decade and release month.
    """
    result = checkpoint_rows(analysis.query(Warehouse.open(spark, data_dir), sql))
    analysis.export_result(result, new_work_folder(spark, "adhoc"))
    return result
