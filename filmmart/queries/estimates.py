"""Approximate queries that trade a small, known error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from filmmart.plans import estimates
from filmmart.session import new_work_folder
from filmmart.sources.files import store
from filmmart.sources.tables import read_table
from filmmart.warehouse import Warehouse


def approx_distinct_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct directors per genre, by decade and overall."""
    return estimates.estimate_distinct_directors(Warehouse.open(spark, data_dir))


def approx_money_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate budget, revenue and ROI percentiles per year."""
    return estimates.estimate_financial_quantiles(Warehouse.open(spark, data_dir).facts)


def approx_most_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently crawled movies with their approximate counts."""
    return estimates.estimate_most_listed(read_table(spark, data_dir, "raw_movies"))


def approx_crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per crawl day and estimate daily, weekly and total reach from the sketches."""
    sketches = estimates.build_daily_reach_sketches(
        read_table(spark, data_dir, "raw_movies")
    )
    return estimates.estimate_crawl_reach(
        store(sketches, new_work_folder(spark, "reach"), "daily_sketches")
    )
