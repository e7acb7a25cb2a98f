"""Queries that feed the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from filmmart.jobs.export import Exported, export_dashboard, export_dataset
from filmmart.plans import dashboard, slices
from filmmart.session import new_work_folder
from filmmart.sources.files import store
from filmmart.sources.records import read_csv
from filmmart.sources.tables import read_table
from filmmart.warehouse import Warehouse


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all six datasets and return the number of records in each."""
    return export_dashboard(
        Warehouse.open(spark, data_dir), new_work_folder(spark, "dashboard")
    )


def export_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every movie with its categories and decade, then read the exported files back."""
    exported = _export(spark, data_dir, "movies")
    return read_csv(spark, exported.files.path, exported.rows.schema)


def export_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the movie count, mean rating and mean popularity per genre."""
    return _export(spark, data_dir, "genres").rows


def export_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return yearly movie counts, ratings, popularity and financials from 1990 on."""
    return _export(spark, data_dir, "yearly_trends").rows


def export_budget_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return profit and ROI for all movies with a reported budget and revenue."""
    return _export(spark, data_dir, "budget_revenue").rows


def export_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the thirty directors with the highest mean rating."""
    return _export(spark, data_dir, "directors").rows


def export_rating_budget_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return metrics for each combination of rating and budget category."""
    return _export(spark, data_dir, "rating_budget_matrix").rows


def slice_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page metrics for each saved slice."""
    saved_slices = read_table(spark, data_dir, "saved_slices")
    return slices.summarize_slices(Warehouse.open(spark, data_dir).facts, saved_slices)


def slice_top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated directors in each saved slice."""
    saved_slices = read_table(spark, data_dir, "saved_slices")
    return slices.top_directors(Warehouse.open(spark, data_dir).facts, saved_slices)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return summary metrics for every combination of the four main filters."""
    cube = dashboard.filter_cube(Warehouse.open(spark, data_dir))
    return store(cube, new_work_folder(spark, "dashboard"), "cube")


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 500 movies per budget category, with weights, for the budget-revenue chart."""
    return dashboard.scatter_sample(Warehouse.open(spark, data_dir))


def _export(spark: SparkSession, data_dir: str, name: str) -> Exported:
    return export_dataset(
        Warehouse.open(spark, data_dir), new_work_folder(spark, "dashboard"), name
    )
