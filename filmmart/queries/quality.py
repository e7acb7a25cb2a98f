"""Data quality and audit queries."""

from pyspark.sql import DataFrame, SparkSession

from filmmart.plans import money, quality, star_schema
from filmmart.sources.tables import read_table
from filmmart.warehouse import Warehouse


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw data in one row: counts, actual columns, rating range and first titles."""
    return quality.summary(spark.read.parquet(f"{data_dir}/raw_movies.parquet"))


def constraint_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count violations per rule in raw and stored rows. If ``strict``, raise on any violation."""
    table_names = ("raw_movies", "movies", "release_dates")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    violations = quality.check_constraints(*tables)
    if strict:
        quality.require_no_violations(violations)
    return violations


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that a full refresh would quarantine, with the rejection reason."""
    raw = read_table(spark, data_dir, "raw_movies")
    rejected = star_schema.get_rejected_rows(raw, star_schema.KEEP_FIRST)
    return rejected.select("ingest_seq", "id", "title", "reason")


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report director, financial and runtime field coverage for raw rows and distinct movies."""
    return quality.compute_field_coverage(read_table(spark, data_dir, "raw_movies"))


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by keep-first deduplication of the raw movies."""
    return quality.audit_duplicate_ids(read_table(spark, data_dir, "raw_movies"))


def genre_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false positives per genre caused by substring matching in the reports."""
    warehouse = Warehouse.open(spark, data_dir)
    return quality.audit_genre_matches(warehouse.facts, warehouse.genres)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that are stored under more than one id."""
    return quality.find_duplicate_titles(Warehouse.open(spark, data_dir).facts)


def roi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies whose ROI is an outlier for their decade."""
    return money.find_roi_outliers(Warehouse.open(spark, data_dir).facts)
