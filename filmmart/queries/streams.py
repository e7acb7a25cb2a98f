"""Queries that replay the stored tables through the incremental jobs and return the final state."""

from pyspark.sql import DataFrame, SparkSession

from filmmart.jobs.training import serving_model
from filmmart.session import new_work_folder
from filmmart.sources.tables import read_landed, read_table
from filmmart.streaming.enrichment import ListingIngestJob, LookupJoinJob
from filmmart.streaming.facts import ListingSessionsJob, LiveFactsJob
from filmmart.streaming.inputs import backfill
from filmmart.streaming.monitors import DailyCoverageJob, LookupFailuresJob
from filmmart.streaming.scoring import PlanScoringJob
from filmmart.streaming.totals import LiveGenresJob, YearlyTrendsJob
from filmmart.warehouse import Warehouse


def stream_listing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return released movies and their directors from listing pages that may arrive in any order."""
    credits_df = read_landed(spark, data_dir, "credit_responses")
    job = ListingIngestJob(spark, new_work_folder(spark, "listing-ingest"), credits_df)
    released_df = backfill(job, data_dir)
    return released_df.select("crawl_id", "page", "slot", "id", "title", "director")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's latest metrics and categories after upserting all crawled rows."""
    job = LiveFactsJob(spark, new_work_folder(spark, "live-facts"))
    return backfill(job, data_dir).select(
        "movie_id",
        "title",
        "vote_average",
        "vote_count",
        "budget",
        "release_date",
        "budget_category",
        "rating_category",
        "fetched_at",
        "times_seen",
    )


def stream_genre_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live genre dataset after streaming all crawled rows."""
    genres_df = read_table(spark, data_dir, "genres")
    job = LiveGenresJob(spark, new_work_folder(spark, "live-genres"), genres_df)
    return backfill(job, data_dir)


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily volume and field coverage computed by the streaming monitor."""
    job = DailyCoverageJob(spark, new_work_folder(spark, "daily-coverage"))
    return backfill(job, data_dir)


def stream_lookup_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure and throttling counts per endpoint over a one-hour sliding window."""
    job = LookupFailuresJob(spark, new_work_folder(spark, "lookup-failures"))
    return backfill(job, data_dir)


def stream_lookup_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the details and credits streams and return the lookups present in both."""
    job = LookupJoinJob(spark, new_work_folder(spark, "lookup-pairing"))
    return backfill(job, data_dir)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of each movie's appearances on the popular list."""
    job = ListingSessionsJob(spark, new_work_folder(spark, "listing-spells"))
    return backfill(job, data_dir)


def stream_score_planned_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for planned movies, scoring every batch with the same saved model."""
    work_folder = new_work_folder(spark, "plan-scoring")
    model = serving_model(Warehouse.open(spark, data_dir), f"{work_folder}/model")
    return backfill(PlanScoringJob(spark, work_folder, model), data_dir)


def yearly_trends_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored movies' yearly trends, updated with the crawled rows in three batches."""
    facts_df = Warehouse.open(spark, data_dir).facts
    return backfill(
        YearlyTrendsJob(spark, new_work_folder(spark, "yearly-trends"), facts_df),
        data_dir,
    )
