"""Queries that ingest landed API responses and flat files into the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmmart.functions.genre_codes import join_codes
from filmmart.jobs.imports import import_csv_records, import_details
from filmmart.jobs.ingest import ingest
from filmmart.plans import enrichment, listings, lookups
from filmmart.session import new_work_folder
from filmmart.sources.files import store, write_csv, write_json, write_parquet
from filmmart.sources.records import read_csv, read_json
from filmmart.sources.tables import read_landed, read_table


def ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the Parquet copy of the lake."""
    return ingest(spark, data_dir, new_work_folder(spark, "lake")).movies


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's movies in listing order, up to its first failed page."""
    pages = read_landed(spark, data_dir, "listing_pages")
    output_dir = new_work_folder(spark, "crawls")
    ledger = store(listings.build_page_ledger(pages), output_dir, "page_ledger")
    write_parquet(listings.summarize_crawl_stops(ledger), output_dir, "crawl_stops")
    fields = ["id", "title", "popularity", "release_date", "genre_ids"]
    retained_entries = listings.get_retained_entries(pages, fields, ledger)
    entries = retained_entries.select("crawl_id", "crawl_seq", "page", *fields)
    return entries.withColumn("genre_ids", join_codes(F.col("genre_ids")))


def parse_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each details lookup's outcome and typed fields, quarantining malformed responses."""
    responses = read_landed(spark, data_dir, "detail_responses")
    return import_details(responses, new_work_folder(spark, "details"))


def first_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's director from its latest crew list."""
    return lookups.director_credits(read_landed(spark, data_dir, "credit_responses"))


def enrich_within_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's movies, enriching those within the default lookup quota."""
    responses = _read_all_responses(spark, data_dir)
    entries = enrichment.enrich_entries(*responses, ["id"], enrichment.DEFAULT_QUOTA)
    return entries.select(
        "crawl_id", "crawl_seq", "id", "within_quota", *enrichment.LOOKUP_COLUMNS
    )


def details_as_of_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed movie with the budget and revenue known as of its listing time."""
    pages = read_landed(spark, data_dir, "listing_pages")
    return enrichment.join_financials_as_of_listing(
        pages, read_landed(spark, data_dir, "detail_responses")
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each crawl's retained and dropped data and its stop reason."""
    return listings.crawl_health(read_landed(spark, data_dir, "listing_pages"))


def lookup_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the pending lookups for the next crawl."""
    pending_lookups = lookups.find_pending_lookups(
        *_read_all_responses(spark, data_dir)
    )
    return store(pending_lookups, new_work_folder(spark, "refetch"), "owed_lookups")


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import CSV records and return each as a typed row or with its quarantine reason."""
    records = read_table(spark, data_dir, "csv_records")
    return import_csv_records(records, new_work_folder(spark, "csv-import"))


def lake_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows to CSV and read them back as a load job would."""
    rows = read_table(spark, data_dir, "raw_movies").drop("fetched_at")
    output = write_csv(rows, new_work_folder(spark, "lake"), "movies_csv")
    return read_csv(spark, output.path, rows.schema)


def lake_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing entries to JSON and read them back."""
    entries = listings.get_landed_entries(read_landed(spark, data_dir, "listing_pages"))
    output = write_json(entries, new_work_folder(spark, "lake"), "listed_json")
    return read_json(spark, output.path, entries.schema).select(
        *enrichment.ENTRY_KEY,
        "id",
        "title",
        "overview",
        "vote_average",
        "release_date",
        F.array_size("genre_ids").alias("genre_count"),
        F.array_join(F.col("genre_ids").cast("array<string>"), ",").alias("genre_ids"),
    )


def _read_all_responses(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("listing_pages", "detail_responses", "credit_responses")
    return [read_landed(spark, data_dir, name) for name in table_names]
