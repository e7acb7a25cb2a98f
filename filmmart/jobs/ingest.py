"""Ingest job that turns landed responses into enriched movies in JSON, CSV and Parquet."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from filmmart.functions.genre_codes import join_codes
from filmmart.plans.enrichment import ENTRY_KEY, enrich_entries
from filmmart.plans.listings import summarize_crawl_stops, build_page_ledger
from filmmart.plans.quality import summary
from filmmart.schemas import FLAT_MOVIE_SCHEMA
from filmmart.session import run_concurrently, new_work_folder
from filmmart.sources.files import store, write_csv, write_json, write_parquet
from filmmart.sources.tables import read_landed

log = logging.getLogger(__name__)

PARQUET_COPY = "movies_parquet"


@dataclass(frozen=True)
class IngestResult:
    """The ingested Parquet dataset and its logged summary row."""

    movies: DataFrame
    summary: Row


def ingest(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    max_pages: int | None = None,
    quota: int | None = None,
) -> IngestResult:
    """Enrich the movies from all crawls in ``landing_dir`` and overwrite them in ``lake_dir``.

    The JSON output keeps genre ids as an array; CSV and Parquet flatten them to a string. The
    ``crawl_stops`` table records where each crawl ended, and malformed JSON goes to ``quarantine``.
    ``max_pages`` and ``quota`` limit the pages read and the movies enriched per crawl; by default
    there is no limit.
    """
    pages_df, details_df, credits_df = (
        read_landed(spark, landing_dir, name, f"{lake_dir}/quarantine")
        for name in ("listing_pages", "detail_responses", "credit_responses")
    )
    if max_pages is not None:
        pages_df = pages_df.filter(F.col("page") <= max_pages)
    staging_dir = new_work_folder(spark, "ingest")
    ledger_df = store(build_page_ledger(pages_df), staging_dir, "page_ledger")
    enriched_df = enrich_entries(
        pages_df, details_df, credits_df, quota=quota, ledger=ledger_df
    )
    records_df = store(
        enriched_df.select(*ENTRY_KEY, *FLAT_MOVIE_SCHEMA.names), staging_dir, "records"
    )
    flat_df = records_df.withColumn("genre_ids", join_codes(F.col("genre_ids")))

    def write_parquet_and_summarize() -> IngestResult:
        movies_df = store(flat_df, lake_dir, PARQUET_COPY)
        return IngestResult(movies_df, summary(movies_df, order=ENTRY_KEY).first())

    writes = [
        write_parquet_and_summarize,
        partial(write_json, records_df, lake_dir, "movies_json"),
        partial(write_csv, flat_df, lake_dir, "movies_csv"),
        partial(
            write_parquet, summarize_crawl_stops(ledger_df), lake_dir, "crawl_stops"
        ),
    ]
    result, *_ = run_concurrently(spark, writes)
    log.info("ingested %s", result.summary.asDict())
    return result
