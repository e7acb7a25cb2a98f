"""Streaming jobs that ingest listing pages in order and join detail and credit responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from filmmart.functions.crew import first_director
from filmmart.operators.broadcasts import broadcast_if_small
from filmmart.operators.lookup_join import lookup_join
from filmmart.plans.enrichment import ENTRY_KEY
from filmmart.plans.listings import (
    PAGE_KEY,
    estimate_id_frequencies,
    order_pages,
    is_valid_page,
    get_landed_entries,
)
from filmmart.plans.lookups import (
    get_latest_directors,
    is_successful_response,
    with_details,
)
from filmmart.schemas import (
    BIGINT,
    INT,
    LISTED_MOVIE_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    struct_of,
)
from filmmart.session import checkpoint_rows, run_concurrently, new_work_folder
from filmmart.sources.batch_tables import AppendOnlyTable, KeyedTable
from filmmart.streaming.distinct import deduplicate_stream
from filmmart.streaming.job import StreamJob

_PROGRESS_SCHEMA = struct_of(crawl_id=BIGINT, last_page=INT, failed_page=INT)
_RELEASED_SCHEMA = StructType(
    [
        *struct_of(crawl_id=BIGINT, page=INT, slot=INT),
        *LISTED_MOVIE_SCHEMA,
        StructField("director", TEXT),
    ]
)
_COMPLETED_LOOKUP_SCHEMA = struct_of(
    lookup_id=BIGINT,
    id=BIGINT,
    runtime=INT,
    budget=BIGINT,
    revenue=BIGINT,
    director=TEXT,
)
# Detail and credit responses describe the same version of a movie only within this interval.
_MAX_LOOKUP_INTERVAL = "INTERVAL 10 MINUTES"


class ListingIngestJob(StreamJob):
    """Append a page's movies and their directors to ``lake`` once all earlier pages have arrived.

    ``progress`` tracks the last released and first failed page of each crawl, and ``waiting``
    buffers out-of-order pages. Pages after a failed page can never be released and are moved to
    ``abandoned``. Each batch reads only the buckets for its own crawls and movies.
    """

    inputs = {"listing_pages": TABLE_SCHEMAS["listing_pages"]}

    def __init__(
        self, spark: SparkSession, folder: str, credit_responses: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.credit_responses = credit_responses
        self.lake = AppendOnlyTable(spark, f"{folder}/lake", _RELEASED_SCHEMA)
        page_schema = TABLE_SCHEMAS["listing_pages"]
        self.abandoned = AppendOnlyTable(spark, f"{folder}/abandoned", page_schema)
        self.waiting = KeyedTable(
            spark, f"{folder}/waiting", page_schema, "crawl_id", _deduplicate_pages
        )
        self.progress = KeyedTable(
            spark, f"{folder}/progress", _PROGRESS_SCHEMA, "crawl_id", _merge_progress
        )

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        latest_directors = get_latest_directors(self.credit_responses)
        folder = new_work_folder(self.spark, "directors")
        directors = KeyedTable(
            self.spark, folder, latest_directors.schema, "id", lambda df: df
        )
        directors.add(latest_directors, 0)
        numbered_pages = pages.filter(F.col("page") >= 1)
        return numbered_pages.writeStream.foreachBatch(partial(self._take, directors))

    def result(self) -> DataFrame:
        return self.lake.read()

    def _take(self, directors: KeyedTable, batch_df: DataFrame, batch_id: int) -> None:
        if self.progress.has(batch_id):
            return
        failures = batch_df.filter(~is_valid_page()).selectExpr(
            "crawl_id", "0 AS last_page", "page AS failed_page"
        )
        progress = _merge_progress(
            failures.unionByName(self.progress.holding(batch_df))
        )
        candidates = batch_df.filter(is_valid_page()).unionByName(
            self.waiting.holding(batch_df, batch_id)
        )
        page_statuses = checkpoint_rows(_classify_pages(candidates, progress))

        def filter_pages(status: str) -> DataFrame:
            return candidates.join(
                page_statuses.filter(F.col("fate") == status), PAGE_KEY, "left_semi"
            )

        writes = [
            lambda: self.lake.add(
                _with_directors(filter_pages("released"), directors), batch_id
            ),
            partial(self.abandoned.add, filter_pages("abandoned"), batch_id),
            partial(self.waiting.replace, batch_df, filter_pages("waiting"), batch_id),
        ]
        run_concurrently(self.spark, writes)
        # Commit progress last so that a retried batch classifies its pages the same way.
        released = page_statuses.filter("fate = 'released'").selectExpr(
            "crawl_id", "page AS last_page"
        )
        self.progress.add(
            failures.unionByName(released, allowMissingColumns=True), batch_id
        )


class LookupJoinJob(StreamJob):
    """Join detail and credit responses, appending to ``lookups`` once both have arrived.

    Payloads are projected to runtime, budget, revenue and director before being buffered in the
    join state. See :func:`~filmmart.streaming.distinct.deduplicate_stream` for ``lateness``.
    """

    inputs = {
        table: TABLE_SCHEMAS[table]
        for table in ("detail_responses", "credit_responses")
    }

    def __init__(
        self, spark: SparkSession, folder: str, lateness: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.lateness = lateness

    def writer(
        self, detail_responses: DataFrame, credit_responses: DataFrame
    ) -> DataStreamWriter:
        details = with_details(
            detail_responses.filter(is_successful_response())
        ).select(
            "lookup_id",
            "id",
            F.col("fetched_at").alias("details_at"),
            *(f"details.{name}" for name in ("runtime", "budget", "revenue")),
        )
        credits = credit_responses.filter(is_successful_response()).select(
            F.col("lookup_id").alias("credits_lookup_id"),
            F.col("fetched_at").alias("credits_at"),
            first_director("crew").alias("director"),
        )
        details_at = F.col("details_at")
        tolerance = F.expr(_MAX_LOOKUP_INTERVAL)
        join_condition = (F.col("lookup_id") == F.col("credits_lookup_id")) & (
            F.col("credits_at").between(details_at - tolerance, details_at + tolerance)
        )
        joined_df = deduplicate_stream(details, "details_at", self.lateness).join(
            deduplicate_stream(credits, "credits_at", self.lateness), join_condition
        )
        return self._appending(
            joined_df.select(_COMPLETED_LOOKUP_SCHEMA.names), "lookups"
        )

    def result(self) -> DataFrame:
        return self._appended("lookups", _COMPLETED_LOOKUP_SCHEMA)


def _with_directors(pages: DataFrame, directors: KeyedTable) -> DataFrame:
    """Join page entries to directors. Small batches filter the directors before the shuffle."""
    id_counts = checkpoint_rows(estimate_id_frequencies(pages))
    movie_ids = broadcast_if_small(id_counts.select("id"))
    matched_directors = directors.holding(id_counts).join(movie_ids, "id", "left_semi")
    return lookup_join(
        get_landed_entries(pages),
        matched_directors,
        ["id"],
        ENTRY_KEY,
        key_counts=id_counts,
    )


def _classify_pages(pages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the key and status (``fate``) of each valid page that has not been released yet."""
    joined_df = lookup_join(
        pages.select(PAGE_KEY).distinct(), progress, ["crawl_id"], ["page"]
    )
    pending_df = joined_df.fillna({"last_page": 0}).filter(
        F.col("page") > F.col("last_page")
    )
    ranked_df = order_pages(pending_df).with_totals_before(pages_before=F.lit(1)).rows
    status = (
        F.when(F.col("page") > F.col("failed_page"), "abandoned")
        .when(
            F.col("page") == F.col("last_page") + F.col("pages_before") + 1, "released"
        )
        .otherwise("waiting")
    )
    return ranked_df.select(*PAGE_KEY, status.alias("fate"))


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates(PAGE_KEY)


def _merge_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy("crawl_id").agg(
        F.max("last_page").alias("last_page"), F.min("failed_page").alias("failed_page")
    )
