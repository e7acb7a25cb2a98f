"""Crawl monitoring jobs: daily coverage and lookup failure rates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from filmmart.functions.dates import utc_day, utc_day_end
from filmmart.functions.measures import coverage_flags
from filmmart.functions.missing import all_not_null
from filmmart.operators.dedup import sum_per_key
from filmmart.plans.lookups import build_response_log, is_successful_response
from filmmart.schemas import (
    BIGINT,
    DATE,
    HTTP_THROTTLED,
    TEXT,
    TIMESTAMP,
    select_schema,
    struct_of,
)
from filmmart.sources.batch_tables import KeyedTable
from filmmart.streaming.distinct import deduplicate_stream, pre_deduplicate
from filmmart.streaming.job import StreamJob

_DAILY_COUNT_COLUMNS = [
    "row_count",
    "movie_count",
    "with_director",
    "with_money",
    "with_runtime",
]
_WINDOW_COUNT_COLUMNS = ["response_count", "failed_count", "throttled_count"]


class DailyCoverageJob(StreamJob):
    """Count rows, distinct movies and rows with each enrichment field per UTC fetch date.

    See :func:`~filmmart.streaming.distinct.deduplicate_stream` for ``lateness``.
    """

    inputs = {
        "raw_movies": select_schema(
            "raw_movies", "id", "runtime", "budget", "revenue", "director", "fetched_at"
        )
    }

    def __init__(
        self, spark: SparkSession, folder: str, lateness: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.lateness = lateness
        self.days = _create_counter_table(
            spark, f"{folder}/days", _DAILY_COUNT_COLUMNS, fetch_day=DATE
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        coverage_df = raw_df.select(
            "fetched_at",
            F.lit(1).alias("row_count"),
            *(flag.cast("int").alias(name) for name, flag in coverage_flags().items()),
        )
        day_end = utc_day_end("fetched_at").alias("fetched_at")
        events = raw_df.filter(all_not_null("id")).select(
            "id", day_end, F.lit(1).alias("movie_count")
        )
        daily_movies = deduplicate_stream(
            pre_deduplicate(events), "fetched_at", self.lateness
        )
        counts = (
            coverage_df.unionByName(daily_movies, allowMissingColumns=True)
            .select(utc_day("fetched_at").alias("fetch_day"), *_DAILY_COUNT_COLUMNS)
            .fillna(0)
        )
        return counts.writeStream.foreachBatch(partial(_write_counts, self.days))

    def result(self) -> DataFrame:
        return self.days.read()


class LookupFailuresJob(StreamJob):
    """Count total, failed and throttled responses per endpoint in sliding windows.

    Windows are one hour long and slide every 15 minutes.
    See :func:`~filmmart.streaming.distinct.deduplicate_stream` for ``lateness``.
    """

    inputs = {
        table: select_schema(table, "lookup_id", "id", "fetched_at", "http_status")
        for table in ("detail_responses", "credit_responses")
    }

    def __init__(
        self, spark: SparkSession, folder: str, lateness: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.lateness = lateness
        self.windows = _create_counter_table(
            spark,
            f"{folder}/windows",
            _WINDOW_COUNT_COLUMNS,
            endpoint=TEXT,
            window_start=TIMESTAMP,
        )

    def writer(
        self, detail_responses: DataFrame, credit_responses: DataFrame
    ) -> DataStreamWriter:
        responses = build_response_log(detail_responses, credit_responses).drop("id")
        counts = deduplicate_stream(responses, "fetched_at", self.lateness).select(
            "endpoint",
            F.window("fetched_at", "60 minutes", "15 minutes")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("response_count"),
            (~is_successful_response()).cast("int").alias("failed_count"),
            (F.col("http_status") == HTTP_THROTTLED)
            .cast("int")
            .alias("throttled_count"),
        )
        return counts.writeStream.foreachBatch(partial(_write_counts, self.windows))

    def result(self) -> DataFrame:
        failure_rate = F.col("failed_count") / F.col("response_count")
        return self.windows.read().withColumn("failure_rate", failure_rate)


def _write_counts(table: KeyedTable, counts: DataFrame, batch_id: int) -> None:
    if table.has(batch_id):
        # Already committed, but the batch must still run for Spark to save its deduplication state.
        counts.write.format("noop").mode("append").save()
    else:
        table.add(counts, batch_id)


def _create_counter_table(
    spark: SparkSession, root: str, count_columns: list[str], **keys: DataType
) -> KeyedTable:
    """Create a table that sums counts by ``keys``, the last of which is a date or timestamp.

    Time-based keys have low cardinality, so a single bucket is enough.
    """
    schema = struct_of(**keys, **dict.fromkeys(count_columns, BIGINT))
    combine = partial(sum_per_key, keys=list(keys))
    return KeyedTable(spark, root, schema, list(keys)[-1], combine, buckets=1)
