"""Tables keyed by movie, updated incrementally from the stream of crawled rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmmart.functions.categories import budget_category, rating_category
from filmmart.plans.star_schema import KEEP_LATEST, NULL_ID, clean_movies
from filmmart.schemas import (
    BIGINT,
    DOUBLE,
    TABLE_SCHEMAS,
    TIMESTAMP,
    select_schema,
    struct_of,
)
from filmmart.sources.batch_tables import AppendOnlyTable, KeyedTable
from filmmart.sources.tables import from_records
from filmmart.streaming.job import StreamJob

_MICROS_PER_HOUR = 3_600_000_000
_SESSION_SCHEMA = struct_of(
    movie_id=BIGINT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    times_seen=BIGINT,
    peak_popularity=DOUBLE,
)


class LiveFactsJob(StreamJob):
    """Maintain the latest row for each movie, with its categories and occurrence count.

    Rows with a null id are written to ``quarantine``.
    """

    inputs = {"raw_movies": TABLE_SCHEMAS["raw_movies"]}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        empty_df = from_records(spark, [], TABLE_SCHEMAS["raw_movies"])
        schema = _to_live_facts(empty_df).schema
        self.facts = KeyedTable(
            spark, f"{folder}/facts", schema, "movie_id", _get_latest_facts
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", _get_null_id_rows(empty_df).schema
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.take)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into the fact table."""
        self.quarantine.add(_get_null_id_rows(batch_df), batch_id)
        self.facts.add(_to_live_facts(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.facts.read()


class ListingSessionsJob(StreamJob):
    """Sessionize each movie's listing appearances. A gap over ``max_gap_hours`` ends a session.

    Spark's session windows are finalized at the watermark. Sessions are stored as intervals in a
    table instead, so that an arbitrarily late row can still merge two of them.
    """

    inputs = {
        "raw_movies": select_schema("raw_movies", "id", "popularity", "fetched_at")
    }

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_hours: int = 48
    ) -> None:
        super().__init__(spark, folder)
        self.longest_gap = max_gap_hours * _MICROS_PER_HOUR
        self.spells = KeyedTable(
            spark, f"{folder}/spells", _SESSION_SCHEMA, "movie_id", self._joined
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        events = clean_movies(raw_df).select(
            "movie_id",
            F.col("fetched_at").alias("first_seen"),
            F.col("fetched_at").alias("last_seen"),
            F.lit(1).alias("times_seen"),
            F.col("popularity").alias("peak_popularity"),
        )
        return events.writeStream.foreachBatch(self.spells.add)

    def result(self) -> DataFrame:
        return self.spells.read()

    def _joined(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within the maximum gap of each other.

        Sessions starting in the same gap-sized time bucket always merge, so they are pre-aggregated.
        The window function then sees only one row per movie and bucket, even for hot keys.
        """
        start = F.unix_micros("first_seen")
        end = F.unix_micros("last_seen")
        bucket_start = start - F.pmod(start, F.lit(self.longest_gap))
        bucketed = _merge_sessions_per_part(sessions.withColumn("part", bucket_start))

        window = Window.partitionBy("movie_id").orderBy("first_seen")
        max_previous_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = bucketed.withColumn(
            "after_gap", start - max_previous_end > self.longest_gap
        )
        return _merge_sessions_per_part(
            flagged.withColumn("part", F.count_if("after_gap").over(window))
        )


def _to_live_facts(raw_df: DataFrame) -> DataFrame:
    return clean_movies(raw_df).withColumns(
        {
            "budget_category": budget_category(F.col("budget")),
            "rating_category": rating_category(F.col("vote_average")),
            "times_seen": F.lit(1).cast("bigint"),
        }
    )


def _get_latest_facts(facts: DataFrame) -> DataFrame:
    return KEEP_LATEST.per_key(facts, ["movie_id"], summing=["times_seen"])


def _get_null_id_rows(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(F.col("id").isNull()).withColumn("reason", F.lit(NULL_ID))


def _merge_sessions_per_part(sessions: DataFrame) -> DataFrame:
    merged = sessions.groupBy("movie_id", "part").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("times_seen").alias("times_seen"),
        F.max("peak_popularity").alias("peak_popularity"),
    )
    return merged.drop("part")
