"""Incrementally maintained dashboard aggregates.

When a movie is updated, the old row's measures are retracted from its groups and the new row's
are added. Each batch is therefore joined only with the stored rows for its own movies, and
nothing else is re-aggregated.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from filmmart.functions.measures import positive_or_zero
from filmmart.functions.rounding import round_half_away
from filmmart.functions.statistics import ReversibleMean, rollup_sums
from filmmart.operators.broadcasts import broadcast_if_small
from filmmart.operators.dedup import DedupStrategy
from filmmart.operators.genres import MatchMode, explode_genres
from filmmart.plans.dashboard import FIRST_TREND_YEAR
from filmmart.plans.star_schema import RECENCY_COLUMNS, clean_movies
from filmmart.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    select_schema,
    struct_of,
)
from filmmart.session import cached
from filmmart.sources.batch_tables import KeyedTable
from filmmart.sources.files import write_csv
from filmmart.sources.tables import from_records
from filmmart.streaming.job import StreamJob

_RATING_COLUMNS = ["ingest_seq", "id", "vote_average", "popularity"]
_RATED_MOVIE_FIELDS = {"movie_id": BIGINT, "vote_average": DOUBLE, "popularity": DOUBLE}
_MEANS = {
    "avg_rating": ReversibleMean("vote_average"),
    "avg_popularity": ReversibleMean("popularity"),
}
_MAGNITUDES = [mean.magnitude for mean in _MEANS.values()]


class MovieTotals:
    """Per-group aggregates over the latest row of each movie, updated incrementally per batch.

    ``contributions`` maps movie rows to their ``group`` and their measures, weighted by ``sign``.
    The latest row of a movie is the one that sorts last by ``order``. The ``totals`` table holds
    each group's count, rounded means and ``output_sums``, the exact partial aggregates
    (``cells``) they are computed from, and the id of the last batch that updated the group.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        order: Sequence[str],
        group: str,
        contributions: Callable[[DataFrame], DataFrame],
        output_sums: Sequence[str] = (),
    ) -> None:
        self.order = order
        self.group = group
        self.contributions = contributions
        self.shown_sums = output_sums
        self.movies = KeyedTable(
            spark, f"{folder}/movies", schema, "movie_id", self._newest
        )
        empty_df = from_records(spark, [], schema).withColumn("sign", F.lit(1))
        self.amounts = contributions(empty_df).drop(group, *_MAGNITUDES).columns
        totals_schema = self._corrections(empty_df, 0).schema.toNullable()
        self.totals = KeyedTable(
            spark, f"{folder}/totals", totals_schema, group, self._merged, buckets=1
        )

    def figures(self) -> DataFrame:
        """Return the non-empty groups. Genres and years are few enough to sort in one partition."""
        non_empty_groups = (
            self.totals.read().filter(F.col("movie_count") > 0).coalesce(1)
        )
        return non_empty_groups.drop("cells", "changed_in_batch")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of movie rows, writing deltas only for the affected groups."""
        if self.totals.has(batch_id):
            return
        with cached(self._newest(batch_df.to(self.movies.schema))) as updates_df:
            self.movies.add(updates_df, batch_id)
            previous_df = self.movies.holding(updates_df, before=batch_id)
            movie_ids = broadcast_if_small(updates_df.select("movie_id"))
            existing_df = self._newest(
                previous_df.join(movie_ids, "movie_id", "left_semi")
            )
            changes_df = self._signed_changes(existing_df, updates_df)
            self.totals.add(self._corrections(changes_df, batch_id), batch_id)

    def _signed_changes(
        self, existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Return a changelog: new or newer rows with ``sign`` 1 and the rows they replace with -1."""
        new_df, old_df = (
            df.select("movie_id", F.struct("*", F.lit(sign).alias("sign")).alias(name))
            for df, name, sign in ((updates_df, "new", 1), (existing_df, "old", -1))
        )
        new_sort_key, old_sort_key = (
            F.struct([f"{side}.{name}" for name in self.order])
            for side in ("new", "old")
        )
        return (
            new_df.join(old_df, "movie_id", "left")
            .filter(F.col("old").isNull() | (new_sort_key > old_sort_key))
            .select(F.inline(F.array_compact(F.array("new", "old"))))
        )

    def _corrections(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        deltas = self.contributions(changes_df)
        return self._summed(deltas.withColumn("changed_in_batch", F.lit(batch_id)))

    def _newest(self, df: DataFrame) -> DataFrame:
        return DedupStrategy(self.order, last=True).per_key(df, ["movie_id"])

    def _merged(self, totals: DataFrame) -> DataFrame:
        repartitioned = totals.repartition(1)
        return self._summed(
            repartitioned.select(self.group, "changed_in_batch", F.inline("cells"))
        )

    def _summed(self, measures: DataFrame) -> DataFrame:
        last_batch_id = F.max("changed_in_batch").alias("changed_in_batch")
        partial_aggregates = measures.groupBy(self.group, *_MAGNITUDES).agg(
            *rollup_sums(self.amounts), last_batch_id
        )
        return partial_aggregates.groupBy(self.group).agg(
            *rollup_sums(["movie_count"]),
            *_rounded_means(),
            *rollup_sums(self.shown_sums),
            F.collect_list(F.struct(*_MAGNITUDES, *self.amounts)).alias("cells"),
            last_batch_id,
        )


class LiveGenresJob(StreamJob):
    """Maintain the dashboard's genre dataset, rewriting the ``genres`` CSV after every batch."""

    inputs = {
        "raw_movies": select_schema(
            "raw_movies", *_RATING_COLUMNS, "genre_ids", "fetched_at"
        )
    }

    def __init__(self, spark: SparkSession, folder: str, genres: DataFrame) -> None:
        super().__init__(spark, folder)
        self.genres = genres
        schema = struct_of(
            **_RATED_MOVIE_FIELDS,
            genre_ids=TEXT,
            fetched_at=TIMESTAMP,
            ingest_seq=BIGINT,
        )
        self.state = MovieTotals(
            spark, folder, schema, RECENCY_COLUMNS, "genre_name", self._contributions
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        movies = clean_movies(raw_df).select(self.state.movies.schema.names)
        return movies.writeStream.foreachBatch(self.take)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of cleaned rows and refresh the dataset."""
        self.state.take(batch_df, batch_id)
        write_csv(self.result(), self.folder, "genres")

    def result(self) -> DataFrame:
        return self.state.figures().orderBy(F.desc("movie_count"), "genre_name")

    def _contributions(self, movies: DataFrame) -> DataFrame:
        movie_genres = explode_genres(movies, self.genres, MatchMode.SUBSTRING)
        return movie_genres.select("genre_name", *_signed_amounts())


class YearlyTrendsJob(StreamJob):
    """Maintain yearly trends, seeded from ``facts`` and updated with each batch of crawled rows.

    A crawled row overwrites the movie's entire record unless that has a higher ``ingest_seq``.
    """

    inputs = {
        "raw_movies": select_schema(
            "raw_movies", *_RATING_COLUMNS, "release_date", "budget", "revenue"
        )
    }

    def __init__(self, spark: SparkSession, folder: str, facts: DataFrame) -> None:
        super().__init__(spark, folder)
        self.facts = facts
        schema = struct_of(
            **_RATED_MOVIE_FIELDS,
            release_year=INT,
            budget=BIGINT,
            revenue=BIGINT,
            is_crawled=BOOLEAN,
            ingest_seq=BIGINT,
        )
        order = ["is_crawled", "ingest_seq"]
        output_sums = ["total_budget", "total_revenue"]
        self.state = MovieTotals(
            spark,
            folder,
            schema,
            order,
            "release_year",
            self._contributions,
            output_sums,
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # Seed the state with the stored facts as batch 0. A resumed job has already applied it.
        seed_df = self.facts.withColumns(
            {"is_crawled": F.lit(False), "ingest_seq": F.lit(0)}
        )
        self.state.take(seed_df, 0)
        derived_columns = {
            "is_crawled": F.lit(True),
            "release_year": F.year("release_date"),
        }
        crawled_df = clean_movies(raw_df).withColumns(derived_columns)
        return crawled_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.state.take(batch_df, batch_id + 1)
        )

    def result(self) -> DataFrame:
        return self.state.figures().orderBy("release_year")

    @staticmethod
    def _contributions(movies: DataFrame) -> DataFrame:
        financials = {
            f"total_{name}": positive_or_zero(name) for name in ("budget", "revenue")
        }
        recent_movies = movies.filter(F.col("release_year") >= FIRST_TREND_YEAR)
        return recent_movies.select("release_year", *_signed_amounts(**financials))


def _signed_amounts(**financials: Column) -> list[Column]:
    sign = F.col("sign")
    measures = {"movie_count": F.lit(1), **financials}
    mean_columns = [column for mean in _MEANS.values() for column in mean.cell(sign)]
    return [
        *((measure * sign).alias(name) for name, measure in measures.items()),
        *mean_columns,
    ]


@cache
def _rounded_means() -> list[Column]:
    return [
        round_half_away(mean.of_cells()).alias(name) for name, mean in _MEANS.items()
    ]
