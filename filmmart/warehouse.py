"""Read access to the star schema for reports, exports and models."""

from collections.abc import Callable, Collection
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmmart.functions.genre_codes import code_items
from filmmart.functions.missing import replace_nans_with_null
from filmmart.plans.star_schema import RECENCY_COLUMNS, to_dim_date, to_facts
from filmmart.schemas import select_schema
from filmmart.session import new_work_folder
from filmmart.sources.database import Database
from filmmart.sources.files import store
from filmmart.sources.folders import exists
from filmmart.sources.snapshots import SnapshotStore
from filmmart.sources.tables import read_table, get_table_path

# Primary key of each table, with dimensions listed first.
PRIMARY_KEYS = {
    "dim_genre": "genre_id",
    "dim_date": "date_id",
    "fact_movies": "movie_id",
}


class Warehouse:
    """A snapshot of ``fact_movies``, ``dim_date`` and ``dim_genre``, each loaded lazily."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._stored = cache(load_table)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the latest warehouse snapshot published at ``location``.

        ``location`` can also be a folder with the input tables ``movies``, ``release_dates`` and
        ``genres``, in which case derived columns are added on read, or the ``jdbc:`` URL of a
        database to which the warehouse was published.
        """
        if location.startswith("jdbc:"):
            return cls.from_database(Database.from_environment(spark, location))
        snapshot = SnapshotStore(spark, location).current()
        if snapshot is not None:
            return cls(lambda name: spark.read.parquet(f"{snapshot}/{name}"))
        if not exists(spark, get_table_path(location, "movies")):
            raise FileNotFoundError(f"there is no warehouse at {location}")
        return cls(partial(_build_from_input_tables, spark, location))

    @classmethod
    def from_database(cls, database: Database) -> "Warehouse":
        """Load from a database, materializing each table eagerly to avoid repeated queries."""
        folder = new_work_folder(database.spark, "database")
        table_keys = PRIMARY_KEYS.items()
        return cls.of(
            **{
                name: store(database.table(name, key), folder, name)
                for name, key in table_keys
            }
        )

    @classmethod
    def of(
        cls, fact_movies: DataFrame, dim_date: DataFrame, dim_genre: DataFrame
    ) -> "Warehouse":
        """Create a warehouse from existing DataFrames."""
        tables = {
            "fact_movies": fact_movies,
            "dim_date": dim_date,
            "dim_genre": dim_genre,
        }
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        """Return the named table without its recency columns."""
        return self._stored(name).drop(*RECENCY_COLUMNS)

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.facts.sparkSession

    @property
    def facts(self) -> DataFrame:
        """``fact_movies``: one row per movie."""
        return self.table("fact_movies")

    @property
    def facts_with_recency(self) -> DataFrame:
        """The fact table with each source row's ``fetched_at`` and ``ingest_seq``, null if unknown."""
        facts = self._stored("fact_movies")
        missing = (
            f
            for f in select_schema("raw_movies", *RECENCY_COLUMNS)
            if f.name not in facts.columns
        )
        return facts.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing}
        )

    @property
    def dates(self) -> DataFrame:
        """``dim_date``: one row per observed release date."""
        return self.table("dim_date")

    @property
    def genres(self) -> DataFrame:
        """``dim_genre``: one row per genre."""
        return self.table("dim_genre")

    def facts_with_decade(self, how: str = "inner") -> DataFrame:
        """Join the facts to ``dim_date`` to add ``decade``. A ``left`` join keeps undated movies."""
        return self.facts.join(self.dates.select("date_id", "decade"), "date_id", how)

    def sliced(
        self, condition: Column | str | None = None, any_genres: Collection[int] = ()
    ) -> "Warehouse":
        """Return a warehouse with a filtered fact table, so that any report can be cross-filtered."""

        def load_table(name: str) -> DataFrame:
            df = self._stored(name)
            if name == "fact_movies" and condition is not None:
                df = df.filter(condition)
            if name == "fact_movies" and any_genres:
                genre_codes = F.lit([str(code) for code in any_genres])
                df = df.filter(F.arrays_overlap(code_items("genre_ids"), genre_codes))
            return df

        return Warehouse(load_table)


def _build_from_input_tables(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name == "fact_movies":
        return to_facts(replace_nans_with_null(read_table(spark, folder, "movies")))
    if name == "dim_date":
        return to_dim_date(read_table(spark, folder, "release_dates"))
    if name == "dim_genre":
        return read_table(spark, folder, "genres")
    raise KeyError(name)
