"""Parallel reads and writes to a relational database over JDBC."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from filmmart.session import is_local_mode, get_java_class
from filmmart.sources.tables import from_records

log = logging.getLogger(__name__)

_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_environment(
        cls, spark: SparkSession, url: str | None = None
    ) -> "Database | None":
        """Return the database at ``url`` (default ``FILMMART_JDBC_URL``), or None if neither is set.

        Credentials come from ``FILMMART_JDBC_USER`` and ``FILMMART_JDBC_PASSWORD``.
        """
        url = url or os.environ.get("FILMMART_JDBC_URL")
        credentials = os.environ.get("FILMMART_JDBC_USER"), os.environ.get(
            "FILMMART_JDBC_PASSWORD"
        )
        return cls(spark, url, *credentials) if url else None

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialects = get_java_class(self.spark, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def drop(self, table: str) -> None:
        """Drop the table if it exists."""
        with self._statement() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                return
            statement.execute(f"DROP TABLE {table}")

    def create(
        self,
        table: str,
        schema: StructType,
        key: str,
        lengths: Mapping[str, int] | None = None,
    ) -> None:
        """Create an empty table with the given primary ``key`` and VARCHAR ``lengths``."""
        columns = [
            StructField(c.name, c.dataType, nullable=c.name != key) for c in schema
        ]
        writer = from_records(self.spark, [], StructType(columns)).write
        if column_types := [
            f"{n} VARCHAR({lengths[n]})" for n in schema.names if n in (lengths or ())
        ]:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, table, properties=self._properties())
        with self._statement() as statement:
            statement.execute(
                f"ALTER TABLE {table} ADD PRIMARY KEY ({self.quoted(key)})"
            )

    def add_foreign_key(self, table: str, column: str, parent: str) -> None:
        """Add a foreign key constraint from ``column`` to the primary key of table ``parent``."""
        with self._statement() as statement:
            statement.execute(
                f"ALTER TABLE {table} ADD FOREIGN KEY ({self.quoted(column)}) REFERENCES {parent}"
            )

    def append(self, df: DataFrame, table: str, key: str) -> int:
        """Append ``df``, matching columns by name, and return the table's new row count.

        A task that is lost after committing gets retried and fails with a duplicate key error.
        The load is then retried with only the missing rows.
        """
        pending_df = df
        for attempts_left in reversed(range(_MAX_LOAD_ATTEMPTS)):
            try:
                partitioned_df = pending_df.repartitionByRange(
                    self.connections, key
                ).sortWithinPartitions(key)
                partitioned_df.write.jdbc(self.url, table, "append", self._properties())
                break
            except Py4JJavaError:
                if not attempts_left:
                    raise
                log.warning(
                    "loading %s was interrupted; going on with the absent rows", table
                )
                existing_df = self.query(
                    f"SELECT {self.quoted(key)} FROM {table}", df.select(key)
                )
                pending_df = df.join(existing_df, key, "left_anti")
        return self.row_count(table)

    def row_count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        with self._statement() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def query(self, sql: str, split_like: DataFrame | None = None) -> DataFrame:
        """Push a query down to the database and return its result.

        ``split_like`` holds one integer column of the result. Its quantiles partition the read into
        one key range per connection, so that gaps in the keys don't cause partition skew.
        """
        predicates = None if split_like is None else self._key_ranges(split_like)
        return self.spark.read.jdbc(
            self.url,
            f"({sql}) answer",
            predicates=predicates,
            properties=self._properties(),
        )

    def table(self, name: str, key: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned by its integer ``key``."""
        column = self.quoted(key)
        with self._statement() as statement:
            result = statement.executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {name}"
            )
            result.next()
            bounds = result.getLong(1), result.getLong(2)
        fixed_stride_df = self.spark.read.jdbc(
            self.url,
            name,
            key,
            *bounds,
            self.connections,
            properties=self._properties(),
        )
        return self.query(
            f"SELECT * FROM {name}", split_like=fixed_stride_df.select(key)
        )

    def _key_ranges(self, keys: DataFrame) -> list[str] | None:
        (name,) = keys.columns
        probabilities = [i / self.connections for i in range(1, self.connections)]
        bounds = sorted(
            {int(bound) for bound in keys.approxQuantile(name, probabilities, 0.01)}
        )
        if not bounds:
            return None
        key = self.quoted(name)
        inner_ranges = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} >= {bounds[-1]}",
        ]

    def _properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        auth_properties = {
            name: value for name, value in credentials.items() if value is not None
        }
        return {"batchsize": "10000", "fetchsize": "10000", **auth_properties}

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        manager = get_java_class(self.spark, "java.sql.DriverManager")
        with closing(
            manager.getConnection(self.url, self.user, self.password)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database. Derby ships with Spark and opens no port.

    The database exists only in the driver JVM, so it requires local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors can't see an embedded database; set FILMMART_JDBC_URL"
        )
    system = get_java_class(spark, "java.lang.System")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:filmmart_{uuid.uuid4().hex}"
    manager = get_java_class(spark, "java.sql.DriverManager")
    manager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        # Derby signals a successful drop by raising a connection error.
        with suppress(Py4JJavaError):
            manager.getConnection(f"{url};drop=true")
