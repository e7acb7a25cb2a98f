"""Ad hoc SQL over the star schema: run whole scripts or export single queries as CSV."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from filmmart.functions.rounding import FIFTEEN_DIGIT_FORMAT
from filmmart.session import run_concurrently
from filmmart.sources.files import Dataset, write_csv, write_parquet
from filmmart.sources.tables import from_records
from filmmart.warehouse import PRIMARY_KEYS, Warehouse

# Semicolons inside comments and quoted text do not terminate a statement.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_NAME_COMMENT = re.compile(r"^\s*--\s*name:\s*(\w+)\s*$", re.MULTILINE)

# Spark equivalents of PostgreSQL types that Spark lacks or interprets as a narrower type.
_POSTGRES_CASTS = {"text": "string", "float": "double", "numeric": "decimal(38, 14)"}
_POSTGRES_TOKEN = re.compile(
    rf"{_COMMENT}|{_QUOTED}"
    rf"|::\s*(?P<cast>{'|'.join(_POSTGRES_CASTS)})\b(?!\s*\()"
    r"|\b(?P<descending>desc)\b(?!\s+nulls\b)",
    re.DOTALL | re.IGNORECASE,
)

_ROUND_HALF_AWAY = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION round_half_away(value DOUBLE, places INT) RETURNS DOUBLE
    RETURN round(
        try_cast(format_number(value * pow(10, places), '{FIFTEEN_DIGIT_FORMAT}') AS DECIMAL(38, 16))
    ) / pow(10, places)
"""


@dataclass(frozen=True)
class Statement:
    """A single query from a script and the name of its output dataset."""

    name: str
    sql: str


def read_script(spark: SparkSession, path: str | None = None) -> str:
    """Read the script at ``path``, defaulting to the standard analysis script."""
    if path is None:
        return files(__package__).joinpath("standard_analysis.sql").read_text("utf-8")
    script = spark.read.text(path, wholetext=True).first()
    return script.value if script else ""


def from_postgres(sql: str) -> str:
    """Translate PostgreSQL's ``::text``, ``::float``, ``::numeric`` and ``DESC`` to Spark SQL.

    Spark accepts ``x::numeric`` but drops all decimal places, and it sorts nulls last in descending
    order. Other dialect differences, such as integer division, are left to the query author.
    """

    def translate_token(token: re.Match) -> str:
        if token["cast"]:
            return f"::{_POSTGRES_CASTS[token['cast'].lower()]}"
        return f"{token[0]} NULLS FIRST" if token["descending"] else token[0]

    return _POSTGRES_TOKEN.sub(translate_token, sql)


def split_script(script: str) -> list[Statement]:
    """Split a script on semicolons. A ``-- name: x`` comment line names the query below it."""
    sql_texts = [
        sql.strip()
        for sql in _STATEMENT.findall(script)
        if re.sub(_COMMENT, "", sql, flags=re.DOTALL).strip()
    ]
    statements = [
        Statement(
            match[1] if (match := _NAME_COMMENT.search(sql)) else f"statement_{index}",
            sql,
        )
        for index, sql in enumerate(sql_texts, start=1)
    ]
    for name, count in Counter(statement.name for statement in statements).items():
        if count > 1:
            raise ValueError(f"{count} statements are named {name}")
    return statements


def query(warehouse: Warehouse, sql: str) -> DataFrame:
    """Return the result of a single query over ``fact_movies``, ``dim_date`` and ``dim_genre``.

    Queries can call ``round_half_away(value, places)`` to round as the standard reports do.
    """
    statements = split_script(sql)
    if len(statements) != 1:
        raise ValueError(f"expected one query, but found {len(statements)}")
    return _analyse_statement(warehouse, statements[0])


def run_script(warehouse: Warehouse, script: str, output_dir: str) -> DataFrame:
    """Write each statement's result as a named Parquet dataset and return the row counts.

    All statements are analysed before any runs, so a typo fails fast without using cluster time.
    """
    spark = warehouse.spark
    statements = split_script(script)
    results = {
        statement.name: _analyse_statement(warehouse, statement)
        for statement in statements
    }
    writes = (
        partial(write_parquet, df, output_dir, name) for name, df in results.items()
    )
    summary_rows = [
        (index, dataset.name, dataset.row_count)
        for index, dataset in enumerate(run_concurrently(spark, writes), start=1)
    ]
    return from_records(
        spark, summary_rows, "statement_no int, report_name string, row_count bigint"
    )


def export_result(df: DataFrame, output_dir: str, name: str = "result") -> Dataset:
    """Save a query result as CSV, serializing arrays, maps and structs to JSON strings."""
    nested_types = (ArrayType, MapType, StructType)
    nested_cols = [
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    ]
    json_cols = {name: F.to_json(df[name]) for name in nested_cols}
    return write_csv(df.withColumns(json_cols), output_dir, name)


def _analyse_statement(warehouse: Warehouse, statement: Statement) -> DataFrame:
    """Build the statement's DataFrame, binding tables as CTEs rather than session-wide views.

    Only a query parses inside parentheses, so an accidental DROP or INSERT is rejected, not run.
    """
    tables = {name: warehouse.table(name) for name in PRIMARY_KEYS}
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
    escaped_sql = statement.sql.replace("{", "{{").replace("}", "}}")
    warehouse.spark.sql(_ROUND_HALF_AWAY)
    return warehouse.spark.sql(f"WITH {ctes} ({escaped_sql}\n)", **tables)
