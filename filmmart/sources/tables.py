"""Readers for the input tables, which always apply the declared schemas."""

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmmart.functions.csv_text import from_text
from filmmart.functions.missing import all_not_null
from filmmart.schemas import (
    BIGINT,
    FLAT_MOVIE_SCHEMA,
    HTTP_OK,
    STANDARD_GENRES,
    TABLE_SCHEMAS,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from filmmart.session import new_work_folder
from filmmart.sources.files import write_parquet
from filmmart.sources.folders import exists
from filmmart.sources.records import POSITION_COLUMNS, csv_records, read_json_records

log = logging.getLogger(__name__)

# Request metadata that the crawler adds to every landed response.
_ENVELOPE_COLUMNS = {
    "listing_pages": ["crawl_id", "page", "http_status"],
    "detail_responses": ["lookup_id", "id", "http_status"],
    "credit_responses": ["lookup_id", "id", "http_status"],
}
LAKE_ORDER = ["crawl_id", "page", "slot"]
# Optional ingestion metadata on flat movie rows.
_ARRIVAL_SCHEMA = struct_of(
    ingest_seq=BIGINT, fetched_at=TIMESTAMP, **dict.fromkeys(LAKE_ORDER, BIGINT)
)


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``, either a Parquet file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table from ``folder`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(get_table_path(folder, name))


def read_landed(
    spark: SparkSession, folder: str, name: str, quarantine: str | None = None
) -> DataFrame:
    """Read landed responses from ``<name>.parquet``, falling back to ``<name>.json``.

    Malformed JSON and records missing request metadata are written with their file names to
    ``<quarantine>/<name>``, by default in the shared folder. A corrupt page whose key can be
    recovered is also returned with a null movie list, so that its crawl stops at that page.
    """
    if exists(spark, get_table_path(folder, name)) or not exists(
        spark, f"{folder}/{name}.json"
    ):
        return read_table(spark, folder, name)
    parsed = F.when(
        F.col("problem").isNull(), F.from_json("record", TABLE_SCHEMAS[name])
    )
    records = read_json_records(spark, f"{folder}/{name}.json").select(
        "*", F.inline(F.array(parsed))
    )
    is_valid = all_not_null(*_ENVELOPE_COLUMNS[name])
    rejected_df = records.where(~is_valid).fillna({"problem": "no_request"})
    quarantined = write_parquet(
        rejected_df.select("file_name", "record", F.col("problem").alias("reason")),
        quarantine or new_work_folder(spark, "quarantine"),
        name,
    )
    valid_df = records.where(is_valid).select(TABLE_SCHEMAS[name].names)
    if quarantined.row_count:
        log.warning(
            "%d unreadable records are in %s", quarantined.row_count, quarantined.path
        )
    if quarantined.row_count and name == "listing_pages":
        recovered_pages = _recover_corrupt_pages(spark.read.parquet(quarantined.path))
        missing_pages = recovered_pages.join(
            valid_df, ["crawl_id", "page"], "left_anti"
        )
        return valid_df.unionByName(missing_pages, allowMissingColumns=True)
    return valid_df


def _recover_corrupt_pages(corrupt_df: DataFrame) -> DataFrame:
    envelope_columns = [
        F.regexp_extract("record", rf'"{name}"\s*:\s*(-?\d+)\s*[,}}]', 1)
        .try_cast(TABLE_SCHEMAS["listing_pages"][name].dataType)
        .alias(name)
        for name in _ENVELOPE_COLUMNS["listing_pages"]
    ]
    pages = (
        corrupt_df.select(envelope_columns).fillna({"http_status": HTTP_OK}).dropna()
    )
    return pages.groupBy("crawl_id", "page").agg(
        F.max("http_status").alias("http_status")
    )


def read_genres(spark: SparkSession, folder: str | None) -> DataFrame:
    """Read the genre table from ``folder``, or return the standard genres if it is ``None``."""
    if folder is None:
        return from_records(spark, STANDARD_GENRES.items(), TABLE_SCHEMAS["genres"])
    if not exists(spark, get_table_path(folder, "genres")):
        raise FileNotFoundError(f"there is no genre table in {folder}")
    return read_table(spark, folder, "genres")


def read_flat_movies(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> tuple[DataFrame, DataFrame | None]:
    """Return flat movie rows with a sortable ``ingest_seq``, and any malformed CSV records.

    Columns are matched by name. Ingestion order comes from the input's ``ingest_seq`` if present,
    then from the crawl, page and slot of lake rows, and otherwise from file name and row position.
    """
    if file_format == "csv":
        records = csv_records(spark, path, FLAT_MOVIE_SCHEMA, optional=_ARRIVAL_SCHEMA)
        df, position_columns = records.where("problem IS NULL"), POSITION_COLUMNS
        malformed_df = records.selectExpr(
            "file_name", "record", "problem AS reason"
        ).dropna()
    elif file_format == "parquet":
        df, malformed_df = _cast_to_schema(spark.read.parquet(path)), None
        position_columns = ["_metadata.file_path", "_metadata.row_index"]
    else:
        raise ValueError(f"flat movies come as csv or parquet, not {file_format}")

    if "ingest_seq" in df.columns:
        return (
            df.select(
                [n for n in TABLE_SCHEMAS["raw_movies"].names if n in df.columns]
            ),
            malformed_df,
        )
    order_columns = (
        LAKE_ORDER if set(LAKE_ORDER) <= set(df.columns) else position_columns
    )
    return (
        df.select(
            F.struct(*order_columns).alias("ingest_seq"), *FLAT_MOVIE_SCHEMA.names
        ),
        malformed_df,
    )


def _cast_to_schema(df: DataFrame) -> DataFrame:
    """Cast flat movie columns to their declared types. Values that fail to cast become null."""
    if missing_columns := [
        name for name in FLAT_MOVIE_SCHEMA.names if name not in df.columns
    ]:
        raise ValueError(f"the input lacks the columns {', '.join(missing_columns)}")
    target_types = {
        field.name: field.dataType for field in [*FLAT_MOVIE_SCHEMA, *_ARRIVAL_SCHEMA]
    }
    return df.withColumns(
        {
            name: (
                from_text(F.col(name), dtype)
                if source_type == TEXT
                else F.col(name).try_cast(dtype)
            )
            for name, dtype in target_types.items()
            if name in df.columns and (source_type := df.schema[name].dataType) != dtype
        }
    )


def from_records(
    spark: SparkSession, records: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
