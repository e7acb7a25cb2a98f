"""Parse potentially malformed CSV records into typed movie rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.functions.csv_text import with_fields
from filmmart.schemas import FLAT_MOVIE_SCHEMA

_HEADER_PATTERN = r'\A(?:id|"id")(?:,|\z)'


def parse_records(records: DataFrame) -> DataFrame:
    """Drop header records and add the parsed movie fields and a ``problem`` column."""
    data_rows = records.filter(~F.col("csv_text").rlike(_HEADER_PATTERN))
    field_count = len(FLAT_MOVIE_SCHEMA)
    return with_fields(
        data_rows,
        "csv_text",
        FLAT_MOVIE_SCHEMA,
        F.lit(list(range(field_count))),
        F.lit(field_count),
    )
