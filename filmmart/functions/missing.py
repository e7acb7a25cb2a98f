"""Missing-value handling. The warehouse normalizes NaN and empty strings to null."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def replace_blanks_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null in all double and string columns."""
    return replace_nans_with_null(df).withColumns(
        {name: empty_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )
