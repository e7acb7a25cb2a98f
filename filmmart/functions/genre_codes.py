"""Conversions between genre code arrays and comma-separated strings such as ``28,12``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_codes(codes: Column) -> Column:
    """Join non-null codes with commas, in order. A null or empty array gives an empty string."""
    return F.concat_ws(",", codes.cast("array<string>"))


def code_items(text: Column | str, code_pattern: str = "-?[0-9]+") -> Column:
    """Extract the distinct valid codes from a comma-separated string, in first-seen order.

    Spaces around an item are ignored. Codes remain strings so that ``028`` does not match 28.
    """
    item_pattern = rf"(?:\A|,) *+({code_pattern}) *+(?=,|\z)"
    return F.array_distinct(F.regexp_extract_all(text, F.lit(item_pattern), 1))


def code_fragments(text: Column | str) -> Column:
    """Return all distinct substrings that could be a code: ``128`` yields 12, 28 and others."""
    suffixes = F.regexp_extract_all(text, F.lit("(?=(-?[0-9]{1,19}))"), 1)

    def get_prefixes(suffix: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(suffix)), lambda n: F.left(suffix, n)
        )

    return F.array_distinct(F.flatten(F.transform(suffixes, get_prefixes)))
