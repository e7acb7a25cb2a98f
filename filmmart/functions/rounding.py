"""Decimal rounding for reported metrics and floating-point rounding for model output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIFTEEN_DIGIT_FORMAT = "0.00000000000000E0"
# Upper bound on the relative error from rounding to 15 significant digits.
_MAX_ROUNDING_ERROR = 1e-13


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round a double half away from zero: 1.005 gives 1.01 although it is stored as 1.00499...

    The value is first rounded to 15 significant digits. This requires a slow string conversion,
    so it is only done for values close enough to a tie for the result to be affected.
    """
    scaled = value * 10**places
    nearest = F.rint(scaled)
    is_far_from_tie = (
        F.abs(scaled - nearest) < 0.5 - F.abs(scaled) * _MAX_ROUNDING_ERROR
    )
    formatted = _round_to_fifteen_digits(value)
    decimal_rounded = F.round(formatted.try_cast("decimal(38,18)"), places).cast(
        "double"
    )
    return F.when(
        is_far_from_tie, _normalize_negative_zero(nearest / 10**places)
    ).otherwise(F.coalesce(decimal_rounded, formatted.try_cast("double")))


def round_to_whole(value: Column) -> Column:
    """Round a double or decimal to a bigint using the same rule as :func:`round_half_away`."""
    return F.round(_round_to_fifteen_digits(value).try_cast("decimal(38,18)")).try_cast(
        "bigint"
    )


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round in floating point, as NumPy does: scale, take the nearest integer, scale back."""
    return _normalize_negative_zero(F.rint(value * 10**places) / 10**places)


def _round_to_fifteen_digits(value: Column) -> Column:
    """Format to 15 significant digits. Java rounds large values exactly only as integers."""
    large_int = F.when(F.abs(value) >= 1e15, value.try_cast("bigint"))
    pattern = F.lit(FIFTEEN_DIGIT_FORMAT)
    return F.coalesce(
        *(F.call_function("format_number", col, pattern) for col in (large_int, value))
    )


def _normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0 so that reports never display a negative zero."""
    return value + 0.0
