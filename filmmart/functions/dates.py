"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmmart.functions.categories import UNKNOWN

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null for anything else."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def decade_of(date: Column | str) -> Column:
    """Return the decade label, such as ``1990s``, or null for a null date."""
    year = F.year(date)
    return F.concat((year - F.pmod(year, F.lit(10))).cast("string"), F.lit("s"))


def decade_or_unknown(date: Column | str) -> Column:
    """Return the decade label, or ``Unknown`` for a null date."""
    return F.coalesce(decade_of(date), F.lit(UNKNOWN))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_day_end(timestamp: Column | str) -> Column:
    """Return the last microsecond of a timestamp's UTC day."""
    next_day = F.unix_date(utc_day(timestamp)).cast("bigint") + 1
    return F.timestamp_micros(next_day * _SECONDS_PER_DAY * 1_000_000 - 1)
