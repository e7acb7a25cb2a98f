"""Budget and rating bands shared by reports, filters and the rating model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
ALL = "All"

# Band label -> exclusive upper bound; the top band is unbounded.
BUDGET_BANDS = {
    "Low": 10_000_000,
    "Medium": 50_000_000,
    "High": 150_000_000,
    "Blockbuster": None,
}
RATING_BANDS = {"Poor": 5, "Average": 7, "Good": 8, "Excellent": None}


def budget_category(budget: Column) -> Column:
    """Return the budget band. Zero means "not reported", so it maps to unknown, as null does."""
    return _assign_band(budget, budget.isNull() | (budget == 0), BUDGET_BANDS)


def rating_category(rating: Column) -> Column:
    """Return the rating band. Zero is a valid rating and maps to ``Poor``."""
    return _assign_band(rating, rating.isNull() | F.isnan(rating), RATING_BANDS)


def _assign_band(
    value: Column, is_unknown: Column, bands: dict[str, int | None]
) -> Column:
    label = F.when(is_unknown, UNKNOWN)
    for name, upper_bound in bands.items():
        label = (
            label.otherwise(name)
            if upper_bound is None
            else label.when(value < upper_bound, name)
        )
    return label
