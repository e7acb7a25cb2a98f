"""Aggregates whose results are independent of partitioning."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_MILLION = 1e6


@dataclass(frozen=True)
class Mean:
    """The mean of a double column, represented as additive partial aggregates.

    Floating-point sums depend on summation order, so a mean of exactly 6.125 could round either
    way. To avoid this, each value is split into whole millionths, which sum exactly, and a
    remainder, which is zero for typical catalogue values. Extreme values go entirely into the
    remainder so that they cannot cause precision loss in the sum of millionths.
    """

    column: str

    @property
    def part_names(self) -> list[str]:
        """The column names of the partial aggregates."""
        return [f"{self.column}_{part}" for part in ("count", "millionths", "rest")]

    @cached_property
    def parts(self) -> Mapping[str, Column]:
        """A row's contribution to each partial aggregate. Nulls contribute zero."""
        value = F.coalesce(F.col(self.column), F.lit(0.0))
        count = F.col(self.column).isNotNull().cast("bigint")
        millionths = F.when(
            F.abs(value) < _MILLION, F.rint(value * _MILLION)
        ).otherwise(0.0)
        return dict(
            zip(self.part_names, [count, millionths, value - millionths / _MILLION])
        )

    def of_rows(self) -> Column:
        """Return the mean aggregated over rows, or null if there are no non-null values."""
        return self._combine(*(F.sum(part) for part in self.parts.values()))

    def of_parts(self, over: WindowSpec | None = None) -> Column:
        """Compute the mean from the partial aggregates of one row or of a window of rows."""
        if over is None:
            return self._combine(*map(F.col, self.part_names))
        window_sums = (F.sum(name).over(over) for name in self.part_names)
        return self._combine(*window_sums)

    @staticmethod
    def _combine(count: Column, millionths: Column, remainder: Column) -> Column:
        return F.try_divide(millionths / _MILLION + remainder, count)


@dataclass(frozen=True)
class ReversibleMean:
    """The mean of a double column, with support for exact retraction of values.

    Values are bucketed by ``magnitude``, the power of a million used to scale them, and summed
    exactly as decimals per bucket. This avoids overflow and precision loss across magnitudes.
    """

    column: str

    @property
    def magnitude(self) -> str:
        """The name of the bucket key column."""
        return f"{self.column}_magnitude"

    def cell(self, sign: Column) -> list[Column]:
        """Return a row's magnitude bucket and its count and sum deltas; ``sign`` -1 retracts it."""
        value = F.coalesce(F.col(self.column), F.lit(0.0))
        magnitude = F.floor(F.log10(F.greatest(F.abs(value), F.lit(1.0))) / 6)
        scaled = (sign * value / F.pow(_MILLION, magnitude)).cast("decimal(38,18)")
        return [
            magnitude.alias(self.magnitude),
            (sign * F.col(self.column).isNotNull().cast("int")).alias(
                f"{self.column}_count"
            ),
            scaled.alias(f"{self.column}_sum"),
        ]

    def of_cells(self) -> Column:
        """Return the mean aggregated over bucket totals, or null if there are no values."""
        bucket_sum = F.col(f"{self.column}_sum").cast("double") * F.pow(
            _MILLION, self.magnitude
        )
        return F.try_divide(F.sum(bucket_sum), F.sum(f"{self.column}_count"))


def sum_aggregates(measures: Mapping[str, Column]) -> list[Column]:
    """Return a sum aggregate for each measure, aliased to its name."""
    return [F.sum(measure).alias(name) for name, measure in measures.items()]


def rollup_sums(col_names: Iterable[str]) -> list[Column]:
    """Sum pre-aggregated columns to roll them up to a coarser grain."""
    return [F.sum(name).alias(name) for name in col_names]


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values. A variance check would be inexact."""
    return F.min(value) < F.max(value)


def correlation(left: Column | str, right: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    stddev_product = F.stddev_pop(left) * F.stddev_pop(right)
    return F.when(
        has_multiple_values(left) & has_multiple_values(right),
        F.try_divide(F.covar_pop(left, right), stddev_product),
    )
