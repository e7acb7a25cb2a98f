"""Deterministic deduplication by key, unlike ``dropDuplicates``, which keeps an arbitrary row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmmart.functions.statistics import rollup_sums


@dataclass(frozen=True)
class DedupStrategy:
    """Keep the first or ``last`` row by ``order``, which must be non-null and have no ties."""

    order: Sequence[str]
    last: bool = False

    @property
    def position(self) -> Column:
        """The row's sort key as a single comparable column."""
        return F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)

    def winning_position(self) -> Column:
        """Return an aggregate expression for the sort key of the row to keep in each group."""
        return F.max(self.position) if self.last else F.min(self.position)

    def per_key(
        self, rows: DataFrame, keys: Sequence[str], summing: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate by ``keys``, totalling the ``summing`` columns over all rows of each key.

        Partial aggregation reduces a hot key to one row per task before the shuffle.
        """
        agg_fn = F.max_by if self.last else F.min_by
        payload = F.struct(
            *(name for name in rows.columns if name not in [*keys, *summing])
        )
        selected_row = agg_fn(payload, self.position).alias("_picked")
        deduplicated = rows.groupBy(*keys).agg(selected_row, *rollup_sums(summing))
        return deduplicated.select(*keys, *summing, "_picked.*").select(rows.columns)


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    value_cols = (name for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(*rollup_sums(value_cols))
