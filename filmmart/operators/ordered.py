"""Running totals and lagged values over groups that are too large for one task.

A window partitioned by a key sends all of that key's rows to one task. This module splits a key's
rows into consecutive blocks. Each block is scanned independently, and state from preceding blocks
is carried over by a second window over one summary row per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmmart.operators.lookup_join import find_hot_keys
from filmmart.session import checkpoint_rows

_BLOCK_COL = "_block"
_CARRY_COL = "_carried"
# Block id for keys that aren't split. They have no state to carry over, so they get no summary row.
_UNSPLIT_BLOCK = -(2**31)


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each value of ``keys`` and split into consecutive blocks.

    Rows that tie in the sort order must be interchangeable. No state is carried between the blocks
    of a null key.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedRows":
        """Range-partition the rows into blocks of roughly equal size, regardless of skew.

        Spark resamples the range boundaries on every execution, so a checkpoint keeps them stable.
        """
        partitioned = df.repartitionByRange(*keys, *order)
        return cls(
            checkpoint_rows(partitioned.withColumn(_BLOCK_COL, F.spark_partition_id())),
            keys,
            order,
        )

    @classmethod
    def splitting_hot_keys(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        key_counts: DataFrame | None = None,
    ) -> "OrderedRows":
        """Split only the hot keys with :meth:`by_range`, so other keys need just a plain window.

        See :func:`~filmmart.operators.lookup_join.lookup_join` for ``key_counts``.
        """
        counts = df.groupBy(key).count() if key_counts is None else key_counts
        hot_keys = [row[key] for row in find_hot_keys(counts, [key]).collect()]
        if not hot_keys:
            return cls.by_block(df, [key], order, F.lit(_UNSPLIT_BLOCK))
        is_hot = F.coalesce(F.col(key).isin(hot_keys), F.col(key).isNull())
        split_df = cls.by_range(df.filter(is_hot), [key], order).blocked
        unsplit_df = df.filter(~is_hot).withColumn(_BLOCK_COL, F.lit(_UNSPLIT_BLOCK))
        return cls(split_df.unionByName(unsplit_df), [key], order)

    @classmethod
    def by_block(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], block_id: Column
    ) -> "OrderedRows":
        """Split by ``block_id``, which must be non-decreasing in ``order``. Needs no extra pass."""
        return cls(df.withColumn(_BLOCK_COL, block_id), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal block id."""
        return self.blocked.drop(_BLOCK_COL)

    def with_totals_before(self, **amounts: Column) -> "OrderedRows":
        """Add a running total of each named amount over the key's preceding rows, or 0 if none."""
        sums = {name: F.sum(amount) for name, amount in amounts.items()}
        scanned = self._scan(sums, sums, {name: F.sum(name) for name in amounts})
        totals = {
            name: F.coalesce(name, F.lit(0))
            + F.coalesce(F.col(_CARRY_COL)[name], F.lit(0))
            for name in amounts
        }
        return replace(self, blocked=scanned.withColumns(totals).drop(_CARRY_COL))

    def with_last_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the last non-null ``value`` from the key's preceding rows, or null if none."""
        scanned = self._scan(
            within={name: F.last(value, ignorenulls=True)},
            summary={
                name: F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))
            },
            across={name: F.last(name, ignorenulls=True)},
        )
        last_value = F.coalesce(name, F.col(_CARRY_COL)[name])
        return replace(
            self, blocked=scanned.withColumn(name, last_value).drop(_CARRY_COL)
        )

    def _scan(
        self,
        within: dict[str, Column],
        summary: dict[str, Column],
        across: dict[str, Column],
    ) -> DataFrame:
        """Apply ``within`` to preceding rows in a block and ``across`` to prior block summaries."""
        block_keys = [*self.keys, _BLOCK_COL]
        row_window = _preceding_window(block_keys, self.order)
        block_window = _preceding_window(self.keys, [_BLOCK_COL])

        carry = F.struct(
            [expr.over(block_window).alias(name) for name, expr in across.items()]
        )
        has_preceding_block = F.count("*").over(block_window) > 0
        carry_df = (
            self.blocked.filter(F.col(_BLOCK_COL) != _UNSPLIT_BLOCK)
            .groupBy(block_keys)
            .agg(*(expr.alias(name) for name, expr in summary.items()))
            .select(*block_keys, F.when(has_preceding_block, carry).alias(_CARRY_COL))
            .filter(F.col(_CARRY_COL).isNotNull())
        )
        window_cols = {name: expr.over(row_window) for name, expr in within.items()}
        return self.blocked.withColumns(window_cols).join(carry_df, block_keys, "left")


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
