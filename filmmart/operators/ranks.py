"""Exact ranks and quantiles without collecting a group's values in a single task.

Spark's built-in ``percentile`` holds every distinct value of a group in one aggregation buffer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmmart.operators.ordered import OrderedRows
from filmmart.session import checkpoint_rows

# Each histogram bucket spans a factor of about 1.004, so 11,200 buckets cover the bigint range.
_BUCKETS_PER_LOG_UNIT = 256


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their ``count`` and 0-based rank, ``rows_below``."""
    counts = df.groupBy(*keys, value_col).count()
    ordered = OrderedRows.by_range(counts, keys, [value_col])
    return ordered.with_totals_before(rows_below=F.col("count")).rows


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return the values at given sorted positions in each group, without sorting the group.

    ``positions_fn`` maps a group's size to the 0-based target positions. The result has the keys,
    ``size``, and the array ``found`` with one value per position. A histogram locates the bucket
    containing each position, and only the values in those buckets are ranked.

    Values must be positive. The target buckets are broadcast, so the keys must have low
    cardinality, such as decades.
    """
    bucket_keys = [*keys, "_cell"]
    bucketed = df.select(
        *keys,
        value_col,
        F.floor(F.log(value_col) * _BUCKETS_PER_LOG_UNIT).alias("_cell")
    )
    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(bucket_keys)
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(group_window),
                "_start": F.sum("count").over(group_window.orderBy("_cell"))
                - F.col("count"),
            }
        )
    )
    positions = F.posexplode(F.array(*positions_fn(F.col("size")))).alias(
        "_slot", "_place"
    )
    target_buckets = checkpoint_rows(
        histogram.select("*", positions)
        .withColumn("_offset", F.col("_place") - F.col("_start"))
        .filter(F.col("_offset").between(0, F.col("count") - 1))
        .select(*bucket_keys, "size", "_slot", "_offset")
    )

    candidates = bucketed.join(F.broadcast(target_buckets), bucket_keys, "left_semi")
    sorted_by_slot = F.sort_array(F.collect_list(F.struct("_slot", value_col)))
    return (
        rank_values(candidates, bucket_keys, value_col)
        .join(F.broadcast(target_buckets), bucket_keys)
        .filter((F.col("_offset") - F.col("rows_below")).between(0, F.col("count") - 1))
        .groupBy(*keys, "size")
        .agg(sorted_by_slot[value_col].alias("found"))
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
    scale: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Compute the named quantiles of ``scale(value_col)`` per group, with linear interpolation.

    ``scale`` must be monotonically increasing, such as a logarithm. See
    :func:`compute_order_statistics` for the other requirements.
    """

    def get_adjacent_positions(size: Column) -> list[Column]:
        positions = [(size - 1) * probability for probability in probabilities.values()]
        return [
            round_fn(position)
            for position in positions
            for round_fn in (F.floor, F.ceil)
        ]

    def interpolate(index: int, probability: float) -> Column:
        lower, upper = (scale(F.col("found")[2 * index + offset]) for offset in (0, 1))
        return lower + (upper - lower) * ((F.col("size") - 1) * probability % 1)

    quantiles = [
        interpolate(index, probability).alias(name)
        for index, (name, probability) in enumerate(probabilities.items())
    ]
    return compute_order_statistics(df, keys, value_col, get_adjacent_positions).select(
        *keys, *quantiles
    )
