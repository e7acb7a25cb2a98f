"""Merge, collect and complement half-open spans within documents."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans for each ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans_df.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(cumulative_window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def drop_nested_spans(spans_df: DataFrame, tiebreaker: str) -> DataFrame:
    """Drop spans contained in another. Among identical spans, keep the lowest ``tiebreaker``."""
    window = Window.partitionBy("key").orderBy("start", F.desc("end"), tiebreaker)
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("reach", prev_max_end)
        .filter("reach IS NULL OR reach < end")
        .drop("reach")
    )


def collect_spans(spans_df: DataFrame) -> DataFrame:
    """Collect a sorted ``spans`` array per ``key``. Its size is bounded by the text length."""
    span_struct = F.struct(
        "start", "end", *spans_df.drop("key", "start", "end").columns
    )
    return spans_df.groupBy("key").agg(
        F.sort_array(F.collect_list(span_struct)).alias("spans")
    )


def with_spans(docs_df: DataFrame, span_lists_df: DataFrame) -> DataFrame:
    """Add each document's ``spans`` (empty if none), using a hash join to avoid sorting texts."""
    joined_df = docs_df.join(span_lists_df.hint("shuffle_hash"), "key", "left")
    return joined_df.withColumn("spans", F.coalesce("spans", F.array()))


def complement_spans(
    spans: Iterable[tuple[int, int]], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the gaps in ``[0, length)`` not covered by the sorted, possibly overlapping spans."""
    max_end = 0
    for start, end in [*spans, (length, length)]:
        if max_end < start:
            yield max_end, start
        max_end = max(max_end, end)
