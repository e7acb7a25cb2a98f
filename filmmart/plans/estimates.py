"""Approximate aggregations using mergeable sketches, whose size is bounded for any row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmmart.functions.categories import ALL
from filmmart.functions.dates import decade_or_unknown, utc_day
from filmmart.functions.measures import has_budget_and_revenue, movie_count, roi
from filmmart.operators.genres import explode_genres
from filmmart.operators.top_k import top_k
from filmmart.sources.tables import from_records
from filmmart.warehouse import Warehouse

# Distinct-count sketches have 2 ** 14 slots, for a standard error of about 0.8 percent.
_SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keep the frequency error below 0.04 percent of the total row count.
_MAX_ITEMS_TRACKED = 10_000
_SKETCH_MERGE_GROUPS = 256


def estimate_distinct_directors(warehouse: Warehouse) -> DataFrame:
    """Estimate the number of distinct directors in each genre, per decade and overall."""
    director_hash = F.when(F.col("director").isNotNull(), F.xxhash64("director"))
    decade_sketches = (
        explode_genres(warehouse.facts, warehouse.genres)
        .groupBy("genre_name", decade_or_unknown("release_date").alias("decade"))
        .agg(
            movie_count(), F.hll_sketch_agg(director_hash, _SKETCH_LG_K).alias("sketch")
        )
    )
    return (
        decade_sketches.withColumn("decade", F.explode(F.array("decade", F.lit(ALL))))
        .groupBy("genre_name", "decade")
        .agg(
            F.sum("movie_count").alias("movie_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("director_estimate"),
        )
    )


def estimate_financial_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate budget, revenue and ROI quantiles per year. Each is an observed value."""
    measures = {"budget": F.col("budget"), "revenue": F.col("revenue"), "roi": roi()}
    probabilities = list(_QUANTILES.values())
    quantile_aggs = [
        F.percentile_approx(
            value.cast("double"), probabilities, _QUANTILE_ACCURACY
        ).alias(name)
        for name, value in measures.items()
    ]
    quantile_columns = [
        F.col("found")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        facts.filter(has_budget_and_revenue() & F.col("release_date").isNotNull())
        .groupBy("release_year")
        .agg(movie_count(), *quantile_aggs)
        .unpivot(["release_year", "movie_count"], list(measures), "measure", "found")
        .select("release_year", "measure", "movie_count", *quantile_columns)
    )


def estimate_most_listed(raw: DataFrame, k: int = 10) -> DataFrame:
    """Estimate the top ``k`` movies by crawled row count, using a frequent-items sketch.

    The sketch only reports movies whose frequency exceeds its error bound. Falls back to exact
    counts if it reports fewer than ``k``.
    """
    ids = raw.filter(F.col("id").isNotNull()).select(F.col("id").alias("movie_id"))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("movie_id"), F.lit(_MAX_ITEMS_TRACKED)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_ITEMS_TRACKED)
    )
    result_row = (
        ids.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Spark can't merge zero sketches. Grouping by a constant yields no rows for empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k)),
            F.sum("rows"),
        )
        .first()
    )
    _, frequent_items, total_rows = result_row or (None, [], 0)
    if len(frequent_items) == k:
        counts = from_records(
            raw.sparkSession, frequent_items, "movie_id bigint, listing_estimate bigint"
        )
    else:
        counts = ids.groupBy("movie_id").agg(F.count("*").alias("listing_estimate"))
    ranked = top_k(counts, [F.desc("listing_estimate"), F.asc("movie_id")], k)
    return ranked.withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def build_daily_reach_sketches(raw: DataFrame) -> DataFrame:
    """Aggregate each crawl day into a row count and a sketch of its movie ids.

    Uses theta sketches because their estimates depend only on the set of movies, whereas
    HyperLogLog estimates also vary with row order.
    """
    return (
        raw.filter(F.col("id").isNotNull())
        .groupBy(utc_day("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("id", _SKETCH_LG_K).alias("movies"),
        )
    )


def estimate_crawl_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct movie counts."""
    day_window = Window.orderBy(F.unix_date("fetch_day"))
    frame_starts = {
        "day_movies": 0,
        "week_movies": -6,
        "total_movies": Window.unboundedPreceding,
    }
    merged_sketch = F.theta_union_agg("movies", _SKETCH_LG_K)
    estimates = [
        F.theta_sketch_estimate(
            merged_sketch.over(day_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return daily_sketches.select("fetch_day", "row_count", *estimates)
