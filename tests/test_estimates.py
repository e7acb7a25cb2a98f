"""Test that sketches, samples and model fits stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmmart.plans.estimates import (
    estimate_crawl_reach,
    build_daily_reach_sketches,
    estimate_most_listed,
)
from filmmart.queries import analyses, dashboard, estimates
from tests.support import (
    timestamp_at,
    collect_dicts,
    read_parquet_rows,
    collect_tuples,
    write_tables,
)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def get_decade_label(day: date | None) -> str:
    return f"{day.year // 10 * 10}s" if day else "Unknown"


def read_movies_with_financials(data_dir: str) -> list[dict]:
    movies = read_parquet_rows(data_dir, "movies")
    return [
        movie
        for movie in movies
        if min(movie["budget"] or 0, movie["revenue"] or 0) > 0
    ]


def test_approx_distinct_directors_is_within_tolerance(spark, data_dir):
    genre_names = {
        str(row["genre_id"]): row["genre_name"]
        for row in read_parquet_rows(data_dir, "genres")
    }
    directors_by_group = defaultdict(list)
    for movie in read_parquet_rows(data_dir, "movies"):
        genre_codes = {
            item.strip(" ") for item in (movie["genre_ids"] or "").split(",")
        }
        for code in genre_codes & set(genre_names):
            directors_by_group[
                genre_names[code], get_decade_label(movie["release_date"])
            ].append(movie["director"])
            directors_by_group[genre_names[code], "All"].append(movie["director"])
    result = collect_tuples(estimates.approx_distinct_directors(spark, data_dir))
    assert len(result) == len(directors_by_group)
    for genre, period, movie_count, estimate in result:
        directors = directors_by_group[genre, period]
        assert movie_count == len(directors) and is_within_tolerance(
            estimate, len(set(directors) - {None})
        )


def test_approx_money_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    groups = defaultdict(list)
    for movie in read_movies_with_financials(data_dir):
        movie["roi"] = movie["revenue"] / movie["budget"]
        for measure in ("budget", "revenue", "roi") if movie["release_date"] else ():
            groups[movie["release_date"].year, measure].append(movie[measure])
    result = collect_tuples(estimates.approx_money_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for year, measure, size, *quantiles in result:
        values = sorted(groups[year, measure])
        assert size == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 1 + 0.005 * size
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def assert_top_movies(result: list[tuple], counts: Counter) -> None:
    max_error = 0.001 * counts.total()
    ranks, ids, estimated_counts, totals = zip(*result)
    assert ranks == tuple(range(1, min(10, len(counts)) + 1)) and len(set(ids)) == len(
        ids
    )
    assert result == sorted(result, key=lambda row: (-row[2], row[1]))
    assert set(totals) == {counts.total()}
    assert all(
        abs(counts[movie_id] - count) <= max_error
        for movie_id, count in zip(ids, estimated_counts)
    )
    max_excluded_count = max(
        (count for movie_id, count in counts.items() if movie_id not in ids), default=0
    )
    assert (
        max_excluded_count <= min(counts[movie_id] for movie_id in ids) + 2 * max_error
    )


def test_approx_most_listed_is_within_tolerance(spark, data_dir):
    raw_rows = read_parquet_rows(data_dir, "raw_movies")
    counts = Counter(row["id"] for row in raw_rows if row["id"] is not None)
    assert_top_movies(
        collect_tuples(estimates.approx_most_listed(spark, data_dir)), counts
    )


@pytest.mark.parametrize("movie_id", ["id", "id % 3", "if(id % 3 = 0, id % 45, id)"])
def test_most_listed_handles_uniform_counts_low_cardinality_and_sketch_overflow(
    spark, movie_id
):
    raw_df = spark.range(200_000).selectExpr(f"{movie_id} AS id")
    assert_top_movies(
        collect_tuples(estimate_most_listed(raw_df)),
        Counter(row[0] for row in collect_tuples(raw_df)),
    )


def test_approx_crawl_reach_is_within_tolerance(spark, data_dir):
    ids_by_day = defaultdict(list)
    for row in read_parquet_rows(data_dir, "raw_movies"):
        if row["id"] is not None:
            ids_by_day[row["fetched_at"].date()].append(row["id"])
    result = collect_tuples(estimates.approx_crawl_reach(spark, data_dir))
    assert len(result) == len(ids_by_day)
    for fetch_day, row_count, *reach_estimates in result:
        assert row_count == len(ids_by_day[fetch_day])
        for estimate, lookback_days in zip(reach_estimates, (0, 6, math.inf)):
            window_ids = [
                ids
                for day, ids in ids_by_day.items()
                if 0 <= (fetch_day - day).days <= lookback_days
            ]
            assert is_within_tolerance(estimate, len(set().union(*window_ids)))


def test_reach_above_sketch_capacity_ignores_duplicates_and_row_order(spark):
    def estimate_reach(ids_df):
        sketches_df = build_daily_reach_sketches(
            ids_df.withColumn("fetched_at", F.lit(timestamp_at()))
        )
        return collect_tuples(
            estimate_crawl_reach(sketches_df).drop("fetch_day", "row_count")
        )[0]

    baseline = estimate_reach(spark.range(150_000, numPartitions=1))
    assert baseline == estimate_reach(
        spark.range(149_999, -1, -1).union(spark.range(9000))
    )
    assert all(is_within_tolerance(estimate, 150_000) for estimate in baseline)


def test_scatter_sample_is_representative_and_deterministic(spark, tmp_path):
    budgets = [1] * 4000 + [10**7] * 30 + [0, None]
    movies = [
        {"movie_id": n, "budget": budget, "revenue": n + 1}
        for n, budget in enumerate(budgets)
    ]
    sample = collect_dicts(
        dashboard.scatter_sample(spark, write_tables(tmp_path / "a", movies=movies))
    )
    reversed_dir = write_tables(tmp_path / "b", movies=movies[::-1])
    reversed_sample = collect_dicts(dashboard.scatter_sample(spark, reversed_dir))
    assert {row["movie_id"] for row in sample} == {
        row["movie_id"] for row in reversed_sample
    }
    stratum_counts = Counter((row["budget_category"], row["weight"]) for row in sample)
    assert stratum_counts == {("Low", 8.0): 500, ("Medium", 1.0): 30}

    low_budget_rows = [row for row in sample if row["budget_category"] == "Low"]
    assert sorted(row["draw_no"] for row in low_budget_rows) == list(range(1, 501))
    revenues = np.unique([row["revenue"] for row in low_budget_rows])
    assert np.abs(revenues / 4000 - np.arange(1, 501) / 500).max() < 0.12


def test_revenue_fit_converges_for_each_decade(spark, data_dir):
    points_by_decade = defaultdict(list)
    for movie in read_movies_with_financials(data_dir):
        points_by_decade[get_decade_label(movie["release_date"])].append(
            (movie["budget"] / 1e7, movie["revenue"])
        )
    fits = collect_tuples(analyses.robust_revenue_fit(spark, data_dir))
    expected_counts = {
        decade: len(points)
        for decade, points in points_by_decade.items()
        if len(points) >= 30
    }
    expected_counts.pop("Unknown", None)
    assert dict(fit[:2] for fit in fits) == expected_counts
    for decade, _, intercept, slope in fits:
        x, y = np.log(points_by_decade[decade]).T
        clipped_residuals = np.clip(y - intercept - slope * x, -1, 1)
        assert [
            clipped_residuals.mean(),
            (clipped_residuals * x).mean(),
        ] == pytest.approx([0, 0], abs=1e-8)


def test_adjusted_ratings_match_closed_form_ridge_solution(spark, data_dir):
    movies = [
        (movie["director"], movie["release_date"].year, movie["vote_average"])
        for movie in read_parquet_rows(data_dir, "movies")
        if None not in (movie["director"], movie["release_date"], movie["vote_average"])
        and (movie["vote_count"] or 0) > 0
        and not math.isnan(movie["vote_average"])
    ]
    directors, years, ratings = zip(*movies)
    terms = [*set(directors), *set(years)]
    design = np.array(
        [[term in movie[:2] for term in terms] for movie in movies], dtype=float
    )
    mean = np.mean(ratings)
    regularized_gram = design.T @ design + 5 * np.eye(len(terms))
    effects = dict(
        zip(terms, np.linalg.solve(regularized_gram, design.T @ (ratings - mean)))
    )
    expected = {director: mean + effects[director] for director in directors}

    result = collect_tuples(analyses.director_adjusted_ratings(spark, data_dir))
    assert {name: rating for name, _, rating in result} == pytest.approx(
        expected, abs=1e-9
    )
    assert {name: count for name, count, _ in result} == Counter(directors)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_crawl_reach,
        estimates.approx_distinct_directors,
        estimates.approx_money_quantiles,
        estimates.approx_most_listed,
        dashboard.scatter_sample,
        analyses.director_adjusted_ratings,
        analyses.robust_revenue_fit,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_tuples(query(spark, empty_dir)) == []
