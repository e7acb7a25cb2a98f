"""Report tests on eight raw movie rows, with manually calculated expected results."""

import pytest

from filmmart.jobs.load import full_refresh
from filmmart.operators.genres import MatchMode
from filmmart.plans import reports
from filmmart.sources.tables import read_genres
from tests.support import table, collect_tuples

COLUMNS = (
    "id title vote_average vote_count release_date genre_ids budget revenue director"
)
ROWS = [
    (1, "Alpha", 8.0, 101, "2020-01-01", "28,12", 150_000_000, 3_000_000_000, "D1"),
    (2, '"B", too', 7.0, 100, "2019-12-31", "28", 50_000_000, 25_000_000, "D1"),
    (3, "Alpha", 5.0, 51, "1990-01-01", "18,18", 10_000_000, 10_050_000, "D2"),
    (4, "Délta", 4.999, 50, "1989-12-31", "878,18", 9_999_999, 0, "D2"),
    (5, "Echo", 0.0, 0, "", "", 0, 0, None),
    (6, "Foxtrot", None, 200, "2023-02-30", None, None, None, None),
    (7, "Golf", 8.0, 300, "2020-01-01", "128", -5, 10, "D3"),
    (1, "Alpha again", 1.0, 999, "2001-05-05", "35", 1, 1, "D9"),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    raw_rows = [
        dict(zip(COLUMNS.split(), row), ingest_seq=seq, popularity=1.0, runtime=0)
        for seq, row in enumerate(ROWS)
    ]
    location = str(tmp_path_factory.mktemp("warehouse"))
    return full_refresh(
        table(spark, "raw_movies", raw_rows), read_genres(spark, None), location
    )


def test_date_ids_follow_ingest_order_and_include_unreferenced_dates(warehouse):
    years = collect_tuples(
        warehouse.dates.orderBy("date_id").select("date_id", "release_year")
    )
    assert years == [(1, 2020), (2, 2019), (3, 1990), (4, 1989), (5, 2001)]


def test_facts_keep_first_record_per_movie(warehouse):
    columns = ["title", "date_id", "budget_category", "rating_category"]
    assert collect_tuples(warehouse.facts.orderBy("movie_id").select(columns)) == [
        ("Alpha", 1, "Blockbuster", "Excellent"),
        ('"B", too', 2, "High", "Good"),
        ("Alpha", 3, "Medium", "Average"),
        ("Délta", 4, "Low", "Poor"),
        ("Echo", None, "Unknown", "Poor"),
        ("Foxtrot", None, "Unknown", "Unknown"),
        ("Golf", 1, "Low", "Excellent"),
    ]


def test_top_rated_sorts_nulls_first_and_breaks_ties_by_id(warehouse):
    ranking_df = reports.get_top_rated(warehouse).select("place", "movie_id")
    assert collect_tuples(ranking_df) == [(1, 6), (2, 1), (3, 7)]


def test_substring_mode_matches_unknown_genre_id_to_two_genres(warehouse):
    by_substring = [
        ("Action", 3),
        ("Adventure", 2),
        ("Drama", 2),
        ("Science Fiction", 1),
    ]
    by_item = [("Action", 2), ("Drama", 2), ("Adventure", 1), ("Science Fiction", 1)]
    assert collect_tuples(reports.count_movies_by_genre(warehouse)) == by_substring
    assert (
        collect_tuples(reports.count_movies_by_genre(warehouse, MatchMode.ITEM))
        == by_item
    )


def test_top_directors_requires_two_movies_above_vote_threshold(warehouse):
    assert collect_tuples(reports.top_directors(warehouse)) == [(1, "D1", 2, 7.5)]


def test_rating_shares(warehouse):
    assert collect_tuples(reports.compute_rating_share(warehouse)) == [
        ("Excellent", 2, 28.6),
        ("Poor", 2, 28.6),
        ("Average", 1, 14.3),
        ("Good", 1, 14.3),
        ("Unknown", 1, 14.3),
    ]


def test_roi_is_revenue_divided_by_budget(warehouse):
    roi_rows = collect_tuples(
        reports.top_roi(warehouse).select("movie_id", "profit", "roi")
    )
    assert roi_rows == [
        (1, 2_850_000_000, 20.0),
        (3, 50_000, 1.01),
        (2, -25_000_000, 0.5),
    ]


def test_report_respects_slice_filters(warehouse):
    sliced = warehouse.sliced("release_year >= 1990", any_genres=[18, 12])
    assert collect_tuples(reports.top_roi(sliced).select("movie_id")) == [(1,), (3,)]


def test_rating_by_year(warehouse):
    expected = [(2020, 8.0, 2), (2019, 7.0, 1), (1990, 5.0, 1), (1989, 5.0, 1)]
    assert collect_tuples(reports.summarize_by_year(warehouse)) == expected


def test_budget_breakdown_counts_zeros_and_skips_nulls(warehouse):
    assert collect_tuples(reports.summarize_by_budget(warehouse)) == [
        ("Low", 2, 6.5, 5),
        ("Unknown", 2, 0.0, 0),
        ("Blockbuster", 1, 8.0, 3_000_000_000),
        ("High", 1, 7.0, 25_000_000),
        ("Medium", 1, 5.0, 10_050_000),
    ]
