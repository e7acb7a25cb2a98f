"""End-to-end query tests on small movie datasets, with manually calculated expected results."""

import math
from datetime import date

import pytest

from filmmart.queries.catalog import get_all_queries
from tests.support import timestamp_at, collect_tuples, write_tables


def make_rows(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


MOVIES = make_rows(
    "movie_id title original_language popularity vote_average vote_count budget revenue director"
    " genre_ids date_id release_date",
    (1, "A", "en", 10.0, 8.0, 200, 20_000_000, 60, "Ann", "18,35", 1, date(2019, 1, 1)),
    (2, "B", "en", 20.0, 6.0, 200, 20_000_000, 40, "Ann", "18", 2, date(2021, 1, 1)),
    (3, "C", "en", None, 7.0, 60, 0, -5, "Ann", "18", 3, date(2021, 1, 11)),
    (4, "D", "ko", 5.0, 3.0, 200, 0, 10, "Bo", "35", 2, date(2021, 1, 1)),
    (5, "E", None, 1.0, None, 0, None, None, "Cy", None, None, None),
)
TABLES = {
    "movies": MOVIES,
    "genres": make_rows(
        "genre_id genre_name", (18, "Drama"), (35, "Comedy"), (37, "Western")
    ),
    "release_dates": [
        {"date_id": m["date_id"], "full_date": m["release_date"]} for m in MOVIES[:3]
    ],
    "saved_slices": make_rows(
        "slice_id year_from original_language any_genres",
        (1, None, None, []),
        (2, 2020, None, [18]),
        (3, None, "fr", None),
    ),
    "raw_movies": make_rows(
        "ingest_seq id title popularity vote_count director runtime",
        (1, 5, "E", 2.0, 0, "Cy", 0),
        (2, 5, "E", 1.0, 0, "", None),
        (3, 6, "F", 1.0, 0, " ", None),
        (4, None, "G", 1.0, 0, None, 90),
    ),
    "listing_pages": make_rows(
        "crawl_id page fetched_at http_status results",
        (1, 1, timestamp_at(hours=1), 200, [{"id": 1}, {"id": 2}]),
        (1, 2, timestamp_at(hours=3), 200, [{"id": 1}]),
        (1, 3, timestamp_at(hours=4), 500, [{"id": 3}]),
    ),
    "detail_responses": make_rows(
        "lookup_id id fetched_at http_status body",
        (1, 1, timestamp_at(hours=1), 200, '{"budget": 5}'),
        (2, 1, timestamp_at(hours=2), 200, '{"budget": 6, "revenue": 7}'),
        (3, 1, timestamp_at(hours=3), 200, "not JSON"),
        (4, 2, timestamp_at(hours=0), 429, None),
        (5, 2, timestamp_at(hours=1), 503, None),
    ),
    "credit_responses": make_rows(
        "lookup_id id fetched_at http_status", (1, 2, timestamp_at(), 200)
    ),
}

# A second dataset with budget and revenue for every movie, a title variant and an unknown genre ID.
TITLE_VARIANT = " e\u0301te\u0301 "
FUNDED_MOVIES = make_rows(
    "movie_id title original_language vote_average vote_count budget revenue genre_ids"
    " release_date",
    (1, "Été", "en", 2.0, 0, 10, 5, "128", date(2000, 1, 1)),
    (2, TITLE_VARIANT, "en", 4.0, 5, 10, 30, "28, 12", date(2000, 12, 31)),
    (3, "Ete", "ko", 6.0, 5, 200, 201, "28", date(2000, 6, 1)),
    (4, "Été", "ko", 8.0, None, 50_000_000, 400_000_000, None, date(1989, 1, 1)),
)
FUNDED_TABLES = {
    "movies": [movie | {"popularity": 1.0, "runtime": 90} for movie in FUNDED_MOVIES],
    "genres": make_rows(
        "genre_id genre_name", (12, "Adventure"), (28, "Action"), (37, "Western")
    ),
    "release_dates": [],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **TABLES)


def test_export_movies_derives_date_and_category_columns(spark, small_dir):
    columns = "movie_id release_year release_month decade budget_category rating_category".split()
    assert sorted(
        collect_tuples(
            get_all_queries()["export_movies"](spark, small_dir).select(columns)
        )
    ) == [
        (1, 2019, 1, "2010s", "Medium", "Excellent"),
        (2, 2021, 1, "2020s", "Medium", "Average"),
        (3, 2021, 1, "2020s", "Unknown", "Good"),
        (4, 2021, 1, "2020s", "Unknown", "Poor"),
        (5, None, None, None, "Unknown", "Unknown"),
    ]


def test_ingest_summary_counts_rows_and_distinct_ids_and_lists_first_titles(
    spark, small_dir
):
    summary_df = get_all_queries()["ingest_summary"](spark, small_dir).drop(
        "column_names"
    )
    assert collect_tuples(summary_df) == [(4, 2, None, None, "E", "E", "F", "G", None)]


def test_dashboard_cube_counts_each_movie_once_per_cell(spark, small_dir):
    cube_df = get_all_queries()["dashboard_cube"](spark, small_dir)
    cells = {row[:4]: row[4:] for row in collect_tuples(cube_df)}
    assert cells["All", "All", "All", "All"] == (5, 6.0, 110)
    assert cells["Drama", "All", "All", "All"] == (3, 7.0, 100)
    assert cells["All", "2020s", "Unknown", "All"] == (2, 5.0, 10)
    assert cells["Comedy", "2010s", "Medium", "Excellent"] == (1, 8.0, 60)
    assert cells["Unknown", "Unknown", "Unknown", "Unknown"] == (1, None, 0)
    assert not any("Western" in cell for cell in cells)
