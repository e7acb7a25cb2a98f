"""Synthetic movie catalogue for tests, in which nearly every value is an edge case."""

import csv
import io
import json
import random
from datetime import date

from filmmart.schemas import (
    FLAT_MOVIE_SCHEMA,
    LISTED_MOVIE_SCHEMA,
    MOVIE_DETAILS_SCHEMA,
    STANDARD_GENRES,
)
from tests.support import NAN, timestamp_at

HOT_ID = 2**40 + 7
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "Plain",
    " plain  ",
    "Café  Noir",
    "CAFE\N{COMBINING ACUTE ACCENT} NOIR",
    "東京 \U0001f3ac",
    '"Quoted", too',
    "back\\slash\\",
    "line\nfeed",
    "both\r\nbreaks\r",
    "\ttab",
    "#hash",
]
DIRECTORS = ["Ada Vale"] * 6 + ["ada vale", "Ada Vale ", "Zoë Ünal"]
DIRECTORS += ["\N{HALFWIDTH WHITE CIRCLE}", "\U0001f3ac", "", None]
LANGUAGES = ["en", "en", "EN", "en ", "null", "", None]
DATE_TEXTS = ["", None, "2023-02-30", "2019-3-4", " 2018-06-01", "2020-01-01\n"]
DATE_TEXTS += ["0000-01-01", "TBA"]
DATES = [
    date(year, 1 + year % 12, 28)
    for year in (999, 1915, 1989, 1990, 2019, 2020, 2029, 2030)
]
DATES += [date(2020, 2, 29), date(2017, 1, 1), date(2012, 5, 5)]
GENRE_TEXTS = [
    None,
    "",
    "28",
    "12,28",
    "28,12,28",
    "128",
    "028",
    " 18 , 35",
    "27,",
    "1 8",
    "18\n",
]
GENRE_TEXTS += ["878,,9648,10751", "\t16", "-28", "53;80"]
BUDGETS = [
    None,
    0,
    0,
    -5,
    12,
    200,
    9_999_999,
    10**7,
    5 * 10**7,
    15 * 10**7,
    10**7,
    10**7,
]
REVENUES = [None, 0, -1, 1, 201, 10_050_000, 25 * 10**6, 3 * 10**9, 10**15 + 5]
RATINGS = [None, NAN, 0.0, 4.999, 5.0, 6.125, 1.005, 7.0, 7.999, 8.0, 10.0]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"runtime": 9',
    '{"runtime": 9} x',
]
MALFORMED_BODIES += ["{}{}", "{}"]
MISTYPED_VALUES = [None, "12", 120.5, True, [1], {"budget": 1}, 2**31, 2**70]


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    details, credits = _generate_lookup_rows(rng)
    raw_movies = _make_raw_movies(rng)
    return {
        "listing_pages": _with_duplicates(rng, _make_pages(rng)),
        "detail_responses": _with_duplicates(rng, details),
        "credit_responses": _with_duplicates(rng, credits),
        "raw_movies": raw_movies,
        "csv_records": _generate_csv_records(raw_movies),
        "movies": _make_movies(rng),
        "release_dates": [
            {"date_id": 90 - 7 * n, "full_date": day} for n, day in enumerate(DATES[2:])
        ],
        "genres": [
            {"genre_id": code, "genre_name": name}
            for code, name in STANDARD_GENRES.items()
        ],
        "planned_movies": _generate_plans(rng),
        "saved_slices": _generate_slices(rng),
    }


def _make_movie_id(rng: random.Random) -> int:
    return HOT_ID if rng.random() < 1 / 3 else rng.randrange(-5, 120) * 5


def _make_flat_movie(rng: random.Random) -> dict:
    def maybe_edge_case(edge_case: object, default: object) -> object:
        return edge_case if rng.random() < 0.03 else default

    return {
        "id": maybe_edge_case(None, _make_movie_id(rng)),
        "title": maybe_edge_case(
            "\U0001f3ac" * rng.choice([500, 501]), rng.choice(TEXTS)
        ),
        "original_language": maybe_edge_case("x" * 11, rng.choice(LANGUAGES)),
        "overview": maybe_edge_case('word "and", ' * 4000, rng.choice(TEXTS)),
        "popularity": maybe_edge_case(
            rng.choice([None, NAN]), rng.choice([0.0, 1e-5, 2.675, rng.random() * 90])
        ),
        "vote_average": rng.choice(RATINGS),
        "vote_count": rng.choice([None, 0, 1, 50, 51, 100, 101, 5000]),
        "release_date": rng.choice(DATE_TEXTS + [day.isoformat() for day in DATES * 2]),
        "genre_ids": maybe_edge_case("18," * 70, rng.choice(GENRE_TEXTS)),
        "runtime": rng.choice([None, 0, 90, 120, 1200]),
        "budget": rng.choice(BUDGETS),
        "revenue": rng.choice(REVENUES),
        "status": maybe_edge_case("s" * 51, rng.choice(["Released", "", None])),
        "tagline": rng.choice(TEXTS),
        "director": maybe_edge_case(
            "d" * 201, rng.choice(DIRECTORS + [f"Director {rng.randrange(60)}"] * 9)
        ),
    }


def _make_raw_movies(rng: random.Random) -> list[dict]:
    rows = []
    for seq in rng.sample(range(-50, 10_000), 700):
        values = (
            rng.choice(rows) if rows and rng.random() < 0.3 else _make_flat_movie(rng)
        )
        fetched_at = timestamp_at(
            hours=12 * rng.randrange(50), microseconds=rng.choice([0, 0, 1, -1])
        )
        rows.append({**values, "ingest_seq": seq, "fetched_at": fetched_at})
    return rows


def _make_movies(rng: random.Random) -> list[dict]:
    return [
        {
            **_make_flat_movie(rng),
            "movie_id": movie_id,
            "release_date": rng.choice([None, *DATES]),
            "date_id": rng.choice([None, 1, *range(90, 30, -7)]),
        }
        for movie_id in [HOT_ID, *range(-4, 1200, 2)]
    ]


def _make_pages(rng: random.Random) -> list[dict]:
    def make_listed_movie() -> dict | None:
        genre_ids = rng.choice([None, [], [None], [28, None, 12, 28], [18] * 70, [35]])
        movie = _make_flat_movie(rng)
        listed_movie = {name: movie[name] for name in LISTED_MOVIE_SCHEMA.names}
        return None if rng.random() < 0.03 else {**listed_movie, "genre_ids": genre_ids}

    def make_page(crawl_id: int, page_number: int, is_flaky: bool) -> dict:
        results = [make_listed_movie() for _ in range(rng.choice([0, 3, 20, 20]))]
        return {
            "crawl_id": crawl_id,
            "page": page_number,
            "fetched_at": timestamp_at(minutes=10 * rng.randrange(40)),
            "http_status": rng.choice([200] * 6 + [500]) if is_flaky else 200,
            "results": None if is_flaky and rng.random() < 0.1 else results,
        }

    long_crawl = [
        make_page(2**35, page_number, is_flaky=False) for page_number in range(1, 50)
    ]
    return long_crawl + [
        make_page(crawl_id, page_number, is_flaky=True)
        for crawl_id in range(20)
        for page_number in range(0 if crawl_id == 3 else 1, 6)
        if rng.random() < 0.9
    ]


def _generate_lookup_rows(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def make_details_body() -> str | None:
        if rng.random() < 0.25:
            return rng.choice(MALFORMED_BODIES)
        movie = _make_flat_movie(rng)
        fields = {
            name: movie[name]
            for name in MOVIE_DETAILS_SCHEMA.names
            if rng.random() < 0.9
        }
        fields[rng.choice([*MOVIE_DETAILS_SCHEMA.names, "Budget", "nested"])] = (
            rng.choice(MISTYPED_VALUES)
        )
        return json.dumps(
            fields, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    def make_crew_member() -> dict | None:
        name = (
            rng.choice(DIRECTORS)
            if rng.random() < 0.1
            else f"Person {rng.randrange(500)}"
        )
        job = rng.choice(
            ["Director", "Director", "director", "Director ", "Art Director", None]
        )
        return None if rng.random() < 0.05 else {"name": name, "job": job}

    details, credits = [], []
    for lookup_id in rng.sample(range(2**33, 2**33 + 5000), 400):
        lookup_keys = {"lookup_id": lookup_id, "id": _make_movie_id(rng)}
        minute = 10 * rng.randrange(40)
        crew = (
            None
            if rng.random() < 0.1
            else [make_crew_member() for _ in range(rng.randrange(7))]
        )
        response_specs = [
            (details, 0, {"body": make_details_body()}),
            (credits, rng.choice([1, 600, -600, 601]), {"crew": crew}),
        ]
        for responses, delay, payload in response_specs:
            if rng.random() < 0.9:
                status = rng.choice([200] * 5 + [404, 429])
                fetched_at = timestamp_at(minutes=minute, seconds=delay)
                responses.append(
                    {
                        **lookup_keys,
                        "fetched_at": fetched_at,
                        "http_status": status,
                        **payload,
                    }
                )
    return details, credits


def _generate_csv_records(raw_movies: list[dict]) -> list[dict]:
    def to_csv_record(values: list[object]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return buffer.getvalue().removesuffix("\r\n")

    records = [
        to_csv_record([row[name] for name in FLAT_MOVIE_SCHEMA.names])
        for row in raw_movies[:200]
    ]
    truncated = [text[: len(text) // 2] for text in records[:40]]
    texts = [
        to_csv_record(FLAT_MOVIE_SCHEMA.names),
        *records,
        *truncated,
        records[0] + ",extra",
        "x" + records[1],
    ]
    return [
        {"record_id": n, "file_name": "a.csv", "csv_text": text}
        for n, text in enumerate(texts)
    ]


def _generate_plans(rng: random.Random) -> list[dict]:
    plans = [
        {
            **_make_flat_movie(rng),
            "release_year": rng.choice([None, 2026]),
            "original_language": rng.choice(["en", "null", None, "tlh"]),
            "budget_category": rng.choice(["High", "Unknown", "Huge", None]),
        }
        for _ in range(40)
    ]
    return [{**plan, "plan_id": n} for n, plan in enumerate(plans * 2)]


def _generate_slices(rng: random.Random) -> list[dict]:
    return [
        {
            "slice_id": n,
            "year_from": rng.choice([None, None, 1990, 2030]),
            "year_to": rng.choice([None, None, 1989, 2020]),
            "original_language": rng.choice([None, None, None, "en", "", "*"]),
            "budget_category": rng.choice([None, None, None, "Unknown", "Low", "low"]),
            "any_genres": rng.choice(
                [None, None, [], [None], [28, 28, 12], [None, 18], [128]]
            ),
        }
        for n in range(80)
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
