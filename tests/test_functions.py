"""Test column expressions against hand-computed values and Python's exact arithmetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmmart.functions.categories import budget_category, rating_category
from filmmart.functions.crew import first_director
from filmmart.functions.dates import decade_of, parse_date, utc_day
from filmmart.functions.genre_codes import code_fragments, code_items, join_codes
from filmmart.functions.json_text import with_json_object
from filmmart.functions.measures import avg_revenue
from filmmart.functions.rounding import round_half_away, round_half_even, round_to_whole
from filmmart.functions.statistics import Mean, correlation
from filmmart.functions.text import name_key, title_key
from filmmart.schemas import INT, TEXT, struct_of
from filmmart.sources.tables import from_records
from tests.support import NAN, timestamp_at, collect_tuples


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each typed input to its expected value."""

    def assert_expression(expression, data_type, cases):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        df = from_records(spark, [[value] for value, _ in cases], f"value {data_type}")
        results = collect_tuples(df.select(expression(F.col("value"))))
        assert [
            (value, actual) for (value, _), (actual,) in zip(cases, results)
        ] == cases

    return assert_expression


def round_half_up(value: float, places: int) -> Decimal:
    step = Decimal(1).scaleb(-places)
    return Decimal(f"{value:.14e}").quantize(step, ROUND_HALF_UP, Context(prec=400))


def test_rounds_half_away_from_zero(check):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        1.0049999999: 1.0,
        0.004: 0.0,
        None: None,
    }
    check(round_half_away, "double", cases)


def test_rounding_matches_decimal_across_magnitudes(check):
    rng = random.Random(3)
    midpoints = [
        (rng.randrange(10 ** rng.randrange(1, 16)) + 0.5) / 100 for _ in range(1500)
    ]
    near_midpoints = [
        midpoint * (1 + rng.uniform(-2e-14, 2e-14)) for midpoint in midpoints
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-20, 18) for _ in range(1500)
    ]
    values = midpoints + near_midpoints + random_values
    large_values = [1.2345678901234567e25, 1e300]
    check(
        round_half_away,
        "double",
        [(x, float(round_half_up(x, 2))) for x in values + large_values],
    )
    check(
        round_to_whole,
        "double",
        [(x, int(round_half_up(x, 0))) for x in [*values, 5e14 + 2.5, -2.5]],
    )


def test_round_half_even_matches_numpy(check):
    values = [0.545, 1.015, 0.125, 0.135, -2.5049, 7.0]
    check(
        round_half_even,
        "double",
        [(value, float(np.round(value, 2))) for value in values],
    )


def test_mean_of_many_values_rounds_correctly_at_midpoint(spark):
    rating = F.when(F.col("id") % 2 == 0, 6.1).otherwise(6.15).alias("rating")
    for num_partitions in (1, 7):
        df = spark.range(2_000_000, numPartitions=num_partitions).select(rating)
        assert collect_tuples(df.agg(round_half_away(Mean("rating").of_rows()))) == [
            (6.13,)
        ]


def test_avg_revenue_is_exact_when_sum_exceeds_double_precision(spark):
    # The mean's fractional part is 0.502, which a double of this magnitude cannot represent.
    revenue = (10**14 + (F.col("id") < 251).cast("int")).alias("revenue")
    assert collect_tuples(spark.range(500).select(revenue).agg(avg_revenue())) == [
        (10**14 + 1,)
    ]


def test_correlation_with_constant_is_null(spark):
    df = spark.range(999, numPartitions=7).withColumn("constant", F.lit(0.1))
    assert collect_tuples(df.agg(correlation("id", "constant"))) == [(None,)]


def test_budget_category_boundaries(check):
    cases = {
        None: "Unknown",
        0: "Unknown",
        -5: "Low",
        9_999_999: "Low",
        10_000_000: "Medium",
    }
    check(
        budget_category,
        "bigint",
        cases | {50_000_000: "High", 150_000_000: "Blockbuster"},
    )


def test_rating_category_boundaries(check):
    cases = {
        None: "Unknown",
        NAN: "Unknown",
        0.0: "Poor",
        4.999: "Poor",
        5.0: "Average",
    }
    check(rating_category, "double", cases | {7.0: "Good", 8.0: "Excellent"})


def test_parse_date_accepts_only_strict_iso_dates(check):
    invalid = [
        "",
        None,
        "2023-02-30",
        "2019-3-4",
        "2019",
        " 2018-06-01",
        "2018-06-01\n",
    ]
    invalid += ["0000-01-01", "2020-05-17T00:00:00", "２０２０-01-01"]
    check(
        parse_date, "string", dict.fromkeys(invalid) | {"2020-02-29": date(2020, 2, 29)}
    )


def test_decade_and_utc_day_boundaries(check):
    check(
        decade_of,
        "date",
        {date(1999, 12, 31): "1990s", date(2000, 1, 1): "2000s", None: None},
    )
    days = {
        timestamp_at(): date(2026, 1, 1),
        timestamp_at(microseconds=-1): date(2025, 12, 31),
    }
    check(
        utc_day,
        "timestamp",
        days | {timestamp_at(days=-30_000, hours=1): date(1943, 11, 13)},
    )


def test_genre_code_formatting_and_parsing(check):
    join_cases = [([28, None, 12, 28], "28,12,28"), ([], ""), (None, "")]
    check(join_codes, "array<int>", join_cases)
    check(
        code_items,
        "string",
        {" 18 , 35,,18,028": ["18", "35", "028"], "1 8,x": [], None: None},
    )
    fragment_cases = {"128,8": ["1", "12", "128", "2", "28", "8"], "": []}
    check(code_fragments, "string", fragment_cases)


def test_first_director_requires_exact_job_match(check):
    def make_crew(*entries):
        return [entry and {"name": entry[0], "job": entry[1]} for entry in entries]

    cases = [
        (
            make_crew(
                ("A", "Art Director"), None, ("B", "Director"), ("C", "Director")
            ),
            "B",
        ),
        (make_crew((None, "Director"), ("C", "Director")), None),
        (make_crew(("A", "director"), ("B", "Director "), ("C", None)), None),
        ([], None),
        (None, None),
    ]
    check(first_director, "array<struct<name: string, job: string>>", cases)


def test_json_objects_are_parsed_strictly(spark):
    # Synthetic response bodies, most of them intentionally invalid.
    invalid_bodies = [
        None,
        "",
        "[]",
        '[{"n": 1}]',
        "null",
        "7",
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1},{}',
    ]
    invalid_bodies += ['{"n": 1}]}', "{'n': 1}", '{"n": NaN}', '{"n": 01}', '{"n": 1,}']
    invalid_bodies += ['{"x": "a\nb"}', '{"s": "a\nb"}']
    invalid_bodies += [
        '{"s": "\\q", "n": 1}',
        '{"s": "\\q"", "n": 1}',
        '{"s": "a\n, "n": 1}',
    ]
    cases = dict.fromkeys(invalid_bodies) | {
        " {} \n": (None, None),
        '{"s": "\\u00e9\\n", "n": -0}': (0, "é\n"),
        '{"n": "12", "s": 12}': (None, None),
        '{"n": 120.0, "s": ""}': (None, ""),
        '{"n": true, "s": ["a"]}': (None, None),
        '{"n": 2147483648, "s": "a"}': (None, "a"),
        '{"N": 1, "inner": {"n": 2, "s": "b"}}': (None, None),
        '{"x": 1, "x": 2, "n": 3, "_seal": 0}': (3, None),
    }
    bodies_df = from_records(spark, [[body] for body in cases], "body string")
    parsed_df = with_json_object(
        bodies_df, "found", F.col("body"), struct_of(n=INT, s=TEXT)
    )
    assert {
        body: parsed and tuple(parsed) for body, parsed in parsed_df.collect()
    } == cases


def test_title_key_normalizes_only_case_spacing_and_unicode_form(check):
    preserved_whitespace = "\t\N{NO-BREAK SPACE}"
    cases = {
        "  CAFE\N{COMBINING ACUTE ACCENT}   Noir ": "café noir",
        f"Cafe,{preserved_whitespace}": f"cafe,{preserved_whitespace}",
        None: None,
    }
    check(title_key, "string", cases)


def test_name_key_normalizes_spelling_variants(check):
    spellings = ["Zoë O'Neil-Strauß", " ZOE ONEIL STRAUSS", "O’Neil-Strauss, Zoë"]
    decomposed_kana = "カ\N{COMBINING KATAKANA-HIRAGANA VOICED SOUND MARK}"
    edge_cases = {
        "Ada Vale, Jr.": "ada vale jr",
        "\N{KATAKANA LETTER GA}": decomposed_kana,
    }
    check(
        name_key, "string", dict.fromkeys(spellings, "zoe oneil strauss") | edge_cases
    )
