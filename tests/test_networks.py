"""Test crew graphs against pure-Python references, and identity resolution on synthetic careers."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from filmmart.queries import analyses
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    read_parquet_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def network_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def read_latest_crews(data_dir: str) -> list[list[dict]]:
    responses = sorted(
        read_parquet_rows(data_dir, "credit_responses"),
        key=lambda row: row["lookup_id"],
    )
    crews = {
        row["id"]: row["crew"] or [] for row in responses if row["http_status"] == 200
    }
    return [[member for member in crew if member] for crew in crews.values()]


def persons_in(crew: list[dict]) -> set[str]:
    return {member["name"] for member in crew if member["name"]}


def test_crew_circles_match_reference_connected_components(spark, network_dir):
    movie_counts, component_by_person = Counter(), {}
    for persons in map(persons_in, read_latest_crews(network_dir)):
        movie_counts.update(persons)
        component = persons.union(
            *(component_by_person.get(person, ()) for person in persons)
        )
        component_by_person.update(dict.fromkeys(component, component))
    expected = [
        (name, movie_counts[name], min(members), len(members))
        for name, members in component_by_person.items()
    ]
    assert_rows_equal(
        collect_tuples(analyses.crew_circles(spark, network_dir)), expected
    )


def test_director_influence_matches_reference_page_rank(spark, network_dir):
    adjacency = defaultdict(Counter)
    for crew in read_latest_crews(network_dir):
        director = next(
            (member["name"] for member in crew if member["job"] == "Director"), None
        )
        for person in persons_in(crew) - {director} if director else ():
            adjacency[director][person] += 1
            adjacency[person][director] += 1
    weighted_degrees = {
        person: weights.total() for person, weights in adjacency.items()
    }
    ranks = dict.fromkeys(adjacency, 1.0)
    for _ in range(10):
        contributions = {
            person: ranks[person] / weighted_degrees[person] for person in adjacency
        }
        ranks = {
            person: 0.15
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in weights.items()
            )
            for person, weights in adjacency.items()
        }
    expected = [(person, len(adjacency[person]), ranks[person]) for person in adjacency]
    assert_rows_equal(
        collect_tuples(analyses.director_influence(spark, network_dir)), expected
    )


@pytest.fixture
def careers_dir(tmp_path):
    # Synthetic director names and careers.
    credits = [("Zoë Vale", 1950, 9.0), ("Zoë Vale", 1955, 8.0)]
    credits += [
        ("ZOE VALE ", 2001, 5.0),
        ("Vale, Zoë", 2031, 6.0),
        ("Zoe Vale", None, 7.0),
    ]
    credits += [("Zoe  Vale", 2005, 6.0), ("Ravi Okoro", None, 9.5)]
    credits += [("Al Anon", year, 10.0) for year in range(1930, 2021, 15)]
    credits += [(None, 2000, 1.0), (" ", 2000, 1.0)]
    movies = [
        {
            "movie_id": movie_id,
            "director": name,
            "release_date": year and date(year, 1, 1),
            "vote_average": rating,
            "vote_count": 99,
        }
        for movie_id, (name, year, rating) in enumerate(credits, start=1)
    ]
    return write_tables(tmp_path, movies=movies)


@pytest.mark.usefixtures("as_if_large")
def test_identity_resolution_merges_spelling_variants_and_separates_namesakes(
    spark, careers_dir
):
    persons_df = analyses.director_identity_resolution(spark, careers_dir).drop(
        "movie_id", "director"
    )
    assert Counter(collect_tuples(persons_df)) == {
        (1, "Zoë Vale", 1, 1950, 1955, 1, False): 2,
        (3, "Zoe Vale", 3, 2001, 2031, 1, False): 4,
        (7, "Ravi Okoro", 1, None, None, 0, False): 1,
        (8, "Al Anon", 1, 1930, 2020, 0, True): 7,
    }


def test_top_director_persons_excludes_shared_names(spark, careers_dir):
    ranking = collect_tuples(analyses.top_director_persons(spark, careers_dir))
    assert ranking == [(1, 1, "Zoë Vale", 2, 8.5), (2, 3, "Zoe Vale", 4, 6.0)]


def test_each_credited_movie_resolves_to_exactly_one_person(spark, data_dir):
    credited = [
        row
        for row in read_parquet_rows(data_dir, "movies")
        if (row["director"] or "").strip()
    ]
    resolved = collect_dicts(analyses.director_identity_resolution(spark, data_dir))
    ids = [sorted(row["movie_id"] for row in rows) for rows in (resolved, credited)]
    assert ids[0] == ids[1]
    assert any(row["spellings"] > 1 for row in resolved)
