"""Tests for entity resolution of director credits. All names are fictional."""

import re
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from io import StringIO

from filmmart.plans.credits import resolve_credit_persons
from filmmart.queries.analyses import director_credit_persons
from tests.support import collect_dicts, read_parquet_rows, table, collect_tuples

# (credited name, crew names, expected person ID). A person's ID is their first credit ID.
CREDITS = [
    ("Mira Vandeleur", ["Ed", "Flo", "Temp"], 0),
    ("Vandeleur, Mira", ["Flo"], 0),
    ("MIRA K. VANDELÉUR", ["Ed", "Ed", None], 0),
    ("Mira Vandeluer", ["Ed"], 0),
    ("Mira Vandelleur", ["Flo"], 0),
    ("Mira Vandeleur", None, 0),
    ("Mira Vandeleur", ["Gus", "Temp", ""], 6),
    ("Mira Vandeleur", ["Gus"], 6),
    ("Mara Vandeleur", ["Hal", "Temp", ""], 8),
    ("Al Bo", ["Ida", "Temp"], 9),
    ("Al Do", ["Ida", "Temp"], 10),
    ("al-bo", [], 9),
    ("Anne Onyme", ["Jo"], 12),
    ("Anne Onyme", ["Jo"], 12),
    ("Anne Onyme", ["Kit"], 14),
    ("Anne Onyme", ["Kit"], 14),
    ("Anne Onyme", None, 16),
    *((name, ["Temp"], 17 + n) for n, name in enumerate(["Li", "Mo", "Nu", "Oz"])),
    *((name, ["Ed"], None) for name in (None, "", "?")),
]


def test_merges_typos_and_separates_persons_with_same_name(spark):
    rows = [
        {"credit_id": n, "credited_name": name, "crew_names": crew}
        for n, (name, crew, _) in enumerate(CREDITS)
    ]
    result_df = resolve_credit_persons(table(spark, "director_credits", rows))
    results_by_id = {row["credit_id"]: row for row in collect_dicts(result_df)}
    person_ids = [
        results_by_id[n]["person_id"] if n in results_by_id else None
        for n in range(len(CREDITS))
    ]
    assert person_ids == [person_id for *_, person_id in CREDITS]
    assert results_by_id[3]["person_name"] == "Mira Vandeleur"
    assert [results_by_id[n]["evidence"] for n in (3, 5, 11, 16)] == [
        "crew",
        "name",
        "name",
        "ambiguous",
    ]


def test_matches_typos_in_large_crew_block_without_shuffling_name_variants(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    shuffle_keys = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        shuffle_keys.extend(
            re.findall(r"Exchange hashpartitioning\((.*)", plan.getvalue())
        )
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr("filmmart.plans.credits.NAMES_PER_PART", 1, raising=False)
    names = [f"{letter * 3} Vandeleur" for letter in "abcdefgh"]
    misspelled_names = [name[: n + 4] + name[n + 5 :] for n, name in enumerate(names)]
    rows = [
        {"credit_id": n, "credited_name": name, "crew_names": ["Ed"]}
        for n, name in enumerate(names + misspelled_names + names[:1] * 8)
    ]
    result_df = resolve_credit_persons(table(spark, "director_credits", rows)).orderBy(
        "credit_id"
    )
    assert [row["person_id"] for row in collect_dicts(result_df)] == [
        *range(8),
        *range(8),
        *[0] * 8,
    ]
    assert shuffle_keys and not any("form#" in keys for keys in shuffle_keys)


def test_resolved_persons_match_stored_directors(spark, sample_dir):
    """Use stored directors of single-credit movies as ground truth; the job never reads them."""
    director_by_movie = {
        row["movie_id"]: row["director"]
        for row in read_parquet_rows(sample_dir, "movies")
    }
    credit_counts = Counter(
        row["movie_id"] for row in read_parquet_rows(sample_dir, "director_credits")
    )
    persons_by_director = defaultdict(Counter)
    directors_by_person = defaultdict(Counter)
    resolved_df = director_credit_persons(spark, sample_dir).select(
        "movie_id", "person_id"
    )
    for movie_id, person_id in collect_tuples(resolved_df):
        if credit_counts[movie_id] == 1 and director_by_movie.get(movie_id):
            director = director_by_movie[movie_id].strip().lower()
            persons_by_director[director][person_id] += 1
            directors_by_person[person_id][director] += 1
    del persons_by_director[
        max(
            persons_by_director,
            key=lambda pseudonym: persons_by_director[pseudonym].total(),
        )
    ]

    def compute_purity(clusters):
        return sum(max(cluster.values()) for cluster in clusters) / sum(
            map(Counter.total, clusters)
        )

    assert (
        compute_purity(directors_by_person.values()) >= 0.99
        and compute_purity(persons_by_director.values()) >= 0.93
    )


def test_empty_input(spark, empty_dir):
    assert director_credit_persons(spark, empty_dir).isEmpty()
