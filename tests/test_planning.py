"""Tests for prediction diagnostics: comparable movies, feature drift and feature effects."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmmart.functions.categories import budget_category
from filmmart.ml.inspection import compute_feature_drift
from filmmart.sources.tables import from_records
from tests.support import assert_rows_equal, collect_dicts, table, collect_tuples

MOVIE_SCHEMA = (
    "movie_id long, original_language string, runtime int, release_year int, budget long,"
    " revenue long, title string, vote_average double"
)


def assert_nearest_neighbours(result_df, plans, movies):
    def add_feature_vectors(rows):
        valid_rows = (
            r for r in rows if (r["budget"] or 0) > 0 and (r["runtime"] or 0) > 0
        )
        return [
            r
            | {"at": np.array([r["runtime"], r["release_year"], math.log(r["budget"])])}
            for r in valid_rows
            if r["release_year"] is not None
        ]

    candidates = {
        m["movie_id"]: m for m in add_feature_vectors(movies) if (m["revenue"] or 0) > 0
    }
    features = np.array([m["at"] for m in candidates.values()])
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    languages = np.array([m["original_language"] for m in candidates.values()])
    plans, expected = {p["plan_id"]: p for p in add_feature_vectors(plans)}, []
    for plan_id, plan in plans.items():
        language_mask = (languages == plan["original_language"]) & (
            plan["original_language"] is not None
        )
        nearest_distances = np.sort(
            np.linalg.norm((features[language_mask] - plan["at"]) / scale, axis=1)
        )[:5].tolist()
        expected += [
            (plan_id, rank, distance)
            for rank, distance in enumerate(nearest_distances, 1)
        ]

    rows = collect_dicts(result_df)
    assert_rows_equal(
        [(row["plan_id"], row["place"], row["distance"]) for row in rows], expected
    )
    assert len({(row["plan_id"], row["movie_id"]) for row in rows}) == len(rows)
    for row in rows:
        plan, movie = plans[row["plan_id"]], candidates[row["movie_id"]]
        assert row["distance"] == pytest.approx(
            np.linalg.norm((movie["at"] - plan["at"]) / scale)
        )
        assert movie["original_language"] == plan["original_language"]
        assert all(
            row[name] == movie[name] for name in ("title", "vote_average", "revenue")
        )


def test_feature_drift_matches_hand_computed_values(spark):
    shared_features = {"popularity": 1.0, "vote_count": 1, "budget_category": "Low"}
    rows = [
        (n, "en", runtime, 2000, 5, 1, "t", 5.0)
        for n, runtime in enumerate((80, 90, 90, 100))
    ]
    constant_columns = {name: F.lit(value) for name, value in shared_features.items()}
    facts_df = from_records(spark, rows, MOVIE_SCHEMA).withColumns(
        constant_columns | {"release_date": F.curdate()}
    )
    plan = {
        **shared_features,
        "release_year": 2000,
        "budget": 5,
        "original_language": "en",
        "runtime": 100,
    }
    plans = [plan, plan | {"runtime": 120, "original_language": None, "budget": None}]
    drift = {
        row[0]: row[1:]
        for row in collect_tuples(
            compute_feature_drift(facts_df, table(spark, "planned_movies", plans))
        )
    }
    assert drift.pop("runtime") == (4, 2, 0.75, 1)
    assert drift.pop("budget") == drift.pop("original_language") == (4, 2, 0.5, 1)
    assert list(drift.values()) == [(4, 2, 0.0, 0)] * 4
