"""Test that physical plans include the optimizations needed to scale to very large tables."""

import re

import pytest

from filmmart.plans import changes, star_schema
from filmmart.queries.catalog import get_all_queries
from filmmart.sources.tables import read_table
from filmmart.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_rated_movies", "GreaterThan(vote_count,100)"),
        ("top_directors", "GreaterThan(vote_count,50)"),
        ("top_roi", "GreaterThan(budget,0)"),
        ("top_movies_per_genre", "GreaterThan(vote_count,100)"),
        ("slice_top_directors", "GreaterThan(vote_count,50)"),
        ("enrich_within_quota", "EqualTo(http_status,200)"),
        ("crawl_health", "EqualTo(http_status,200)"),
        ("director_track_record", "IsNotNull(director)"),
        ("daily_popularity_chart", "IsNotNull(id)"),
    ],
)
def test_filters_are_pushed_down_and_overview_column_is_pruned(
    spark, sample_dir, plan_of, name, pushed
):
    plan = plan_of(get_all_queries()[name](spark, sample_dir))
    assert any(pushed in filters for filters in re.findall(r"PushedFilters: .*", plan))
    assert not any(
        "overview" in columns for columns in re.findall(r"ReadSchema: .*", plan)
    )


@pytest.mark.parametrize("name", ["top_rated_movies", "top_roi"])
def test_movie_rankings_avoid_shuffle(spark, sample_dir, plan_of, name):
    plan = plan_of(get_all_queries()[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_genre_bridge_avoids_shuffle(spark, sample_dir, plan_of):
    warehouse = Warehouse.open(spark, sample_dir)
    assert " Exchange" not in plan_of(
        star_schema.build_genre_bridge(warehouse.facts, warehouse.genres)
    )


def test_small_upsert_uses_broadcast_joins(spark, sample_dir, plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    updates_df = star_schema.clean_movies(
        read_table(spark, sample_dir, "raw_movies").limit(1)
    )
    existing_df = Warehouse.open(spark, sample_dir).facts_with_recency
    plan = plan_of(changes.upsert_movies(existing_df, updates_df))
    assert "BroadcastHashJoin LeftAnti" in plan and "BroadcastHashJoin LeftSemi" in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, sample_dir, plan_of
):
    raw_df = read_table(spark, sample_dir, "raw_movies")
    assert "partial_min_by" in plan_of(
        star_schema.deduplicate_movies(raw_df, star_schema.KEEP_FIRST)
    )
