"""Test that skew-resistant operators match naive implementations and distribute hot keys."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from filmmart.operators.effects import fit_member_effects
from filmmart.operators.graphs import connected_components, page_rank
from filmmart.operators.huber import fit_huber_regression
from filmmart.operators.lookup_join import lookup_join
from filmmart.operators.ordered import OrderedRows
from filmmart.operators.ranks import compute_exact_quantiles
from filmmart.sources.tables import from_records
from tests.support import assert_rows_equal, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about half the rows have key 0 and most amounts are null."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 101)
    amount = F.when(F.col("id") % 499 < 3, F.col("id") % 7)
    return spark.range(NUM_ROWS, numPartitions=5).withColumns(
        {"key": key, "amount": amount}
    )


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    df = skewed.withColumn("key", F.nullif("key", F.lit(5)))
    lookup_df = spark.range(60).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("found")
    )
    expected_df = df.join(lookup_df, "key", how).select(*df.columns, "found")
    assert_rows_equal(
        collect_tuples(lookup_join(df, lookup_df, ["key"], ["id"], how)),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, hot_key):
    df = skewed.withColumn(
        "key", F.when(F.col("key") == 0, hot_key).otherwise(F.col("key"))
    )
    joined_df = lookup_join(df, spark.range(60).toDF("key"), ["key"], ["id"])
    assert get_max_partition_size(joined_df) < NUM_ROWS / 4


@pytest.mark.parametrize(
    "cut",
    [
        lambda df: OrderedRows.by_range(df, ["key"], ["id"]),
        lambda df: OrderedRows.splitting_hot_keys(df, "key", ["id"]),
        lambda df: OrderedRows.by_block(
            df, ["key"], ["id"], F.floor(F.col("id") / 100)
        ),
    ],
)
def test_ordered_scans_match_window_functions(skewed, cut):
    actual_df = (
        cut(skewed)
        .with_totals_before(rows=F.lit(1), total=F.col("amount"))
        .with_last_before("last", F.col("amount"))
        .rows
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "id",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)),
        F.last("amount", ignorenulls=True).over(preceding_window),
    )
    assert_rows_equal(
        collect_tuples(actual_df.select("id", "rows", "total", "last")),
        collect_tuples(expected_df),
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_ordered_scans_distribute_hot_key_across_partitions(skewed, hot_key):
    df = skewed.withColumn(
        "key", F.when(F.col("key") == 0, hot_key).otherwise(F.col("key"))
    )
    assert (
        get_max_partition_size(OrderedRows.by_range(df, ["key"], ["id"]).rows)
        < NUM_ROWS / 4
    )
    blocks_df = OrderedRows.splitting_hot_keys(df, "key", ["id"]).blocked.drop(
        "id", "amount"
    )
    assert (
        blocks_df.groupBy(blocks_df.columns).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 8
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        "one": [3.0],
        "two far apart": [1e-12, 1e15],
        "tied": [2.0] * 500 + [1.0, 9.0],
        "in one cell": [1 + rng.random() * 1e-9 for _ in range(400)],
        "spread": [rng.lognormvariate(0, 3) for _ in range(1001)],
    }
    probabilities = {
        "lowest": 0.0,
        "lower": 0.25,
        "middle": 0.5,
        "high": 0.9,
        "highest": 1.0,
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    df = from_records(spark, records, "name string, value double")
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_rows_equal(
        collect_tuples(compute_exact_quantiles(df, ["name"], "value", probabilities)),
        expected,
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges_df = from_records(
        spark, [*chain, *star, (5000, 5001), (5001, 5000)], "a bigint, b bigint"
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert_rows_equal(
        collect_tuples(components_df.drop("component")),
        [(0, 301), (1000, 200), (5000, 2)],
    )


def test_page_rank_converges_on_star_graph_across_checkpoint(spark):
    edges_df = spark.range(1, 21).select(
        F.lit(0).cast("bigint").alias("a"), F.col("id").alias("b")
    )
    ranks = {
        node: rank
        for node, _, rank in collect_tuples(
            page_rank(edges_df, iterations=12, damping=0.1)
        )
    }
    assert ranks[0] == pytest.approx((1 + 0.1 * 20) / 1.1)
    assert sum(ranks.values()) == pytest.approx(21)


def test_huber_regression_converges_on_edge_cases(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300)
    binary_x = np.repeat([0.0, 1.0], 150)
    groups = {
        "on a line": (x, 2 + 3 * x),
        "a fifth mistyped": (
            x,
            17 + x + rng.normal(size=300) - 14 * (rng.random(300) < 0.2),
        ),
        "nearly no inliers": (x, 40 * rng.standard_cauchy(300)),
        "flat minimum": (binary_x, np.tile([-9.0, 9.0], 150)),
        "narrow": (5 + binary_x * 1e-7, rng.normal(size=300) * 3),
    }
    records = [(name, *point) for name, axes in groups.items() for point in zip(*axes)]
    points_df = from_records(spark, records, "name string, x double, y double")
    fits = fit_huber_regression(points_df, "name", F.col("x"), F.col("y"))
    for name, (xs, ys) in groups.items():
        clipped_residuals = np.clip(
            ys - fits[name].intercept - fits[name].slope * xs, -1, 1
        )
        z_scores = (xs - xs.mean()) / xs.std()
        assert [
            clipped_residuals.mean(),
            (clipped_residuals * z_scores).mean(),
        ] == pytest.approx([0, 0], abs=1e-7), name


def test_member_effects_match_closed_form_ridge_solution(spark):
    rng = np.random.default_rng(2)
    members = np.where(rng.random(900) < 1 / 3, 0, rng.integers(0, 60, 900))
    years = (members // 4 + rng.integers(0, 5, 900)) % 20
    values = 6 + members % 3 + years / 10 + rng.normal(size=900)
    design = np.hstack([np.eye(60)[members], np.eye(20)[years]])
    regularized_gram = design.T @ design + 5 * np.eye(80)
    effects = np.linalg.solve(regularized_gram, design.T @ (values - values.mean()))

    records = zip(members.tolist(), (years + 1990).tolist(), values.tolist())
    df = from_records(spark, records, "member int, released int, value double")
    expected = [
        (member, int((members == member).sum()), float(values.mean() + effects[member]))
        for member in set(members.tolist())
    ]
    assert_rows_equal(
        collect_tuples(fit_member_effects(df, "member", "released", "value", 5)),
        expected,
    )
