from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filmmart.llm import neighbours, queries, similar_embeddings
from filmmart.llm.binary_codes import HammingIndex, learn_rotation
from filmmart.llm.neighbours import nearest_neighbours
from filmmart.llm.projected_search import (
    ProjectedIndex,
    Shortlists,
    chi_square_quantile,
)
from filmmart.llm.similar_embeddings import cluster_similar_embeddings
from filmmart.llm.vectors import normalize_rows
from tests.llm.corpus import compute_component_ids, with_conflicting_columns
from tests.support import read_parquet_rows, collect_tuples

EMBEDDING_DIM = 32
INVALID_VECTORS = [None, [], [0.0] * EMBEDDING_DIM, [1.0] * 3] + [
    [value] + [1.0] * (EMBEDDING_DIM - 1)
    for value in (None, float("nan"), float("-inf"))
]


def create_embeddings_df(spark, ids, vectors):
    """Create an embeddings DataFrame, appending one row for each kind of invalid vector.

    IDs of the invalid rows start at 10,000 and increase in steps of 20.
    """
    ids = pa.array(
        [*ids, *range(10_000, 10_000 + 20 * len(INVALID_VECTORS), 20)], pa.int64()
    )
    embeddings = pa.array(
        [*map(list, vectors), *INVALID_VECTORS], pa.list_(pa.float32())
    )
    table = pa.table({"vec_id": ids, "embedding": embeddings})
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def generate_clustered_vectors(seed, num_vectors, num_clusters, noise):
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((num_clusters, EMBEDDING_DIM))[
        rng.integers(0, num_clusters, num_vectors)
    ]
    vectors = centroids + noise * rng.standard_normal((num_vectors, EMBEDDING_DIM))
    return vectors.astype(np.float32).astype(float)


def compute_exact_adjacency(vectors):
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_embeddings, "MEMBERS_PER_GROUP", 40)
    groups = [
        generate_clustered_vectors(1, 300, 200, 0.1),
        generate_clustered_vectors(2, 250, 1, 0.02),
        generate_clustered_vectors(3, 50, 2, 0),
    ]
    vectors = np.vstack([*groups, 4 * groups[0][:20], -groups[0][:20]])
    ids = [None, 7, *range(2, len(vectors) - 1), None]
    adjacency = compute_exact_adjacency(vectors)
    expected = Counter(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            compute_component_ids(ids, np.argwhere(adjacency)),
        )
    )
    expected.update(
        (10_000 + 20 * n, 0, 10_000 + 20 * n) for n in range(len(INVALID_VECTORS))
    )

    actual = collect_tuples(
        cluster_similar_embeddings(create_embeddings_df(spark, ids, vectors))
    )
    assert Counter(row[:3] for row in actual) == expected
    component_ids = set(compute_component_ids(range(len(ids)), np.argwhere(adjacency)))
    assert sum(row[3] for row in actual) == len(component_ids) + len(INVALID_VECTORS)


def test_edges_near_threshold_have_high_recall_and_no_false_positives(spark):
    vectors = (
        (generate_clustered_vectors(4, 1500, 150, 0.45) + 1)
        .astype(np.float32)
        .astype(float)
    )
    exact_degrees = compute_exact_adjacency(vectors).sum(axis=1)
    result_df = cluster_similar_embeddings(
        create_embeddings_df(spark, range(1500), vectors)
    )
    degrees = np.array([row[1] for row in sorted(collect_tuples(result_df))[:1500]])
    assert (
        exact_degrees.sum() > 3000
        and (degrees <= exact_degrees).all()
        and degrees.sum() >= 0.98 * exact_degrees.sum()
    )


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 64)) * np.linspace(0.1, 3, 64)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(64), abs=1e-9)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    assert (
        np.abs(points @ rotation).sum() > 1.02 * np.abs(points @ random_rotation).sum()
    )
    codes = HammingIndex.learn(points + 2, 8, 0.9, 0.99).codes(points + 2)
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.06
    )


@pytest.mark.parametrize("shape", [(1, 1), (1, 8), (30, 2), (5, 200)])
def test_hamming_index_trains_on_degenerate_sample_shapes(shape):
    sample = np.random.default_rng(0).standard_normal(shape)
    assert HammingIndex.learn(sample, 4, 0.9, 0.999).tables >= 1


def check_neighbours_and_get_recall(result_df, ids, vectors):
    """Validate neighbour ranks and scores, and return recall against the exact top 20."""
    neighbours_by_query = defaultdict(list)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    for query_id, rank, vec_id, score in sorted(collect_tuples(result_df)):
        assert score == pytest.approx(
            vectors[index_by_id[query_id]] @ vectors[index_by_id[vec_id]], abs=1e-12
        )
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) and vec_id != query_id
    assert set(neighbours_by_query) == {vec_id for vec_id in ids if vec_id % 20 == 0}
    hits = 0
    for query_id, top_k in neighbours_by_query.items():
        assert top_k == sorted(set(top_k)) and len(top_k) == min(20, len(ids) - 1)
        scores = (vectors * vectors[index_by_id[query_id]]).sum(axis=1)
        expected_ids = [
            vec_id for _, vec_id in sorted(zip(-scores, ids)) if vec_id != query_id
        ][:20]
        hits += len({vec_id for _, vec_id in top_k} & set(expected_ids))
    return hits / sum(map(len, neighbours_by_query.values()))


def test_recall_across_shards_with_varying_norms_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_TASK", 700 * EMBEDDING_DIM)
    scaled = (
        generate_clustered_vectors(5, 1400, 40, 0.7)
        * 2.0 ** (np.arange(1400) % 3)[:, None]
    )
    vectors = np.vstack([scaled, 4 * generate_clustered_vectors(6, 700, 1, 0)])
    ids = range(-100, 2000)
    result_df = nearest_neighbours(
        create_embeddings_df(spark, ids, vectors), F.col("vec_id") % 20 == 0
    )
    assert check_neighbours_and_get_recall(result_df, ids, vectors) >= 0.95


def test_queries_probe_few_shards_when_clusters_are_tight(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_TASK", 200 * EMBEDDING_DIM)
    original_visits = neighbours._visits
    probe_counts = []

    def spy_visits(routed_df, shard_counts):
        probes_df = original_visits(routed_df, shard_counts)
        probe_counts.extend([probes_df.count(), routed_df.count() * shard_counts.sum()])
        return probes_df

    monkeypatch.setattr(neighbours, "_visits", spy_visits)
    vectors = (
        normalize_rows(generate_clustered_vectors(8, 2000, 40, 0.05))
        .astype(np.float32)
        .astype(float)
    )
    result_df = nearest_neighbours(
        create_embeddings_df(spark, range(2000), vectors), F.col("vec_id") % 20 == 0
    )
    assert check_neighbours_and_get_recall(result_df, range(2000), vectors) >= 0.95
    actual_probes, max_probes = probe_counts
    assert 0 < actual_probes < 0.4 * max_probes


def test_full_recall_with_shards_smaller_than_k_and_negative_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_TASK", 4 * EMBEDDING_DIM)
    vectors = (
        generate_clustered_vectors(9, 15, 1, 0.3)
        * np.where(np.arange(15), -1, 1)[:, None]
    )
    result_df = nearest_neighbours(
        create_embeddings_df(spark, range(15), vectors), F.col("vec_id") == 0
    )
    assert check_neighbours_and_get_recall(result_df, range(15), vectors) == 1


def test_query_recall(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        check_neighbours_and_get_recall(
            queries.embedding_neighbours(spark, sample_dir), ids, vectors
        )
        >= 0.95
    )


def test_returns_all_candidates_when_fewer_than_k_and_keeps_duplicate_ids(spark):
    vectors = np.eye(EMBEDDING_DIM)[[0, 0, 1, 0]] * [[1], [2], [1], [9]]
    result_df = nearest_neighbours(
        create_embeddings_df(spark, [0, 0, 3, None], vectors), F.col("vec_id") == 0
    )
    assert (
        sorted(collect_tuples(result_df)) == [(0, 1, 0, 2.0)] * 2 + [(0, 2, 3, 0.0)] * 2
    )


def test_early_termination_skips_most_of_clustered_shard():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    vectors = normalize_rows(generate_clustered_vectors(7, 8000, 100, 0.3))
    keys = np.arange(8000)
    index = ProjectedIndex(keys, vectors, 12)
    top_k = Shortlists(index, keys[:50], vectors[:50], 20)
    index.expand(top_k, chi_square_quantile(0.97, 12))
    assert len(top_k.rows) == 50 * 20 and top_k.verified < 0.05 * 50 * 8000


def test_local_score_threshold_prunes_distant_shard():
    local_vectors = normalize_rows(generate_clustered_vectors(10, 50, 1, 0.3))
    distant_vectors = normalize_rows(generate_clustered_vectors(11, 4000, 100, 0.3))
    index = ProjectedIndex(np.arange(50, 4050), distant_vectors, 12)
    verified_fractions = []
    for thresholds in -np.inf, np.sort(local_vectors @ local_vectors.T, axis=1)[:, -21]:
        top_k = Shortlists(index, np.arange(50), local_vectors, 20, thresholds)
        index.expand(top_k, chi_square_quantile(0.97, 12))
        verified_fractions.append(top_k.verified / (50 * 4000))
    assert (
        verified_fractions[0] > 0.25
        and verified_fractions[1] < 0.02
        and not len(top_k.rows)
    )


def test_no_queries(spark):
    df = create_embeddings_df(
        spark, range(5), generate_clustered_vectors(12, 5, 2, 0.3)
    )
    assert nearest_neighbours(df, F.lit(None).cast("boolean")).count() == 0


def test_no_valid_vectors(spark):
    df = create_embeddings_df(spark, [], [])
    assert nearest_neighbours(df, F.lit(True)).count() == 0
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert cluster_similar_embeddings(df.limit(0)).count() == 0
