"""Cluster near-duplicate embeddings using binary-code retrieval and exact cosine verification.

Identical vectors are deduplicated first. Each remaining vector is assigned to one bucket per hash
table, and buckets are searched in tiles of bounded size. A pair is counted only in the first table
that retrieves it, so a tile emits just a count and one edge per vector instead of a row per pair.

Vectors within half the threshold angle of the same leader are all neighbors of each other. Leaders
are chosen from dense regions of the sample, so that large groups of near-duplicates can be counted
without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.llm.arrays import to_list_array, row_offsets
from filmmart.llm.binary_codes import HammingIndex
from filmmart.llm.links import (
    Tiles,
    assign_components,
    least_reachable,
    map_tiles,
    spanning_edges,
)
from filmmart.llm.runtime import (
    Columns,
    Scratch,
    map_each_batch,
    materialize,
    with_surrogate_key,
)
from filmmart.llm.vectors import (
    to_matrix,
    normalize_rows,
    rescale_rows,
    filter_valid_vectors,
)
from filmmart.sources.tables import from_records

# Target bucket size, which determines the length of the code substrings.
VECTORS_PER_BUCKET = 256
MEMBERS_PER_GROUP = 512
_MIN_FOLLOWERS = 4
_TABLE_SHIFT = 48


def cluster_similar_embeddings(
    embeddings_df: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    sample_size: int = 4096,
) -> DataFrame:
    """Group embeddings into connected components by cosine similarity.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows found with
    similarity of at least ``cosine``), ``component_id`` (the minimum id in the component) and
    ``kept`` (true for one row per component).

    The codes are trained on at most ``sample_size`` vectors, but every vector is indexed. Recall is
    about ``recall`` at the threshold and higher for closer pairs; no pair below the threshold is
    linked. Rows rejected by :func:`~filmmart.llm.vectors.filter_valid_vectors` have no links. Rows
    with duplicate ids are treated as separate vectors, and null ids sort last. Other columns are
    ignored.
    """
    keyed_df = with_surrogate_key(
        embeddings_df.select(F.col("vec_id").cast("bigint"), "embedding"), "vec_id"
    )
    valid_df = filter_valid_vectors(keyed_df.select("key", "embedding"))
    with Scratch(embeddings_df.sparkSession, "similar-embeddings") as scratch:
        distinct_df = scratch.stage(
            valid_df.groupBy("embedding").agg(
                F.min("key").alias("first"), F.count("*").alias("count")
            )
        )
        dedup_map_df = scratch.stage(
            valid_df.join(distinct_df, "embedding").drop("embedding")
        )
        pairs_df = _find_similar_pairs(
            distinct_df, cosine, recall, sample_size, scratch
        )
        pairs_df = scratch.stage(
            pairs_df.groupBy("a", "b").agg(F.sum("links").alias("links"))
        )

        edges_df = (
            pairs_df["a", "b"].union(dedup_map_df["key", "first"]).filter("a <> b")
        )
        components_df = assign_components(
            keyed_df["key", "vec_id"], "vec_id", least_reachable(edges_df, scratch)
        )
        degrees_df = scratch.stage(
            pairs_df.groupBy("a").sum("links").toDF("first", "links")
        )
        joined_df = components_df.join(
            dedup_map_df.join(degrees_df, "first", "left"), "key", "left"
        )
        n_links = F.zeroifnull("links") + F.zeroifnull(F.col("count") - 1)
        result_df = joined_df.select(
            "vec_id", n_links.alias("n_links"), "component_id", "kept"
        )
        return materialize(result_df, "embedding-classes")


def _find_similar_pairs(
    distinct_df: DataFrame,
    cosine: float,
    recall: float,
    sample_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges from ``a`` to ``b`` in the same cluster, with partial ``links`` counts for ``a``."""
    schema = "a long, b long, links long"
    num_vectors = distinct_df.count()
    if not num_vectors:
        return from_records(distinct_df.sparkSession, [], schema)
    sample = distinct_df.orderBy(F.xxhash64("first")).limit(sample_size).toArrow()
    unit_vectors = normalize_rows(to_matrix(sample["embedding"].combine_chunks()))
    num_bits = max(4, math.ceil(math.log2(num_vectors / VECTORS_PER_BUCKET)))
    index = HammingIndex.learn(unit_vectors, num_bits, cosine, recall)
    # Cosine of half the threshold angle, plus a margin for floating-point error.
    leader_threshold = math.sqrt((1 + cosine) / 2) + 1e-9
    leaders = _select_leaders(unit_vectors, leader_threshold)
    leader_keys = sample["first"].to_numpy()[leaders]
    leader_vectors = unit_vectors[leaders]

    def index_batch(batch: pa.RecordBatch) -> Columns:
        vectors = to_matrix(batch["embedding"])
        roots = batch["first"].to_numpy().copy()
        if leaders:
            similarities = normalize_rows(vectors) @ leader_vectors.T
            has_leader = similarities.max(axis=1) >= leader_threshold
            roots[has_leader] = leader_keys[similarities.argmax(axis=1)[has_leader]]
        buckets = np.arange(index.tables) << _TABLE_SHIFT | index.substrings(
            index.codes(vectors)
        )
        return (
            batch["first"],
            batch["count"],
            roots,
            to_list_array(buckets.ravel(), row_offsets(buckets)),
        )

    indexed_df = scratch.stage(
        map_each_batch(
            distinct_df,
            index_batch,
            "key long, count long, root long, buckets array<long>",
        )
    )
    group_sizes_df = (
        indexed_df.groupBy("root").agg(F.sum("count").alias("size")).filter("size > 1")
    )
    intra_group_df = indexed_df.join(scratch.stage(group_sizes_df), "root").selectExpr(
        "key", "root", "size - count"
    )
    members_df = indexed_df.select(F.explode("buckets").alias("bucket"), "key", "root")
    vectors_df = distinct_df.withColumnRenamed("first", "key")
    rerank = partial(_rerank, index, cosine)
    return map_tiles(
        members_df, vectors_df, MEMBERS_PER_GROUP, rerank, schema, scratch
    ).union(intra_group_df)


def _select_leaders(unit_vectors: np.ndarray, threshold: float) -> list[int]:
    """Greedily select sample rows with enough neighbors at cosine ``threshold``, densest first."""
    blocks = np.array_split(unit_vectors, len(unit_vectors) // 256 + 1)
    neighbor_counts = np.concatenate(
        [(block @ unit_vectors.T >= threshold).sum(axis=1) for block in blocks]
    )
    leaders = []
    is_eligible = neighbor_counts > _MIN_FOLLOWERS
    for row in np.argsort(-neighbor_counts, kind="stable").tolist():
        if is_eligible[row]:
            leaders.append(row)
            is_eligible &= unit_vectors @ unit_vectors[row] < threshold
    return leaders


def _rerank(
    index: HammingIndex, cosine: float, block: pa.RecordBatch, tiles: Tiles
) -> Iterator[Columns]:
    keys, row_counts, group_ids, buckets = (
        block[name].to_numpy() for name in ("key", "count", "root", "bucket")
    )
    vectors = rescale_rows(to_matrix(block["embedding"]))
    codes = index.codes(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    degrees = np.zeros(len(block), np.int64)
    roots = np.arange(len(block))
    for left, right in tiles:
        table = buckets[left.start] >> _TABLE_SHIFT
        is_cross_group = group_ids[left, None] != group_ids[right]
        a, b = index.candidates(codes[left], codes[right], table, is_cross_group)
        if not len(a):
            continue
        dot_products = (vectors[left] @ vectors[right].T)[a, b]
        a, b = a + left.start, b + right.start
        is_match = (a < b) & (dot_products / (norms[a] * norms[b]) >= cosine)
        a, b = a[is_match], b[is_match]
        np.add.at(degrees, np.append(a, b), row_counts[np.append(b, a)])
        nodes, component_roots = spanning_edges(a, b, len(block))
        roots[nodes] = component_roots
    yield keys[degrees > 0], keys[roots[degrees > 0]], degrees[degrees > 0]
