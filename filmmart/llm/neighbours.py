"""Approximate nearest neighbour search by inner product, for a set of queries over a whole table.

A shallow kd-tree, built from a sample, partitions the table into regions of similar directions.
Each region is split into shards of bounded size. One task indexes a shard with
:mod:`filmmart.llm.projected_search` and processes a bounded block of queries.

A query first searches its own shard. Its k-th best score there becomes the threshold for the other
shards: it is routed only to regions that the stopping test does not prune, scores only the
candidates within its search radius, and returns only rows that meet the threshold.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_offsets,
)
from filmmart.llm.projected_search import (
    KdTree,
    ProjectedIndex,
    Regions,
    project_directions,
)
from filmmart.llm.runtime import (
    Batches,
    Columns,
    Scratch,
    map_batches,
    map_each_batch,
    map_groups,
    materialize,
    with_surrogate_key,
)
from filmmart.llm.vectors import to_matrix, compute_norms, filter_valid_vectors
from filmmart.sources.tables import from_records

# Approximate upper bound on the number of vector components in a shard or a block of queries.
VALUES_PER_TASK = 2**21
# These limit the sample size, and therefore all data that is collected or sent to every task.
MOST_REGIONS, SAMPLE_PER_REGION = 4096, 32
_ROUTING_BATCH_SIZE = 1024
_VECTOR_COLUMNS = ["key", "vec_id", "embedding"]
_RESULT_SCHEMA = "query long, query_id long, key long, vec_id long, score double"


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    projections: int = 12,
    confidence: float = 0.97,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each row matching ``is_query``, excluding itself.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact inner product ``score``. Ties are
    broken by the smaller id.

    The regions are learned from at most ``MOST_REGIONS * SAMPLE_PER_REGION`` rows, but every row is
    indexed, and each true neighbour is found with a probability of about ``confidence`` or higher.
    Rows that have a null id or fail :func:`~filmmart.llm.vectors.filter_valid_vectors` are dropped;
    if none remain, the result is empty. Rows with duplicate ids are treated as separate vectors.
    Additional columns are used only to evaluate ``is_query``.
    """
    if projections % 2:
        raise ValueError("the number of projections must be even")
    spark = embeddings.sparkSession
    query_flag = F.coalesce(is_query, F.lit(False)).alias("asks")
    flagged = embeddings.select(F.col("vec_id").cast("bigint"), "embedding", query_flag)
    rows = filter_valid_vectors(
        with_surrogate_key(flagged.dropna(subset="vec_id"), "vec_id")
    )
    num_rows, dimensions = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not num_rows:
        return from_records(
            spark, [], "query_id long, rank int, vec_id long, score double"
        )

    rows_per_task = max(VALUES_PER_TASK // dimensions, 1)
    num_regions = min(
        2 ** math.ceil(math.log2(max(num_rows / rows_per_task, 1))), MOST_REGIONS
    )
    with Scratch(spark, "neighbours") as scratch:
        partitioned = scratch.stage(
            _with_region(rows, num_rows, num_regions, projections)
        )
        regions, region_sizes = _compute_region_stats(
            partitioned, num_regions, projections
        )
        shards = -(-region_sizes // rows_per_task)
        partitioned = partitioned.withColumn(
            "shard", F.pmod(F.xxhash64("region", "key"), _lookup_by_region(shards))
        )
        search_cell = partial(_search_cell, k, projections, confidence)
        search = partial(_search, partitioned, shards, rows_per_task, search_cell)

        queries = partitioned.filter("asks")
        local_matches = scratch.stage(
            search(queries.withColumn("bar", F.lit(-math.inf)))
        )
        routed = scratch.stage(
            _with_routes(
                _with_score_threshold(queries, local_matches, k), regions, confidence
            )
        )
        matches = local_matches.union(search(_visits(routed, shards)))
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "key")
        )
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return materialize(ranked.filter(F.col("rank") <= k), "nearest-neighbours")


def _with_region(rows: DataFrame, size: int, count: int, projections: int) -> DataFrame:
    """Add a ``region`` column assigning each of ``size`` rows to one of up to ``count`` regions."""
    sample_size = count * SAMPLE_PER_REGION
    key_hash = F.xxhash64("key")
    sample = (
        rows.filter(F.pmod(key_hash, size) < 2 * sample_size)
        .orderBy(key_hash)
        .limit(sample_size)
    )
    sample_points = to_matrix(
        _points(sample, projections).toArrow()["point"].combine_chunks()
    )
    tree = KdTree(
        sample_points,
        np.arange(len(sample_points)),
        math.ceil(len(sample_points) / count),
    )

    def assign_regions(batch: pa.RecordBatch) -> Columns:
        points = project_directions(to_matrix(batch["embedding"]), projections)
        return *batch.columns, tree.leaf_numbers(points)

    return map_each_batch(rows, assign_regions, _extend_schema(rows, "region int"))


def _points(rows: DataFrame, projections: int, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, each vector's norm (``length``) and projected direction (``point``)."""

    def project(batch: pa.RecordBatch) -> Columns:
        vectors = to_matrix(batch["embedding"])
        points = project_directions(vectors, projections)
        return (
            *batch.columns[:-1],
            compute_norms(vectors),
            to_list_array(points.ravel(), row_offsets(points)),
        )

    schema = _extend_schema(
        rows.select(*keep_cols), "length double, point array<double>"
    )
    return map_each_batch(rows.select(*keep_cols, "embedding"), project, schema)


def _compute_region_stats(
    partitioned: DataFrame, count: int, projections: int
) -> tuple[Regions, np.ndarray]:
    """Return the bounds of the non-empty regions and the row counts of all ``count`` regions."""
    axes = [F.col("point")[axis] for axis in range(projections)]
    corners = (
        F.array(*map(agg_fn, axes)).alias(agg_fn.__name__) for agg_fn in (F.min, F.max)
    )
    by_region = _points(partitioned, projections, "region").groupBy("region")
    stats = by_region.agg(F.count("*"), F.max("length"), *corners).collect()
    region_ids, row_counts, *bounds = map(np.array, zip(*stats))
    region_sizes = np.zeros(count, np.int64)
    region_sizes[region_ids] = row_counts
    return Regions(region_ids, *bounds), region_sizes


def _with_score_threshold(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """Add each query's k-th best score as its threshold, ``bar`` (-inf if under ``k`` matches)."""
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("bar")
    thresholds = matches.groupBy(F.col("query").alias("key")).agg(kth_score)
    return queries.join(thresholds, "key", "left").fillna(-math.inf, ["bar"])


def _with_routes(queries: DataFrame, regions: Regions, confidence: float) -> DataFrame:
    """Add each query's ``route``: the regions that may contain a row meeting its threshold."""

    def route_queries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch.slice(offset, _ROUTING_BATCH_SIZE)
                query_args = to_matrix(chunk["embedding"]), chunk["bar"].to_numpy()
                yield *chunk.columns, to_list_array(
                    *regions.open_to(*query_args, confidence)
                )

    return map_batches(
        queries, route_queries, _extend_schema(queries, "route array<int>")
    )


def _visits(routed: DataFrame, shards: np.ndarray) -> DataFrame:
    """Explode each query into a row per ``region`` and ``shard`` on its route, except its own."""
    location = F.struct("region", "shard")
    return (
        routed.select(
            *_VECTOR_COLUMNS,
            "bar",
            location.alias("home"),
            F.explode("route").alias("region"),
        )
        .withColumn("shard", _explode_range(_lookup_by_region(shards)))
        .filter(location != F.col("home"))
    )


def _search(
    partitioned: DataFrame,
    shards: np.ndarray,
    rows_per_task: int,
    answer: Callable[[Batches], Iterator[Columns]],
    queries: DataFrame,
) -> DataFrame:
    """Apply ``answer`` to each cell: one shard paired with one block of the queries routed to it.

    A shard with many queries is replicated once per block.
    """
    block_counts = np.zeros_like(shards)
    for region, num_queries in queries.groupBy("region").count().collect():
        block_counts[region] = math.ceil(num_queries / shards[region] / rows_per_task)
    cell_offsets = lengths_to_offsets(shards * block_counts)
    replicas = _lookup_by_region(block_counts)

    index_rows = partitioned.filter(replicas > 0).withColumns(
        {"bar": F.lit(None), "block": _explode_range(replicas)}
    )
    query_rows = queries.withColumn("block", F.pmod(F.xxhash64("key"), replicas))
    cell_id = (
        _lookup_by_region(cell_offsets) + F.col("shard") * replicas + F.col("block")
    ).cast("int")
    columns = [*_VECTOR_COLUMNS, "bar", cell_id.alias("cell")]
    cells = index_rows.select(columns).union(query_rows.select(columns))
    by_cell = cells.repartitionById(max(int(cell_offsets[-1]), 1), "cell")
    return map_groups(
        by_cell.sortWithinPartitions("cell", "key"), "cell", answer, _RESULT_SCHEMA
    )


def _search_cell(
    k: int, projections: int, confidence: float, batches: Batches
) -> Iterator[Columns]:
    cell = pa.concat_batches(list(batches))
    queries = cell.filter(cell["bar"].is_valid())
    shard = cell.filter(cell["bar"].is_null())
    if not len(queries) or not len(shard):
        return
    shard = shard.take(_limit_duplicate_vectors(to_matrix(shard["embedding"]), k + 1))
    index = ProjectedIndex(
        shard["key"].to_numpy(), to_matrix(shard["embedding"]), projections
    )
    query_args = (
        queries["key"].to_numpy(),
        to_matrix(queries["embedding"]),
        queries["bar"].to_numpy(),
    )
    query_ids = queries.select(["key", "vec_id"])
    row_ids = shard.select(["key", "vec_id"])
    for query_indices, row_indices, scores in index.search(*query_args, k, confidence):
        yield *query_ids.take(query_indices).columns, *row_ids.take(
            row_indices
        ).columns, scores


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` of each vector; later ones lose every tie."""
    groups = (
        to_binary_array(vectors, row_offsets(vectors))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.sort(
        np.argsort(groups, kind="stable")[
            concat_ranges(0, np.bincount(groups)) < max_copies
        ]
    )


def _lookup_by_region(values: np.ndarray) -> Column:
    return F.lit(values)[F.col("region")]


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _extend_schema(rows: DataFrame, extra_fields: str) -> str:
    return ", ".join([*map(" ".join, rows.dtypes), extra_fields])
