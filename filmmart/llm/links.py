"""Shared helpers for near-duplicate operators: bucket tiling and connected components."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.llm.arrays import factorize, run_offsets
from filmmart.llm.runtime import (
    Batches,
    Columns,
    Scratch,
    coalesce_batches,
    map_batches,
)
from filmmart.operators.graphs import connected_components

# Number of edges a single task can process in about a second and tens of megabytes of memory.
FEW_LINKS = 500_000
_TILE_COLUMNS = ["bucket", "tile"]
_BLOCK_BYTES = 4 * 2**20
# Row slices for the two sides of each tile in a block. Both sides may be the same slice.
Tiles = Iterator[tuple[slice, slice]]


def map_tiles(
    members: DataFrame,
    features: DataFrame,
    group_size: int,
    compare: Callable[[pa.RecordBatch, Tiles], Iterator[Columns]],
    schema: str,
    scratch: Scratch,
) -> DataFrame:
    """Compare the members of each bucket in tiles of bounded size, distributed across all tasks.

    ``members`` has ``bucket``, ``key`` and the ``root`` of its current component; ``features`` is
    joined on key. Each bucket is hashed into groups of about ``group_size``, and each pair of
    groups to compare forms a tile. The largest component is only compared with members outside it,
    so the cost is linear for a cluster of near-duplicates with a few outliers.
    """
    mixed_buckets = scratch.stage(
        members.groupBy("bucket", "root")
        .agg(F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("size", "root")).alias("largest"),
            F.sum("size").alias("size"),
        )
        .filter("largest.size < size")
    )
    inside_groups = F.ceil(F.col("largest.size") / group_size)
    outside_groups = F.ceil((F.col("size") - F.col("largest.size")) / group_size)
    in_largest = F.col("root") == F.col("largest.root")
    key_hash = F.xxhash64("key")
    is_small = F.col("size") <= group_size
    group_id = F.when(
        in_largest, outside_groups + F.pmod(key_hash, inside_groups)
    ).otherwise(F.pmod(key_hash, outside_groups))
    num_replicas = (
        F.when(is_small, 1)
        .when(in_largest, outside_groups)
        .otherwise(outside_groups + inside_groups)
    )
    replicas = members.join(mixed_buckets, "bucket").select(
        *members.columns,
        F.when(is_small, 0).otherwise(group_id).alias("side"),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias("other"),
    )
    tile = F.shiftleft(F.least("side", "other"), 32) + F.greatest("side", "other")
    tiled = (
        replicas.join(features, "key")
        .withColumn("tile", tile)
        .repartition(*_TILE_COLUMNS)
    )

    def compare_tiles(batches: Batches) -> Iterator[Columns]:
        for block in coalesce_batches(
            batches, _BLOCK_BYTES, keep_together=_TILE_COLUMNS
        ):
            yield from compare(block, _iter_tiles(block))

    # The sort is a total order, so a retried task emits exactly the same edges.
    return map_batches(
        tiled.sortWithinPartitions(*_TILE_COLUMNS, "side", "key"), compare_tiles, schema
    )


def _iter_tiles(block: pa.RecordBatch) -> Tiles:
    sides = block["side"].to_numpy()
    other_sides = block["other"].to_numpy()
    offsets = run_offsets(*(block[name].to_numpy() for name in _TILE_COLUMNS)).tolist()
    for start, end in zip(offsets, offsets[1:]):
        if sides[start] != sides[end - 1]:
            boundary = start + int(np.searchsorted(sides[start:end], sides[end - 1]))
            yield slice(start, boundary), slice(boundary, end)
        elif sides[start] == other_sides[start] and end - start > 1:
            yield slice(start, end), slice(start, end)


def spanning_edges(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return non_roots, roots[non_roots]


def sparsify_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`spanning_edges` to edges between arbitrary keys."""
    keys, nodes = factorize(np.append(src, dst))
    members, roots = spanning_edges(*np.split(nodes, 2), len(keys))
    return keys[members], keys[roots]


def least_reachable(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``key`` to its ``root``, the smallest key reachable over the staged edges
    (``a``, ``b``). Small graphs run in a single task; larger ones use distributed contraction.
    """

    def find_local_components(batches: Batches) -> Iterator[Columns]:
        if edge_batches := list(batches):
            yield sparsify_edges(
                *(column.to_numpy() for column in pa.concat_batches(edge_batches))
            )

    if edges.count() <= FEW_LINKS:
        return scratch.stage(
            map_batches(
                edges["a", "b"].coalesce(1),
                find_local_components,
                "key long, root long",
            )
        )
    nodes = scratch.stage(connected_components(edges["a", "b"])).toDF(
        "key", "component"
    )
    roots = scratch.stage(nodes.groupBy("component").agg(F.min("key").alias("root")))
    return scratch.stage(
        nodes.join(roots, "component").filter("key <> root")["key", "root"]
    )


def assign_components(rows: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` to keyed rows, using roots from :func:`least_reachable`."""
    ids = rows.select(
        F.col("key").alias("root"), F.col(id_column).alias("component_id")
    )
    is_root = F.col("root").isNull()
    component = F.when(is_root, F.col(id_column)).otherwise(F.col("component_id"))
    joined = rows.join(roots.join(ids, "root"), "key", "left")
    return joined.select(
        *rows.columns, component.alias("component_id"), is_root.alias("kept")
    )
