"""Connected components and PageRank over undirected edges between nodes ``a`` and ``b``."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.operators.lookup_join import (
    explode_salts,
    lookup_join,
    assign_salt,
    get_salt_count,
)
from filmmart.session import checkpoint_rows

# At or below this edge count, single-task union-find is faster than more contraction passes.
FEW_LINKS = 50_000
_ITERATIONS_PER_CHECKPOINT = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each bigint ``node`` in the edge list with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass relabels every node
    with the minimum hash of itself and its neighbours, merging nodes that get the same label.
    The graph shrinks by a constant factor regardless of topology, so a chain of n nodes needs
    about log n passes. The hash is one-to-one on bigints, so there are no collisions.
    """
    label_mappings: list[DataFrame] = []
    while not label_mappings or edges.count() > FEW_LINKS:
        hashes = (
            F.xxhash64(F.lit(len(label_mappings)), endpoint)
            for endpoint in ("node", "neighbour")
        )
        node_labels = (
            _symmetrize_edges(edges)
            .groupBy("node")
            .agg(F.min(F.least(*hashes)).alias("number"), F.count("*").alias("count"))
        )
        label_mappings.append(checkpoint_rows(node_labels))
        edges = checkpoint_rows(
            _relabel_edges(edges, label_mappings[-1]).filter("a <> b").distinct()
        )

    components = checkpoint_rows(_run_union_find(edges)).withColumn(
        "last_pass", F.lit(len(label_mappings))
    )
    for pass_index, nodes in reversed(list(enumerate(label_mappings))):
        component_lookup = components.withColumnRenamed("node", "number")
        components = lookup_join(
            nodes.drop("count"), component_lookup, ["number"], ["node"]
        ).select(
            "node",
            F.coalesce("component", "number").alias("component"),
            F.coalesce("last_pass", F.lit(pass_index)).alias("last_pass"),
        )
    # Labels are only unique within a pass, so the component id combines the pass and the label.
    return components.select(
        "node", F.struct("last_pass", "component").alias("component")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` in the edge list with its ``degree`` and ``rank``. Ranks average 1.

    Each row of ``edges`` adds 1 to the weight of its node pair, and a node distributes its rank in
    proportion to weight. Node ids are assigned and edges of high-degree nodes are salted once, up
    front. All iterations then reuse the same edge shuffle and shuffle only the ranks.
    """
    edges = checkpoint_rows(edges)
    edge_counts = _symmetrize_edges(edges).groupBy("node").count()
    nodes = checkpoint_rows(
        edge_counts.withColumn("number", F.monotonically_increasing_id())
    )
    salt = assign_salt(get_salt_count(F.col("node.count")), ["neighbour.number"])
    weighted_edges = checkpoint_rows(
        _symmetrize_edges(_join_endpoints(edges, nodes))
        .select(
            F.col("node.number"),
            salt.alias("salt"),
            F.col("neighbour.number").alias("target"),
        )
        .groupBy("number", "salt", "target")
        .agg(F.count("*").alias("weight"))
    )

    ranks = nodes.withColumn("rank", F.lit(1.0))
    rank_per_edge = (F.col("rank") / F.col("count")).alias("per_link")
    exploded_salt = explode_salts(get_salt_count(F.col("count"))).alias("salt")
    incoming_rank = F.sum(F.col("per_link") * F.col("weight"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            ranks = checkpoint_rows(ranks)
        contributions = ranks.select("number", rank_per_edge, exploded_salt)
        ranks = (
            weighted_edges.join(contributions.hint("shuffle_hash"), ["number", "salt"])
            .groupBy(F.col("target").alias("number"))
            .agg(
                F.count("*").alias("degree"),
                F.sum("weight").alias("count"),
                (1 - damping + damping * incoming_rank).alias("rank"),
            )
        )
    return ranks.join(nodes.select("number", "node"), "number").select(
        "node", "degree", "rank"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (("a", "b"), ("b", "a"))
    ]
    return edges.select(F.inline(F.array(*directions)))


def _join_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each endpoint with a struct of its node's ``number`` and edge ``count``."""
    for endpoint in ("a", "b"):
        keyed_nodes = nodes.withColumnRenamed("node", endpoint)
        lookup = keyed_nodes.select(
            endpoint, F.struct("number", "count").alias("found")
        )
        joined = lookup_join(
            edges, lookup, [endpoint], ["a", "b"], "inner", key_counts=keyed_nodes
        )
        edges = joined.drop(endpoint).withColumnRenamed("found", endpoint)
    return edges


def _relabel_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    label_cols = ("a.number", "b.number")
    return _join_endpoints(edges, nodes).select(
        F.least(*label_cols).alias("a"), F.greatest(*label_cols).alias("b")
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Find components with union-find in a single task. The caller must check the graph's size."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for edge in batch.to_pylist():
                parent[find_root(edge["a"])] = find_root(edge["b"])
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "component": list(map(find_root, parent))}
            )

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
