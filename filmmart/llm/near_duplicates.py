"""Cluster near-duplicate documents using min-max hash LSH with exact verification.

1. Documents with identical shingle sets are linked directly and deduplicated to the first one.
2. Documents that match in a band share a bucket. Each is compared with one pivot per bucket, which
   connects a large cluster of near-duplicates in linear time.
3. Buckets that still span several connected components are searched in tiles for cross-component
   pairs, so a dissimilar pivot cannot cause missed edges. Each member's top candidates are verified
   first. The remaining pairs are checked only if their components are still separate.

Every edge is verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    binary_to_numpy,
    concat_ranges,
    row_offsets,
    run_offsets,
    list_to_numpy,
)
from filmmart.llm.links import (
    Tiles,
    assign_components,
    sparsify_edges,
    least_reachable,
    map_tiles,
)
from filmmart.llm.minmax_sketch import ShingleSets, band_keys
from filmmart.llm.runtime import (
    Columns,
    Scratch,
    select_id_and_text,
    map_each_batch,
    spread,
    materialize,
    with_surrogate_key,
)

MEMBERS_PER_GROUP = 2048
_PAIRS_PER_STRIP = 2**14
# The per-member candidate limit is multiplied by this factor after each round of tile search.
_GROWTH_FACTOR = 16
# Drop a pair if its estimated similarity is this many standard deviations below the threshold.
_NUM_STD_DEVS = 5
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_PAIR_SCHEMA = "a long, b long, bucket long, more boolean"
_SKETCH_SCHEMA = (
    "key long, doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>,"
    " signature binary, parity binary"
)


@dataclass(frozen=True)
class MinMaxHashing:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    With the defaults, the false negative rate is five per million for pairs exactly at the
    threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    permutations_per_band: int = 2

    def is_linked(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``overlap / union`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= union * ratio.numerator

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Compute each text's shingle count, digest, LSH buckets, signature and parity bitmap."""
        shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
        signatures = shingle_sets.signatures(self.bands * self.permutations_per_band)
        buckets = band_keys(signatures, self.bands)
        byte_signatures = (signatures % 251).astype(np.uint8)
        return (
            batch["key"],
            batch["doc_id"],
            shingle_sets.sizes,
            *shingle_sets.digests(),
            to_list_array(buckets.ravel(), row_offsets(buckets)),
            *(
                to_binary_array(matrix, row_offsets(matrix))
                for matrix in (byte_signatures, shingle_sets.parities())
            ),
        )

    def plausible_pairs(
        self, max_candidates: int, block: pa.RecordBatch, tiles: Tiles
    ) -> Iterator[Columns]:
        """Yield each tile's cross-component pairs that pass the sketch filters and share no earlier
        band. Only a member's top ``max_candidates`` are emitted; ``more`` flags that others remain.
        """
        buckets = list_to_numpy(block["buckets"])[0].reshape(len(block), -1)
        keys = block["key"].to_numpy()
        sizes = block["n_shingles"].to_numpy()
        signatures = binary_to_numpy(block["signature"])[0].reshape(len(block), -1)
        parities = (
            binary_to_numpy(block["parity"])[0].view(np.uint64).reshape(len(block), -1)
        )
        expected = self.threshold * signatures.shape[1]
        min_agreement = expected - _NUM_STD_DEVS * math.sqrt(
            expected * (1 - self.threshold)
        )
        for bucket, a, b in _iter_cross_component_pairs(block, tiles):
            hamming_distance = np.bitwise_count(parities[a] ^ parities[b]).sum(
                axis=1, dtype=np.int64
            )
            total_size = sizes[a] + sizes[b]
            may_match = self.is_linked(
                total_size - hamming_distance, total_size + hamming_distance
            )
            band = np.argmax(buckets[a[0]] == bucket)
            a = a[may_match]
            b = b[may_match]
            agreement = (signatures[a] == signatures[b]).sum(axis=1)
            is_first_shared_band = (buckets[a, :band] != buckets[b, :band]).all(axis=1)
            is_candidate = is_first_shared_band & (agreement >= min_agreement)
            if is_candidate.any():
                order = np.flatnonzero(is_candidate)[
                    np.lexsort((-agreement[is_candidate], a[is_candidate]))
                ]
                counts = np.diff(run_offsets(a[order]))
                within_limit = concat_ranges(0, counts) < max_candidates
                has_more = np.repeat(counts > max_candidates, counts)[within_limit]
                a = a[order[within_limit]]
                b = b[order[within_limit]]
                yield keys[a], keys[b], np.full(len(a), bucket), has_more

    def confirm(self, batch: pa.RecordBatch) -> Columns:
        """Verify candidate pairs and return sparse edges with the same connectivity as the matches.

        A text that appears in several pairs is shingled only once.
        """
        encoded = pa.concat_arrays(
            [batch["text_a"], batch["text_b"]]
        ).dictionary_encode()
        shingle_sets = ShingleSets.of(encoded.dictionary, self.shingle_words)
        a, b = encoded.indices.to_numpy().reshape(2, -1)
        overlaps = np.fromiter(map(shingle_sets.overlap, a, b), np.int64)
        is_match = self.is_linked(
            overlaps, shingle_sets.sizes[a] + shingle_sets.sizes[b] - overlaps
        )
        return sparsify_edges(
            batch["a"].to_numpy()[is_match], batch["b"].to_numpy()[is_match]
        )


def near_duplicate_classes(
    docs: DataFrame, method: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept``, which is true for exactly one row per component.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. A text that is null or has
    no words has no shingles and matches nothing. Rows with the same id are separate documents, and
    are deduplicated only if they are in the same component. Null ids sort last. Extra columns are
    ignored.
    """
    keyed = with_surrogate_key(select_id_and_text(docs), "doc_id")
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.stage(
            map_each_batch(spread(keyed, "key"), method.sketch, _SKETCH_SCHEMA)
        )
        distinct_sketches = scratch.stage(
            sketches.filter("n_shingles > 0")
            .groupBy(*_DIGEST_COLUMNS, "n_shingles", "buckets")
            .agg(F.min("key").alias("first"), F.count("*").alias("copies"))
        )
        members = scratch.stage(_find_shared_buckets(distinct_sketches, scratch))
        pivots = members.groupBy("key").agg(F.collect_set("pivot").alias("pivots"))
        texts = scratch.stage(
            keyed["key", "text"].join(pivots.hint("shuffle_hash"), "key")
        )

        def verify_pairs(pairs_with_text_a: DataFrame) -> DataFrame:
            pairs = pairs_with_text_a.join(
                texts.selectExpr("key AS b", "text AS text_b"), "b"
            )
            return map_each_batch(pairs, method.confirm, "a long, b long")

        exact_duplicates = sketches.join(
            distinct_sketches.filter("copies > 1"), _DIGEST_COLUMNS
        )["key", "first"]
        pivot_pairs = texts.selectExpr(
            "key AS a", "text AS text_a", "explode(pivots) AS b"
        )
        edges = scratch.stage(
            verify_pairs(pivot_pairs.filter("a <> b")).union(exact_duplicates)
        )
        roots = least_reachable(edges, scratch)

        features = sketches.drop("doc_id", *_DIGEST_COLUMNS)
        pending, max_candidates, has_more = members, 1, True
        while has_more:
            with_roots = pending.join(roots, "key", "left").withColumn(
                "root", F.nvl("root", "key")
            )
            find_candidates = partial(method.plausible_pairs, max_candidates)
            candidates = scratch.stage(
                map_tiles(
                    with_roots.drop("pivot"),
                    features,
                    MEMBERS_PER_GROUP,
                    find_candidates,
                    _PAIR_SCHEMA,
                    scratch,
                )
            )
            num_candidates, has_more = candidates.agg(
                F.count("*"), F.bool_or("more")
            ).first()
            if num_candidates:
                candidates_with_text = candidates.join(
                    texts.selectExpr("key AS a", "text AS text_a"), "a"
                )
                roots = least_reachable(
                    scratch.stage(verify_pairs(candidates_with_text)).union(roots),
                    scratch,
                )
            pending, max_candidates = (
                members.join(candidates.filter("more"), "bucket", "semi"),
                max_candidates * _GROWTH_FACTOR,
            )
        components = assign_components(
            sketches["key", "doc_id", "n_shingles"], "doc_id", roots
        )
        return materialize(components.drop("key"), "near-duplicate-classes")


def _iter_cross_component_pairs(
    block: pa.RecordBatch, tiles: Tiles
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield a bucket and the row indices of its cross-component pairs, one tile strip at a time."""
    buckets = block["bucket"].to_numpy()
    roots = block["root"].to_numpy()
    for left, right in tiles:
        compare = np.less if left == right else np.not_equal
        step = max(1, _PAIRS_PER_STRIP // (right.stop - right.start))
        for start in range(left.start, left.stop, step):
            a, b = np.nonzero(
                compare(roots[start : left.stop][:step, None], roots[right])
            )
            if len(a):
                yield buckets[start], a + start, b + right.start


def _find_shared_buckets(distinct_sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``bucket``, ``key`` and ``pivot`` for each member of a bucket with multiple members.

    The pivot is the member with the smallest shingle set. In a bucket formed by shared boilerplate,
    that member is the most similar to all the others.
    """
    size_then_hash = F.shiftleft("n_shingles", 32) + F.hash("first")
    members = distinct_sketches.select(
        F.explode("buckets").alias("bucket"),
        F.col("first").alias("key"),
        size_then_hash.alias("size"),
    )
    pivots = members.groupBy("bucket").agg(
        F.min_by("key", "size").alias("pivot"), F.count("*").alias("n")
    )
    return members.drop("size").join(
        scratch.stage(pivots.filter("n > 1").drop("n")), "bucket"
    )
