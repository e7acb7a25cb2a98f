"""Compare seeds not yet covered by a passage against all earlier documents that contain them.

Every word n-gram is a seed. Seeds whose first occurrences are adjacent, such as those of a common
line, form a seed group (``family``). A document's consecutive seeds from one group are shuffled to
their tile as a single segment, together with a one-byte fingerprint of each surrounding word. Equal
words have equal fingerprints, so the filters in :mod:`filmmart.llm.tiles` have no false negatives,
and the few remaining candidate pairs can then be aligned word by word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    binary_to_numpy,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    duplicate_indices,
    run_offsets,
)
from filmmart.llm.chaining import PassageRule
from filmmart.llm.parcels import (
    PAYLOAD_SCHEMA,
    partition_batches,
    partition_records,
    shuffle_and_map,
    deserialize_batches,
    deserialize_records,
)
from filmmart.llm.runtime import (
    Batches,
    Columns,
    Scratch,
    coalesce_batches,
    map_batches,
    map_each_batch,
    get_shuffle_partitions,
    choose_num_tasks,
)
from filmmart.llm.spans import with_spans
from filmmart.llm.tiles import OCCURRENCE_DTYPE, PAIR_SCHEMA, SEGMENT_SEEDS, Tiles
from filmmart.llm.words import Words
from filmmart.operators.broadcasts import broadcast_if_small

# Approximate number of source segments, and of query segments, from one seed group per tile. Set as
# high as task memory allows, because a group that spans several tiles is replicated across them.
TILE_SIDE = 2**15
# Seeds with more occurrences than this are high-frequency (``crowded``). With that many sources,
# one-byte fingerprints would often collide, so each gets a second byte (``accents``).
CROWD = 4096
TEXT_BYTES_PER_SHARD = 12 * 2**20
LEAST_BYTES_PER_PASS = 2**28
_BLOCK_BYTES = 4 * 2**20
_MIN_SEGMENTS_PER_TASK = 4096
_GROUP_SEEDS = 32
_POSITION_DTYPE = np.dtype(
    [("key", "<i8"), ("x", "<i4"), ("family", "<i8"), ("crowded", "?")]
)
_SEGMENT_SCHEMA = "x int, size int, family long, crowded boolean, asks long, opens long, occurrences binary"


@dataclass(frozen=True)
class SeedSourceSearch:
    """Find earlier sources for each query (``asks``): a seed occurrence outside any passage.

    Within a run of matching words, only the first seed and those that start a new section
    (``opens``) are paired. A section starts right after a passage and every ``min_words`` words.
    """

    rule: PassageRule
    seed_words: int

    def index(
        self, texts: DataFrame, size: int, passages: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return each ``key`` with its fingerprints (``letters``, ``accents``) and query or source
        segments (``stretches``), given the text ``size`` in bytes and the ``passages`` so far.
        """
        spark = texts.sparkSession
        shards = estimate_seed_shards(spark, size)
        with Scratch(spark, "holders") as local_scratch:
            # Stage first so the text shuffle files are removed before the seeds are shuffled.
            covered = local_scratch.stage(with_spans(texts, passages))
            payloads = map_batches(
                covered, partial(self._send, shards=shards), PAYLOAD_SCHEMA
            )
            shared = shuffle_and_map(
                payloads,
                shards,
                partial(_find_shared_occurrences, shards=shards, crowd=CROWD),
                PAYLOAD_SCHEMA,
            )
            positions = local_scratch.stage(
                shuffle_and_map(
                    shared, shards, _group_positions_by_key, "key long, places binary"
                )
            )
            with_positions = covered.join(positions.hint("shuffle_hash"), "key")
            segments_field = f"stretches array<struct<{_SEGMENT_SCHEMA}>>"
            schema = f"key long, letters binary, accents binary, {segments_field}"
            return scratch.stage(map_each_batch(with_positions, self._describe, schema))

    def pairs(
        self,
        index: DataFrame,
        queries: DataFrame | None,
        max_sources: int,
        max_frequent_sources: int,
        scratch: Scratch,
    ) -> DataFrame:
        """Return candidates (``source``, ``y``) that may share a passage with ``key`` at ``x``.

        A query pauses after ``max_sources`` sources, marking the final one ``is_last``. The seeds
        of a high-frequency segment, ``first_asker`` to ``last_asker``, pause together after
        ``max_frequent_sources``, a limit split across their tiles. If ``queries`` is given, only
        those positions are queried.
        """
        rule, width = self.rule, 2 * self.rule.reach
        segments = index.select("key", "letters", "accents", F.inline("stretches"))
        start = F.col("x") + 1
        length = F.col("size") + width - 1
        segments = segments.withColumns(
            {
                "letters": F.substring("letters", start, length),
                "accents": F.substring(
                    "accents", start, length * F.col("crowded").cast("int")
                ),
            }
        )
        if queries is not None:
            segments = _filter_groups_by_queries(segments, queries, scratch)
        segments, num_replicas = _with_tile_counts(segments, scratch)

        def compare(batches: Batches) -> Iterator[Columns]:
            for block in coalesce_batches(
                batches, _BLOCK_BYTES, keep_together=["tile"]
            ):
                yield from Tiles(block, rule, max_sources, max_frequent_sources).pairs()

        # Process tiles in passes to keep each fingerprint shuffle about the size of the input text.
        num_passes = 1
        if num_replicas * width >= LEAST_BYTES_PER_PASS:
            num_words = index.agg(F.sum(F.length("letters"))).first()[0]
            num_passes += (
                num_replicas * width // max(6 * num_words, LEAST_BYTES_PER_PASS)
            )
        num_tasks = choose_num_tasks(
            index.sparkSession, num_replicas, _MIN_SEGMENTS_PER_TASK
        )
        results = []
        for pass_index in range(num_passes):
            tiled = _assign_tiles(segments, pass_index, num_passes)
            sorted_tiles = tiled.repartition(num_tasks, "tile").sortWithinPartitions(
                "tile", "key", "x"
            )
            results.append(
                scratch.stage(map_batches(sorted_tiles, compare, PAIR_SCHEMA))
            )
        return reduce(DataFrame.union, results)

    def _seeds(
        self, batch: pa.RecordBatch
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, the seed at each word, and masks for complete seeds and for queries.

        Seeds are 40-bit hashes. A collision only costs an extra comparison.
        """
        words = Words.of(batch["text"])
        ngrams, remaining = words.grams(self.seed_words)
        rows, (starts, ends) = _flatten_struct_fields(batch["spans"], "start", "end")
        is_query = np.ones(len(ngrams), bool)
        is_query[
            concat_ranges(
                words.offsets[rows] + starts, ends - starts - self.seed_words + 1
            )
        ] = False
        return (
            words,
            (ngrams >> np.uint64(24)).view(np.int64),
            remaining >= self.seed_words,
            is_query,
        )

    def _send(self, batches: Batches, shards: int) -> Iterator[Columns]:
        def build_records(batch: pa.RecordBatch) -> Columns:
            words, seeds, is_complete, is_query = self._seeds(batch)
            is_eligible = is_complete & np.repeat(
                words.counts >= self.rule.min_words, words.counts
            )
            keys = np.repeat(batch["key"].to_numpy(), words.counts)
            x = concat_ranges(0, words.counts)
            seeds = seeds[is_eligible]
            quotients = seeds // shards
            return (
                seeds - quotients * shards,
                quotients,
                keys[is_eligible],
                (x << 1 | is_query)[is_eligible],
            )

        return partition_batches(map(build_records, batches))

    def _describe(self, batch: pa.RecordBatch) -> Columns:
        """Build each text's fingerprints and segments. ``letters`` is padded with ``reach`` zeros
        per side; no word maps to 0 or 1. Only texts with a high-frequency seed get ``accents``.
        """
        words, seeds, _, is_query = self._seeds(batch)
        position_bytes, byte_offsets = binary_to_numpy(batch["places"])
        rows = offsets_to_parent_indices(byte_offsets // _POSITION_DTYPE.itemsize)
        _, x, group_ids, is_frequent = (
            position_bytes.view(_POSITION_DTYPE)[name] for name in _POSITION_DTYPE.names
        )
        word_idx = words.offsets[rows] + x
        order = np.argsort(word_idx)
        word_idx, x, group_ids, is_frequent = (
            column[order] for column in (word_idx, x, group_ids, is_frequent)
        )

        padding, num_rows = self.rule.reach, len(batch)
        fingerprints, extra_bytes = np.zeros(
            (2, len(seeds) + 2 * padding * num_rows), np.uint8
        )
        padded_idx = np.arange(len(seeds)) + padding * (2 * words.texts + 1)
        fingerprints[padded_idx] = words.hashes % 254 + 2
        extra_bytes[padded_idx] = words.hashes >> np.uint64(56)
        padded_offsets = words.offsets + 2 * padding * np.arange(num_rows + 1)
        has_frequent_seed = np.bincount(rows[is_frequent], minlength=num_rows) > 0
        extra_bytes = pc.if_else(
            has_frequent_seed, to_binary_array(extra_bytes, padded_offsets), b""
        )

        occurrences = np.empty(len(word_idx), OCCURRENCE_DTYPE)
        occurrences["seed"], occurrences["surroundings"] = seeds[
            word_idx
        ], words.surroundings(word_idx, padding)
        occurrences["before"] = (words.hashes[word_idx - 1] * (x > 0)).astype(np.int32)
        starts_section = (x % self.rule.min_words == 0) | ~is_query[word_idx - 1]
        runs = run_offsets(
            rows,
            word_idx - np.arange(len(word_idx)),
            group_ids,
            is_frequent,
            is_query[word_idx],
        )
        bit_positions = concat_ranges(0, np.diff(runs)) % SEGMENT_SEEDS
        starts = np.flatnonzero(bit_positions == 0)
        offsets = np.append(starts, len(word_idx))
        columns = [
            x[starts],
            np.diff(offsets).astype(np.int32),
            group_ids[starts],
            is_frequent[starts],
        ]
        columns += [
            np.add.reduceat(bits << bit_positions, starts)
            for bits in (is_query[word_idx], starts_section)
        ]
        names = [field.split()[0] for field in _SEGMENT_SCHEMA.split(",")]
        packed_occurrences = to_binary_array(occurrences, offsets).cast(pa.binary())
        segments = pa.StructArray.from_arrays([*columns, packed_occurrences], names)
        segment_lists = to_list_array(
            segments, np.searchsorted(rows[starts], np.arange(num_rows + 1))
        )
        return (
            batch["key"],
            to_binary_array(fingerprints, padded_offsets),
            extra_bytes,
            segment_lists,
        )


def estimate_seed_shards(spark: SparkSession, size: float) -> int:
    """Estimate the number of shards needed to hold one seed per word of ``size`` bytes of text."""
    return max(get_shuffle_partitions(spark), math.ceil(size / TEXT_BYTES_PER_SHARD))


def _find_shared_occurrences(
    batches: Batches, shards: int, crowd: int
) -> Iterator[Columns]:
    """Yield a shard's occurrences that are queries with an earlier source or have a later query."""
    seeds, keys, packed = np.concatenate(list(deserialize_batches(batches)), axis=1)
    order = duplicate_indices(seeds)
    offsets = run_offsets(seeds[order])
    keys = keys[order]
    packed = packed[order]
    seed_idx = offsets_to_parent_indices(offsets)
    x, is_query = packed >> 1, packed & 1 > 0

    def aggregate_by_seed(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reducer.reduceat(values, offsets[:-1])[seed_idx]

    first_key = aggregate_by_seed(np.minimum, keys)
    last_query_key = aggregate_by_seed(np.maximum, np.where(is_query, keys, first_key))
    is_shared = is_query & (keys > first_key) | (keys < last_query_key)
    is_frequent = aggregate_by_seed(np.add, is_shared) > crowd
    y = aggregate_by_seed(np.minimum, np.where(keys == first_key, x, x.max(initial=0)))
    origins = mix64(first_key.view(np.uint64)) + (
        y // _GROUP_SEEDS * 2 + is_frequent
    ).view(np.uint64)
    group_ids = (mix64(origins[is_shared]) >> np.uint64(24)).view(np.int64)
    yield partition_records(
        shards,
        _POSITION_DTYPE,
        keys[is_shared],
        x[is_shared],
        group_ids,
        is_frequent[is_shared],
    )


def _group_positions_by_key(batches: Batches) -> Iterator[Columns]:
    """Yield each key in a shard with its serialized ``_POSITION_DTYPE`` records."""
    positions = deserialize_records(batches, _POSITION_DTYPE)
    positions = positions.take(np.argsort(positions["key"]))
    offsets = run_offsets(positions["key"])
    yield positions["key"][offsets[:-1]], to_binary_array(positions, offsets)


def _filter_groups_by_queries(
    segments: DataFrame, queries: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep the seed groups that contain ``queries``, and flag only those positions as queries."""
    offset = F.col("place") - F.col("x")
    query_masks = scratch.stage(
        segments["key", "x", "size", "family"]
        .join(broadcast_if_small(queries.withColumnRenamed("x", "place")), "key")
        .filter((offset >= 0) & (offset < F.col("size")))
        .groupBy("key", "x", "family")
        .agg(F.expr("bit_or(shiftleft(1L, place - x)) AS again"))
    )
    query_masks = broadcast_if_small(query_masks)
    return (
        segments.join(query_masks[["family"]], "family", "left_semi")
        .join(query_masks, ["key", "x", "family"], "left")
        .withColumns(dict.fromkeys(["asks", "opens"], F.coalesce("again", F.lit(0))))
    )


def _with_tile_counts(segments: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Add each seed group's tile grid dimensions (``holder_tiles``, ``asker_tiles``), and count
    the segment replicas across all tiles.
    """
    group_id = F.col("family")
    count_columns = {"holder_tiles": "holders", "asker_tiles": "askers"}
    counts = segments.groupBy(F.when(F.col("crowded"), group_id).alias("family")).agg(
        F.count("*").alias("holders"), F.count_if(F.col("asks") != 0).alias("askers")
    )
    for name, count_column in count_columns.items():
        num_tiles = F.when(
            group_id.isNotNull(), F.ceil(F.col(count_column) / TILE_SIDE).cast("int")
        )
        counts = counts.withColumn(name, F.greatest(num_tiles, F.lit(1)))
    counts = scratch.stage(counts)
    replica_total = counts.selectExpr(
        "sum(holders * asker_tiles + askers * (holder_tiles - 1))"
    ).first()
    grids = counts.filter("holder_tiles > 1").select("family", *count_columns)
    joined = segments.join(broadcast_if_small(grids), "family", "left")
    return (
        joined.withColumns(
            {name: F.greatest(name, F.lit(1)) for name in count_columns}
        ),
        replica_total[0] or 0,
    )


def _assign_tiles(
    segments: DataFrame, pass_index: int = 0, num_passes: int = 1
) -> DataFrame:
    """Replicate segments to the tiles of one pass. A seed group's tiles form a grid, where each
    segment is a source (``holds``) in one row and a query (``asks``) in one column.
    """
    num_rows = F.col("holder_tiles")
    num_columns = F.col("asker_tiles")
    replica = F.col("copy")
    row = F.pmod(F.xxhash64("x", "key"), num_rows)
    column = F.pmod(F.xxhash64("key", "x"), num_columns)

    def select_by_role(if_source: Column, if_query: Column) -> Column:
        return F.when(replica < num_columns, if_source).otherwise(if_query)

    def is_in_pass(tile_index: Column | int) -> Column:
        return (F.col("family") + tile_index) % num_passes == pass_index

    num_replicas = num_columns + F.when(F.col("asks") != 0, num_rows - 1).otherwise(0)
    tile_index = select_by_role(
        row, (row + 1 + replica - num_columns) % num_rows
    ) * num_columns + select_by_role(replica, column)
    return (
        segments.filter((num_rows > 1) | is_in_pass(0))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .filter(is_in_pass(tile_index))
        .select(
            F.xxhash64("family", tile_index).alias("tile"),
            *("key", "x", "size", "crowded", "opens", "holder_tiles"),
            *("occurrences", "letters", "accents"),
            (replica < num_columns).alias("holds"),
            F.when(select_by_role(replica, column) == column, F.col("asks"))
            .otherwise(0)
            .alias("asks"),
        )
    )


def _flatten_struct_fields(
    list_array: pa.Array, *names: str
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the parent row index and the named fields of each struct in a list column."""
    rows = np.repeat(np.arange(len(list_array)), list_array.value_lengths().to_numpy())
    return rows, [
        list_array.flatten().field(name).to_numpy(zero_copy_only=False)
        for name in names
    ]
