"""Exact substring deduplication: remove every substring of a given length that repeats in a corpus.

The corpus's suffix array is too large for one task, so the work is partitioned such that no match
crosses partitions. Every window has an anchor, a content-defined substring, and equal windows have
equal anchors. Consecutive windows with the same anchor form a fragment. Fragments with a unique
anchor can't contain a repeat, so their text is never extracted. The rest are deduplicated by
content and shuffled by anchor, and each task finds the repeated intervals by merging the
fragments' Burrows-Wheeler transforms.

The fragments of a skewed anchor, one too frequent for a single task, are processed recursively as a
small corpus in which each window is its own anchor. Nothing is capped, so the result is exact,
barring a 64-bit hash collision between two fragments with the same anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmmart.llm.arrays import (
    GOLDEN_GAMMA,
    binary_to_numpy,
    merge_spans,
    is_run_start,
    offsets_to_parent_indices,
    run_offsets,
    sliding_argmin,
)
from filmmart.llm.bwt import SHARD_SYMBOLS, find_repeat_starts
from filmmart.llm.runtime import (
    Batches,
    Columns,
    Scratch,
    select_id_and_text,
    coalesce_batches,
    map_batches,
    map_each_batch,
    prepare_workers,
    spread,
    materialize,
    text_or_empty,
    with_surrogate_key,
)
from filmmart.llm.spans import collect_spans, union_spans, complement_spans, with_spans
from filmmart.llm.words import to_uint64_windows, hash_windows

MOST_FRAGMENTS_PER_ANCHOR = 4096
_SECTION_BYTES = 2**16
_MERGE_BYTES = 2**17
_FRAGMENT_KEY_COLUMNS = ["anchor", "digest"]


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated substrings, returning each row's ``doc_id``, ``n_bytes``, the maximal removed
    ``spans``, and the remaining bytes as ``kept``.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs elsewhere, in the
    same document or another; all occurrences are removed. Null text is treated as empty. Rows with
    a null or duplicate ``doc_id`` are separate documents, so a duplicate row counts as a repeat.
    Additional columns are ignored.
    """
    keyed_docs = with_surrogate_key(select_id_and_text(docs), "doc_id")
    return with_spans(keyed_docs, repeated_spans(keyed_docs, length)).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        "spans",
        remove_spans(docs.sparkSession, "text", "spans").alias("kept"),
    )


def repeated_spans(keyed_docs: DataFrame, length: int = 200) -> DataFrame:
    """Return the unique ``key`` and sorted ``spans`` to remove for each ``text`` with repeats."""
    if not 8 <= length <= SHARD_SYMBOLS // 4:
        raise ValueError(
            f"the length of a repeat must be from 8 to {SHARD_SYMBOLS // 4} bytes"
        )
    texts = keyed_docs.select(
        "key", text_or_empty(), F.lit(1).cast("bigint").alias("copies")
    )
    with Scratch(keyed_docs.sparkSession, "repeats") as scratch:
        spans = _find_spans(spread(texts, "key"), length, max(length // 3, 8), scratch)
        return materialize(collect_spans(spans), "repeated-spans")


def remove_spans(
    spark: SparkSession, text: str, spans: str, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` that lie outside its sorted ``spans``.

    With ``whole_characters``, drop partial UTF-8 characters and return a string column.
    """
    prepare_workers(spark)

    def remove_row_spans(data: bytes, row_spans: list[dict] | None) -> bytes:
        gaps = complement_spans(
            ((span["start"], span["end"]) for span in row_spans or ()), len(data)
        )
        chunks = (data[start:end] for start, end in gaps)
        return b"".join(
            chunk.decode(errors="ignore").encode() if whole_characters else chunk
            for chunk in chunks
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_row_spans, texts.to_pylist(), span_lists.to_pylist()),
            pa.binary(),
        )

    remaining = remove_spans_udf(text_or_empty(text).cast("binary"), spans)
    return remaining.cast("string") if whole_characters else remaining


def _find_spans(
    texts: DataFrame, length: int, anchor_length: int, scratch: Scratch
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of each maximal span to remove.

    The ``copies`` column of ``texts`` holds the number of occurrences of each text.
    """
    occurrences = _with_shared_anchors(texts, length, anchor_length, scratch)
    distinct = occurrences.groupBy(*_FRAGMENT_KEY_COLUMNS, "crowded").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "size")).alias("first"),
    )
    fragments = _with_fragment_text(distinct, texts).withColumn(
        "key", F.monotonically_increasing_id()
    )
    fragments = scratch.stage(fragments)

    by_anchor = (
        fragments.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    fragment_spans = map_batches(
        by_anchor,
        partial(_find_fragment_spans, length),
        "anchor long, digest long, low long, high long",
    )
    skewed = fragments.filter("crowded")
    if not skewed.isEmpty():
        skewed_spans = _find_spans(skewed.repartition("key"), length, length, scratch)
        keyed_spans = skewed_spans.join(
            skewed.select("key", *_FRAGMENT_KEY_COLUMNS), "key"
        )
        fragment_spans = fragment_spans.union(
            keyed_spans.select(*_FRAGMENT_KEY_COLUMNS, "start", "end")
        )

    spans = occurrences.join(fragment_spans, _FRAGMENT_KEY_COLUMNS)
    return union_spans(
        spans.selectExpr("key", "start + low AS start", "start + high AS end")
    )


def _with_shared_anchors(
    texts: DataFrame, length: int, anchor_length: int, scratch: Scratch
) -> DataFrame:
    """Return fragment occurrences with a repeated anchor, flagging skewed ones as ``crowded``."""
    schema = "anchor long, digest long, key long, start int, size int, copies long, recurs boolean"
    with Scratch(texts.sparkSession, "anchors") as anchor_scratch:
        occurrences = anchor_scratch.stage(
            map_each_batch(texts, partial(_cut, length, anchor_length), schema)
        )
        anchors = occurrences.groupBy("anchor").agg(
            F.count("*").alias("count"), F.bool_or("recurs").alias("recurs")
        )
        anchors = anchor_scratch.stage(
            anchors.filter("count > 1 OR recurs").drop("recurs")
        )
        shared = occurrences.join(anchors.hint("shuffle_hash"), "anchor")
        is_skewed = (F.col("count") > MOST_FRAGMENTS_PER_ANCHOR) & F.lit(
            anchor_length < length
        )
        return scratch.stage(
            shared.withColumn("crowded", is_skewed).drop("count", "recurs")
        )


def _cut(length: int, anchor_length: int, batch: pa.RecordBatch) -> Columns:
    """Split a batch of texts into fragments and return their metadata. ``recurs`` is true if a
    single fragment represents several occurrences of its anchor, as in periodic text.
    """
    data, offsets = binary_to_numpy(batch["text"])
    uint64_windows = to_uint64_windows(data)
    width = length - anchor_length + 1
    starts, anchor_starts = _find_anchor_changes(uint64_windows, offsets, width)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]
    anchors = hash_windows(
        uint64_windows, anchor_starts[in_bounds], anchor_length
    ).view(np.int64)

    run_starts = np.maximum.accumulate(starts * is_run_start(anchors, rows))
    runs = run_offsets(anchors, rows, (starts - run_starts) // width)
    starts = starts[runs[:-1]]
    rows = rows[runs[:-1]]
    anchors = anchors[runs[:-1]]
    ends = np.minimum(np.append(starts, len(data))[1:] + length - 1, offsets[rows + 1])

    fragments = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, fragments), np.uint64).view(
        np.int64
    )
    copies = batch["copies"].to_numpy()[rows]
    location_cols = batch["key"].take(rows), starts - offsets[rows], ends - starts
    return anchors, digests, *location_cols, copies, (np.diff(runs) > 1) | (copies > 1)


def _find_anchor_changes(
    uint64_windows: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the window and anchor offsets of each window that begins a text or has a new anchor.

    The anchor starts at the minimizer: of ``width`` candidate positions, the one whose eight bytes
    hash lowest. The bytes are read in sections, so working memory stays bounded for long texts.
    """
    changes = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(uint64_windows) - width + 1, _SECTION_BYTES):
        anchor_starts = sliding_argmin(
            uint64_windows[start : start + _SECTION_BYTES + width - 1] * GOLDEN_GAMMA,
            width,
        )
        is_boundary = is_run_start(anchor_starts)
        is_boundary[
            offsets[(offsets >= start) & (offsets < start + len(anchor_starts))] - start
        ] = True
        changes.append(
            np.stack([np.flatnonzero(is_boundary), anchor_starts[is_boundary]]) + start
        )
    return np.hstack(changes)


def _with_fragment_text(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract the ``text`` of each fragment from its ``first`` occurrence."""
    fields = F.struct(
        "first.start", "first.size", *_FRAGMENT_KEY_COLUMNS, "copies", "crowded"
    )
    fragments_by_doc = fragments.groupBy(F.col("first.key").alias("key")).agg(
        F.collect_list(fields).alias("wanted")
    )

    def extract_text(batch: pa.RecordBatch) -> Columns:
        sources = batch["text"].to_pylist()
        rows = batch["wanted"].value_parent_indices()
        starts, sizes, *metadata = batch["wanted"].flatten().flatten()
        locations = zip(
            *(column.to_numpy().tolist() for column in (rows, starts, sizes))
        )
        return *metadata, [
            sources[row][start : start + size] for row, start, size in locations
        ]

    joined = texts.join(fragments_by_doc.hint("shuffle_hash"), "key")
    return map_each_batch(
        joined.select(F.col("text").cast("binary"), "wanted"),
        extract_text,
        "anchor long, digest long, copies long, crowded boolean, text binary",
    )


def _find_fragment_spans(length: int, batches: Batches) -> Iterator[Columns]:
    """Yield the spans to remove from fragments sorted by anchor, in batches of whole anchor groups.

    A fragment with an exact duplicate is removed entirely, so the BWT merge is skipped for anchors
    whose fragments all have duplicates.
    """
    for block in coalesce_batches(batches, _MERGE_BYTES, keep_together=["anchor"]):
        group_offsets = run_offsets(block["anchor"].to_numpy())
        min_copies = np.minimum.reduceat(block["copies"].to_numpy(), group_offsets[:-1])
        skip_merge = np.repeat(min_copies > 1, np.diff(group_offsets))
        duplicates = block.filter(skip_merge)
        block = block.filter(~skip_merge)
        sizes = np.diff(binary_to_numpy(duplicates["text"])[1])
        yield duplicates["anchor"], duplicates["digest"], np.zeros_like(sizes), sizes

        group_offsets = run_offsets(block["anchor"].to_numpy())[:-1]
        chunk_starts = group_offsets[
            is_run_start(
                binary_to_numpy(block["text"])[1][group_offsets] // _MERGE_BYTES
            )
        ].tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(block)]):
            yield _find_merged_spans(block[start:end], length)


def _find_merged_spans(fragments: pa.RecordBatch, length: int) -> Columns:
    data, offsets = binary_to_numpy(fragments["text"])
    starts = find_repeat_starts(data, offsets, fragments["copies"].to_numpy(), length)
    # Insert a one-byte gap between fragments so that spans don't merge across their boundaries.
    starts += offsets_to_parent_indices(offsets)[starts]
    padded_offsets = offsets + np.arange(len(offsets))
    span_starts, span_ends = merge_spans(starts, starts + length)
    rows = np.searchsorted(padded_offsets, span_starts, side="right") - 1
    key_cols = (fragments[name].take(rows) for name in _FRAGMENT_KEY_COLUMNS)
    return (
        *key_cols,
        span_starts - padded_offsets[rows],
        span_ends - padded_offsets[rows],
    )
