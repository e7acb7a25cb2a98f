"""Pack tokenised documents into training sequences, splitting only those that are too long.

The corpus is tokenised once into a table of pieces. Only the histogram of piece lengths is
collected to the driver, where :mod:`filmmart.llm.configurations` computes a bin-packing plan. The
plan is a list of slots, and the n-th piece of a length is assigned to the n-th slot of that length.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    list_to_numpy,
)
from filmmart.llm.bpe import BpeTokenizer, Encoder
from filmmart.llm.configurations import Configuration, plan_bins
from filmmart.llm.runtime import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    map_each_batch,
    spread,
    materialize,
)
from filmmart.operators.ordered import OrderedRows

# Pieces of the same length are numbered in blocks, one task per block. A block is limited to
# roughly this many pieces or tokens, whichever limit is reached first.
PIECES_PER_BLOCK = 100_000
TOKENS_PER_BLOCK = 2**22
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split, and every piece after the first is full.
    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids_crc32``, ``ids`` (if ``with_ids``), ``sequence_id`` and ``offset``.

    A null or empty text produces one piece containing only ``end_id``. Rows with a null or
    duplicate ``doc_id`` are packed normally, and extra columns are ignored. Pieces of equal length
    are assigned to slots by hash, so the result doesn't depend on input row order.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    sc = docs.sparkSession.sparkContext
    schema = _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    broadcast_tokenizer = sc.broadcast(tokenizer)

    def encode_and_split(batches: Batches) -> Iterator[Columns]:
        for doc_ids, token_ids in Encoder(broadcast_tokenizer.value).blocks(batches):
            *metadata, piece_tokens = _cut(doc_ids, token_ids, capacity, end_id)
            yield [*metadata, piece_tokens] if with_ids else metadata

    pieces = materialize(
        map_batches(
            spread(select_id_and_text(docs), "doc_id"), encode_and_split, schema
        ),
        "pieces",
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        length_counts[length] = count
    broadcast_slots = sc.broadcast(_SlotIndex(plan_bins(length_counts), length_counts))

    def assign_slots(batch: pa.RecordBatch) -> Columns:
        lengths = batch["length"].to_numpy()
        ranks = batch["number"].to_numpy()
        return [*batch.columns[:-1], *broadcast_slots.value.of(lengths, ranks)]

    numbered = _number_pieces_by_length(pieces, length_counts).select(
        *pieces.columns, "number"
    )
    return map_each_batch(
        numbered, assign_slots, f"{schema}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _cut(doc_ids: pa.Array, token_ids: pa.Array, capacity: int, end_id: int) -> Columns:
    tokens, offsets = list_to_numpy(token_ids)
    tokens, doc_lengths = np.insert(tokens, offsets[1:], end_id), np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    bounds = lengths_to_offsets(lengths)
    checksums = [
        zlib.crc32(piece) for piece in np.split(tokens.astype("<u4"), bounds[1:-1])
    ]
    return (
        doc_ids.take(doc_indices),
        piece_indices,
        ends - lengths,
        lengths,
        checksums,
        to_list_array(tokens, bounds),
    )


def _number_pieces_by_length(pieces: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add each piece's row ``number`` among pieces of its length, using blocks to handle skew."""
    token_counts = length_counts * np.arange(len(length_counts))
    block_counts = (
        np.maximum(length_counts // PIECES_PER_BLOCK, token_counts // TOKENS_PER_BLOCK)
        + 1
    )
    num_blocks = F.lit(block_counts)[F.col("length")]
    hashed = pieces.withColumn("draw", F.xxhash64("doc_id", "piece", "ids_crc32"))
    order_cols = ["draw", "doc_id", "piece"]
    ordered_rows = OrderedRows.by_block(
        hashed, ["length"], order_cols, F.pmod("draw", num_blocks)
    )
    return ordered_rows.with_totals_before(number=F.lit(1)).rows


class _SlotIndex:
    """Index of a packing plan's slots, with one entry per distinct length in each configuration."""

    def __init__(self, bins: Counter[Configuration], length_counts: np.ndarray) -> None:
        entries, first_sequence = [], 0
        for configuration, num_sequences in sorted(bins.items(), reverse=True):
            offset = 0
            for length, slots_per_sequence in Counter(configuration).items():
                entries.append(
                    (
                        length,
                        first_sequence,
                        offset,
                        slots_per_sequence,
                        num_sequences * slots_per_sequence,
                    )
                )
                offset += length * slots_per_sequence
            first_sequence += num_sequences
        columns = np.array(sorted(entries), np.int64).reshape(-1, 5).T
        _, self._sequences, self._offsets, self._per_sequence, slot_counts = columns
        self._first_slots = lengths_to_offsets(slot_counts)
        self._shorter_pieces = lengths_to_offsets(length_counts)

    def of(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and token offset of each piece."""
        slots = self._shorter_pieces[lengths] + ranks
        entries = np.searchsorted(self._first_slots, slots, side="right") - 1
        sequence_index, slot_index = np.divmod(
            slots - self._first_slots[entries], self._per_sequence[entries]
        )
        return (
            self._sequences[entries] + sequence_index,
            self._offsets[entries] + slot_index * lengths,
        )
