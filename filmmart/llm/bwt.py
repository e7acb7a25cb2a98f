"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

Suffixes are sorted only within small shards. The per-shard BWTs are then merged by refining their
interleave, following Holt and McMillan (2014). As Egidi and Manzini (2017) observed, the round in
which two adjacent suffixes are separated gives the length of their longest common prefix (LCP).
"""

from dataclasses import dataclass

import numpy as np

from filmmart.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
    concat_ranges,
)

# String terminator. It matches no symbol, not even another terminator. Bytes are offset by one.
END_SYMBOL = 0
# Field width that lets three ranks and a position be packed into one sort key.
_BITS = 15
SHARD_SYMBOLS = 2**_BITS


@dataclass(frozen=True)
class Transform:
    """A shard's BWT: the preceding symbol (``before``) and position of each sorted suffix."""

    before: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, positions: np.ndarray) -> "Transform":
        """Build the BWT of the symbols at ``positions``.

        The positions must cover whole strings and at most ``SHARD_SYMBOLS`` symbols.
        """
        shard = symbols[positions]
        suffix_array = _build_suffix_array(shard)
        return cls(shard[suffix_array - 1], positions[suffix_array])

    def last_to_first(self) -> np.ndarray:
        """Return the LF mapping from each row to that of the suffix starting one symbol earlier."""
        lf_mapping = np.empty(len(self.before), np.int64)
        lf_mapping[np.argsort(self.before, kind="stable")] = np.arange(len(lf_mapping))
        return lf_mapping


def merge_shards(
    shards: list[Transform], max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-shard BWTs and return the interleave and the LCP array, capped at ``max_depth``.

    The interleave lists the shards' rows sorted by their first ``max_depth`` symbols. The LCP
    array compares each row with the previous one.

    After h rounds the interleave consists of blocks of suffixes that share an h-symbol prefix.
    Bucketing a block's rows by their preceding symbol orders the suffixes that are one symbol
    longer. This is a no-op unless the block has just split, so only those blocks are visited.
    """
    bwt = np.concatenate([shard.before for shard in shards])
    shard_offsets = lengths_to_offsets([len(shard.before) for shard in shards])
    lf_mapping = np.concatenate(
        [offset + shard.last_to_first() for offset, shard in zip(shard_offsets, shards)]
    )
    # A block's rank is its start index in the interleave.
    block_ranks = np.zeros(len(bwt), np.int32)
    lcp = np.full(len(bwt), max_depth, np.int32)
    rows = np.arange(len(bwt))
    source_ranks = np.where(bwt == END_SYMBOL, -rows, bwt)
    for depth in range(max_depth):
        symbols = bwt[rows]
        order = np.argsort(symbols, kind="stable")
        if depth:
            order = order[np.count_nonzero(symbols == END_SYMBOL) :]
        if not len(order):
            break
        rows = lf_mapping[rows[order]]
        old_ranks = block_ranks[rows]
        is_block_start = is_run_start(old_ranks)
        sub_block_starts = np.flatnonzero(
            is_block_start | is_run_start(source_ranks[order])
        )
        new_ranks, sizes = _rank_sub_blocks(
            old_ranks, sub_block_starts, is_block_start[sub_block_starts]
        )
        is_new = ~is_block_start[sub_block_starts]
        lcp[new_ranks[is_new]] = depth
        has_split = is_new | np.roll(is_new, -1)
        rows = rows[np.repeat(has_split, sizes)]
        block_ranks[rows] = source_ranks = np.repeat(
            new_ranks[has_split], sizes[has_split]
        )
    lcp[:1] = 0
    return (
        np.sort(block_ranks.astype(np.int64) << 32 | np.arange(len(block_ranks)))
        & (2**32 - 1),
        lcp,
    )


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, string_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions in ``data`` of repeated substrings of ``length`` bytes.

    String ``i`` represents ``string_counts[i]`` identical copies. Adjacent strings tend to be
    similar, so they are sharded round-robin, which keeps the per-shard sorts fast and defers long
    matches to the merge.
    """
    symbol_dtype = np.min_scalar_type(int(data.max(initial=0)) + 1)
    symbols = np.insert(data.astype(symbol_dtype) + 1, offsets[1:], END_SYMBOL)
    symbol_offsets = offsets + np.arange(len(offsets))
    starts = symbol_offsets[:-1]
    sizes = np.diff(symbol_offsets)
    num_shards = -(-len(sizes) // (SHARD_SYMBOLS // sizes.max()))
    shards = [
        Transform.of(
            symbols, concat_ranges(starts[n::num_shards], sizes[n::num_shards])
        )
        for n in range(num_shards)
    ]

    interleave, lcp = merge_shards(shards, length)
    positions = np.concatenate([shard.positions for shard in shards])[interleave]
    string_ids = offsets_to_parent_indices(symbol_offsets)[positions]
    interval_ids = np.cumsum(lcp < length)
    is_repeated = np.bincount(interval_ids, string_counts[string_ids])[interval_ids] > 1
    return (positions - string_ids)[
        is_repeated & (positions + length < symbol_offsets[string_ids + 1])
    ]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix tripling, re-sorting only the suffixes that are still tied."""
    ranks = lengths_to_offsets(np.bincount(symbols))[symbols]
    ranks[symbols == END_SYMBOL] = np.arange(np.count_nonzero(symbols == END_SYMBOL))
    tied = np.flatnonzero(symbols != END_SYMBOL)
    step = 1
    while len(tied):
        keys = ranks[tied]
        for offset in (step, 2 * step):
            keys = keys << _BITS | ranks.take(tied + offset, mode="clip")
        keys = np.sort(keys << _BITS | tied)
        old_ranks = keys >> 3 * _BITS
        sub_block_starts = np.flatnonzero(is_run_start(keys >> _BITS))
        new_ranks, sizes = _rank_sub_blocks(
            old_ranks, sub_block_starts, is_run_start(old_ranks[sub_block_starts])
        )
        tied = keys & (SHARD_SYMBOLS - 1)
        ranks[tied] = np.repeat(new_ranks, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        step = 3 * step
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(ranks))
    return suffix_array


def _rank_sub_blocks(
    block_ranks: np.ndarray, starts: np.ndarray, is_block_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and sizes of the sub-blocks that begin at ``starts``.

    ``block_ranks`` must contain only complete blocks.
    """
    ranks = (
        block_ranks[starts] + starts - np.maximum.accumulate(starts * is_block_start)
    )
    return ranks.astype(block_ranks.dtype), np.diff(starts, append=len(block_ranks))
