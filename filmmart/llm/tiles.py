"""Find candidate query-source pairs that may share a passage within a block of tiles.

Filters run from cheap and coarse to expensive and precise: a segment of seeds against many sources
at once, then against one source, and finally seed against seed. No filter has false negatives.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from filmmart.llm.arrays import (
    binary_to_numpy,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from filmmart.llm.chaining import PassageRule
from filmmart.llm.runtime import Columns

# Maximum seeds per segment. Each seed has one bit in the ``asks`` and ``opens`` bitmasks.
SEGMENT_SEEDS = 48
OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<i8"), ("surroundings", "<u8"), ("before", "<i4")]
)
PAIR_SCHEMA = "key long, x int, source long, y int, is_last boolean, first_asker int, last_asker int"
_LANES = 64
_HOLDERS_PER_LANE = 16
_PLACES_PER_COUNT = 8
_LOOKUPS_AT_ONCE = 32
_ASKERS_AT_ONCE = 512
_STRETCH_PAIRS_AT_ONCE = 64
_PAIRS_AT_ONCE = 2048
_HIT_BATCH_SIZE = 64
# Counts fit in four bits, so each lookup table byte packs two lanes, one from each half.
_HALF_LANES = _LANES // 2
# With one source per lane, the table index can drop this many bits, so the table fits in CPU cache.
_RESERVED_BITS = 3

Pairs = tuple[np.ndarray, ...]


class Tiles:
    """Complete tiles, each sorted by ``key`` and ``x``. Each row is a segment of consecutive seeds.

    Seeds in a query group (``parties``) share a match quota and stop searching together. A group is
    either a single seed or an entire ``crowded`` segment.
    """

    def __init__(
        self,
        block: pa.RecordBatch,
        rule: PassageRule,
        max_matches: int,
        max_crowded_matches: int,
    ) -> None:
        def get_column(name: str) -> np.ndarray:
            return block[name].to_numpy(zero_copy_only=False)

        self.rule, tile_ids = rule, get_column("tile")
        self.keys = get_column("key")
        self.sizes = get_column("size")
        self.tile_starts, self.key_starts = _get_run_starts(tile_ids), _get_run_starts(
            tile_ids, self.keys
        )

        num_bins = -(-(2 * rule.reach + SEGMENT_SEEDS - 2) // _PLACES_PER_COUNT)
        width = num_bins * _PLACES_PER_COUNT + 1
        self.letters = np.empty((len(block), width), np.uint16)
        self.letter_pairs = np.empty((len(block), width - 1), np.uint16)
        chunks = (
            _parts(rows, _ASKERS_AT_ONCE)
            for rows in (block, self.letters, self.letter_pairs)
        )
        for batch, symbols, bigrams in zip(*chunks):
            symbols[:] = (
                _to_padded_bytes(batch["accents"], width).astype(np.uint16) << 8
            )
            symbols |= _to_padded_bytes(batch["letters"], width)
            left, right = symbols[:, :-1], symbols[:, 1:]
            np.maximum((left * 257 + right) * 40503, 2**_RESERVED_BITS, out=bigrams)
            bigrams *= np.minimum(left, right) > 0
        self.windows = sliding_window_view(self.letters, 2 * rule.reach, axis=1)
        self.table = np.zeros((2**16, _HALF_LANES), np.uint8)
        self.counter = np.min_scalar_type(width)

        self.offsets = lengths_to_offsets(self.sizes)
        self.rows, self.steps = offsets_to_parent_indices(self.offsets), concat_ranges(
            0, self.sizes
        )
        occurrences = binary_to_numpy(block["occurrences"])[0].view(OCCURRENCE_DTYPE)
        self.seeds = occurrences["seed"].copy()
        self.before = occurrences["before"].copy()
        self.x = get_column("x")[self.rows] + self.steps
        self.asks, self.opens = (
            get_column(name)[self.rows] >> self.steps & 1 > 0
            for name in ("asks", "opens")
        )
        # Deduplicate each tile's sources by context hash, keeping the first.
        sources = np.flatnonzero(get_column("holds")[self.rows])
        dedup_keys = (
            mix64(tile_ids.view(np.uint64))[self.rows] + occurrences["surroundings"]
        )
        self.holds = np.zeros(len(self.rows), bool)
        self.holds[sources[np.unique(dedup_keys[sources], return_index=True)[1]]] = True

        self.crowded = get_column("crowded")[self.rows]
        self.parties = np.arange(len(self.rows)) - self.steps * self.crowded
        self.wanted = np.zeros(len(self.rows), np.int64)
        num_source_tiles = get_column("holder_tiles")
        quotas = np.where(
            get_column("crowded"),
            -(-np.int64(max_crowded_matches) // num_source_tiles),
            max_matches,
        )
        self.wanted[self.parties[self.asks]] = quotas[self.rows[self.asks]]
        self.waiting = np.bincount(self.rows[self.wanted > 0], minlength=len(block))

    def pairs(self) -> Iterator[Columns]:
        """Yield batches matching ``PAIR_SCHEMA``, with each query group's earliest sources first."""
        for queries, sources in _batch_pairs(self._spanning()):
            is_match = self._meet(queries, sources)
            queries, sources = queries[is_match], sources[is_match]
            order = np.argsort(self.parties[queries], kind="stable")
            queries, sources = queries[order], sources[order]
            groups = self.parties[queries]
            remaining = self.wanted[groups] - concat_ranges(
                0, np.diff(run_offsets(groups))
            )
            np.subtract.at(self.wanted, groups, 1)
            np.subtract.at(self.waiting, self.rows[queries[remaining == 1]], 1)
            queries, sources, remaining = (
                column[remaining > 0] for column in (queries, sources, remaining)
            )
            rows = self.rows[queries]
            first_x = self.x[self.parties[queries]]
            last_x = first_x + (self.sizes[rows] - 1) * self.crowded[queries]
            source_columns = self.keys[self.rows[sources]], self.x[sources]
            yield self.keys[rows], self.x[
                queries
            ], *source_columns, remaining == 1, first_x, last_x

    def _meet(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose symbols may align. The check is exact for ``crowded`` seeds,
        so that their many near matches don't exhaust the quota.
        """
        query_windows = np.maximum(self._around(queries), 1)
        source_windows = self._around(sources)
        is_match = self.rule.may_meet(query_windows, source_windows)
        radius = self.rule.reach
        match_counts = Counter()
        for i in np.flatnonzero(is_match & self.crowded[queries]):
            group = self.parties[queries[i]]
            if match_counts[group] < self.wanted[group]:
                is_match[i] = (
                    self.rule.through(
                        query_windows[i], source_windows[i], radius, radius
                    )
                    is not None
                )
                match_counts[group] += is_match[i]
        return is_match

    def _spanning(self) -> Iterator[Pairs]:
        """Yield seed pairs whose context windows share enough symbols, checked in both directions."""
        for queries, sources in _batch_pairs(self._due()):
            is_active = self.wanted[self.parties[queries]] > 0
            queries = queries[is_active]
            sources = sources[is_active]
            for _ in range(2):
                queries, sources = sources, queries
                is_candidate = self.rule.may_span(
                    _match_mask(self._around(queries), self._around(sources))
                )
                queries = queries[is_candidate]
                sources = sources[is_candidate]
            yield queries, sources

    def _due(self) -> Iterator[Pairs]:
        """Yield pairs of equal seeds from segments that may share a passage."""
        for queries, sources, hits in _batch_pairs(self._alike()):
            candidates = np.flatnonzero(self.rule.may_cross(hits, self.sizes[queries]))
            for chunk in _parts(candidates, _STRETCH_PAIRS_AT_ONCE):
                query_idx, source_idx = self._seeds_of(queries[chunk], sources[chunk])
                is_active = self.asks[query_idx] & (
                    self.wanted[self.parties[query_idx]] > 0
                )
                source_idx, query_idx = self._seeds_of(
                    source_idx[is_active], query_idx[is_active]
                )
                is_candidate = (
                    self.before[query_idx] != self.before[source_idx]
                ) | self.opens[query_idx]
                is_candidate &= (
                    self.seeds[query_idx] == self.seeds[source_idx]
                ) & self.holds[source_idx]
                for selected in _parts(np.flatnonzero(is_candidate), _PAIRS_AT_ONCE):
                    yield query_idx[selected], source_idx[selected]

    def _alike(self) -> Iterator[Pairs]:
        """Yield segment pairs that share enough bigrams, with a hit mask over the query's symbols."""
        for source_block in _parts(
            np.unique(self.rows[self.holds]), _LANES * _HOLDERS_PER_LANE
        ):
            end = np.searchsorted(self.tile_starts, source_block[-1], side="right")
            later_queries, _ = self._lanes_alike(
                np.arange(source_block[-1] + 1, end), source_block
            )
            candidates = np.append(
                np.arange(source_block[0], source_block[-1] + 1), later_queries
            )
            for sources in _parts(source_block, _LANES):
                queries, lane_mask = self._lanes_alike(candidates, sources)
                if not len(queries):
                    continue
                lanes, rows = np.nonzero(lane_mask.T)
                is_lane_used = lane_mask.any(axis=0)[: len(sources), None]
                with self._dealt(self.letters[sources] * is_lane_used, 0):
                    for chunk in _parts(np.arange(len(rows)), _PAIRS_AT_ONCE):
                        chunk = chunk[self.waiting[queries[rows[chunk]]] > 0]
                        query_chunk, lane_chunk = queries[rows[chunk]], lanes[chunk]
                        yield query_chunk, sources[lane_chunk], self._found(
                            query_chunk, lane_chunk
                        ).T

    def _found(self, queries: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        """Return a (query, position) mask of the symbols present in each query's lane."""
        hits = np.empty((len(queries), self.letters.shape[1]), np.uint8)
        chunks = (_parts(rows, _HIT_BATCH_SIZE) for rows in (queries, lanes, hits))
        for query_chunk, lane_chunk, out in zip(*chunks):
            flat_indices = np.multiply(
                self.letters[query_chunk], _HALF_LANES, dtype=np.intp
            )
            flat_indices += lane_chunk[:, None] % _HALF_LANES
            self.table.take(flat_indices, out=out, mode="clip")
        hits &= np.where(lanes < _HALF_LANES, 1, 16).astype(np.uint8)[:, None]
        return (hits > 0).view(np.uint8)

    def _lanes_alike(self, queries: np.ndarray, sources: np.ndarray) -> Pairs:
        """Return the queries with enough bigram hits in some lane, and a mask of those lanes.

        A lane is eligible only if it contains a source from an earlier document in the query's tile.
        """
        low = np.searchsorted(sources, self.tile_starts[queries])
        high = np.searchsorted(sources, self.key_starts[queries])
        is_active = (low < high) & (self.waiting[queries] > 0)
        queries, low, high = (
            queries[is_active],
            low[is_active, None],
            high[is_active, None],
        )
        lane_mask = (np.arange(_LANES) - low) % _LANES < high - low
        if not len(queries):
            return queries, lane_mask
        shift = _RESERVED_BITS if len(sources) <= _LANES else 0
        with self._dealt(self.letter_pairs[sources], shift):
            for query_chunk, mask in zip(
                *(_parts(rows, _ASKERS_AT_ONCE) for rows in (queries, lane_mask))
            ):
                counts, mask = (
                    self._counts(self.letter_pairs[query_chunk] >> shift),
                    mask.ravel(),
                )
                total = np.zeros(len(mask), self.counter)
                for rows in _parts(counts, 255 // _PLACES_PER_COUNT):
                    total += rows.sum(axis=0, dtype=np.uint8)
                lane_totals = total.reshape(2, -1, _HALF_LANES).swapaxes(0, 1)
                mask &= lane_totals.ravel() >= self.rule.sure_pairs
                if len(candidates := np.flatnonzero(mask)):
                    rows, half, lanes = np.unravel_index(candidates, lane_totals.shape)
                    flat_indices = (
                        half * len(query_chunk) + rows
                    ) * _HALF_LANES + lanes
                    mask[candidates] = self.rule.may_hold(
                        counts.take(flat_indices, axis=1), _PLACES_PER_COUNT
                    )
        is_candidate = lane_mask.any(axis=1)
        return queries[is_candidate], lane_mask[is_candidate]

    def _counts(self, symbols: np.ndarray) -> np.ndarray:
        """Count lookup table hits per bin of positions, with columns ordered by half, row and lane."""
        binned_symbols = symbols.T.reshape(
            -1, _PLACES_PER_COUNT, len(symbols)
        ).swapaxes(0, 1)
        packed = np.empty(
            (binned_symbols.shape[1], len(symbols) * _HALF_LANES), np.uint8
        )
        for start in range(0, len(symbols), _LOOKUPS_AT_ONCE):
            end = start + _LOOKUPS_AT_ONCE
            hits = self.table.take(binned_symbols[:, :, start:end], axis=0).sum(
                axis=0, dtype=np.uint8
            )
            packed[:, start * _HALF_LANES : end * _HALF_LANES] = hits.reshape(
                len(packed), -1
            )
        counts = np.empty((len(packed), 2, packed.shape[1]), np.uint8)
        np.bitwise_and(packed, 15, out=counts[:, 0])
        np.floor_divide(packed, 16, out=counts[:, 1])
        return counts.reshape(len(packed), -1)

    @contextmanager
    def _dealt(self, symbols: np.ndarray, shift: int) -> Iterator[None]:
        """Temporarily load non-zero symbols into the table, assigning rows to lanes round-robin."""
        table = self.table[: len(self.table) >> shift]
        lanes = np.arange(len(symbols)) % _LANES
        flat_indices = np.multiply(symbols >> shift, _HALF_LANES, dtype=np.intp)
        flat_indices += lanes[:, None] % _HALF_LANES
        halves = list(_parts(flat_indices, _HALF_LANES))
        for lower in halves[::2]:
            table.ravel()[lower] = 1
        for upper in halves[1::2]:
            table.ravel()[upper] = table.take(upper) | 16
        table[0] = 0
        yield
        if flat_indices.size < len(table) // 4:
            table.ravel()[flat_indices] = 0
        else:
            table.fill(0)

    def _seeds_of(self, segments: np.ndarray, paired_indices: np.ndarray) -> Pairs:
        sizes = self.sizes[segments]
        return concat_ranges(self.offsets[segments], sizes), np.repeat(
            paired_indices, sizes
        )

    def _around(self, seed_indices: np.ndarray) -> np.ndarray:
        return self.windows[self.rows[seed_indices], self.steps[seed_indices]]


def _match_mask(windows: np.ndarray, other_windows: np.ndarray) -> np.ndarray:
    """Return a (position, pair) mask of symbols the other window has on the same side of the seed."""
    side_offsets = (
        np.repeat([0, 256], windows.shape[1] // 2)
        + 512 * np.arange(_HIT_BATCH_SIZE)[:, None]
    )
    hits = np.empty(windows.shape, np.uint8)
    low_bytes = windows.astype(np.uint8), other_windows.astype(np.uint8)
    for probe_symbols, build_symbols, out in zip(
        *(_parts(rows, _HIT_BATCH_SIZE) for rows in (*low_bytes, hits))
    ):
        table = np.zeros(512 * len(probe_symbols), np.uint8)
        offsets = side_offsets[: len(probe_symbols)]
        table[offsets + build_symbols] = 1
        table[::256] = 0
        out[:] = table.take(offsets + probe_symbols)
    return np.ascontiguousarray(hits.T)


def _to_padded_bytes(column: pa.Array, width: int) -> np.ndarray:
    """Return each row's bytes, right-padded with zeros to ``width``."""
    data, offsets = binary_to_numpy(column)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    masks = sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)
    return rows & masks[width - np.diff(offsets)]


def _get_run_starts(*columns: np.ndarray) -> np.ndarray:
    offsets = run_offsets(*columns)
    return np.repeat(offsets[:-1], np.diff(offsets))


def _parts(values: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    )


def _batch_pairs(pairs: Iterable[Pairs]) -> Iterator[Pairs]:
    buffer, num_pairs = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        num_pairs += len(chunk[0])
        if num_pairs >= _PAIRS_AT_ONCE:
            yield tuple(map(np.hstack, zip(*buffer)))
            buffer, num_pairs = [], 0
    if num_pairs:
        yield tuple(map(np.hstack, zip(*buffer)))
