"""Chain the seed matches between two word sequences, and align the chains into passages."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from filmmart.llm.arrays import offsets_to_parent_indices

# X-drop threshold: stop extending once the score falls this many edits below the best score.
_EXTENSION_DROPOFF = 6
# A gap between two matches that needs more edits than this ends a passage.
_MAX_GAP_EDITS = 24
_EDIT_COST_SCALE = 20
_LONG_ROW_THRESHOLD = 256


class Match(NamedTuple):
    """Seeds on one diagonal: the first starts at ``x`` and ``y``, the last ``reach`` words later."""

    x: int
    y: int
    reach: int


class Passage(NamedTuple):
    """An alignment of ``a[x_start:x_end]`` and ``b[y_start:y_end]`` with at most ``edits`` edits."""

    x_start: int
    x_end: int
    y_start: int
    y_end: int
    edits: int


@dataclass(frozen=True)
class PassageRule:
    """Criteria for a passage: it starts and ends with matching words, has at least ``min_words`` in
    both sequences, and its edit count is at most ``1 - min_identity`` times the longer length.
    """

    min_words: int
    min_identity: float

    def most_edits(self, num_words: int | np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed in a passage of ``num_words`` words."""
        return np.floor(num_words * (1 - self.min_identity) + 1e-9).astype(np.int64)

    @property
    def reach(self) -> int:
        """The search radius in words. Every passage contains one of at most this length: with twice
        ``min_words`` matching words it can be split in two, and the better part is also a passage.
        """
        return math.ceil(2 * self.min_words / self.min_identity)

    @property
    def sure_run(self) -> int:
        """The exact-match run length guaranteed in every passage, wherever its edits fall."""
        lengths = np.arange(self.min_words, self.reach + 1)
        return int((lengths // (self.most_edits(lengths) + 1)).min())

    @cached_property
    def sure_pairs(self) -> int:
        """The number of unchanged word bigrams guaranteed in every passage."""
        lengths = np.arange(self.min_words, self.reach + 1)
        return max(int((lengths - 1 - 2 * self.most_edits(lengths)).min()), 0)

    def may_share(
        self, a: np.ndarray, b: np.ndarray, *offsets: np.ndarray
    ) -> np.ndarray:
        """Prefilter on shared bigrams: False only if two sequences of 32-bit words share no passage.
        Given the ``offsets`` of both, ``a`` and ``b`` are batches of sequences, compared pairwise.
        """
        offsets = offsets or [np.array([0, len(words)]) for words in (a, b)]
        encoded = []
        for words, row_offsets, is_from_a in zip((a, b), offsets, (1, 0)):
            rows = offsets_to_parent_indices(row_offsets)
            bigrams = (words[:-1] * 3 + words[1:]).astype(np.int64)
            encoded.append(
                (rows[1:] << 33 | bigrams << 1 | is_from_a)[rows[1:] == rows[:-1]]
            )
        sorted_keys = np.sort(np.concatenate(encoded))
        shared_starts = np.flatnonzero(sorted_keys[1:] ^ sorted_keys[:-1] == 1) + 1
        counts = (
            np.searchsorted(sorted_keys, sorted_keys[shared_starts], side="right")
            - shared_starts
        )
        return (
            np.bincount(sorted_keys[shared_starts] >> 33, counts, len(offsets[0]) - 1)
            >= self.sure_pairs
        )

    def may_hold(self, counts: np.ndarray, block_size: int) -> np.ndarray:
        """Return False only if a sequence contains no passage, given the ``counts`` of potentially
        unchanged bigrams in each block of ``block_size`` positions.

        An edit breaks at most two bigrams. A passage therefore needs a minimum count within a
        window covering ``min_words``, plus a fixed fraction of the bigrams in each additional block.
        """
        min_fraction = max(2 * self.min_identity - 1 - 1e-8, 0)
        window = min(math.ceil((self.min_words - 3) / block_size) + 2, len(counts))
        min_per_block = math.floor(min_fraction * block_size)
        dtype = np.min_scalar_type(-4 * block_size * len(counts))
        slack = _prefix_sums(counts.astype(dtype) - min_per_block)
        max_slack = (
            slack[window:] - _accumulate_rows(np.minimum, slack[:-window].copy())
        ).max(axis=0)
        return (
            max_slack
            >= math.ceil(min_fraction * self.min_words - 1) - min_per_block * window
        )

    def may_cross(self, hits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Like :meth:`may_span`, for a passage through any of ``sizes`` positions from ``reach``."""
        reach = self.reach
        cost = math.floor(self.min_identity * _EDIT_COST_SCALE)
        dtype = np.min_scalar_type(-8 * _EDIT_COST_SCALE * len(hits)).type
        hits, penalty = np.ascontiguousarray(hits, np.int8), dtype(
            3 * _EDIT_COST_SCALE * len(hits)
        )
        slack = np.zeros((len(hits) + 1, hits.shape[1]), dtype)
        is_valid_end = hits[reach:] > 0
        slack[1:] = hits * _EDIT_COST_SCALE - cost
        _accumulate_rows(np.add, slack)
        is_invalid_start = hits[: len(hits) - self.min_words + 1] == 0
        is_invalid_start[reach:] |= (
            np.arange(len(is_invalid_start) - reach, dtype=dtype)[:, None] >= sizes
        )
        start_slack = is_invalid_start * penalty
        start_slack += slack[: len(start_slack)]
        is_valid_end &= (
            slack[reach + 1 :]
            >= _accumulate_rows(np.minimum, start_slack)[reach - self.min_words + 1 :]
        )
        return is_valid_end.any(axis=0)

    def may_span(self, hits: np.ndarray) -> np.ndarray:
        """Return False only if no passage crosses the midpoint of ``2 * reach`` positions.
        ``hits`` is 1 at each position whose word may have a match in the other sequence.
        """
        reach = self.reach
        cost = math.floor(self.min_identity * _EDIT_COST_SCALE)
        dtype = np.min_scalar_type(-8 * _EDIT_COST_SCALE * reach).type
        sides = np.stack([hits[reach - 1 :: -1], hits[reach:]], axis=1).astype(dtype)
        slack = np.zeros((reach + 1, *sides.shape[1:]), dtype)
        for length, deltas in enumerate(sides * _EDIT_COST_SCALE - cost):
            np.add(slack[length], deltas, out=slack[length + 1])
        slack[1:] += (sides - 1) * (3 * _EDIT_COST_SCALE * reach)
        return self._best_sum(slack[:, 0], slack[:, 1]) >= 0

    def may_meet(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare rows of ``2 * reach`` symbols; False only if no passage crosses the midpoint."""
        reach = self.reach
        band = int(self.most_edits(self.reach))
        max_edit_rate = 1 - self.min_identity
        left_slack = _compute_edit_slack(
            a[:, reach - 1 :: -1], b[:, reach - 1 :: -1], band, max_edit_rate
        )
        right_slack = _compute_edit_slack(
            a[:, reach:], b[:, reach:], band, max_edit_rate
        )
        return (
            self._best_sum(left_slack.swapaxes(0, 1), right_slack.swapaxes(0, 1)).min(
                axis=0
            )
            >= 0
        )

    def through(self, a: np.ndarray, b: np.ndarray, x: int, y: int) -> Passage | None:
        """Find a passage aligning ``a[x]`` with ``b[y]``, using the best-scoring valid endpoints.

        Return None only if there is no such passage of up to ``reach`` words.
        """
        if a[x] != b[y]:
            return None
        reach = self.reach
        band = int(self.most_edits(self.reach))
        left = _find_match_run_ends(a[:x][::-1][:reach], b[:y][::-1][:reach], band)
        right = _find_match_run_ends(a[x : x + reach], b[y : y + reach], band)
        a_lengths, b_lengths, edits = left[:, :, None] + right[:, None, :]
        if not (is_valid := self._admits(a_lengths, b_lengths, edits)).any():
            return None
        scores = (a_lengths + b_lengths) * (1 - self.min_identity + 1e-9) / 2 - edits
        best = np.unravel_index(
            np.where(is_valid, scores, -np.inf).argmax(), scores.shape
        )
        (i, j, left_edits), (k, m, right_edits) = (
            left[:, best[0]].tolist(),
            right[:, best[1]].tolist(),
        )
        passage = Passage(x - i, x + k, y - j, y + m, left_edits + right_edits)
        return self._prolonged(a, b, passage) if max(k, m) > reach - band else passage

    def _best_sum(self, left_slack: np.ndarray, right_slack: np.ndarray) -> np.ndarray:
        """Return the maximum left plus right slack over lengths totalling at least ``min_words``."""
        for length in range(self.reach - 1, 0, -1):
            np.maximum(
                right_slack[length], right_slack[length + 1], out=right_slack[length]
            )
        min_right_lengths = np.maximum(self.min_words - np.arange(self.reach + 1), 1)
        return (left_slack + right_slack[min_right_lengths]).max(axis=0)

    def _prolonged(self, a: np.ndarray, b: np.ndarray, passage: Passage) -> Passage:
        edit_cost = 1 / max(1 - self.min_identity, 1e-9)
        x, y, edits = _extend_alignment(
            a.tolist(), b.tolist(), passage.x_end, passage.y_end, 1, edit_cost
        )
        extended = passage._replace(x_end=x, y_end=y, edits=passage.edits + edits)
        return (
            extended
            if self._admits(x - passage.x_start, y - passage.y_start, extended.edits)
            else passage
        )

    def _admits(
        self, length: np.ndarray, other: np.ndarray, edits: np.ndarray
    ) -> np.ndarray:
        is_long_enough = np.minimum(length, other) >= self.min_words
        return is_long_enough & (edits <= self.most_edits(np.maximum(length, other)))


class MaxFenwickTree:
    """A Fenwick tree supporting point updates and prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._least = min_value
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Raise the maximum of every prefix that includes ``index`` to at least ``value``."""
        index += 1
        while index < len(self._tree) and value > self._tree[index]:
            self._tree[index] = value
            index += index & -index

    def before(self, index: int) -> tuple:
        """Return the maximum value at positions strictly below ``index``."""
        best = self._least
        while index:
            best = max(best, self._tree[index])
            index &= index - 1
        return best


def chains(
    matches: Sequence[Match], seed_words: int, gap_cost: float
) -> Iterator[list[Match]]:
    """Split matches, ordered by ``x``, into collinear chains that also increase in ``y``.

    A chain's score is its matched words minus ``gap_cost`` per word between two matches, in either
    sequence. The gap cost separates into one term per match, so finding the best predecessor is a
    prefix maximum query (Abouelhoda and Ohlebusch, 2005). The best chain is yielded first.
    """
    if len(matches) == 1:
        yield list(matches)
        return
    y_ends = np.sort([y + reach for _, y, reach in matches])
    y_ranks = np.searchsorted(
        y_ends, [(y, y + reach) for _, y, reach in matches]
    ).tolist()
    tree = MaxFenwickTree(len(matches), (0.0, None))
    scores = []
    predecessors = []
    for index, ((x, y, reach), (start, end)) in enumerate(zip(matches, y_ranks)):
        prefix_max, predecessor = tree.before(start)
        inherited_score = prefix_max - gap_cost * (x + y)
        scores.append(reach + seed_words + max(inherited_score, 0))
        predecessors.append(predecessor if inherited_score > 0 else None)
        tree.offer(end, (scores[-1] + gap_cost * (x + y + 2 * reach), index))

    unused = set(range(len(matches)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    a: np.ndarray,
    b: np.ndarray,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the passages along a chain by aligning its gaps and extending both ends.

    A chain that fails the thresholds is split at its costliest gap, and both parts are retried.
    """
    mismatches = [
        int(np.count_nonzero(a[x : x + n] != b[y : y + n])) for x, y, n in chain
    ]
    a, b = a.tolist(), b.tolist()
    gap_edits = [
        edit_distance(a[x + n : next_match.x], b[y + n : next_match.y], _MAX_GAP_EDITS)
        for (x, y, n), next_match in zip(chain, chain[1:])
    ]
    edit_cost = 1 / max(1 - min_identity, 1e-9)
    segments = [(0, len(chain) - 1)]
    while segments:
        first, last = segments.pop()
        worst_gap = max(range(first, last), key=gap_edits.__getitem__, default=None)
        if worst_gap is None or gap_edits[worst_gap] <= _MAX_GAP_EDITS:
            (x, y, _), (x_last, y_last, reach) = chain[first], chain[last]
            x_start, y_start, left_edits = _extend_alignment(a, b, x, y, -1, edit_cost)
            x_end, y_end, right_edits = _extend_alignment(
                a, b, x_last + reach, y_last + reach, 1, edit_cost
            )
            edits = (
                left_edits
                + right_edits
                + sum(gap_edits[first:last])
                + sum(mismatches[first : last + 1])
            )
            shorter, longer = sorted((x_end - x_start, y_end - y_start))
            if shorter >= min_words and longer - edits >= min_identity * longer:
                yield Passage(x_start, x_end, y_start, y_end, edits)
                continue
        if worst_gap is not None:
            segments += [(worst_gap + 1, last), (first, worst_gap)]


def edit_distance(a: list[int], b: list[int], max_edits: int) -> int:
    """Return the Levenshtein distance, or ``max_edits + 1`` if it exceeds ``max_edits``."""
    wavefront = {0: 0}
    for edits in range(max_edits + 1 if abs(len(a) - len(b)) <= max_edits else 0):
        _advance_wavefront(wavefront, a, b, 0, 0, 1, len(a), len(b))
        if wavefront.get(len(b) - len(a)) == len(a):
            return edits
        wavefront = _after_edit(wavefront, len(a), len(b))
    return max_edits + 1


def _accumulate_rows(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Accumulate ``ufunc`` along axis 0, in place. An explicit loop is faster for long rows."""
    if rows.shape[1] < _LONG_ROW_THRESHOLD:
        return ufunc.accumulate(rows, dtype=rows.dtype, out=rows)
    for previous, current in zip(rows, rows[1:]):
        ufunc(previous, current, out=current)
    return rows


def _prefix_sums(rows: np.ndarray) -> np.ndarray:
    """Return the prefix sums along axis 0, starting with a row of zeros."""
    return _accumulate_rows(np.add, np.concatenate([np.zeros_like(rows[:1]), rows]))


def _find_match_run_ends(a: np.ndarray, b: np.ndarray, max_edits: int) -> np.ndarray:
    """Return the lengths and edit distances of prefix pairs, at most ``max_edits`` apart, that are
    empty or end with matching words and are not followed by another match.

    Each row of distances is stored as two bit vectors of positive and negative deltas (Myers, 1999).
    """
    position_masks: dict[int, int] = {}
    for j, word in enumerate(b.tolist()):
        position_masks[word] = position_masks.get(word, 0) | 1 << j
    band_mask = 2 ** (2 * max_edits + 1) - 1
    full_mask = 2 ** len(b) - 1
    match_masks, num_unmatched = [], 0
    for i, word in enumerate(a.tolist()):
        match_masks.append(position_masks.get(word, 0) & band_mask << i >> max_edits)
        # A word with no match inside the band costs one edit in every longer prefix.
        if not match_masks[-1] and (num_unmatched := num_unmatched + 1) > max_edits:
            break
    while match_masks and not match_masks[-1]:
        match_masks.pop()
    ends = [] if match_masks and match_masks[0] & 1 else [0, 0, 0]
    v_pos, v_neg = full_mask, 0
    for i, (match_mask, next_mask) in enumerate(
        zip(match_masks, [*match_masks[1:], 0]), 1
    ):
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        end_mask = match_mask & ~(next_mask >> 1)
        while end_mask:
            prefix_mask = end_mask ^ end_mask - 1
            end_mask &= end_mask - 1
            distance = (
                i
                + (v_pos & prefix_mask).bit_count()
                - (v_neg & prefix_mask).bit_count()
            )
            if distance <= max_edits:
                ends += i, prefix_mask.bit_length(), distance
    return np.array(ends, np.int64).reshape(-1, 3).T.copy()


def _compute_edit_slack(
    a: np.ndarray, b: np.ndarray, band: int, max_edit_rate: float
) -> np.ndarray:
    """Return the largest unused edit budget, at ``max_edit_rate``, of prefixes that end in a match.
    Indexed by side, prefix length and row pair; scaled by ``_EDIT_COST_SCALE`` and rounded up.
    """
    num_pairs, size = a.shape
    a = np.ascontiguousarray(a.T)
    b_reversed = np.ascontiguousarray(b.T[::-1])
    penalty = 2 * band + 2
    distance_dtype = np.min_scalar_type(size + penalty)
    slack_dtype = np.min_scalar_type(-8 * _EDIT_COST_SCALE * (size + 1))
    diagonals = np.repeat(
        np.abs(np.arange(-band - 1, band + 2)).astype(distance_dtype)[:, None],
        num_pairs,
        1,
    )
    budgets = np.ceil(
        np.arange(size + 1) * max_edit_rate * _EDIT_COST_SCALE - 1e-6
    ).astype(slack_dtype)[:, None]
    slack = np.full((2, size + 1, num_pairs), -_EDIT_COST_SCALE * penalty, slack_dtype)
    slack[:, 0] = 0
    for antidiagonal in range(2, 2 * size + 1):
        low = max(1, antidiagonal - size, (antidiagonal - band + 1) // 2)
        high = antidiagonal - low
        mismatches = (
            a[low - 1 : high] != b_reversed[size - high : size - low + 1]
        ).view(np.uint8)
        start = band + 1 + low - high
        end = band + 2 + high - low
        cells = diagonals[start:end:2]
        adjacent_min = np.minimum(
            diagonals[start - 1 : end - 1 : 2], diagonals[start + 1 : end + 1 : 2]
        )
        np.minimum(cells + mismatches, adjacent_min + 1, out=cells)
        limits, (a_slack, b_slack) = budgets[low : high + 1], slack[:, low : high + 1]
        edits = (cells + mismatches * distance_dtype.type(penalty)).astype(slack_dtype)
        remaining = np.maximum(limits, limits[::-1]) - edits * _EDIT_COST_SCALE
        np.maximum(a_slack, remaining, out=a_slack)
        np.maximum(b_slack, remaining[::-1], out=b_slack)
    return slack


def _extend_alignment(
    a: list[int], b: list[int], x: int, y: int, step: int, edit_cost: float
) -> tuple[int, int, int]:
    """Extend from ``x`` and ``y`` in direction ``step``; return the best endpoint and its edits."""
    limits = (len(a) - x, len(b) - y) if step > 0 else (x, y)
    starts = (x, y) if step > 0 else (x - 1, y - 1)
    wavefront = {0: 0}
    edits = 0
    best_score = 0.0
    best_end = (x, y, 0)
    while wavefront:
        _advance_wavefront(wavefront, a, b, *starts, step, *limits)
        for diagonal, offset in list(wavefront.items()):
            score = offset + diagonal / 2 - edits * edit_cost
            if score > best_score:
                best_score = score
                best_end = (x + step * offset, y + step * (offset + diagonal), edits)
            elif score < best_score - _EXTENSION_DROPOFF * (edit_cost - 1):
                del wavefront[diagonal]
        if not edits and not _may_resume(a, b, *best_end[:2], step, edit_cost):
            break
        wavefront = _after_edit(wavefront, *limits)
        edits = edits + 1
    return best_end


def _may_resume(
    a: list[int], b: list[int], x: int, y: int, step: int, edit_cost: float
) -> bool:
    """Return False only if extending past an edit at ``x`` and ``y`` drops off before it improves.

    Up to ``break_even`` matching words can't outweigh an edit, so they allow at most one extra edit.
    """
    break_even = math.floor(edit_cost - 1)
    lookahead = break_even + _EXTENSION_DROPOFF + 3
    if step > 0:
        a_window = a[x : x + lookahead]
        b_window = b[y : y + lookahead]
    else:
        a_window = a[max(x - lookahead, 0) : x]
        b_window = b[max(y - lookahead, 0) : y]
    return sum(map(set(b_window).__contains__, a_window)) > break_even


def _advance_wavefront(
    wavefront: dict[int, int],
    a: list,
    b: list,
    x: int,
    y: int,
    step: int,
    a_limit: int,
    b_limit: int,
) -> None:
    """Advance each diagonal's offset (words of ``a`` consumed) past matching words, in place."""
    for diagonal, offset in wavefront.items():
        limit = min(a_limit, b_limit - diagonal)
        while (
            offset < limit and a[x + step * offset] == b[y + step * (offset + diagonal)]
        ):
            offset += 1
        wavefront[diagonal] = offset


def _after_edit(
    wavefront: dict[int, int], a_limit: int, b_limit: int
) -> dict[int, int]:
    """Return the wavefront after one more substitution, deletion or insertion."""
    next_wavefront: dict[int, int] = {}
    for diagonal, offset in wavefront.items():
        for next_diagonal, next_offset in (
            (diagonal, offset + 1),
            (diagonal - 1, offset + 1),
            (diagonal + 1, offset),
        ):
            if (
                next_wavefront.get(next_diagonal, -1)
                < next_offset
                <= min(a_limit, b_limit - next_diagonal)
            ):
                next_wavefront[next_diagonal] = next_offset
    return next_wavefront
