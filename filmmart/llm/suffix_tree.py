"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A state is a context: the words preceding a token. Its parent is the same context without its oldest
word, and state 0 is the empty context. Only contexts with a minimum relative frequency are
considered, so the number of states is bounded regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmmart.llm.arrays import (
    GOLDEN_GAMMA,
    binary_search,
    mix64,
    factorize,
    run_offsets,
)
from filmmart.llm.words import Words

# Sentinel hashes for the end-of-text and start-of-text markers.
_END, _START = np.uint64(1), np.uint64(2)
STATE_BITS = 24
STATE_MASK = 2**STATE_BITS - 1


@dataclass(frozen=True)
class Tokens:
    """Word hashes with an end marker after each text. ``offsets`` marks the text boundaries."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize a column of non-null texts."""
        words = Words.of(texts)
        offsets = words.offsets + np.arange(len(words.offsets))
        return cls(np.insert(words.hashes, words.offsets[1:], _END), offsets)

    def contexts(self, max_depth: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the 1, 2, ... ``max_depth`` words preceding each token."""
        context_hashes = np.zeros_like(self.symbols)
        lagged_symbols = self.symbols
        for _ in range(max_depth):
            lagged_symbols = np.roll(lagged_symbols, 1)
            lagged_symbols[self.offsets[:-1]] = _START
            context_hashes = mix64(context_hashes * GOLDEN_GAMMA + lagged_symbols)
            yield context_hashes.view(np.int64)


@dataclass(frozen=True)
class Contexts:
    """Candidate states sorted by depth, with their hashes and parent indices."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    @classmethod
    def below_root(
        cls, depths: np.ndarray, hashes: np.ndarray, parent_hashes: np.ndarray
    ) -> "Contexts":
        """Prepend the root and resolve parent hashes to indices. Every parent must be present."""
        order = np.lexsort((hashes, depths))
        depths, hashes, parent_hashes = (
            np.append(0, c[order]) for c in (depths, hashes, parent_hashes)
        )
        return cls(hashes, _lookup_indices(parent_hashes, hashes), depths)

    @property
    def depth(self) -> int:
        """The length of the longest context."""
        return int(self.depths[-1])

    def longest_suffixes(self, tokens: Tokens) -> np.ndarray:
        """Return the deepest state that is a suffix of each token's history."""
        states = np.zeros(len(tokens.symbols), np.int64)
        active = np.arange(len(states))
        for depth, context_hashes in enumerate(tokens.contexts(self.depth), 1):
            start, end = np.searchsorted(self.depths, [depth, depth + 1])
            indices = _lookup_indices(context_hashes[active], self.hashes[start:end])
            active = active[indices >= 0]
            states[active] = start + indices[indices >= 0]
        return states


def _lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


@dataclass(frozen=True)
class Counts:
    """Next-symbol counts per state. Keys pack a symbol index (high bits) and a state (low bits)."""

    symbols: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def summing(
        cls, symbols: np.ndarray, states: np.ndarray, counts: np.ndarray
    ) -> "Counts":
        """Sum counts by symbol and state."""
        unique_symbols, symbol_indices = factorize(symbols)
        return cls(
            unique_symbols, *_sum_by_key(symbol_indices << STATE_BITS | states, counts)
        )

    @classmethod
    def of_records(
        cls, symbols: np.ndarray, states: np.ndarray, counts: np.ndarray
    ) -> "Counts":
        """Rebuild counts from the output of :meth:`records`."""
        offsets = run_offsets(symbols)
        symbol_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        return cls(
            symbols[offsets[:-1]], symbol_indices << STATE_BITS | states, counts.copy()
        )

    @property
    def states(self) -> np.ndarray:
        """The state of each count."""
        return self.keys & STATE_MASK

    def records(self) -> np.ndarray:
        """Return stacked symbols, states and counts, sorted by symbol and state."""
        return np.stack(
            [self.symbols[self.keys >> STATE_BITS], self.states, self.counts]
        )

    def with_ancestors(self, contexts: Contexts) -> "Counts":
        """Roll up each context's counts to all of its ancestors (its suffixes)."""
        depths, levels = contexts.depths[self.states], []
        child_entries = (self.keys[:0], self.counts[:0])
        for depth in range(contexts.depth, -1, -1):
            level_entries = (self.keys[depths == depth], self.counts[depths == depth])
            keys, counts = _sum_by_key(*map(np.append, level_entries, child_entries))
            levels.append((keys, counts))
            child_entries = (_parent_keys(keys, contexts), counts)
        return Counts(self.symbols, *_sum_by_key(*map(np.concatenate, zip(*levels))))

    def log_ratios(self, contexts: Contexts) -> np.ndarray:
        """Return ``c log(c / c')`` per count c, where c' is the symbol's count in the parent state."""
        parent_counts = self.counts[
            np.searchsorted(self.keys, _parent_keys(self.keys, contexts))
        ]
        return self.counts * np.log(self.counts / parent_counts)

    def look_up(
        self, symbol_indices: np.ndarray, states: np.ndarray | int
    ) -> np.ndarray:
        """Return each (symbol, state) count, or 0 if absent. Index -1 marks an unknown symbol."""
        positions = binary_search(self.keys, symbol_indices << STATE_BITS | states)
        counts = np.zeros(len(positions), np.int64)
        counts[positions >= 0] = self.counts[positions[positions >= 0]]
        return counts


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(counts[order], starts)


def _parent_keys(keys: np.ndarray, contexts: Contexts) -> np.ndarray:
    return keys & ~STATE_MASK | contexts.parents[keys & STATE_MASK]


@dataclass(frozen=True)
class SuffixTree:
    """Candidate contexts with their total (``totals``) and distinct (``kinds``) next-symbol
    counts, and a mask of the contexts ``retained`` as states after pruning.
    """

    contexts: Contexts
    totals: np.ndarray
    kinds: np.ndarray
    retained: np.ndarray

    @classmethod
    def tested(
        cls,
        contexts: Contexts,
        totals: np.ndarray,
        distinct_counts: np.ndarray,
        log_ratios: np.ndarray,
        min_count: float,
        min_divergence: float,
    ) -> "SuffixTree":
        """Prune to the frequent contexts that diverge from their parents, plus all their suffixes.

        Uses Kullback-Leibler divergence in nats, with the Miller-Madow correction for
        finite-sample bias.
        """
        sample_sizes = np.maximum(totals, 1)
        divergence = log_ratios / sample_sizes + np.log(
            sample_sizes[contexts.parents] / sample_sizes
        )
        retained = (totals >= min_count) & (
            divergence - (distinct_counts - 1) / (2 * sample_sizes) >= min_divergence
        )
        for _ in range(contexts.depth):
            retained[contexts.parents[retained]] = True
        retained[0] = True
        return cls(contexts, totals, distinct_counts, retained)

    def states(self, tokens: Tokens) -> np.ndarray:
        """Return the longest retained suffix of each token's history."""
        states = self.contexts.longest_suffixes(tokens)
        for _ in range(self.contexts.depth):
            states = np.where(
                self.retained[states], states, self.contexts.parents[states]
            )
        return states

    def root_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, treating all unseen symbols as one."""
        return (counts + 1) / (self.totals[0] + self.kinds[0] + 1)

    def probabilities(
        self, counts: Counts, symbol_indices: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        """Return symbol probabilities with Witten-Bell interpolation: the more distinct symbols
        follow a state, the more weight goes to its parent's distribution.
        """
        probs = np.zeros(len(states))
        backoff_weights = np.ones(len(states))
        active = np.flatnonzero(states)
        states = states[states > 0]
        while len(active):
            scale = backoff_weights[active] / (self.totals[states] + self.kinds[states])
            probs[active] += scale * counts.look_up(symbol_indices[active], states)
            backoff_weights[active] = scale * self.kinds[states]
            states = self.contexts.parents[states]
            active = active[states > 0]
            states = states[states > 0]
        return probs + backoff_weights * self.root_probabilities(
            counts.look_up(symbol_indices, 0)
        )
