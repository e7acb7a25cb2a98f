"""Tokenize batches of texts into words on ASCII whitespace (space and bytes 9 to 13).

Words are compared by a 64-bit hash of their bytes, with ASCII letters lowercased.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from filmmart.llm.arrays import (
    GOLDEN_GAMMA,
    binary_to_numpy,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``. Text boundaries
    are stored as byte offsets in ``text_offsets`` and as word offsets in ``offsets``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a column of non-null texts into words."""
        data, text_offsets = binary_to_numpy(texts)
        in_word = (data != 32) & (data - np.uint8(9) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        lowercased = self.data | is_upper.view(np.uint8) * np.uint8(32)
        return hash_spans(lowercased, self.starts, self.ends - self.starts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, truncated at the end of its text,
        and the number of words remaining in the text, including that word.
        """
        remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(
            len(self.starts)
        )
        ngram_hashes = self.hashes.copy()
        for step in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-step] += self.hashes[step:] * (remaining[:-step] > step)
        return mix64(ngram_hashes), remaining

    def runs(
        self, positions: np.ndarray, ngram_sizes: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield the :meth:`grams` hashes for each n-gram size, at the given word positions only."""
        text_ends = self.offsets[self.texts[positions] + 1]
        num_words = len(self.hashes)
        prefix_sums = np.append(
            np.uint64(0),
            np.cumsum(self.hashes * _compute_powers(_GOLDEN_INVERSE, num_words)),
        )
        powers = _compute_powers(GOLDEN_GAMMA, num_words + max(ngram_sizes))
        for n in ngram_sizes:
            window_sums = (
                prefix_sums[np.minimum(positions + n, text_ends)]
                - prefix_sums[positions]
            )
            yield mix64(window_sums * powers[positions + n - 1])

    def surroundings(self, positions: np.ndarray, radius: int) -> np.ndarray:
        """Hash the words in ``[p - radius, p + radius)`` for each position p, clipped to its text."""
        text_indices = self.texts[positions]
        num_words = len(self.hashes)
        starts = np.maximum(positions - radius, self.offsets[text_indices])
        ends = np.minimum(positions + radius, self.offsets[text_indices + 1])
        prefix_sums = np.append(
            np.uint64(0),
            np.cumsum(self.hashes * _compute_powers(GOLDEN_GAMMA, num_words)),
        )
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts])
            * _compute_powers(_GOLDEN_INVERSE, num_words)[positions]
        )


def _compute_powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))


def to_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span of any length, eight bytes at a time."""
    uint64_windows = to_uint64_windows(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk_hashes = mix64(
            uint64_windows[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        )
        return mix64(chunk_hashes + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, num_extra_chunks)
    offsets = 8 * concat_ranges(1, num_extra_chunks)
    np.add.at(
        hashes, spans, hash_chunks(starts[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes


def hash_windows(
    uint64_windows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of ``length`` bytes at each start, from :func:`to_uint64_windows` output."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes
            + GOLDEN_GAMMA
            + (
                uint64_windows[starts + offset]
                & _LOW_BYTE_MASKS[min(length - offset, 8)]
            )
        )
    return hashes
