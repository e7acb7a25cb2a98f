"""Text shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased samples per
hash evaluation. The two extremes come from different elements, so the estimate has lower variance
than one based on two independent minima.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from filmmart.llm.arrays import (
    GOLDEN_GAMMA,
    binary_search,
    mix64,
    lengths_to_offsets,
    is_run_start,
    offsets_to_parent_indices,
)
from filmmart.llm.words import Words

PARITY_BITS = 2048
_SHINGLES_PER_STEP = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, deduplicated 64-bit shingle hashes for each text in a batch."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "ShingleSets":
        """Build the set of ``size``-word shingles for each text.

        A text with fewer than ``size`` words has one shingle, and a text with no words has none.
        """
        words = Words.of(texts)
        ngrams, remaining_words = words.grams(size)
        is_shingle = (remaining_words >= size) | is_run_start(words.texts)
        values = ngrams[is_shingle]
        rows = words.texts[is_shingle]
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_distinct = is_run_start(values, rows)
        return cls(
            values[is_distinct],
            lengths_to_offsets(np.bincount(rows[is_distinct], minlength=len(texts))),
        )

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def overlap(self, a: int, b: int) -> int:
        """Return the intersection size of the sets at rows ``a`` and ``b``."""
        return int((binary_search(self[a], self[b]) >= 0).sum())

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set that together identify it, barring collisions."""
        sums = np.zeros((2, len(self.values) + 1), np.uint64)
        np.cumsum([self.values, mix64(self.values)], axis=1, out=sums[:, 1:])
        return np.diff(sums[:, self.offsets]).astype(np.int64)

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return each set's min and max hash under each permutation, or zeros for an empty set."""
        seeds = mix64(
            np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )[:, None]
        multipliers = seeds.astype(np.uint32) | 1
        masks = (seeds >> np.uint64(32)).astype(np.uint32)
        extremes = np.zeros((len(self.sizes), num_permutations, 2), np.uint32)
        for row in np.flatnonzero(self.sizes).tolist():
            shingles = self[row].astype(np.uint32)
            minima = []
            maxima = []
            for start in range(0, len(shingles), _SHINGLES_PER_STEP):
                permuted = shingles[start : start + _SHINGLES_PER_STEP] ^ masks
                permuted *= multipliers
                minima.append(permuted.min(axis=1))
                maxima.append(permuted.max(axis=1))
            extremes[row, :, 0], extremes[row, :, 1] = np.min(minima, axis=0), np.max(
                maxima, axis=0
            )
        return extremes.reshape(len(extremes), -1)

    def parities(self) -> np.ndarray:
        """Return a parity bitmap per set, marking the hash buckets with an odd number of shingles.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
        difference, so it can prune candidate pairs with no false negatives.
        """
        bit_indices = offsets_to_parent_indices(self.offsets) * PARITY_BITS + (
            self.values % PARITY_BITS
        ).view(np.int64)
        bits = np.zeros(len(self.sizes) * PARITY_BITS, np.uint8)
        np.add.at(bits, bit_indices, np.uint8(1))
        return np.packbits(bits & 1).view(np.uint64).reshape(len(self.sizes), -1)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of consecutive signature values to an int64 key, seeded by the band number."""
    keys = np.broadcast_to(
        np.arange(1, num_bands + 1, dtype=np.uint64), (len(signatures), num_bands)
    )
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + values)
    return keys.view(np.int64)
