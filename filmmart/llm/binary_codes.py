"""Binary codes learned by iterative quantisation (Gong and Lazebnik, 2011) and split into
substrings for multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are centred to balance the bits, rotated to minimise quantisation error, and encoded as the
nearest hypercube vertex. Each rotation yields 64 bits; longer codes concatenate several. Each hash
table is keyed by one substring, so similar vectors are likely to collide in at least one table.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from filmmart.llm.vectors import normalize_rows

WORD_BITS = 64
_ITERATIONS = 20


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing over the codes ``sign((unit_vector - centre) @ projection)``.

    Two vectors are a candidate pair if they match on one of the first ``tables`` substrings of
    length ``bits`` and their Hamming distance is at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    bits: int
    tables: int
    radius: int

    @classmethod
    def learn(
        cls, sample: np.ndarray, bits: int, min_cosine: float, target_recall: float
    ) -> "HammingIndex":
        """Fit an index with enough tables to reach ``target_recall`` on the least similar matches.

        The table count is tuned on calibration pairs. If no count reaches the target, the
        substrings are shortened.
        """
        rng = np.random.default_rng(0)
        unit_vectors = normalize_rows(sample)
        centre = unit_vectors.mean(axis=0)
        principal_axes = np.linalg.eigh(
            (unit_vectors - centre).T @ (unit_vectors - centre)
        )[1][:, -WORD_BITS:]
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        num_words = math.ceil(
            -1.5 * math.log(1 - target_recall) / collision_prob / (WORD_BITS // bits)
        )
        rotations = [
            learn_rotation((unit_vectors - centre) @ principal_axes, rng)
            for _ in range(num_words)
        ]
        index = cls(centre, principal_axes @ np.hstack(rotations), bits, 0, 0)

        code_pairs = [
            (index.codes(a), index.codes(b))
            for a, b in _generate_calibration_pairs(unit_vectors, min_cosine, rng)
        ]
        distances = np.concatenate(
            [np.bitwise_count(a ^ b).sum(axis=1) for a, b in code_pairs]
        )
        index = replace(index, radius=int(distances.max() + distances.std()))
        for substring_bits in range(bits, 0, -1):
            index = replace(
                index,
                bits=substring_bits,
                tables=num_words * (WORD_BITS // substring_bits),
            )
            collision_counts = (
                np.cumsum(index.substrings(a) == index.substrings(b), axis=1)
                for a, b in code_pairs
            )
            recalls = np.min(
                [(counts > 0).mean(axis=0) for counts in collision_counts], axis=0
            )
            if recalls[-1] >= target_recall:
                return replace(
                    index, tables=int(np.argmax(recalls >= target_recall)) + 1
                )
        return replace(index, bits=0, tables=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        signs = (normalize_rows(vectors) - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64)

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key for each hash table."""
        substring_indices, word_indices = np.divmod(
            np.arange(self.tables), codes.shape[1]
        )
        return (
            codes.view(np.int64)[:, word_indices] >> substring_indices * self.bits
        ) & (2**self.bits - 1)

    def candidates(
        self,
        left: np.ndarray,
        right: np.ndarray,
        table_index: int,
        pair_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a bucket's index pairs that are in ``pair_mask`` and within the Hamming radius.

        Pairs that already collided in an earlier table are excluded.
        """
        distances = np.zeros((len(left), len(right)), np.int32)
        for a, b in zip(left.T, right.T.copy()):
            distances += np.bitwise_count(a[:, None] ^ b)
        pairs = np.argwhere(pair_mask & (distances <= self.radius)).T
        for a, b in zip(
            self.substrings(left).T[:table_index], self.substrings(right).T
        ):
            if not pairs.size:
                break
            pairs = pairs[:, a[pairs[0]] != b[pairs[1]]]
        return pairs


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a randomly initialised rotation by alternating quantisation and Procrustes updates."""
    target = rng.standard_normal((points.shape[1], WORD_BITS))
    for _ in range(_ITERATIONS):
        u, _, vh = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vh
        # The regularisation term preserves the rotation in directions the sample doesn't span.
        target = points.T @ np.sign(points @ rotation) + 1e-6 * rotation
    return rotation


def _generate_calibration_pairs(
    unit_vectors: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the vector pairs used to calibrate the index.

    The first set holds synthetic pairs near the sample with a similarity of exactly ``min_cosine``.
    The second, omitted if empty, pairs sample vectors with their least similar match.
    """

    def perturb(vectors: np.ndarray) -> np.ndarray:
        orthogonal = rng.standard_normal(vectors.shape)
        orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        return normalize_rows(
            min_cosine * vectors + math.sqrt(1 - min_cosine**2) * orthogonal
        )

    synthetic = perturb(np.resize(unit_vectors, (4096, unit_vectors.shape[1])))
    pairs = [(synthetic, perturb(synthetic))]
    farthest_matches = []
    for block in np.array_split(unit_vectors, len(unit_vectors) // 256 + 1):
        cosines = block @ unit_vectors.T
        farthest_matches.append(
            np.where(cosines >= min_cosine, cosines, 2).argmin(axis=1)
        )
    farthest_matches = np.concatenate(farthest_matches)
    matched_indices = np.flatnonzero(farthest_matches != np.arange(len(unit_vectors)))
    return pairs + [
        (unit_vectors[matched_indices], unit_vectors[farthest_matches[matched_indices]])
    ] * bool(len(matched_indices))
