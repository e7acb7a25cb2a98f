"""Score document quality with a k-nearest-neighbours classifier.

Each text is a bag of hashed terms, reduced to a low-dimensional unit vector by latent semantic
analysis of the labelled texts. A bounded number of labelled vectors is broadcast. Every document
is compared with all of them in blocks, so scoring is exact and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmmart.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    is_run_start,
    row_offsets,
    list_to_numpy,
)
from filmmart.llm.runtime import (
    Batches,
    Columns,
    Scratch,
    select_id_and_text,
    map_batches,
    map_each_batch,
    prepare_workers,
    spread,
    text_or_empty,
)
from filmmart.llm.words import Words

# Number of features for hashed words, hashed word-shape bigrams, repetition and length.
_WORD_SLOTS = 192
_SHAPE_SLOTS = 288
_REPEAT_SLOTS = 4
_LENGTH_SLOTS = 8
NUM_TERMS = _WORD_SLOTS + _SHAPE_SLOTS + _REPEAT_SLOTS + _LENGTH_SLOTS
_TEXTS_PER_BLOCK = 2048
_PRODUCTS_PER_BLOCK = 2**20
_FITTING_TASKS = 8
# Coordinates are quantized to this step so dot products are exact regardless of block boundaries.
_QUANTIZATION_STEP = 2.0**-24


def _build_byte_classes() -> np.ndarray:
    """Classify bytes as uppercase, digit or other letter. Each remaining byte is its own class."""
    classes = np.arange(256, dtype=np.uint64)
    classes[ord("A") : ord("Z") + 1], classes[ord("0") : ord("9") + 1] = ord("A"), ord(
        "0"
    )
    classes[ord("a") : ord("z") + 1] = classes[128:] = ord("a")
    return classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model: the latent ``basis``, the embedded ``examples`` and their 0/1 ``labels``."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_examples: int = 16_384,
        dimensions: int = 32,
        neighbours: int = 9,
    ) -> "QualityClassifier":
        """Train on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``quality``).

        At most ``max_examples`` are sampled by id hash, which bounds the model size. Null or invalid
        labels are ignored, as are ids with conflicting labels. Features come from the text only.
        """
        with Scratch(docs_df.sparkSession, "quality") as scratch:
            sample_df = scratch.stage(
                _sample_labelled_documents(
                    select_id_and_text(docs_df), labels_df, max_examples
                )
            )
            basis = _fit_latent_basis(sample_df, dimensions)

            def embed_batch(batch: pa.RecordBatch) -> Columns:
                vectors = _embed(batch["text"], basis)
                return batch["quality"], to_list_array(
                    vectors.ravel(), row_offsets(vectors)
                )

            table = map_each_batch(
                sample_df, embed_batch, "quality int, vector array<double>"
            ).toArrow()
        examples = list_to_numpy(table["vector"].combine_chunks())[0].reshape(
            -1, basis.shape[1]
        )
        return cls(basis, examples, table["quality"].to_numpy(), neighbours)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every row, including null and duplicate ids."""
        texts_df = spread(select_id_and_text(docs_df), "doc_id")
        return texts_df.select(
            "doc_id", self.score_column(docs_df.sparkSession).alias("score")
        )

    def score_column(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the cosine-weighted fraction of nearest examples labelled 1, from 0 to 1.

        Examples tied with the k-th neighbour also vote. Null text is treated as empty. A text with
        no similar examples scores 1, so a classifier without examples rejects nothing.
        """
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def vote(texts: pa.Array) -> pa.Array:
            return pa.array(broadcast_model.value.vote(texts))

        return vote(text_or_empty(text_col))

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts by a weighted vote of their nearest neighbours."""
        scores = np.ones(len(texts))
        if not len(self.examples):
            return scores
        vectors = _embed(texts, self.basis)
        k = min(self.neighbours, len(self.examples))
        block_size = max(1, _PRODUCTS_PER_BLOCK // len(self.examples))
        for start in range(0, len(vectors), block_size):
            cosines = vectors[start : start + block_size] @ self.examples.T
            kth_cosines = np.partition(cosines, -k, axis=1)[:, -k, None]
            neighbour_idx = np.flatnonzero(
                cosines >= np.maximum(kth_cosines, _QUANTIZATION_STEP)
            )
            rows, example_idx = np.divmod(neighbour_idx, len(self.examples))
            weights = cosines.ravel()[neighbour_idx]
            total = np.bincount(rows, weights, len(cosines))
            positive = np.bincount(
                rows, weights * self.labels[example_idx], len(cosines)
            )
            np.divide(
                positive, total, out=scores[start : start + block_size], where=total > 0
            )
        return scores


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term frequencies, in four feature groups.

    Words capture language and topic. Word shapes (the classes of the first and last bytes) separate
    prose from markup and all-caps text. The remaining features measure repetition and length.
    """
    words = Words.of(texts)

    def compute_frequencies(buckets: np.ndarray, num_buckets: int) -> np.ndarray:
        counts = np.bincount(
            words.texts * num_buckets + buckets, minlength=len(texts) * num_buckets
        )
        return counts.reshape(-1, num_buckets) / np.maximum(words.counts, 1)[:, None]

    def hash_features(terms: np.ndarray, num_buckets: int) -> np.ndarray:
        return compute_frequencies(
            (terms >> np.uint64(32)).view(np.int64) * num_buckets >> 32, num_buckets
        )

    def measure_repetition(terms: np.ndarray) -> np.ndarray:
        keys = np.sort(words.texts << 40 | (terms >> np.uint64(24)).view(np.int64))
        return compute_frequencies(is_run_start(keys), 2) / 2

    first_class, last_class = (
        _BYTE_CLASSES[words.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    shapes = first_class << np.uint64(8) | last_class
    prev_shapes = np.where(is_run_start(words.texts), shapes, np.roll(shapes, 1))
    length_buckets = np.minimum(
        np.ceil(np.log2(words.counts + 1)), _LENGTH_SLOTS - 1
    ).astype(int)
    features = [
        hash_features(words.hashes, _WORD_SLOTS),
        hash_features(mix64(prev_shapes * GOLDEN_GAMMA + shapes), _SHAPE_SLOTS),
        measure_repetition(words.hashes),
        measure_repetition(words.grams(3)[0]),
        np.eye(_LENGTH_SLOTS)[length_buckets] / 16,
    ]
    return np.sqrt(np.hstack(features))


def _embed(texts: pa.Array, basis: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(texts), basis.shape[1]))
    for start in range(0, len(texts), _TEXTS_PER_BLOCK):
        block = slice(start, start + _TEXTS_PER_BLOCK)
        vectors[block] = term_vectors(texts[block]) @ basis
    norms = np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _QUANTIZATION_STEP
    )
    return np.rint(vectors / norms / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids, with one ``text`` and ``quality`` per id."""
    sampled_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter("quality = highest")
        .join(docs_df.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .repartition(_FITTING_TASKS)
    )


def _fit_latent_basis(sample_df: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors of the sample's term matrix via its Gram matrix."""

    def compute_partial_gram(batches: Batches) -> Iterator[Columns]:
        gram = np.zeros((NUM_TERMS, NUM_TERMS))
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_BLOCK):
                terms = term_vectors(batch["text"].slice(start, _TEXTS_PER_BLOCK))
                gram += terms.T @ terms
        yield ([gram.tobytes()],)

    partials = map_batches(
        sample_df.coalesce(_FITTING_TASKS), compute_partial_gram, "gram binary"
    ).collect()
    gram = sum((np.frombuffer(row.gram) for row in partials), np.zeros(NUM_TERMS**2))
    return np.linalg.eigh(gram.reshape(NUM_TERMS, NUM_TERMS))[1][:, -dimensions:].copy()
