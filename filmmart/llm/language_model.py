"""Train a probabilistic suffix tree on a corpus, and score documents with it.

The tree has a bounded number of states, which are broadcast. Their next-symbol counts grow with the
corpus and stay in a table, sharded by the predicted symbol, so that one shard can compute a
symbol's probability in any state. A symbol has at most one count per state, however frequent it is.

For scoring, each token is shuffled to its symbol's shard along with its state. To handle skew,
shards with frequent symbols are replicated and their tokens are distributed across the replicas.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.llm.arrays import (
    count_values,
    binary_search,
    mix64,
    factorize,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from filmmart.llm.parcels import (
    PAYLOAD_SCHEMA,
    partition_columns,
    shuffle_and_map,
    reduce_tables,
    deserialize_batches,
    serialize_columns,
    deserialize_columns,
)
from filmmart.llm.runtime import (
    Batches,
    Columns,
    Scratch,
    select_id_and_text,
    coalesce_batches,
    map_batches,
    map_each_batch,
    get_shuffle_partitions,
    spread,
    materialize,
    with_surrogate_key,
)
from filmmart.llm.suffix_tree import (
    STATE_BITS,
    STATE_MASK,
    Contexts,
    Counts,
    SuffixTree,
    Tokens,
)

BLOCK_BYTES = 4 * 2**20
TOKENS_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A suffix ``tree``, its sharded ``counts`` table, and the training token count per shard."""

    tree: SuffixTree
    counts: DataFrame
    loads: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_depth: int = 4,
        min_share: float = 2e-5,
        min_count: int = 20,
        min_divergence: float = 0.1,
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row in two passes, treating null text as empty.

        A context of up to ``max_depth`` words becomes a state if it precedes at least ``min_share``
        of all tokens, occurs at least ``min_count`` times, and its next-symbol distribution differs
        from its suffix's by ``min_divergence``. Duplicate rows are counted each time. With empty
        input, every token gets probability 1.
        """
        if 2 * max_depth / min_share > STATE_MASK:
            raise ValueError("min_share allows more states than can be broadcast")
        spark = docs.sparkSession
        texts = spread(select_id_and_text(docs), "doc_id")
        contexts, num_tokens = _find_candidate_contexts(texts, max_depth, min_share)
        shards = max(
            get_shuffle_partitions(spark), math.ceil(num_tokens / TOKENS_PER_SHARD)
        )
        counts = materialize(_count(texts, contexts, shards), "language-model")

        loads = np.zeros(shards, np.int64)
        for shard, load in counts.select("shard", "load").collect():
            loads[shard] = load
        state_stats = _aggregate_state_stats(counts, len(contexts.hashes))
        min_support = max(min_count, min_share * num_tokens)
        return cls(
            SuffixTree.tested(contexts, *state_stats, min_support, min_divergence),
            counts,
            loads,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens`` (words plus an end token), ``n_known`` (tokens
        seen in training), ``train_tokens``, and the text's log10 probability under the unigram
        model (``base_score``) and under the tree (``score``).

        A null or empty text has only the end token. Rows with a null or duplicate ``doc_id`` are
        scored independently, and extra columns are ignored.
        """
        keyed = with_surrogate_key(select_id_and_text(docs), "doc_id")
        mean_load = max(self.loads.mean(), 1)
        replica_counts = np.maximum(np.round(self.loads / mean_load), 1).astype(
            np.int64
        )
        scorer_bc = docs.sparkSession.sparkContext.broadcast(
            _Scorer(self.tree, replica_counts)
        )

        def partition_tokens(batches: Batches) -> Iterator[Columns]:
            return map(
                scorer_bc.value.send_tokens, coalesce_batches(batches, BLOCK_BYTES)
            )

        tokens = map_batches(
            spread(keyed.select("key", "text"), "key"), partition_tokens, PAYLOAD_SCHEMA
        )
        counts = map_each_batch(
            self.counts.select("shard", "parcel"),
            lambda b: scorer_bc.value.send_counts(b),
            PAYLOAD_SCHEMA,
        )
        partial_scores = shuffle_and_map(
            counts.withColumn("asks", F.lit(False)).union(
                tokens.withColumn("asks", F.lit(True))
            ),
            int(replica_counts.sum()),
            lambda batches: scorer_bc.value.answer(batches),
            PAYLOAD_SCHEMA,
            order=["asks"],
        )
        scores = shuffle_and_map(
            partial_scores,
            len(replica_counts),
            _sum_partial_scores,
            "key long, n_tokens long, n_unknown long, base double, score double",
        )
        return (
            keyed.select("key", "doc_id")
            .join(scores, "key")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - F.col("n_unknown")).alias("n_known"),
                F.lit(int(self.tree.totals[0])).cast("bigint").alias("train_tokens"),
                F.col("base").alias("base_score"),
                "score",
            )
        )


def _find_candidate_contexts(
    texts: DataFrame, max_depth: int, min_share: float
) -> tuple[Contexts, int]:
    """Return the candidate contexts and the total token count. There are at most ``2 / min_share``
    candidates per depth, including every context that precedes ``min_share`` of the tokens.

    A block emits a context only if it reaches half that share locally. This undercounts by less
    than half the share overall, so a frequent context's emitted counts still reach the other half.
    """

    def emit_local_counts(batches: Batches) -> Iterator[Columns]:
        for block in coalesce_batches(batches, BLOCK_BYTES):
            tokens = Tokens.of(block["text"])
            size = len(tokens.symbols)
            yield [0], [0], [0], [size]
            active = np.arange(size)
            parents = np.zeros(size, np.int64)
            for depth, context in enumerate(tokens.contexts(max_depth), 1):
                encoded = pa.array(context[active]).dictionary_encode()
                hashes = encoded.dictionary.to_numpy()
                codes = encoded.indices.to_numpy()
                counts = np.bincount(codes)
                parent_hashes = np.empty_like(hashes)
                parent_hashes[codes] = parents[active]
                is_frequent = counts >= size * min_share / 2
                yield np.full(is_frequent.sum(), depth), hashes[
                    is_frequent
                ], parent_hashes[is_frequent], counts[is_frequent]
                active = active[is_frequent[codes]]
                parents = context

    local_counts = map_batches(
        texts, emit_local_counts, "depth long, context long, parent long, count long"
    )
    totals = local_counts.groupBy("depth", "context", "parent").agg(
        F.sum("count").alias("count")
    )
    with Scratch(texts.sparkSession, "contexts") as scratch:
        totals = scratch.stage(totals)
        num_tokens = totals.filter("depth = 0").agg(F.sum("count")).first()[0] or 0
        frequent = totals.filter(
            (F.col("depth") > 0) & (F.col("count") >= num_tokens * min_share / 2)
        )
        columns = frequent.drop("count").toArrow().columns
    return Contexts.below_root(*(column.to_numpy() for column in columns)), num_tokens


def _count(texts: DataFrame, contexts: Contexts, shards: int) -> DataFrame:
    """Return one row per shard with its ``load``, serialized counts and per-state statistics."""
    contexts_bc = texts.sparkSession.sparkContext.broadcast(contexts)

    def count_blocks(batches: Batches) -> Iterator[Columns]:
        for block in coalesce_batches(batches, BLOCK_BYTES):
            tokens = Tokens.of(block["text"])
            symbols, codes = factorize(tokens.symbols.view(np.int64))
            keys = codes << STATE_BITS | contexts_bc.value.longest_suffixes(tokens)
            records = Counts(symbols, *count_values(keys)).records()
            yield partition_columns(records[0] % shards, *records)

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        records = reduce_tables(
            deserialize_batches(batches), lambda table: Counts.summing(*table).records()
        )
        shard = records[0, 0] % shards
        load = records[2].sum()
        counts = Counts.of_records(*records).with_ancestors(contexts_bc.value)
        del records
        states, codes = factorize(counts.states)
        weights = (counts.counts, None, counts.log_ratios(contexts_bc.value))
        totals, distinct_counts, log_ratios = (
            np.bincount(codes, weight) for weight in weights
        )
        state_stats = serialize_columns(
            states, totals, distinct_counts, log_ratios.view(np.int64)
        )
        yield [shard], [load], [serialize_columns(*counts.records())], [state_stats]

    payloads = map_batches(texts, count_blocks, PAYLOAD_SCHEMA)
    return shuffle_and_map(
        payloads,
        shards,
        merge_counts,
        "shard int, load long, parcel binary, figures binary",
    )


def _aggregate_state_stats(counts: DataFrame, num_states: int) -> np.ndarray:
    """Sum each state's token count, distinct symbol count and log ratios across all shards."""
    names = ["total", "kinds", "log_ratio"]

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        sums = np.zeros((len(names), num_states))
        for state, totals, distinct_counts, log_ratios in deserialize_batches(batches):
            sums[:, state] += totals, distinct_counts, log_ratios.view(np.float64)
        seen = np.flatnonzero(sums[0])
        yield seen, *sums[:, seen]

    schema = ", ".join(["state long", *(f"{name} double" for name in names)])
    partial_sums = map_batches(
        counts.select(F.col("figures").alias("parcel")), sum_partition, schema
    )
    state, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("state").sum(*names).toArrow()
    )
    state_stats = np.zeros((len(names), num_states))
    state_stats[:, state] = sums
    return state_stats


@dataclass(frozen=True)
class _Scorer:
    """Executor-side scoring logic. Model shard ``s`` is replicated across ``copies[s]`` tasks."""

    tree: SuffixTree
    copies: np.ndarray

    def send_counts(self, batch: pa.RecordBatch) -> Columns:
        shards = batch["shard"].to_numpy()
        rows = offsets_to_parent_indices(lengths_to_offsets(self.copies[shards]))
        tasks = concat_ranges(
            lengths_to_offsets(self.copies)[shards], self.copies[shards]
        )
        return tasks, batch["parcel"].take(rows)

    def send_tokens(self, block: pa.RecordBatch) -> Columns:
        tokens = Tokens.of(block["text"])
        keys = block["key"].to_numpy()
        symbols, codes = factorize(tokens.symbols.view(np.int64))
        pairs = codes << STATE_BITS | self.tree.states(tokens)
        order = np.argsort(pairs)
        pairs = pairs[order]
        doc_idx = offsets_to_parent_indices(tokens.offsets)[order]
        symbols = symbols[pairs >> STATE_BITS]
        shards = symbols % len(self.copies)
        tasks = (
            lengths_to_offsets(self.copies)[shards]
            + _hash_keys(keys)[doc_idx] % self.copies[shards]
        )
        return partition_columns(tasks, symbols, pairs & STATE_MASK, keys[doc_idx])

    def answer(self, batches: Batches) -> Iterator[Columns]:
        """Score tokens and sum by document. The shard's counts, if any, must precede all tokens."""
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows)
        records = (
            np.zeros((3, 0), np.int64)
            if first["asks"]
            else deserialize_columns(first["parcel"])
        )
        counts = Counts.of_records(*records)
        del records
        token_batches = (
            deserialize_columns(row["parcel"])
            for row in chain([first], rows)
            if row["asks"]
        )
        scored = (self._score_tokens(counts, *columns) for columns in token_batches)
        sums = reduce_tables(
            chain([np.zeros((5, 0), np.int64)], scored), _sum_by_document
        )
        yield partition_columns(_hash_keys(sums[0]) % len(self.copies), *sums)

    def _score_tokens(
        self, counts: Counts, symbols: np.ndarray, states: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        symbol_idx = binary_search(counts.symbols, symbols)
        unigram_counts = counts.look_up(symbol_idx, 0)
        probs = self.tree.probabilities(counts, symbol_idx, states)
        log_probs = np.log10(
            [self.tree.root_probabilities(unigram_counts), probs]
        ).view(np.int64)
        return _sum_by_document(
            np.stack([keys, np.ones_like(keys), unigram_counts == 0, *log_probs])
        )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> np.uint64(1)).view(np.int64)


def _sum_by_document(table: np.ndarray) -> np.ndarray:
    """Sum ``table`` by key. Its rows are keys, two counts, and two doubles viewed as int64."""
    table = table.take(np.argsort(table[0]), axis=1)
    starts = run_offsets(table[0])[:-1]
    sums = (
        np.add.reduceat(part, starts, axis=1)
        for part in (table[1:3], table[3:].view(float))
    )
    return np.vstack([table[0, starts], *(part.view(np.int64) for part in sums)])


def _sum_partial_scores(batches: Batches) -> Iterator[Columns]:
    sums = reduce_tables(deserialize_batches(batches), _sum_by_document)
    yield *sums[:3], *sums[3:].view(float)
