"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Seeds are short word n-grams, sampled by content so that identical text has identical seeds. Each
seed is joined to its first occurrence in the corpus, which keeps the number of matches linear however
many documents share a passage. A document's matches with one source are chained, and each chain is
aligned word by word.

A seed may first occur in a document that contains only a fragment of the passage. So it is also
joined to its first occurrences with the same right context, spanning most and all of a passage length.

This fast pass finds most duplicates cheaply. Every short n-gram that those passages don't cover is
then compared with its earlier occurrences by :mod:`filmmart.llm.holders`, until it is covered or
its candidate sources are exhausted.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmmart.llm.arrays import (
    to_binary_array,
    binary_to_numpy,
    is_run_start,
    duplicate_indices,
    run_offsets,
    list_to_numpy,
    sliding_argmin,
)
from filmmart.llm.chaining import Match, PassageRule, align, chains
from filmmart.llm.holders import SeedSourceSearch, estimate_seed_shards
from filmmart.llm.parcels import (
    PAYLOAD_SCHEMA,
    partition_batches,
    partition_records,
    shuffle_and_map,
    deserialize_batches,
    deserialize_records,
)
from filmmart.llm.runtime import (
    BATCH_BYTES,
    Batches,
    Columns,
    Scratch,
    select_id_and_text,
    coalesce_batches,
    map_batches,
    map_each_batch,
    spread,
    materialize,
    choose_num_tasks,
    with_surrogate_key,
)
from filmmart.llm.spans import (
    collect_spans,
    complement_spans,
    with_spans,
    drop_nested_spans,
)
from filmmart.llm.words import Words
from filmmart.operators.broadcasts import broadcast_if_small

_MATCH_DTYPE = np.dtype([("key", "<i8"), ("source", "<i8"), ("x", "<i4"), ("y", "<i4")])
_CHAIN_SCHEMA = "key long, source long, x_low int, y_low int, x_high int, y_high int, matches array<int>"
_PASSAGE_SCHEMA = "key long, start int, end int, source long, source_start int, source_end int, edits int"
_WORD_BYTES = 4
# Initial limit on candidate sources per seed, and its growth factor per round while still uncovered.
_FIRST_HOLDERS, _GROWTH = 8, 128
# Candidates for a frequent seed rarely fail verification, so their limit can grow more slowly.
_FREQUENT_SEED_GROWTH_FACTOR = 8
_MATCH_BATCH_SIZE = _LEAST_MATCHES_PER_TASK = 2048


@dataclass(frozen=True)
class CollinearChaining:
    """Finds passages with at least ``min_words`` in both documents and at least ``min_identity``.

    The fast pass samples one seed (the minimizer) from every ``window`` consecutive n-grams of
    ``seed_words`` words. Anything it misses is handled by :attr:`full_search`.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 12
    gap_cost: float = 0.05

    def __post_init__(self) -> None:
        if self.min_words < self.seed_words + self.window - 1:
            raise ValueError("a shortest passage must be long enough to hold a seed")

    @property
    def full_search(self) -> SeedSourceSearch:
        """The exhaustive source search, with seeds short enough that every passage contains one."""
        rule = PassageRule(self.min_words, self.min_identity)
        return SeedSourceSearch(rule, rule.sure_run)

    def seeds(self, batch: pa.RecordBatch) -> Columns:
        """Return each seed with its document key, word position ``x`` and two right-context hashes:
        one over the guaranteed remainder of a minimum-length passage, and one over ``min_words``.
        """
        words = Words.of(batch["text"])
        ngrams, words_remaining = words.grams(self.seed_words)
        positions = sliding_argmin(ngrams, self.window)
        positions = positions[
            words_remaining[: len(positions)] >= self.seed_words + self.window - 1
        ]
        positions = positions[is_run_start(positions)]
        seeds = ngrams[positions].view(np.int64)
        rows = words.texts[positions]
        x = positions - words.offsets[rows]
        # Periodic text yields the same seed repeatedly; two per minimum-length passage are enough.
        is_distinct = is_run_start(seeds, rows, 2 * x // self.min_words)
        selected = np.flatnonzero(is_distinct & (words.counts[rows] >= self.min_words))
        seeds = seeds[selected]
        rows = rows[selected]
        x = x[selected]
        context_hashes = words.runs(
            positions[selected], [self.min_words - self.window + 1, self.min_words]
        )
        return (
            seeds,
            batch["key"].to_numpy()[rows],
            x,
            *(hashes.astype(np.uint32) for hashes in context_hashes),
        )

    def chained(self, batches: Batches) -> Iterator[Columns]:
        """Chain sorted seed matches and yield each chain with the word ranges its alignment may use."""
        margin = 2 * self.min_words
        for batch in coalesce_batches(
            batches, BATCH_BYTES, keep_together=["key", "source"]
        ):
            columns = np.stack(
                [batch[name].to_numpy() for name in ("key", "source", "x", "y")]
            )
            # Keep a seed's last match in each source, as it shares the longest right context.
            keys, sources, x, y = columns[:, run_offsets(*columns[:3])[1:] - 1]
            segment_ids = np.cumsum(np.diff(x, prepend=0) > 2 * self.window)
            runs = run_offsets(keys, sources, x - y, segment_ids)
            first_indices = runs[:-1]
            last_indices = runs[1:] - 1
            table = np.column_stack(
                [x[first_indices], y[first_indices], x[last_indices] - x[first_indices]]
            )
            matches = list(map(Match._make, table.tolist()))
            keys = keys[first_indices]
            sources = sources[first_indices]
            pair_offsets = run_offsets(keys, sources).tolist()
            rows = []
            for start, end in zip(pair_offsets, pair_offsets[1:]):
                for chain in chains(matches[start:end], self.seed_words, self.gap_cost):
                    first, last = chain[0], chain[-1]
                    lows = max(first.x - margin, 0), max(first.y - margin, 0)
                    highs = last.x + last.reach + margin, last.y + last.reach + margin
                    flat_matches = [
                        n
                        for m in chain
                        for n in (m.x - lows[0], m.y - lows[1], m.reach)
                    ]
                    rows.append(
                        (keys[start], sources[start], *lows, *highs, flat_matches)
                    )
            yield zip(*rows)

    def aligned(self, batches: Batches) -> Iterator[Columns]:
        """Align chains using their attached context words and yield the resulting passages."""
        rule = PassageRule(self.min_words, self.min_identity)
        for batch in batches:
            sides = [binary_to_numpy(batch[side]) for side in ("x_words", "y_words")]
            words, word_offsets = zip(
                *(
                    (data.view(np.uint32), byte_offsets // _WORD_BYTES)
                    for data, byte_offsets in sides
                )
            )
            matches, offsets = list_to_numpy(batch["matches"])
            is_long = (
                np.add.reduceat(matches[2::3], offsets[:-1] // 3) >= rule.sure_pairs
            )
            candidates = np.flatnonzero(is_long | rule.may_share(*words, *word_offsets))
            rows = []
            metadata = (
                batch.select(["key", "source", "x_low", "y_low"])
                .take(candidates)
                .columns
            )
            for row, key, source, x_low, y_low in np.column_stack(
                [candidates, *metadata]
            ).tolist():
                a, b = (
                    side[bounds[row] : bounds[row + 1]]
                    for side, bounds in zip(words, word_offsets)
                )
                flat_matches = matches[offsets[row] : offsets[row + 1]].tolist()
                chain = list(
                    map(
                        Match, flat_matches[::3], flat_matches[1::3], flat_matches[2::3]
                    )
                )
                for passage in align(a, b, chain, self.min_words, self.min_identity):
                    doc_span = key, x_low + passage.x_start, x_low + passage.x_end
                    source_span = source, y_low + passage.y_start, y_low + passage.y_end
                    rows.append((*doc_span, *source_span, passage.edits))
            if rows:
                yield zip(*rows)

    def confirmed(self, batches: Batches) -> Iterator[Columns]:
        """Verify individual matches using their attached context words and yield their passages."""
        search = self.full_search
        for batch in batches:
            rows, covered_until = [], Counter()
            for row, a, b, x, y in _filter_candidate_matches(
                batch.to_pylist(), search.rule
            ):
                key = row["key"]
                source = row["source"]
                x_low = row["x_low"]
                y_low = row["y_low"]
                is_uncovered = x + search.seed_words > covered_until[key, source]
                if is_uncovered and (passage := search.rule.through(a, b, x, y)):
                    doc_span = key, x_low + passage.x_start, x_low + passage.x_end
                    source_span = source, y_low + passage.y_start, y_low + passage.y_end
                    rows.append((*doc_span, *source_span, passage.edits))
                    covered_until[key, source] = max(
                        covered_until[key, source], passage.x_end
                    )
            if rows:
                yield zip(*rows)


def remove_fuzzy_passages(
    docs: DataFrame, method: CollinearChaining = CollinearChaining()
) -> DataFrame:
    """Remove near-duplicate passages. For every row, return ``doc_id``, ``n_words``, the
    ``n_removed`` word count, the removed ``passages`` and the deduplicated ``text``.

    Each passage has its word range ``start`` to ``end``, the ``source_doc_id`` with its
    ``source_start`` and ``source_end``, and the ``edits`` between the two. The source has the lower
    id, so the first occurrence is kept. A document isn't compared with itself. Null text is treated
    as empty. Rows with a null or duplicate ``doc_id`` are separate documents, with null ids ordered
    last. Other columns are ignored.
    """
    spark = docs.sparkSession
    keyed_docs = with_surrogate_key(select_id_and_text(docs), "doc_id")
    texts = spread(keyed_docs.select("key", "text"), "key")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with Scratch(spark, "chains") as scratch:
        seed_chains = scratch.stage(_find_chains(texts, total_bytes, method))
        passages = scratch.stage(
            map_batches(
                _with_context_words(seed_chains, texts), method.aligned, _PASSAGE_SCHEMA
            )
        )
        passages = _find_remaining_passages(
            passages, texts, total_bytes, method, scratch
        )
        source_ids = keyed_docs.selectExpr("key AS source", "doc_id AS source_doc_id")
        tiebreaker = F.struct("source", "edits", "source_start", "source_end")
        ranked = passages.join(source_ids, "source").withColumn("source", tiebreaker)
        maximal_passages = drop_nested_spans(ranked, "source").drop("source")
        spans_by_doc = materialize(collect_spans(maximal_passages), "fuzzy-passages")
    passages_type = spans_by_doc.schema["spans"].dataType.simpleString()
    schema = f"doc_id long, n_words long, n_removed long, passages {passages_type}, text string"
    return map_each_batch(
        with_spans(keyed_docs, spans_by_doc), _remove_passages, schema
    )


def _find_remaining_passages(
    passages: DataFrame,
    texts: DataFrame,
    total_bytes: int,
    method: CollinearChaining,
    scratch: Scratch,
) -> DataFrame:
    """Add passages until every seed is covered or has been compared with all earlier sources."""
    search = method.full_search
    index = search.index(
        texts, total_bytes, collect_spans(passages["key", "start", "end"]), scratch
    )
    pending_seeds = None
    source_limit = _FIRST_HOLDERS
    frequent_seed_limit = _FIRST_HOLDERS
    while pending_seeds is None or not pending_seeds.isEmpty():
        with Scratch(texts.sparkSession, "pairs") as round_scratch:
            pairs = search.pairs(
                index, pending_seeds, source_limit, frequent_seed_limit, round_scratch
            )
            if not (num_pairs := pairs.count()):
                break
            keys = round_scratch.stage(
                pairs.selectExpr("explode(array(key, source)) AS key").distinct()
            )
            candidate_texts = round_scratch.stage(
                texts.join(broadcast_if_small(keys), "key", "left_semi")
            )
            matches = round_scratch.stage(
                _group_matches_by_source(pairs, search.rule.reach)
            )
            num_tasks = choose_num_tasks(
                texts.sparkSession, num_pairs, _LEAST_MATCHES_PER_TASK
            )
            repartitioned = _with_context_words(matches, candidate_texts).repartition(
                num_tasks, "source", "key"
            )
            new_passages = scratch.stage(
                map_batches(repartitioned, method.confirmed, _PASSAGE_SCHEMA)
            )
            # Queue the seed after each new passage: it relied on its predecessor, which is no longer queried.
            new_ends = new_passages.join(passages, ["key", "end"], "left_anti")
            next_seeds = new_ends.select(
                "key", (F.col("end") - search.seed_words + 1).alias("x")
            )
            query_positions = F.explode(F.sequence("first_asker", "last_asker"))
            candidate_seeds = next_seeds.union(
                pairs.filter("is_last").select("key", query_positions)
            ).distinct()
            passages = passages.union(new_passages)
            spans = passages.selectExpr("key AS own", "start", "end")
            is_covered = F.expr(
                f"key = own AND start <= x AND x + {search.seed_words} <= end"
            )
            pending_seeds = scratch.stage(
                candidate_seeds.join(spans, is_covered, "left_anti")
            )
            source_limit = min(source_limit * _GROWTH, np.iinfo(np.int64).max)
            frequent_seed_limit = min(
                frequent_seed_limit * _FREQUENT_SEED_GROWTH_FACTOR, source_limit
            )
    return passages


def _filter_candidate_matches(rows: list[dict], rule: PassageRule) -> Iterator[tuple]:
    """Yield the row, context words and relative positions of each match that may be in a passage."""

    def iter_matches() -> Iterator[tuple]:
        for row in rows:
            a, b = (
                np.frombuffer(row[side], np.uint32) for side in ("x_words", "y_words")
            )
            for match in row["matches"]:
                yield row, a, b, match["x"] - row["x_low"], match["y"] - row["y_low"]

    matches, reach = iter_matches(), rule.reach
    while batch := list(islice(matches, _MATCH_BATCH_SIZE)):
        windows = np.zeros((2, len(batch), 2 * reach), np.uint32)
        windows[0] = 1
        for index, (_, a, b, x, y) in enumerate(batch):
            for side, (words, pos) in enumerate([(a, x), (b, y)]):
                context = words[max(pos - reach, 0) : pos + reach]
                start = max(reach - pos, 0)
                windows[side, index, start : start + len(context)] = context
        yield from compress(batch, rule.may_meet(*windows))


def _group_matches_by_source(pairs: DataFrame, reach: int) -> DataFrame:
    """Collect sorted ``matches`` per document and source, with the word ranges they may use."""
    return pairs.groupBy("key", "source").agg(
        *(
            F.greatest(F.min(side) - reach, F.lit(0)).alias(f"{side}_low")
            for side in "xy"
        ),
        *((F.max(side) + reach).alias(f"{side}_high") for side in "xy"),
        F.sort_array(F.collect_list(F.struct("x", "y"))).alias("matches"),
    )


def _find_chains(
    texts: DataFrame, total_bytes: int, method: CollinearChaining
) -> DataFrame:
    """Find the seed chains in ``total_bytes`` of text. Seeds and matches are so numerous that they
    are shuffled as serialized batches, and only the chains become Spark rows.
    """
    # Seed density is ``2 / (window + 1)``, and the context hashes double each seed's size.
    shards = estimate_seed_shards(
        texts.sparkSession, total_bytes * 4 / (method.window + 1)
    )

    def partition_seeds(batches: Batches) -> Iterator[Columns]:
        return partition_batches(
            (table[0] % shards, *table) for table in map(method.seeds, batches)
        )

    def sort_matches(batches: Batches) -> Batches:
        matches = deserialize_records(batches, _MATCH_DTYPE)
        order = np.lexsort([matches[name] for name in reversed(_MATCH_DTYPE.names)])
        for indices in np.array_split(order, matches.nbytes // BATCH_BYTES + 1):
            yield pa.record_batch(
                {name: matches[name][indices] for name in _MATCH_DTYPE.names}
            )

    seeds = map_batches(texts, partition_seeds, PAYLOAD_SCHEMA)
    seed_matches = shuffle_and_map(
        seeds, shards, partial(_match_seeds, shards=shards), PAYLOAD_SCHEMA
    )
    return shuffle_and_map(
        seed_matches,
        shards,
        lambda batches: method.chained(sort_matches(batches)),
        _CHAIN_SCHEMA,
    )


def _match_seeds(batches: Batches, shards: int) -> Iterator[Columns]:
    """Match each seed (``key``, ``x``) to up to three first occurrences (``source``, ``y``)."""

    def find_first_occurrences(values: np.ndarray) -> np.ndarray:
        _, first_indices, inverse = np.unique(
            values, return_index=True, return_inverse=True
        )
        return first_indices[inverse]

    table = np.concatenate(list(deserialize_batches(batches)), axis=1)
    table = table[:, duplicate_indices(table[0])]
    seeds, keys, x, *context_hashes = table[:, np.lexsort((table[2], table[1]))]
    first_by_seed = find_first_occurrences(seeds)
    context_keys = np.column_stack(
        [first_by_seed << 32 | hashes for hashes in context_hashes]
    )
    first_by_short_context, first_by_full_context = (
        find_first_occurrences(context_keys.ravel()).reshape(-1, 2).T // 2
    )
    candidates = np.stack(
        [first_by_seed, first_by_short_context, first_by_full_context]
    )
    match_types, seed_indices = np.nonzero(
        (np.diff(candidates, axis=0, prepend=-1) != 0) & (keys[candidates] < keys)
    )
    source_indices = candidates[match_types, seed_indices]
    yield partition_records(
        shards,
        _MATCH_DTYPE,
        keys[seed_indices],
        keys[source_indices],
        x[seed_indices],
        x[source_indices],
    )


def _with_context_words(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the hashed ``x_words`` and ``y_words`` around each chain.

    Only the source excerpt is shuffled. The document's own excerpt is sliced where it is aligned.
    """

    def hash_words(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        return batch["key"], to_binary_array(
            words.hashes.astype(np.uint32), words.offsets
        )

    hashed_texts = map_each_batch(texts, hash_words, "holder long, words binary")
    for join_key, side in [("source", "y"), ("key", "x")]:
        low, high = (
            F.col(f"{side}_{bound}") * _WORD_BYTES for bound in ("low", "high")
        )
        excerpt = F.substring("words", low + 1, high - low)
        joined = matches.join(
            hashed_texts.withColumnRenamed("holder", join_key), join_key
        )
        matches = joined.withColumn(f"{side}_words", excerpt).drop("words")
    return matches


def _remove_passages(batch: pa.RecordBatch) -> Columns:
    """Remove each passage and its trailing whitespace from the text."""
    words = Words.of(batch["text"])
    removed_counts = np.zeros(len(batch), np.int64)
    texts = []
    has_passages = batch["spans"].value_lengths().to_numpy() > 0
    for row, passages in zip(
        np.flatnonzero(has_passages), batch["spans"].filter(has_passages).to_pylist()
    ):
        text_start, text_end = words.text_offsets[row : row + 2]
        word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        boundaries = np.concatenate([[text_start], word_starts[1:], [text_end]])
        retained_spans = list(
            complement_spans(
                ((p["start"], p["end"]) for p in passages), len(boundaries) - 1
            )
        )
        removed_counts[row] = (
            len(boundaries) - 1 - sum(high - low for low, high in retained_spans)
        )
        texts.append(
            b"".join(
                words.data[boundaries[low] : boundaries[high]]
                for low, high in retained_spans
            )
        )
    texts = pa.array(texts, pa.binary()).view(pa.string()).cast(batch["text"].type)
    texts = pc.replace_with_mask(batch["text"], pa.array(has_passages), texts)
    return batch["doc_id"], words.counts, removed_counts, batch["spans"], texts
