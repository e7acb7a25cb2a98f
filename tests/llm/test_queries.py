"""Compare the built-in queries with brute-force implementations over full tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from filmmart.llm import queries
from filmmart.llm.bpe import get_tokenizer_path
from tests.llm.corpus import compute_component_ids, tokenize
from tests.support import collect_dicts, read_parquet_rows, collect_tuples


def test_near_duplicate_documents_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        reference = conn.sql(queries.SHINGLE_CLASSES_SQL)
        columns = reference.columns
        expected = sorted(reference.fetchall())
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert (result_df.columns, sorted(collect_tuples(result_df))) == (columns, expected)
    assert not all(is_kept for *_, is_kept in expected)


def test_repeated_byte_removal_matches_brute_force(spark, sample_dir):
    texts = {
        r["doc_id"]: (r["text"] or "").encode()
        for r in read_parquet_rows(sample_dir, "documents")
    }

    def hash_windows(text):
        return (hash(text[start : start + 200]) for start in range(len(text) - 199))

    counts = Counter(h for text in texts.values() for h in hash_windows(text))
    expected = []
    for doc_id, text in texts.items():
        removal_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                removal_mask[start : start + 200] = True
        num_spans = (np.diff(removal_mask.astype(int), prepend=0) == 1).sum()
        digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~removal_mask]
        ).hexdigest()
        expected.append((doc_id, len(text), removal_mask.sum(), num_spans, digest))
    assert sorted(
        collect_tuples(queries.repeated_byte_removal(spark, sample_dir))
    ) == sorted(expected)


def test_fuzzy_passage_removal_flags_exact_repeats_and_preserves_unique_text(
    spark, sample_dir
):
    results_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.fuzzy_passage_removal(spark, sample_dir))
    }
    seen_seeds, seen_passages = set(), set()
    for row in sorted(
        read_parquet_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        tokens, result = tokenize(row["text"]), results_by_id.pop(row["doc_id"])
        seed_hashes, passage_hashes = (
            {hash(tuple(tokens[i : i + n])) for i in range(len(tokens) - n + 1)}
            for n in (5, 61)
        )
        if passage_hashes & seen_passages:
            assert (
                result["n_removed"] >= 50
                and max(result["source_doc_ids"]) < row["doc_id"]
            )
        if not seed_hashes & seen_seeds:
            assert result["text"] == (row["text"] or "")
        seen_seeds |= seed_hashes
        seen_passages |= passage_hashes
    assert not results_by_id


def test_packed_sequences_contain_all_tokens_without_gaps(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    expected = []
    for row in read_parquet_rows(sample_dir, "documents"):
        token_ids = np.array(
            [
                *reference_tokenizer.encode(
                    row["text"] or "", add_special_tokens=False
                ).ids,
                0,
            ],
            "<u4",
        )
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    pieces = collect_tuples(queries.packed_sequences(spark, sample_dir))
    sequences = defaultdict(list)
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)

    for *_, length, _, sequence_id, offset in pieces:
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert len(sequences) <= 1.01 * sum(piece[3] for piece in pieces) / 2048 + 1


def test_near_duplicate_embeddings_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(150, 64))[rng.integers(0, 150, 400)]
    vectors = (centroids + 0.2 * rng.normal(size=centroids.shape)).astype(np.float32)
    table = pa.table(
        {"vec_id": range(402), "embedding": [*vectors, None, 0 * vectors[0]]}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = np.pad(
        (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(400, dtype=bool), (0, 2)
    )
    component_ids = compute_component_ids(range(402), zip(*np.nonzero(adjacency)))
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(402)
    ]
    assert (
        sorted(collect_tuples(queries.near_duplicate_embeddings(spark, str(tmp_path))))
        == expected
    )
