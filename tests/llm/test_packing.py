import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmmart.llm import packing
from filmmart.llm.bpe import BpeTokenizer, get_tokenizer_path
from filmmart.llm.configurations import (
    SOLVER_SETTINGS,
    best_fit_decreasing,
    plan_bins,
    solve_lp_relaxation,
)
from filmmart.llm.packing import assemble_sequences, pack_documents
from filmmart.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_dicts


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer(get_tokenizer_path(BYTE_TOKENIZER))


def count_packed_items(bins, capacity):
    counts = np.zeros(capacity + 1)
    for configuration, num_bins in bins.items():
        assert 0 < sum(configuration) <= capacity
        np.add.at(counts, list(configuration), num_bins)
    return counts


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=12))
def test_plan_packs_every_item_exactly_once(counts):
    histogram = np.array([0, *counts])
    assert (
        count_packed_items(plan_bins(histogram), len(counts)).tolist()
        == histogram.tolist()
    )


def test_lp_plan_uses_fewer_bins_than_best_fit():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert best_fit_decreasing(Counter(), counts).total() == 1100
    assert count_packed_items(
        solve_lp_relaxation(counts, *SOLVER_SETTINGS[0]), 100
    ) == pytest.approx(counts)
    assert plan_bins(counts).total() <= 901


def test_packing_is_near_optimal_for_realistic_document_lengths():
    lengths = np.random.default_rng(0).lognormal(4.5, 1, 50_000).astype(int) % 512 + 1
    bins = plan_bins(np.bincount(lengths, minlength=513))
    assert bins.total() <= math.ceil(lengths.sum() / 512) * 1.0005


def test_splits_documents_and_assembles_sequences(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_BLOCK", 10)
    rows = [(n, generate_text(n, n % 40)) for n in range(200)] + [
        (500 + n, "same") for n in range(100)
    ]
    rows += make_edge_case_rows()
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids + [0]
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        ):
            piece = token_ids[max(end - 64, 0) : end]
            checksum = zlib.crc32(np.array(piece, "<u4"))
            expected[doc_id, piece_index, end - len(piece), len(piece), checksum] += 1

    packed_df = pack_documents(create_documents_df(spark, rows), tokenizer, capacity=64)
    pieces = collect_dicts(packed_df)
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(
        pieces
    )
    for piece in pieces:
        token_ids = sequences[piece["sequence_id"]]["ids"]
        assert (
            len(token_ids) <= 64
            and token_ids[piece["offset"] :][: piece["length"]] == piece["ids"]
        )
    assert len(sequences) <= 1.005 * sum(piece["length"] for piece in pieces) / 64


def test_empty_input(spark, tokenizer):
    assert pack_documents(create_documents_df(spark, []), tokenizer).count() == 0
