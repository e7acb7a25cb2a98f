from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmmart.llm import chaining, holders
from filmmart.llm.arrays import lengths_to_offsets
from filmmart.llm.chaining import Match, PassageRule, align, chains, edit_distance
from filmmart.llm.fuzzy_passages import CollinearChaining, remove_fuzzy_passages
from filmmart.llm.runtime import Scratch
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_dicts

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 14))
def test_edit_distance(a, b, max_distance):
    assert edit_distance(a, b, max_distance) == min(levenshtein(a, b), max_distance + 1)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(0, 19)), min_size=1, max_size=15
    )
)
def test_first_chain_is_optimal_and_chains_partition_matches(match_specs):
    matches = [Match(20 * n, y, reach) for n, (y, reach) in enumerate(match_specs)]

    def gap_penalty(a, b):
        return 0.1 * (b.x + b.y - a.x - a.y - 2 * a.reach)

    best_scores = {}
    for b in matches:
        predecessor_scores = [
            best_scores[a] - gap_penalty(a, b)
            for a in best_scores
            if a.y + a.reach < b.y
        ]
        best_scores[b] = b.reach + 5 + max([0, *predecessor_scores])
    first_chain, *other_chains = chains(matches, 5, 0.1)
    score = sum(m.reach + 5 for m in first_chain) - sum(
        map(gap_penalty, first_chain, first_chain[1:])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(sum(other_chains, first_chain)) == matches


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    def pad_with_unique_words(seed, passage):
        prefix, suffix = (
            " ".join(f"{side}{seed}-{n}" for n in range(40)) for side in "ab"
        )
        return f"{prefix}\n{passage}  {suffix}"

    first = generate_text("first", 80)
    second = generate_text("second", 80)
    rows = [
        (n, pad_with_unique_words(n, generate_text("exact", 50))) for n in range(60)
    ]
    rows += [
        (
            100 + n,
            pad_with_unique_words(
                100 + n, apply_random_edits(generate_text("fuzzy", 200), n, n)
            ),
        )
        for n in range(20)
    ]
    rows += [
        (200 + n, pad_with_unique_words(200 + n, generate_text("short", 49)))
        for n in range(10)
    ]
    rows += [
        (300, f"{first} {second}"),
        (301, f"{second} {generate_text('own', 30)} {first.title()}"),
    ]
    full_passage = generate_words("scraps", 55)
    rows += [
        (400 + n, pad_with_unique_words(400 + n, " ".join(full_passage[10 * n :][:30])))
        for n in range(4)
    ]
    rows += [
        (410 + n, pad_with_unique_words(410 + n, " ".join(full_passage)))
        for n in range(2)
    ]
    rows += [
        (420, f"{'la ' * 45}stop {'la ' * 60}"),
        (421, pad_with_unique_words(421, "la " * 55)),
    ]
    texts = dict(rows)
    result = collect_dicts(
        remove_fuzzy_passages(create_documents_df(spark, rows + make_edge_case_rows()))
    )
    result_by_id = {row["doc_id"]: row for row in result}

    for doc_id in (0, 100, *range(200, 210), 300):
        assert (result_by_id[doc_id]["passages"], result_by_id[doc_id]["text"]) == (
            [],
            texts[doc_id],
        )
    for doc_id in range(1, 60):
        exact_match = {
            "start": 40,
            "end": 90,
            "source_start": 40,
            "source_end": 90,
            "edits": 0,
        }
        assert result_by_id[doc_id]["passages"] == [exact_match | {"source_doc_id": 0}]
        assert result_by_id[doc_id]["text"] == pad_with_unique_words(
            doc_id, ""
        ).replace("  ", "")
    for doc_id in range(101, 120):
        assert (
            180
            <= result_by_id[doc_id]["n_removed"]
            <= result_by_id[doc_id]["n_words"] - 80
        )
        for p in result_by_id[doc_id]["passages"]:
            target = tokenize(texts[doc_id])[p["start"] : p["end"]]
            source = tokenize(texts[p["source_doc_id"]])[
                p["source_start"] : p["source_end"]
            ]
            assert (
                levenshtein(target, source)
                <= p["edits"]
                <= 0.2 * max(len(target), len(source))
            )
    assert (
        len(result_by_id[301]["passages"]) == 2
        and generate_text("own", 30) in result_by_id[301]["text"]
    )
    assert [result_by_id[n]["n_removed"] for n in (400, 401, 402, 403, 410, 411)] == [
        0,
        0,
        0,
        0,
        0,
        55,
    ]
    assert [result_by_id[n]["n_removed"] for n in (420, 421)] == [0, 55]

    edge_case_rows = [row for row in result if row["doc_id"] not in texts]
    assert len(edge_case_rows) == len(make_edge_case_rows())
    assert sorted(str(row["doc_id"]) for row in edge_case_rows if row["n_removed"]) == [
        "1009",
        "None",
    ]
    assert all(
        len(tokenize(row["text"])) == row["n_words"] - row["n_removed"]
        for row in result
    )


def test_fully_removes_duplicates_of_periodic_and_long_texts(spark, as_if_large):
    texts = [
        "again " * 700,
        (generate_text("period", 30) + " ") * 9,
        generate_text("long", 30_000),
    ]
    result = collect_dicts(
        remove_fuzzy_passages(create_documents_df(spark, enumerate(texts * 2))).orderBy(
            "doc_id"
        )
    )
    assert [row["text"] for row in result] == [*texts, "", "", ""]


def make_document_with_passage(doc_id, passage):
    prefix, suffix = ([f"{side}{doc_id}-{n}" for n in range(20)] for side in "ab")
    return doc_id, " ".join([*prefix, *passage, *suffix])


def get_removed_word_counts(spark, passages):
    rows = [
        make_document_with_passage(*indexed_passage)
        for indexed_passage in enumerate(passages)
    ]
    result_df = remove_fuzzy_passages(create_documents_df(spark, rows)).orderBy(
        "doc_id"
    )
    return [row["n_removed"] for row in collect_dicts(result_df)]


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(2, 4), max_size=5)] * 4)
def test_anchored_passage_search_matches_brute_force(a_left, a_right, b_left, b_right):
    def list_extensions(a, b):
        endpoints = [
            (i + 1, j + 1) for i in range(len(a)) for j in range(len(b)) if a[i] == b[j]
        ]
        return [(i, j, levenshtein(a[:i], b[:j])) for i, j in [(0, 0), *endpoints]]

    def make_padded_window(left, right, pad_value):
        pad_widths = rule.reach - len(left), rule.reach - len(right) - 1
        return np.pad(
            np.uint8([*left, 2, *right]), pad_widths, constant_values=pad_value
        )

    rule = PassageRule(5, 0.75)
    passage_exists = any(
        min(i + k, j + m) >= 5 and 4 * (left_edits + right_edits) <= max(i + k, j + m)
        for i, j, left_edits in list_extensions(a_left[::-1], b_left[::-1])
        for k, m, right_edits in list_extensions([2, *a_right], [2, *b_right])
    )
    a = make_padded_window(a_left, a_right, 1)
    b = make_padded_window(b_left, b_right, 0)
    assert (rule.through(a, b, rule.reach, rule.reach) is not None) == passage_exists
    assert rule.may_meet(a[None], b[None])[0] or not passage_exists
    assert rule.may_span(np.isin(a, b)[:, None])[0] or not passage_exists


def test_removes_duplicates_when_earlier_documents_contain_fragments(
    spark, monkeypatch
):
    monkeypatch.setattr("filmmart.llm.holders.TILE_SIDE", 3)
    # Synthetic data: an exact duplicate and a near-duplicate, each preceded by its fragments.
    exact = generate_words("exact", 50)
    source = generate_words("source", 70)
    duplicate = [
        f"changed{n}" if n % 24 == 23 else word for n, word in enumerate(source)
    ]
    fragments = [exact[:49], exact[1:], *(source[n : n + 30] for n in range(0, 41, 5))]
    removed_counts = get_removed_word_counts(
        spark, [*fragments, exact, source, duplicate, *[exact] * 8]
    )
    assert removed_counts == [0] * (len(fragments) + 2) + [70] + [50] * 8


def test_seed_search_continues_past_near_miss_candidates(spark):
    # Synthetic data: each near miss has all of the source's seeds but is one edit over the limit.
    duplicate = generate_words("decoys", 50)

    def substitute_words(doc_id, positions):
        return [
            f"changed{doc_id}-{n}" if n in positions else word
            for n, word in enumerate(duplicate)
        ]

    positions = range(20, 40, 2)
    near_misses = [substitute_words(doc_id, [*positions, 29]) for doc_id in range(30)]
    assert get_removed_word_counts(
        spark, [*near_misses, substitute_words(30, positions), duplicate]
    ) == [0] * 31 + [50]


def test_removes_passages_with_evenly_spaced_edits(spark):
    # Synthetic data: near-duplicates with a substitution, deletion or insertion every n words.
    passages, expected = [], []
    for size, step, edit_type in product((50, 64, 77, 100), (5, 6, 7, 8, 10), range(3)):
        source, duplicate = [], []
        for n, word in enumerate(generate_words((size, step, edit_type), size)):
            is_edited = n % step == step - 2 and n < size - 1
            source += [] if is_edited and edit_type == 1 else [word]
            duplicate += (
                []
                if is_edited and edit_type == 2
                else [f"changed{n}" if is_edited else word]
            )
        passages += [source, duplicate]
        expected.append(len(duplicate) if min(len(source), len(duplicate)) >= 50 else 0)
    removed_counts = get_removed_word_counts(spark, passages)
    assert not any(removed_counts[::2])
    assert (
        sum(
            bool(size) and not num_removed
            for size, num_removed in zip(expected, removed_counts[1::2])
        )
        == 0
    )
    # At each end of a passage, one edit and the three words beyond it may be retained.
    assert all(
        size - 8 <= num_removed <= size
        for size, num_removed in zip(expected, removed_counts[1::2])
    )


def test_common_line_or_word_run_is_shuffled_once_per_document(spark, monkeypatch):
    shuffled_row_counts = []
    original_map_batches = holders.map_batches

    def spy_map_batches(df, func, schema):
        if "tile" in df.columns:
            shuffled_row_counts.append(df.count())
        return original_map_batches(df, func, schema)

    monkeypatch.setattr(holders, "map_batches", spy_map_batches)
    # Synthetic data: a shared line and a repeated word, both below the minimum passage length.
    passages = [generate_words("line", 15), ["la"] * 35] * 300
    assert not any(get_removed_word_counts(spark, passages))
    assert 0 < sum(shuffled_row_counts) <= 2 * len(passages)


@pytest.mark.parametrize("side", [holders.TILE_SIDE, 1500])
def test_removes_passage_with_only_high_frequency_seeds(spark, monkeypatch, side):
    monkeypatch.setattr(holders, "TILE_SIDE", side)
    monkeypatch.setattr(holders, "LEAST_BYTES_PER_PASS", 2**22)
    # Synthetic data: after a line shared by all documents, every fourth word is corrupted.
    shared_line = generate_words("line", 10)
    passages = [shared_line] * 4200
    expected = [0] * 4200
    for source_id, duplicate_id in [(70, 4199), (1500, 1501), (2047, 3000)]:
        suffix = [f"rest{source_id}-{n}" for n in range(40)]
        passages[source_id] = shared_line + suffix
        passages[duplicate_id] = shared_line + [
            word if n % 4 else f"{word}x" for n, word in enumerate(suffix)
        ]
        expected[duplicate_id] = 50
    assert get_removed_word_counts(spark, passages) == expected


@pytest.mark.parametrize("crowd", [2, 10**6])
def test_retained_seeds_have_no_matching_passage_in_earlier_documents(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(holders, "CROWD", crowd)
    monkeypatch.setattr(holders, "TILE_SIDE", 8)
    # Synthetic data: runs of repeated words drawn from a small vocabulary.
    rng = np.random.default_rng(7)
    method = CollinearChaining(min_words=20)
    texts = [
        np.repeat(rng.integers(0, 6, 7), rng.integers(1, 12, 7)) for _ in range(30)
    ]
    rows = [
        (n, " ".join(f"word{word}" for word in text)) for n, text in enumerate(texts)
    ]
    result = collect_dicts(
        remove_fuzzy_passages(create_documents_df(spark, rows), method).orderBy(
            "doc_id"
        )
    )
    assert any(row["passages"] for row in result)

    rule = method.full_search.rule
    seed_length = method.full_search.seed_words
    prior_occurrences = {}
    for text, row in zip(texts, result):
        for p in row["passages"]:
            target = text[p["start"] : p["end"]]
            source = texts[p["source_doc_id"]][p["source_start"] : p["source_end"]]
            assert (
                levenshtein(target, source)
                <= p["edits"]
                <= 0.2 * max(len(target), len(source))
            )
        seeds = [
            tuple(text[x : x + seed_length]) for x in range(len(text) - seed_length + 1)
        ]
        for x, seed in enumerate(seeds):
            if not any(p["start"] <= x < p["end"] for p in row["passages"]):
                assert not any(
                    rule.through(text, b, x, y)
                    for b, y in prior_occurrences.get(seed, [])
                )
        for x, seed in enumerate(seeds):
            prior_occurrences.setdefault(seed, []).append((text, x))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(50, 125), st.integers(0, 49), st.sampled_from([0.7, 0.8, 1]), st.data()
)
def test_prefilters_accept_passage_with_max_edits(size, shift, identity, data):
    rule = PassageRule(50, identity)
    size = min(size, rule.reach)
    max_edits = int(rule.most_edits(size))
    edit_positions = data.draw(st.permutations(range(1, size - 1, 2)))[:max_edits]
    match_mask = np.zeros(8 * rule.reach + 1, np.uint8)
    match_mask[rule.reach - shift + np.delete(np.arange(size), edit_positions)] = 1
    target = np.arange(len(match_mask), dtype=np.uint32)
    assert rule.may_share(target, np.where(match_mask, target, target + 10**6))
    assert rule.may_hold(
        (match_mask[1:] & match_mask[:-1]).reshape(-1, 8, 1).sum(axis=1), 8
    )[0]
    assert rule.may_cross(match_mask[:, None], np.array([1]))[0]


def test_intermediate_tables_do_not_materialize_one_row_per_seed(spark, monkeypatch):
    row_counts, original_stage = [], Scratch.stage

    def spy_stage(scratch, df):
        staged_df = original_stage(scratch, df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(Scratch, "stage", spy_stage)
    # Synthetic data: long texts that share only one line, plus one duplicate.
    shared_line = generate_words("line", 15)
    passages = [
        [*(f"own{doc_id}-{n}" for n in range(600)), *shared_line]
        for doc_id in range(20)
    ]
    assert get_removed_word_counts(spark, [*passages, passages[3]]) == [0] * 20 + [615]
    assert max(row_counts) <= 2 * len(passages)


def test_alignment_skips_edit_search_in_unrelated_text(monkeypatch):
    calls = []
    original_after_edit = chaining._after_edit
    monkeypatch.setattr(
        chaining,
        "_after_edit",
        lambda *args: calls.append(args) or original_after_edit(*args),
    )
    a = np.arange(160)
    b = np.r_[200:250, 50:110, 300:350]
    assert list(align(a, b, [Match(60, 60, 30)], 50, 0.8)) == [(50, 110, 50, 110, 0)]
    assert not calls


@pytest.mark.parametrize("identity", [0.3, 0.5, 0.7, 0.8, 0.9, 1])
def test_early_termination_does_not_change_alignments(monkeypatch, identity):
    rng, cases = np.random.default_rng(3), []
    for _ in range(300):
        a = rng.integers(0, rng.choice([4, 40, 400]), 80)
        b = a.copy()
        for position in rng.integers(41, 60, 2):
            num_deleted, num_inserted = rng.integers(0, 8, 2)
            b = np.r_[
                b[:position],
                rng.integers(0, 400, num_inserted),
                b[position + num_deleted :],
            ]
        cases += [
            (a, b, [Match(40, 40, 0)]),
            (a[::-1], b[::-1], [Match(40, len(b) - 40, 0)]),
        ]
    alignments = [list(align(*case, 20, identity)) for case in cases]
    monkeypatch.setattr(chaining, "_may_resume", lambda *_: True)
    assert any(alignments) and alignments == [
        list(align(*case, 20, identity)) for case in cases
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=6))
def test_batched_prefilter_counts_shared_bigrams_per_sequence_pair(pairs):
    rule = PassageRule(8, 0.8)
    sides = list(zip(*pairs))
    shared_counts = [
        sum(bigram in set(pairwise(b)) for bigram in pairwise(a)) for a, b in pairs
    ]
    flattened = [
        np.uint32([7**word for words in side for word in words]) for side in sides
    ]
    offsets = [lengths_to_offsets([len(words) for words in side]) for side in sides]
    assert rule.may_share(*flattened, *offsets).tolist() == [
        n >= rule.sure_pairs for n in shared_counts
    ]


def test_seed_length_is_derived_from_passage_thresholds():
    methods = (CollinearChaining(50, identity) for identity in (0.7, 0.8, 0.9, 1))
    assert [method.full_search.seed_words for method in methods] == [3, 4, 8, 50]


def test_empty_input(spark):
    assert remove_fuzzy_passages(create_documents_df(spark, [])).count() == 0
