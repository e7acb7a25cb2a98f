import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmmart.llm import repeated_bytes
from filmmart.llm.arrays import lengths_to_offsets
from filmmart.llm.bwt import END_SYMBOL, Transform, merge_shards, find_repeat_starts
from filmmart.llm.repeated_bytes import remove_repeats
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts

BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=20).map(bytes), min_size=1
)


@settings(max_examples=200, deadline=None, database=None)
@given(BYTE_STRINGS, st.integers(1, 25))
def test_merge_shards_returns_suffix_order_and_lcp_array(strings, depth):
    symbols = np.array(
        [s for string in strings for s in [*(byte + 1 for byte in string), END_SYMBOL]]
    )
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    shard_bounds = [*offsets[:-1:2], offsets[-1]]
    shards = [
        Transform.of(symbols, np.arange(start, end))
        for start, end in zip(shard_bounds, shard_bounds[1:])
    ]
    interleave, lcp = merge_shards(shards, depth)

    suffixes = [
        string[start:][:depth] for string in strings for start in range(len(string) + 1)
    ]
    merged = [
        suffixes[p]
        for p in np.concatenate([shard.positions for shard in shards])[interleave]
    ]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(BYTE_STRINGS, st.integers(1, 6))
def test_find_repeat_starts_accounts_for_copy_counts(strings, length):
    offsets = lengths_to_offsets(list(map(len, strings)))
    copy_counts = 1 + (np.arange(len(strings)) % 3 == 2)
    windows, counts = {}, Counter()
    for string, offset, copy_count in zip(strings, offsets, copy_counts):
        for start in range(len(string) - length + 1):
            windows[offset + start] = string[start : start + length]
            counts[string[start : start + length]] += copy_count
    actual = find_repeat_starts(
        np.frombuffer(b"".join(strings), np.uint8), offsets, copy_counts, length
    )
    assert sorted(actual) == [
        start for start, window in windows.items() if counts[window] > 1
    ]


def assert_matches_brute_force(result_df, rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
        ] += 1
    actual = Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(s.values()) for s in row["spans"]),
            row["kept"],
        )
        for row in collect_dicts(result_df)
    )
    assert actual == expected


def build_corpus():
    digits = str(7**1000)
    rows = [
        (n, apply_random_edits(generate_text("family", 200), n, n % 5))
        for n in range(25)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, n)} {generate_text('notice', 40)} {generate_text(-n, 30)}",
        )
        for n in range(40)
    ]
    rows += [
        (
            200 + n,
            f"{generate_text(n % 30, 14)} {generate_text('line', 14)} {generate_text(n, 9)}",
        )
        for n in range(40)
    ]
    rows += [(300, f"<{digits[:200]}>"), (301, digits[:200])]
    rows += [(302, f"<{digits[200:399]}>"), (303, f"({digits[200:399]})")]
    rows += [(304, digits[400:550]), (305, digits[550:700]), (306, digits[400:700])]
    rows += [
        (307, "b" * 200),
        (308, "c" * 201),
        (309, f"{generate_text('own', 30)} - {generate_text('own', 30)}"),
    ]
    rows += [
        (310, f"é{generate_text('cut', 30)}é"),
        (311, f"©{generate_text('cut', 30)}è"),
    ]
    return (
        rows
        + [(312, generate_text("long", 30_000)[60_000:140_000])]
        + make_edge_case_rows()
    )


@pytest.mark.parametrize("length, most_per_anchor", [(200, 4096), (200, 3), (9, 50)])
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, length, most_per_anchor
):
    monkeypatch.setattr(repeated_bytes, "MOST_FRAGMENTS_PER_ANCHOR", most_per_anchor)
    assert_matches_brute_force(
        remove_repeats(create_documents_df(spark, build_corpus()), length),
        build_corpus(),
        length,
    )


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
