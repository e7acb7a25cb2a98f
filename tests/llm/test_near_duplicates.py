from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from filmmart.llm import links, near_duplicates
from filmmart.llm.links import spanning_edges
from filmmart.llm.minmax_sketch import ShingleSets, band_keys
from filmmart.llm.near_duplicates import MinMaxHashing, near_duplicate_classes
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    compute_component_ids,
    generate_words,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_tuples


def shingles(text):
    tokens = tokenize(text)
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def assert_duplicate_clusters(result_df, rows, may_meet=lambda a, b: True):
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    edges = []
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 4 * overlap
            >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and may_meet(a, b)
        ):
            edges.append((a, b))
    actual = collect_tuples(result_df)
    assert Counter(row[:3] for row in actual) == Counter(
        zip(doc_ids, map(len, shingle_sets), compute_component_ids(doc_ids, edges))
    )
    assert sum(row[3] for row in actual) == len(
        set(compute_component_ids(range(len(rows)), edges))
    )
    assert all(
        doc_id == component_id for doc_id, _, component_id, is_kept in actual if is_kept
    )


def test_clusters_match_brute_force(spark):
    words = generate_words("run", 400)
    rows = [
        (n, apply_random_edits(generate_text("family", 150), n, n % 7))
        for n in range(60)
    ]
    rows += [(100 + n, " ".join(words[10 * n : 10 * n + 100])) for n in range(30)]
    rows += [
        (200 + n, f"{generate_text('notice', 60)} {generate_text(n, 2 + n)}")
        for n in range(40)
    ]
    rows += [(300, generate_text("edge", 34)), (301, generate_text("edge", 44))]
    rows += [(302, generate_text("below", 34)), (303, generate_text("below", 45))]
    rows += [
        (400 + n, generate_text("copy", 30).upper()) for n in range(120)
    ] + make_edge_case_rows()
    assert_duplicate_clusters(
        near_duplicate_classes(create_documents_df(spark, rows)), rows
    )


def test_bucket_pivot_does_not_cause_missed_edges(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_GROUP", 4)
    monkeypatch.setattr(links, "FEW_LINKS", 0)
    suffixes = [apply_random_edits(generate_text(n // 3, 50), n, 1) for n in range(150)]
    rows = list(
        enumerate(
            f"{generate_text('notice', 100)} {suffix}" for suffix in ["", *suffixes]
        )
    )
    shingle_sets = ShingleSets.of(pa.array([text for _, text in rows]), 5)
    buckets = band_keys(shingle_sets.signatures(1), 1)[:, 0]
    assert (buckets == buckets[0]).sum() > 10

    method = MinMaxHashing(bands=1, permutations_per_band=1)
    result_df = near_duplicate_classes(create_documents_df(spark, rows), method)
    assert_duplicate_clusters(
        result_df, rows, may_meet=lambda a, b: buckets[a] == buckets[b]
    )


def test_empty_input(spark):
    result_df = near_duplicate_classes(create_documents_df(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


def test_minmax_signatures_give_unbiased_jaccard_estimate():
    texts = [generate_text(seed, size) for seed in range(300) for size in (34, 44)]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    signatures = shingle_sets.signatures(64)
    parities = shingle_sets.parities()
    matches = signatures[::2] == signatures[1::2]
    bands = band_keys(signatures, 32)
    assert (
        abs(matches[:, ::2].mean() - 0.75) < 0.015
        and abs(matches[:, 1::2].mean() - 0.75) < 0.015
    )
    assert matches.mean(axis=1).var() < 1.25 * 0.75 * 0.25 / 128
    assert abs((bands[::2] == bands[1::2]).mean() - 0.75**4) < 0.025
    assert np.bitwise_count(parities[::2] ^ parities[1::2]).sum(axis=1).max() == 10


def test_spanning_edges_point_to_min_node_of_component():
    src, dst = np.random.default_rng(1).integers(0, 200, (2, 150))
    roots = np.arange(200)
    np.put(roots, *spanning_edges(src, dst, 200))
    assert roots.tolist() == compute_component_ids(range(200), zip(src, dst))
