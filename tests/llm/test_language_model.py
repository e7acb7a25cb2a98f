import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from filmmart.llm import language_model, queries
from filmmart.llm.language_model import LanguageModel
from tests.llm.corpus import (
    create_documents_df,
    generate_words,
    make_edge_case_rows,
    tokenize,
)
from tests.support import collect_dicts, collect_tuples

MODEL_PARAMS = {
    "max_depth": 3,
    "min_share": 1e-4,
    "min_count": 10,
    "min_divergence": 0.1,
}


def iter_context_token_pairs(text):
    tokens = [None] * MODEL_PARAMS["max_depth"] + tokenize(text) + ["end"]
    for position in range(MODEL_PARAMS["max_depth"], len(tokens)):
        yield tuple(tokens[position - MODEL_PARAMS["max_depth"] : position]), tokens[
            position
        ]


def build_reference_tree(texts):
    next_token_counts = defaultdict(Counter)
    for history, token in (
        pair for text in texts for pair in iter_context_token_pairs(text)
    ):
        for start in range(len(history) + 1):
            next_token_counts[history[start:]][token] += 1
    totals = {context: counts.total() for context, counts in next_token_counts.items()}
    min_support, retained = max(
        MODEL_PARAMS["min_count"], MODEL_PARAMS["min_share"] * totals[()]
    ), {()}
    for context, total in totals.items():
        if context and total >= min_support:
            parent = context[1:]
            divergence = sum(
                count
                / total
                * math.log(
                    count / total / (next_token_counts[parent][token] / totals[parent])
                )
                for token, count in next_token_counts[context].items()
            )
            if (
                divergence - (len(next_token_counts[context]) - 1) / (2 * total)
                >= MODEL_PARAMS["min_divergence"]
            ):
                retained |= {context[start:] for start in range(len(context))}
    return {
        context: (next_token_counts[context], totals[context]) for context in retained
    }


def compute_reference_score(tree, text):
    (unigram_counts, total_tokens), in_vocab_count, base_score, score = (
        tree[()],
        0,
        0.0,
        0.0,
    )
    for history, token in iter_context_token_pairs(text):
        prob = (unigram_counts[token] + 1) / (total_tokens + len(unigram_counts) + 1)
        in_vocab_count = in_vocab_count + (unigram_counts[token] > 0)
        base_score = base_score + math.log10(prob)
        for start in reversed(range(len(history))):
            if history[start:] in tree:
                counts, total = tree[history[start:]]
                prob = (counts[token] + len(counts) * prob) / (total + len(counts))
        score += math.log10(prob)
    return len(tokenize(text)) + 1, in_vocab_count, total_tokens, base_score, score


def generate_phrase_text(seed):
    """Generate synthetic text with 4-gram dependencies and one very frequent word."""
    phrases = [
        "x a b c",
        "y a b d",
        "the",
        "The",
        "the",
        *generate_words("vocabulary", 5),
    ]
    return " ".join(
        random.Random(seed).choices(phrases, k=60) + generate_words(seed, 2)
    )


def assert_close(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda r: (str(r[:3]), r[4])) for rows in (actual, expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


def test_scores_match_reference_suffix_tree(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 5000)
    train_rows = [
        (doc_id, generate_phrase_text(doc_id)) for doc_id in range(200)
    ] + make_edge_case_rows()
    eval_rows = train_rows + [
        (doc_id, generate_phrase_text(doc_id)) for doc_id in range(200, 230)
    ]
    model = LanguageModel.fit(create_documents_df(spark, train_rows), **MODEL_PARAMS)
    tree = build_reference_tree(text for _, text in train_rows)

    assert model.tree.retained.sum() == len(tree) and (b"x", b"a", b"b") in tree
    assert (b"the", b"x", b"a") not in tree
    assert model.loads.max() > 1.5 * model.loads.mean()
    expected = [
        (doc_id, *compute_reference_score(tree, text)) for doc_id, text in eval_rows
    ]
    assert_close(
        collect_tuples(model.score(create_documents_df(spark, eval_rows))), expected
    )


def test_empty_training_set_gives_every_token_probability_one(spark):
    model = LanguageModel.fit(create_documents_df(spark, []))
    assert collect_tuples(model.score(create_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0.0, 0.0)
    ]
    assert model.score(create_documents_df(spark, [])).count() == 0


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_texts(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    rows = sorted(collect_dicts(scores_df), key=lambda row: row["doc_id"])
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = sorted(conn.sql(queries.UNIGRAM_SCORES_SQL).fetchall())
    assert [tuple(row.values())[:6] for row in rows] == [
        pytest.approx(r, rel=1e-9) for r in expected
    ]
    held_out = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
