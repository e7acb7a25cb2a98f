import numpy as np
import pyarrow as pa
import pytest

from filmmart.llm import queries
from filmmart.llm.quality import QualityClassifier, term_vectors
from filmmart.llm.vectors import normalize_rows
from filmmart.sources.tables import from_records
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, read_parquet_rows, collect_tuples


def generate_prose_or_junk(seed):
    """Generate prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    text = generate_text(seed, 30 + seed % 50)
    junk_variants = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        f"{text[:6]} " * 40,
    ]
    return junk_variants[seed % 3] if seed % 2 else text


def labels(spark, rows):
    return with_conflicting_columns(
        from_records(spark, rows, "doc_id long, quality int")
    )


def test_scores_match_weighted_knn_vote(spark):
    rows = [(n, generate_prose_or_junk(n)) for n in range(150)] + make_edge_case_rows()
    label_rows = [(n, int(n % 2 == 0 and n % 10 != 0)) for n in range(100)]
    label_rows += [
        (2, 1),
        (100, 0),
        (100, 1),
        (101, None),
        (102, 7),
        (None, 1),
        (5000, 1),
        (1009, 1),
    ]
    classifier = QualityClassifier.fit(
        create_documents_df(spark, rows), labels(spark, label_rows)
    )
    assert len(classifier.examples) == 101

    texts = pa.array([text for _, text in rows[:150]])
    similarities = (
        normalize_rows(term_vectors(texts) @ classifier.basis) @ classifier.examples.T
    )
    weights = similarities * (
        similarities >= np.sort(similarities, axis=1)[:, [-classifier.neighbours]]
    )
    scores = collect_tuples(classifier.score(create_documents_df(spark, rows)))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    expected = weights @ classifier.labels / weights.sum(axis=1)
    assert [dict(scores)[n] for n in range(150)] == pytest.approx(expected, abs=1e-6)
    assert dict(scores)[1000] == dict(scores)[1001]


def test_caps_training_examples_and_includes_tied_neighbours(spark):
    docs_df = create_documents_df(spark, [(n, "the same text") for n in range(100)])
    labels_df = labels(spark, [(n, n % 2) for n in range(100)])
    classifier = QualityClassifier.fit(
        docs_df, labels_df, max_examples=40, neighbours=3
    )
    assert len(classifier.examples) == 40
    assert classifier.vote(pa.array(["the same text"])) == pytest.approx(
        classifier.labels.mean()
    )


def test_empty_training_set_accepts_all_documents(spark):
    classifier = QualityClassifier.fit(
        create_documents_df(spark, []), labels(spark, [])
    )
    assert collect_tuples(
        classifier.score(create_documents_df(spark, [(1, "text")]))
    ) == [(1, 1.0)]
    assert classifier.score(create_documents_df(spark, [])).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(sample_dir, "labels")
    }
    rows = collect_dicts(queries.quality_scores(spark, sample_dir))
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.97
    )
