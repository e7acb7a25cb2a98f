import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, read_parquet_rows


def apply(stage, spark, rows, data_dir):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    output_rows = collect_dicts(result_df)
    assert all(row[name] == name for row in output_rows for name in CONFLICTING_COLUMNS)
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in output_rows
    )
    return sorted(((row["doc_id"], row["text"]) for row in output_rows), key=repr)


def test_filters_out_low_quality_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(sample_dir, "labels")
    }
    rows = [(doc_id, texts[doc_id]) for doc_id in labels] + make_edge_case_rows()
    retained_docs = dict(
        apply(corpus_pipeline.keep_good_quality, spark, rows, sample_dir)
    )
    assert (
        sum((doc_id in retained_docs) != quality for doc_id, quality in labels.items())
        <= 4
    )


def test_keeps_one_row_per_duplicate_cluster(spark, sample_dir):
    expected = make_edge_case_rows()
    for duplicate in (
        (1004, "oNE"),
        (1009, generate_text("twice", 70)),
        (None, generate_text("twice", 70)),
        expected[-1],
    ):
        expected.remove(duplicate)
    actual = apply(
        corpus_pipeline.drop_near_duplicates, spark, make_edge_case_rows(), sample_dir
    )
    assert actual == sorted(expected, key=repr)


def test_repeat_removal_respects_character_boundaries(spark, sample_dir):
    passage = generate_text("passage", 40)
    unchanged_rows = [(3, None), (3, ""), (None, generate_text("own", 90))]
    rows = [(1, f"aé{passage}éb"), (2, f"c©{passage}èd"), (4, passage), *unchanged_rows]
    actual = apply(corpus_pipeline.cut_repeats, spark, rows, sample_dir)
    assert actual == sorted([(1, "ab"), (2, "cd"), *unchanged_rows], key=repr)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input(spark, sample_dir, name, stage):
    assert stage(spark, create_documents_df(spark, []), sample_dir).count() == 0


def test_pipeline_end_to_end(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir, "documents")
    }
    low_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(sample_dir, "labels")
        if not row["quality"]
    }
    pieces = collect_dicts(corpus_pipeline.run(spark, sample_dir))
    packed_ids = {piece["doc_id"] for piece in pieces}
    assert len(packed_ids) > 0.6 * len(texts) and len(packed_ids & low_quality_ids) <= 2
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    num_sequences = len({piece["sequence_id"] for piece in pieces})
    assert num_sequences <= 1.01 * sum(piece["length"] for piece in pieces) / 2048
