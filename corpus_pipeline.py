"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with ``documents``
and ``labels``. All but the last preserve the input columns. Null text is treated as empty, rows
with a null or duplicate ``doc_id`` are separate documents, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmmart.llm.bpe import BpeTokenizer, get_tokenizer_path
from filmmart.llm.near_duplicates import near_duplicate_classes
from filmmart.llm.packing import pack_documents
from filmmart.llm.quality import QualityClassifier
from filmmart.llm.queries import BYTE_TOKENIZER, QUALITY_THRESHOLD
from filmmart.llm.repeated_bytes import repeated_spans, remove_spans
from filmmart.llm.runtime import spread, materialize, with_surrogate_key
from filmmart.sources.tables import get_table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled data in ``sf_dir`` and drop low-scoring ``docs``."""
    train, labels = (
        spark.read.parquet(get_table_path(sf_dir, t)) for t in ("documents", "labels")
    )
    score = QualityClassifier.fit(train, labels).score_column(spark)
    return spread(docs, "doc_id").filter(score >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    keyed_df, key_col = _with_row_keys(docs)
    clusters_df = near_duplicate_classes(
        keyed_df.select(F.col(key_col).alias("doc_id"), "text")
    )
    duplicates_df = clusters_df.filter("NOT kept").select(
        F.col("doc_id").alias(key_col)
    )
    return keyed_df.join(duplicates_df, key_col, "left_anti").drop(key_col)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and drop documents that become empty.

    Partially covered characters are removed entirely. ``n_chars`` is recomputed for modified rows.
    """
    keyed_df, key_col = _with_row_keys(docs)
    spans_col = _unique_column_name(keyed_df, "spans")
    spans_df = repeated_spans(
        keyed_df.select(F.col(key_col).alias("key"), "text")
    ).toDF(key_col, spans_col)
    joined_df = keyed_df.join(spans_df.hint("shuffle_hash"), key_col, "left")

    has_spans = F.col(spans_col).isNotNull()
    first_span = F.get(spans_col, 0)
    is_fully_duplicated = has_spans & (
        first_span["end"] - first_span["start"] == F.octet_length("text")
    )
    deduped_text = remove_spans(spark, "text", spans_col, whole_characters=True)
    deduped_df = joined_df.filter(~is_fully_duplicated).withColumn(
        "text", F.when(has_spans, deduped_text).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(has_spans, F.length("text")).otherwise(F.col("n_chars"))
        )
    return deduped_df.drop(key_col, spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return each chunk's ids and position in a 2048-token sequence."""
    return pack_documents(docs, BpeTokenizer(get_tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    key_col = _unique_column_name(docs, "key")
    return with_surrogate_key(docs, "doc_id", key_col), key_col


def _unique_column_name(df: DataFrame, name: str) -> str:
    while name in map(str.lower, df.columns):
        name += "_"
    return name
