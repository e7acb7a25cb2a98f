"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmmart.llm.arrays import list_to_numpy
from filmmart.llm.bpe import (
    BpeTokenizer,
    decode_token_ids,
    encode_documents,
    get_tokenizer_path,
)
from filmmart.llm.fuzzy_passages import remove_fuzzy_passages
from filmmart.llm.language_model import LanguageModel
from filmmart.llm.main_text import extract_main_text
from filmmart.llm.near_duplicates import near_duplicate_classes
from filmmart.llm.neighbours import nearest_neighbours
from filmmart.llm.packing import pack_documents
from filmmart.llm.quality import QualityClassifier
from filmmart.llm.repeated_bytes import remove_repeats
from filmmart.llm.similar_embeddings import cluster_similar_embeddings
from filmmart.sources.tables import get_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7

# DuckDB reference query for language_model_scores, covering all columns except the last.
UNIGRAM_SCORES_SQL = r"""
WITH lowered AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
checksums AS (
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten(list_transform(string_split(doc_id::VARCHAR, ''),
            lambda digit: [ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
        4294967295)) AS crc32
    FROM documents),
tokens AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out,
        unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM lowered JOIN checksums USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT coalesce(sum(seen), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# Brute-force DuckDB reference query for near_duplicate_documents. Only suitable for small tables.
SHINGLE_CLASSES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    docs_df = _read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=7)
    scores_df = LanguageModel.fit(docs_df.filter(~is_held_out)).score(docs_df)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        values, offsets = list_to_numpy(token_ids)
        ids_per_doc = np.split(values.astype("<u4"), offsets[1:])[:-1]
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in ids_per_doc], pa.string()
        )

    tokenizer = BpeTokenizer(get_tokenizer_path(WORD_TOKENIZER))
    return encode_documents(
        _read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        F.sha2(decode_token_ids(spark, "ids", tokenizer), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingles at a Jaccard similarity threshold of 0.75."""
    return near_duplicate_classes(_read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document chunk."""
    tokenizer = BpeTokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    return pack_documents(
        _read_table(spark, data_dir, "documents"), tokenizer, with_ids=False
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and cluster at a cosine similarity threshold of 0.9."""
    return cluster_similar_embeddings(_read_table(spark, data_dir, "embeddings"))


def fuzzy_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of earlier passages."""
    return remove_fuzzy_passages(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("passages").cast("bigint").alias("n_passages"),
        F.sort_array(F.array_distinct("passages.source_doc_id")).alias(
            "source_doc_ids"
        ),
        "text",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(_read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return per-document counts and a digest of the rest."""
    return remove_repeats(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class, training on 3/4 of the labels."""
    docs_df = _read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(folds=4)
    classifier = QualityClassifier.fit(
        docs_df, _read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return classifier.score(docs_df).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    return nearest_neighbours(
        _read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def _is_held_out(folds: int) -> Column:
    """Flag one fold as the holdout set, by CRC32 of the id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
