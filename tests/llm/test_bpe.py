import hashlib
import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filmmart.llm import bpe, queries
from filmmart.llm.bpe import (
    BpeTokenizer,
    Encoder,
    decode_token_ids,
    encode_documents,
    get_tokenizer_path,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import read_parquet_rows, collect_tuples

TEXT_FRAGMENTS = [
    *"aA.,'s1 \n\té́ 　\x85Σİ語",
    "  ",
    "aaa",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def both(request):
    path = get_tokenizer_path(request.param)
    return BpeTokenizer(path), Tokenizer.from_file(path)


def round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    ids = Encoder(tokenizer).encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist()))
    assert actual == [round_trip(reference, text) for text in texts]


def test_chunk_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_KNOWN_CHUNKS", 50)
    encoder = Encoder(both[0])
    for text in (generate_text(seed, 80) for seed in (1, 2, 1, 3, 2)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            round_trip(both[1], text)[0]
        ]


def test_round_trip_handles_edge_case_rows(spark, both):
    tokenizer, reference = both
    encoded_df = encode_documents(
        create_documents_df(spark, make_edge_case_rows()), tokenizer
    )
    actual = collect_tuples(
        encoded_df.withColumn("text", decode_token_ids(spark, "ids", tokenizer))
    )
    expected = [
        (doc_id, *round_trip(reference, text)) for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))
    assert encode_documents(create_documents_df(spark, []), tokenizer).count() == 0


def test_decode_skips_null_and_unknown_ids(both):
    ids = pa.array([None, [], [None, -1, 500, 10**6]], pa.list_(pa.int32()))
    assert both[0].decode(ids).to_pylist() == ["", "", both[1].decode([500])]


def test_rejects_tokenizer_with_dropout(both, tmp_path):
    config = json.loads(both[1].to_str())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer(str(tmp_path / "random.json"))


def test_query_digests_match_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for row in read_parquet_rows(sample_dir, "documents"):
        ids, text = round_trip(reference, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), text.encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(collect_tuples(queries.bpe_round_trip(spark, sample_dir))) == sorted(
        expected
    )
