"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Texts are split into chunks before spaces, commas and full stops, and each task caches the ids of
distinct chunks. The file's normaliser and pre-tokeniser split each chunk into words. This module
applies the merges, vectorised over thousands of words, in rounds over one flat array of symbols.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from filmmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    binary_to_numpy,
    binary_search,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    list_to_numpy,
)
from filmmart.llm.runtime import (
    Batches,
    Columns,
    select_id_and_text,
    coalesce_batches,
    map_batches,
    prepare_workers,
    spread,
)

BLOCK_BYTES = 4 * 2**20
# Per-task cache limit. On overflow, all but the earliest chunks (the common ones) are evicted.
MOST_KNOWN_CHUNKS = 600_000
_CHUNKS_PER_ARRAY = 16_384

# Words are represented with one character per byte. These markers are outside that alphabet.
_WORD_MARK = "\0"
_CHUNK_MARK = "\1"
_FIRST_SPECIAL = 512
# Visible Latin-1 bytes map to themselves; all other bytes map to code points starting at 256.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_CHARS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype(np.int32)
# Latin, Greek and Cyrillic, whose letters don't combine with each other under normalisation.
_ALPHABETS = "".join(map(chr, range(0x530)))
# Sentinel values for the flat arrays, distinct from all token ids and merge ranks.
_GONE = -1
_STALE = -2
_NO_MERGE = 2**30
_WORD_START = 2**30 + 1
# The final UTF-8 byte of every whitespace character. Text is never split after one of these.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF],
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class MergeTable:
    """BPE merge rules, stored as sorted pair keys, their ranks and the merged token id per rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left, right, merged = np.array(merge_ids, np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self._keys = (left << 32 | right)[order]
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Apply the merges to a flat array of words, each preceded by a ``_GONE`` sentinel.

        Each round merges all occurrences of every word's lowest-ranked pair. Words with no
        mergeable pair are skipped in later rounds. Symbols consumed by a merge become ``_GONE``.
        """
        symbols, positions = symbols.copy(), np.arange(len(symbols))
        ranks = np.where(symbols == _GONE, _WORD_START, _STALE).astype(np.int32)
        while len(positions):
            stale = np.flatnonzero(ranks == _STALE)
            left = symbols[positions[stale]]
            right = symbols[positions.take(stale + 1, mode="wrap")]
            ranks[stale] = self._ranks[
                binary_search(self._keys, left.astype(np.int64) << 32 | right)
            ]

            word_starts = np.flatnonzero(ranks == _WORD_START)
            min_ranks = np.minimum.reduceat(ranks, word_starts)
            min_ranks[min_ranks >= _NO_MERGE] = _GONE
            target_ranks = np.repeat(min_ranks, np.diff(word_starts, append=len(ranks)))
            pairs = _drop_overlapping_pairs(np.flatnonzero(ranks == target_ranks))
            symbols[positions[pairs]] = self._merged[ranks[pairs]]
            symbols[positions[pairs + 1]] = _GONE

            ranks[pairs] = _STALE
            ranks[pairs[ranks[pairs - 1] != _WORD_START] - 1] = _STALE
            target_ranks[pairs + 1] = _GONE
            active = np.flatnonzero(target_ranks != _GONE)
            positions = positions[active]
            ranks = ranks[active]
        return symbols


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in ``aaaa``), leftmost first."""
    if not (np.diff(pairs) == 1).any():
        return pairs
    return pairs[
        concat_ranges(0, np.diff(run_offsets(pairs - np.arange(len(pairs))))) % 2 == 0
    ]


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    An instance is about the size of its JSON file. Special-token strings in the input are encoded
    as those tokens. No extra tokens are added, and truncation and padding settings are ignored.
    """

    def __init__(self, path: str) -> None:
        hf_tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
        config = json.loads(hf_tokenizer.to_str())
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        self._merges = MergeTable(vocabulary, config["model"]["merges"])
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self._decoder = hf_tokenizer.decoder

        special_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._marks = {
            t["content"]: chr(_FIRST_SPECIAL + n) for n, t in enumerate(special_tokens)
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._marks)) or '(?!)'})"
        )
        # Maps each character to its token id inside a word (row 0) and at the end of one (row 1).
        self._symbols = np.full(
            (2, _FIRST_SPECIAL + len(special_tokens)), _GONE, np.int32
        )
        for char in ByteLevel.alphabet():
            self._symbols[:, ord(char)] = (
                vocabulary[char],
                vocabulary[char + (word_suffix or "")],
            )
        self._symbols[:, _FIRST_SPECIAL:] = [token["id"] for token in special_tokens]
        max_id = max(hf_tokenizer.get_vocab().values())
        self._tokens = pa.array(
            [hf_tokenizer.id_to_token(id_) for id_ in range(max_id + 1)]
        )

        letters = (
            c for c in _ALPHABETS if c.isalpha() and self._leaves_whole(f"{c}a{c}{c}")
        )
        self._keeps_space = self._leaves_whole(" a")
        space_pattern = " ?" if self._keeps_space or self._words(" a") == ["a"] else ""
        self._plain_word = f"^{space_pattern}[{''.join(letters)}]+$"
        probe_chunks = ("a", ",", " b", ".", " c")
        if self._words("".join(probe_chunks)) != [
            word for c in probe_chunks for word in self._words(c)
        ]:
            raise ValueError(
                "can't use a tokenizer whose words run across spaces or punctuation"
            )

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids. Plain words, the common case, skip the pre-tokeniser."""
        is_plain = pc.match_substring_regex(
            chunks.view(pa.large_string()), self._plain_word
        )
        plain_chunks = chunks.filter(is_plain)
        other_chunks = chunks.filter(pc.invert(is_plain))
        chars = np.append(self._spell_plain(plain_chunks), self._spell(other_chunks))
        is_word_end = np.append(chars[1:] <= ord(_CHUNK_MARK), True)
        symbols = self._merges.apply(self._symbols[is_word_end.view(np.uint8), chars])
        token_positions = np.flatnonzero(symbols != _GONE)
        chunk_offsets = np.append(np.flatnonzero(chars == ord(_CHUNK_MARK)), len(chars))
        ids = to_list_array(
            symbols[token_positions], np.searchsorted(token_positions, chunk_offsets)
        )
        return ids.take(np.argsort(pc.array_sort_indices(is_plain, order="descending")))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list, treating null lists as empty and skipping null or unknown ids."""
        values, offsets = list_to_numpy(ids)
        in_vocabulary = (values >= 0) & (values < len(self._tokens))
        tokens = self._tokens.take(values[in_vocabulary].astype(np.int32))
        in_vocabulary[in_vocabulary] = tokens.is_valid().to_numpy(zero_copy_only=False)
        tokens = to_list_array(
            tokens.drop_null(), lengths_to_offsets(in_vocabulary)[offsets]
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        byte_level_texts = pc.binary_join(tokens, "").to_pylist()
        return pa.array(
            [self._decoder.decode([text]) for text in byte_level_texts], pa.string()
        )

    def _spell_plain(self, chunks: pa.Array) -> np.ndarray:
        data, offsets = binary_to_numpy(chunks)
        chars = np.insert(_BYTE_CHARS[data], offsets[:-1], ord(_CHUNK_MARK))
        return chars if self._keeps_space else chars[chars != _BYTE_CHARS[ord(" ")]]

    def _spell(self, chunks: pa.Array) -> np.ndarray:
        words_per_chunk = (
            self._words(chunk.decode(errors="replace")) for chunk in chunks.to_pylist()
        )
        byte_level_text = "".join(
            [_CHUNK_MARK + _WORD_MARK.join(words) for words in words_per_chunk]
        )
        return np.frombuffer(byte_level_text.encode("utf-32-le"), np.int32)

    def _leaves_whole(self, text: str) -> bool:
        """Return whether ``text`` is a single word that the normaliser leaves unchanged."""
        return self._words(text) == [
            "".join(chr(_BYTE_CHARS[byte]) for byte in text.encode())
        ]

    def _words(self, chunk: str) -> list[str]:
        if chunk in self._marks:
            return [self._marks[chunk]]
        if self._special.search(chunk):
            return [
                word
                for part in self._special.split(chunk)
                for word in self._words(part)
            ]
        if self._normalizer is not None:
            chunk = self._normalizer.normalize_str(chunk)
        return [word for word, _ in self._splitter.pre_tokenize_str(chunk)]


def _validate_tokenizer_config(config: dict) -> None:
    """Raise ``ValueError`` for options that would make our output differ from ``tokenizers``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        "dropout": model.get("dropout"),
        "a prefix on continuing subwords": model.get("continuing_subword_prefix"),
        "whole words that bypass the merges": model.get("ignore_merges"),
        "no byte-level alphabet": last_step["type"] != "ByteLevel",
        "an added leading space": last_step.get("add_prefix_space"),
        "another decoder": (config["decoder"] or {}).get("type", "ByteLevel")
        != "ByteLevel",
        "added tokens that depend on their surroundings": any(
            t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            or re.search("[ .,]", t["content"])
            for t in config["added_tokens"]
        ),
    }
    if unsupported := [feature for feature, is_present in checks.items() if is_present]:
        raise ValueError(f"can't use a tokenizer with {' and '.join(unsupported)}")


class Encoder:
    """Per-task text encoder that caches token ids by chunk."""

    def __init__(self, tokenizer: BpeTokenizer) -> None:
        self._tokenizer = tokenizer
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def blocks(self, batches: Batches) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield ``doc_id`` and the token ids of ``text`` for each block of coalesced batches."""
        for block in coalesce_batches(batches, BLOCK_BYTES):
            yield block["doc_id"], self.encode(block["text"])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = binary_to_numpy(texts)
        is_boundary = np.append(data == ord(" "), True)
        spaces = np.flatnonzero(is_boundary[:-1])
        is_boundary[spaces[_IS_WHITESPACE_END_BYTE[data[spaces - 1]]]] = False
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation[data[punctuation - 1] - np.uint8(ord("a")) < 26]] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, offsets = list_to_numpy(
            self._look_up(to_binary_array(data, chunk_offsets))
        )
        return to_list_array(ids, offsets[np.searchsorted(chunk_offsets, text_offsets)])

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        num_cached = len(self._chunks)
        if num_cached > MOST_KNOWN_CHUNKS:
            num_cached = MOST_KNOWN_CHUNKS // 2
        dict_array = pa.concat_arrays(
            [self._chunks[:num_cached], chunks]
        ).dictionary_encode()
        self._chunks, id_arrays = dict_array.dictionary, [self._ids[:num_cached]]
        for start in range(num_cached, len(self._chunks), _CHUNKS_PER_ARRAY):
            id_arrays.append(
                self._tokenizer.encode_chunks(self._chunks[start:][:_CHUNKS_PER_ARRAY])
            )
        self._ids = pa.concat_arrays(id_arrays)
        return self._ids.take(dict_array.indices[num_cached:])


def encode_documents(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full ``text`` for each row of ``docs_df``.

    Null or empty text yields an empty list. Rows with a null or duplicate ``doc_id`` are encoded
    like any other, and extra columns are ignored.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Batches) -> Iterator[Columns]:
        return Encoder(broadcast_tokenizer.value).blocks(batches)

    return map_batches(
        spread(select_id_and_text(docs_df), "doc_id"),
        encode,
        "doc_id long, ids array<int>",
    )


def decode_token_ids(
    spark: SparkSession, ids: Column | str, tokenizer: BpeTokenizer
) -> Column:
    """Decode a column of token ids to text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces.
    """
    prepare_workers(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(batch)

    return decode(ids)
