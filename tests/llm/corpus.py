"""Small synthetic test corpora, generated from random syllables."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

_SYLLABLES = "an ber ch ción de é en ing ko lich mü on ra ß th ul ve yo zu 語".split()
# Internal and output column names of the operators, which input columns may collide with.
CONFLICTING_COLUMNS = [
    "key",
    "count",
    "score",
    "kept",
    "spans",
    "bucket",
    "length",
    "root",
    "_salt",
    "ids",
]


def generate_words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for new_word in generate_words(("edit", seed), num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and long texts, exact duplicates and duplicate IDs.

    Regular test rows use IDs below 1000.
    """
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c "),
        (1003, "One"),
        (1004, "oNE"),
        (1005, "É é x \0 \x1c ΑΣ İ é 's <|endoftext|>!"),
        (1006, generate_text("long", 30_000)),
        (1007, "a" * 3000),
        (1008, "again " * 700),
        (1009, generate_text("twice", 70)),
        (1009, generate_text("twice", 70)),
        (1010, generate_text("same id", 60)),
        (1010, generate_text("other text", 60)),
        (None, generate_text("no id", 60)),
        (None, generate_text("twice", 70)),
        (None, None),
        (-(2**63), generate_text("least", 8)),
        (2**63 - 1, generate_text("least", 8)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]
