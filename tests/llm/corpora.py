"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "row_version",
    "key",
    "count",
    "size",
    "start",
    "order",
    "queue",
    "score",
    "evidence",
    "secrets",
    "fingerprint",
    "hashes",
    "sketch",
    "spans",
    "toxic",
    "weight",
    "host",
    "verdict",
    "segment",
    "col",
    "a.b",
    "c d",
)

EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\v\f\r "),
    (-4, "one"),
    (-5, "ONE"),
    (-6, "Ünï\u00a0cödé 😀 \x00 İSTANBUL \u2003 end"),
    (-7, "a row that comes twice with all of its few words"),
    (-7, "a row that comes twice with all of its few words"),
    (-8, "one id with two texts"),
    (-8, "and this is the other of them"),
    (None, "a row without any id"),
    (None, None),
    (2**63 - 1, "the largest id"),
    (-(2**63), "the smallest id"),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with `CONFLICTING_COLUMNS` added."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(rng: random.Random, words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "ru",
        "sta",
        "ven",
        "tho",
        "Gi",
        "pe",
        "zu",
        "or",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random edits, each of which deletes a word or replaces it with one or two random words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def generate_corpus_with_duplicates(
    seed: int, size: int = 60, words: int = 300
) -> list[Document]:
    """Generate unique texts, exact and near duplicates, and texts with duplicated substrings, with shuffled ids."""
    rng = random.Random(seed)
    texts = [generate_text(rng, words)]
    while len(texts) < size:
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randint(1, 3 * words)]
        texts.append(
            rng.choice(
                [
                    generate_text(rng, rng.randint(20, words)),
                    source,
                    mutate_text(rng, source, rng.randint(1, 6)),
                    f"{generate_text(rng, rng.randint(10, 60))}\n{passage}  {generate_text(rng, rng.randint(10, 60))}",
                ]
            )
        )
    return list(zip(rng.sample(range(10 * size), size), texts))
