"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "É é \U0001f600\x00x",
    "x" * 3_000,
    "?! ...",
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "row",
    "spans",
    "cut",
    "found",
    "number",
    "size",
    "stratum",
    "a.b",
)


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None, pattern: str = NON_SPACE_PATTERN) -> list[str]:
    return re.findall(pattern, text or "")


def generate_words(rng: random.Random, length: int) -> list[str]:
    syllables = ["ka", "lo", "mé", "Nu", "ri", "ß", "to", "vy", "字", "quor"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def apply_random_edits(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy with random word insertions, substitutions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return edited


def generate_corpus_with_duplicates(
    seed: int, size: int = 120
) -> list[tuple[int, str | None]]:
    """Generate unique, duplicate, near-duplicate, repetitive and edge-case documents.

    Some documents share a passage. IDs are random and include extreme 64-bit values.
    """
    rng = random.Random(seed)
    shared_passage, word_lists = generate_words(rng, 45), [generate_words(rng, 80)]
    while len(word_lists) < size:
        candidates = [
            generate_words(rng, rng.randint(1, 120)),
            apply_random_edits(rng, rng.choice(word_lists), rng.randint(0, 4)),
            generate_words(rng, rng.randint(0, 30))
            + shared_passage
            + generate_words(rng, rng.randint(0, 30)),
            generate_words(rng, rng.randint(1, 5)) * rng.randint(5, 40),
        ]
        word_lists += rng.choices(candidates, [2, 5, 3, 1])
    texts = [
        rng.choice([" ", " ", " ", "\n", "  "]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    ids = [-(2**63), 2**63 - 2, *rng.sample(range(-1_000, 10**6), len(texts) - 2)]
    return list(zip(ids, texts, strict=True))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, adding ``CONFLICTING_COLUMNS`` by default."""
    docs_df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
        3
    )
    return docs_df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        ),
    )


def preserves_extra_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
