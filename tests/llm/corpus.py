"""Builders for small test corpora. All words, texts and labels are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
TOXIC_WORDS = ("grumblesnort", "blatherskite", "dunderhead")

_SYLLABLES = [
    consonant + vowel for consonant in "cfhjklmnprstvz" for vowel in "aeiouéö"
]
_STOP_WORDS = ("the", "of", "and", "to", "in", "is")


def words(seed: int, num_words: int) -> list[str]:
    """Generate prose-like words, about a third of which are stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    return [
        rng.choice(_STOP_WORDS) if rng.random() < 0.35 else generate_word()
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 60) -> str:
    return " ".join(words(seed, num_words))


def generate_toxic_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = words(seed, num_words)
    for _ in range(3):
        tokens.insert(rng.randrange(num_words), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def edited(tokens: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``tokens`` with random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(tokens)
    for i in range(num_edits):
        position = rng.randrange(len(result))
        edit_type = rng.randrange(3)
        result[position : position + (edit_type > 0)] = [f"new{seed}x{i}"] * (
            edit_type < 2
        )
    return result


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def collect_column_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    table = df.select(id_column, df[column].alias("value")).toArrow()
    return table.sort_by(id_column)["value"].to_pylist()
