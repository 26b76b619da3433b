"""Small invented texts that the tests of this folder share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["an", "der", "Tion", "ée", "ß", "日本", "x1", "the", "of"]


def prose(rng: random.Random, n_words: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)]
    return "".join(w + rng.choice([" ", " ", " ", ", ", ".\n", "\t", "  "]) for w in words)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, tied and very long texts."""
    rng = random.Random(5)
    long = prose(rng, 30_000)
    return [None, "", " \n\t ", "one", "one", "a b c", "é", "\x0b\x1c x", "=" * 3000, long, long, *(prose(rng, n) for n in (1, 9, 10, 11, 60, 200))]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A documents table with columns whose names clash with those that operators add."""
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string, decoded string")
