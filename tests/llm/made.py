"""Made-up documents for the tests: invented words, odd rows and planted cases."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    """Text of invented words."""
    return " ".join("".join(rng.choice("bdklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


def table(spark, texts, first: int = 0):
    """A documents table over ``texts``; n_chars is null where the text is."""
    rows = [(first + i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "a", "Ä ö", "one two three four", " ", "x" * 50_000, "😀 smile 😀"]
