"""Small made-up documents for the corpus operators, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, n_bytes int, bands string"


def sentence(seed: int, words: int, language: str = "en") -> str:
    """Made-up text; each language has syllables of its own."""
    syllables = {"en": ["the", "ing", "er", "th", "ou"], "fr": ["eau", "é", "oi", "que", "ment"]}[language]
    rng = random.Random(f"{seed}{language}")
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))


def odd_documents(spark):
    """A null and an empty text, a null id, a repeated row, equal texts, a long word, and columns named like results."""
    long = sentence(1, 300)
    texts = [
        (1, long), (2, None), (3, ""), (4, long), (5, sentence(2, 80, "fr")), (5, sentence(2, 80, "fr")),
        (6, "x" * 5000), (7, " \n\t  é 日本 \x00 "), (None, sentence(3, 60)), (8, sentence(3, 60)[:200]), (9, "42 !!"),
    ]
    return spark.createDataFrame([(i, t, "en", 7, "kept") for i, t in texts], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
