"""Small document tables that the tests build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", sources=("a",), slices=3):
    """A documents table over ``texts``, ids counted from 0, in several input slices."""
    rows = [(i, t, lang, sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(slices) if rows else spark.createDataFrame([], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented text of random syllables, made up for the tests."""
    rng = random.Random(seed)
    base = random.Random(7)
    parts = ["lo", "mi", "ra", "ten", "vos", "ki", "dur", "sa", "ne", "pol"]
    lexicon = ["".join(base.choice(parts) for _ in range(base.randint(1, 4))) for _ in range(vocabulary)]
    return " ".join(rng.choice(lexicon) for _ in range(words))


ODD_TEXTS = [None, "", " ", "\n\t", "one", "One", "one two", "é", "é", "x" * 50_000, "a b " * 20_000, "same text here", "same text here", "😀 emoji   line"]
