"""Small made-up documents with odd rows: null, empty, repeated, very long."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up words in sentences."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ke", "li", "mo", "nu", "ta"]) for _ in range(2 + n % 3))
                    for n in (draw.randrange(vocabulary) for _ in range(words)))


def documents(spark, texts, langs=None):
    """A documents table whose extra column has a name that clashes with common helpers."""
    rows = [(i, t, (langs or {}).get(i, "en"), "made-up", len(t or ""), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "A b c\x1fd", "x" * 50_000, "of " * 3_000,
             "Ünï çödé 文字 слово", "same text here", "same text here", "line\nline\n\nline"]

odd = pytest.mark.parametrize("texts", [[], ODD_TEXTS], ids=["empty table", "odd rows"])
