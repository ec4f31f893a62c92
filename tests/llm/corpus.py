"""Synthetic documents for testing the corpus operators."""

import random

from pyspark.sql import DataFrame

from shelfsignal.llm.tables import SCHEMAS
from shelfsignal.session import create_small_df

SYLLABLES = "ka lo mi ren tu sa vé dor nü pli".split()


def make_text(n_words: int, seed: int) -> str:
    """Generate random pseudo-words mixed with English stop words, twelve words per line."""
    rng = random.Random(seed)

    def make_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return "".join(
        make_word() + (" " if i % 12 else "\n") for i in range(1, n_words + 1)
    ).strip()


def make_documents(spark, texts, source: str = "web") -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, SCHEMAS["documents"])


# Covers nulls in every column, blank and very long texts, a duplicate row, a duplicate ID and extreme int64 IDs.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\x0b\x0c", "en", "blank", 6),
    (4, "one", "xx", "a", 3),
    (5, make_text(80, 1), "en", "a", None),
    (5, make_text(80, 1), "en", "a", None),
    (5, make_text(70, 2), "en", "b", 1),
    (None, make_text(90, 3), "en", "b", 1),
    (-(2**63), make_text(60, 4), None, "\U0001f600", 1),
    (2**63 - 2, make_text(60, 4), "en", "～", 1),
    (7, "A b \0 \U0001f600 İß 漢字かな\r\nx\r\nx\r\n" * 9, "en", None, 1),
    (8, make_text(40_000, 5), "en", "b", 1),
    (9, "z" * 30_000, "en", "a", 1),
]
