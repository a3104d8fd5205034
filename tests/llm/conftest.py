"""Small document tables with odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that an input may bring along and that operators use as names of their own.
CLASHING = ("kept", "shard", "size", "label", "key", "score", "spans", "_words", "group", "block", "license")


def prose(seed: int, words: int) -> str:
    """Words that no other seed shares, in sentences."""
    pick = random.Random(seed)
    made = ["".join(pick.choice("bdfglmnprstv") + pick.choice("aeiou") for _ in range(pick.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(made))


ODD_TEXTS = (None, "", "   \n\t ", "!!! ??? 123", "word", "two words", "a b c d e", "\x00   é", "x" * 5000, prose(1, 30000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, a repeated row, a repeated id and NULLs, with clashing column names."""
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(100, prose(2, 60), "en", "s", 1)] * 2 + [(100, prose(3, 60), None, None, None), (None, prose(4, 60), "en", None, 1)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name in CLASHING:
        df = df.selectExpr("*", f"'taken' AS {name}")
    return df


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
