"""Text collections for the operators: generated prose and a table of awkward rows."""

from __future__ import annotations

import os
import random

import pytest

#: Names that the operators might use themselves.
CLASHING = ("n_words", "_words", "_row", "_id", "bucket", "node", "queue", "size", "shard", "slot", "score", "n_lines")


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark, data_root):
    """The smallest documents table."""
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def awkward(spark):
    """Nulls in every column, blank and long texts, repeated rows and ids, clashing column names."""
    rng = random.Random(7)
    words = ["Über", "the", "cat's", "naïve", "12", "日本", "<b>", "of", "and", "x" * 300, "é", " "]
    long_text = " ".join(rng.choice(words) for _ in range(30_000))
    texts = [None, "", " \t\n", "one", "A b C d", "a B c D", long_text, "\n\nx\n \nX", "!!! ??? 1234", "The cat. " * 40]
    rows = [(i, text, "en" if i % 2 else None, None if i % 3 else "web") for i, text in enumerate(texts)]
    rows += [rows[4], rows[4], (5, "another text with this id", "fr", "web"), (None, "no id at all", "en", "web"), (None, None, None, None)]
    wide = [(*row, *[None if n % 2 else n for n in range(len(CLASHING))]) for row in rows]
    extra = "".join(f", `{name}` int" for name in CLASHING)
    return spark.createDataFrame(wide, "doc_id long, text string, lang string, source string" + extra)


@pytest.fixture(scope="session")
def no_documents(awkward):
    return awkward.filter("false")
