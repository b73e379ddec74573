"""Repeated passages against a plain table of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from skyframe.llm.repeated_passages import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def by_definition(rows, width):
    texts = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    windows = Counter(tuple(w[i : i + width]) for _, w in texts for i in range(len(w) - width + 1))
    result = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - width + 1):
            if windows[tuple(words[i : i + width])] > 1:
                gone.update(range(i, i + width))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        result.append((doc_id, kept, len(words), len(gone)))
    return sorted(result, key=repr)


def check(documents, width):
    expected = by_definition(documents.select("doc_id", "text").collect(), width)
    assert sorted(map(tuple, remove_repeated_passages(documents, width).collect()), key=repr) == expected
    return expected


def test_documents_match_the_plain_table(corpus):
    assert sum(row[3] for row in check(corpus, 35)) > 0


@pytest.mark.parametrize("width", [1, 2, 5, 8])
def test_few_words_and_many_repeats(spark, width):
    rng = random.Random(width)
    rows = [(i, " ".join(rng.choice("abcd") for _ in range(rng.randrange(40)))) for i in range(60)]
    check(spark.createDataFrame(rows, "doc_id long, text string"), width)


def test_awkward_rows(awkward, no_documents):
    check(awkward, 4)
    assert remove_repeated_passages(no_documents).count() == 0
