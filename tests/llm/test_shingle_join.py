"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from skyframe.llm.shingle_join import similar_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def by_definition(rows, width=5, percent=75):
    sets = []
    for doc_id, text in rows:
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        sets.append((doc_id, shingles))
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        least[root(i)] = min([x for x in (least.get(root(i)), doc_id) if x is not None], default=None)
    return sorted(((doc_id, len(s), least[root(i)]) for i, (doc_id, s) in enumerate(sets)), key=repr)


def check(documents):
    expected = by_definition(documents.select("doc_id", "text").collect())
    assert sorted(map(tuple, similar_documents(documents).collect()), key=repr) == expected
    return expected


def test_documents_match_all_pairs(corpus):
    assert sum(row[0] != row[2] for row in check(corpus)) > 0


def test_chains_of_edits(spark):
    rng = random.Random(11)
    rows = []
    for family in range(12):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.choice([4, 20, 60, 150]))]
        for _ in range(12):
            if rng.random() < 0.8:
                words = words.copy()
                words[rng.randrange(len(words))] = f"W{rng.randrange(90)}"
            rows.append((len(rows) * 7 % 997, " ".join(words)))
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_awkward_rows(awkward, no_documents):
    check(awkward)
    assert similar_documents(no_documents).count() == 0
