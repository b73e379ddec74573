"""Source divergence against a plain count of all terms, in exact arithmetic."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import numpy as np

from skyframe.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, min_documents, top):
    documents, counts = defaultdict(Counter), defaultdict(dict)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or ""].setdefault(source or "", Counter()).update(terms)
    result = set()
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(differ(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-differ(p[t], whole[t]), t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return result


def test_same_as_plain_counts(spark, corpus, awkward):
    for table, least in ((corpus, 10), (awkward, 2), (awkward, 100), (awkward.filter("false"), 1)):
        rows = [tuple(r) for r in table.select("text", "lang", "source").collect()]
        got = [tuple(r) for r in divergence.source_divergence(table, least, 5).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows, least, 5)


def test_joint_counts_cover_every_pair():
    counts = np.random.default_rng(4).poisson(2, (300, 4)) ** 3
    cells, times = divergence._joint_counts(counts)
    expected = Counter((a, x[a], b, x[b]) for x in counts.tolist() for a in range(4) for b in range(a + 1, 4))
    assert dict(zip(map(tuple, cells.tolist()), times.tolist())) == expected
