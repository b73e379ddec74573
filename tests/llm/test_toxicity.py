"""Toxicity scores on labelled documents, and the model's probabilities against a plain Kneser-Ney model."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skyframe.llm import toxicity


def plain_ratio(classes, gram, discount=toxicity.DISCOUNT):
    """The log-likelihood ratio of ``gram`` (five symbols) from the grams of both classes, without arrays."""

    def mixed(counts, context, symbol, below):
        total = sum(counts[context].values())
        if not total:
            return below
        return (max(counts[context][symbol] - discount, 0) + discount * len(counts[context]) * below) / total

    shared, kinds = 1 / 32, set(classes[0]) | set(classes[1])
    levels = []
    for _ in range(4):  # how many different symbols precede each shorter gram
        counts = defaultdict(Counter)
        for longer in kinds:
            counts[longer[1:-1]][longer[-1]] += 1
        kinds = {g[1:] for g in kinds}
        levels.append(counts)
    for size, counts in enumerate(reversed(levels)):
        shared = mixed(counts, gram[4 - size : 4], gram[4], shared)
    own = []
    for grams in classes:
        counts = defaultdict(Counter)
        for g, n in grams.items():
            counts[g[:4]][g[4]] += n
        own.append(mixed(counts, gram[:4], gram[4], shared))
    return np.log(own[1] / own[0])


def test_ratios_follow_the_counts():
    rng = np.random.default_rng(2)
    classes = [Counter(tuple(g) for g in rng.integers(0, 4, (300, 5)).tolist()) for _ in range(2)]
    seen = sorted(set(classes[0]) | set(classes[1]))
    numbers = np.array([int(np.polyval(g, 32)) for g in seen])
    model = toxicity._fit_ratios(numbers, *[np.array([c[g] for g in seen]) for c in classes])
    table = model.table()
    for gram in [*seen[::25], (0, 1, 2, 3, 9), (9, 9, 9, 9, 1)]:
        assert abs(table[int(np.polyval(gram, 32))] - plain_ratio(classes, gram)) < 5e-3


def test_long_texts_are_measured_in_steps(monkeypatch):
    rng = np.random.default_rng(3)
    grams = np.unique(rng.integers(0, 32**5, 50_000))
    model = toxicity.ToxicityModel(grams, rng.normal(size=len(grams)).astype(np.float16), np.zeros(0, int), np.zeros(0, np.float16))
    texts = pa.array(["Ab, é" * 3000, None, "", "x", "une idée  de plus" * 50])
    whole = model.measure(texts)
    monkeypatch.setattr(toxicity, "_STEP", 777)
    assert all(np.allclose(a, b) for a, b in zip(whole, model.measure(texts)))


def test_planted_insults_are_found(spark, corpus, awkward):
    # Insults made up for the test, put into every fifth document.
    texts = corpus.filter("n_chars > 300").select("doc_id", "text").distinct()
    toxic = (F.col("doc_id") % 5 == 0).cast("int")
    insulted = F.when(toxic == 1, F.regexp_replace("text", "^(.{100}\\S*)", "$1 you grumblewort and zworkling")).otherwise(F.col("text"))
    rows = texts.select("doc_id", insulted.alias("text"), toxic.alias("toxic"))
    model = toxicity.train_toxicity_model(rows.filter("doc_id % 3 != 1"))
    scored = toxicity.score_toxicity(rows.filter("doc_id % 3 = 1"), model).join(rows, "doc_id").collect()
    by_class = [[r.score for r in scored if r.toxic == kind] for kind in (0, 1)]
    assert np.median(by_class[1]) > max(np.quantile(by_class[0], 0.95), 0.5)
    odd = toxicity.score_toxicity(awkward, model).collect()
    assert len(odd) == awkward.count() and all(0 <= r.score <= 1 for r in odd)
    untrained = toxicity.train_toxicity_model(rows.filter("false"))
    assert {r.score for r in toxicity.score_toxicity(awkward, untrained).collect()} == {0.5}
