"""Quality counts against plain Python over the whole texts."""

from __future__ import annotations

import re
from collections import Counter

from skyframe.llm.quality_rules import Rule, judge_quality

WORD = re.compile("[^\x20\x09-\x0d]+")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def by_definition(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = set()
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        if windows[window] > 1:
            covered |= {i, i + 1, i + 2}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def check(documents):
    texts = documents.select("text")
    expected = sorted(by_definition(r.text) for r in texts.collect())
    assert sorted(map(tuple, judge_quality(texts).select(*COUNTS).collect())) == expected


def test_counts_match_plain_python(corpus):
    check(corpus)


def test_awkward_rows(awkward, no_documents):
    check(awkward)
    judged = judge_quality(awkward)
    assert {"_words", "_row", "bucket", "text"} <= set(judged.columns)
    assert judged.select("_words", "_row").exceptAll(awkward.select("_words", "_row")).count() == 0
    assert judge_quality(no_documents).count() == 0


def test_rules_decide(spark):
    good = " ".join(f"the word{i} of" for i in range(40))
    rows = [("good", good), ("loud", good.upper()), ("signs", good.replace("word", "#|$ ")), ("short", "the end")]
    documents = spark.createDataFrame(rows, "name string, text string")
    judged = {r.name: r for r in judge_quality(documents).collect()}
    assert [name for name, row in judged.items() if row.kept] == ["good"]
    assert judged["loud"].failed_rules == ["capitals"] and "symbols" in judged["signs"].failed_rules
    strict = judge_quality(documents, (Rule("length", "words", 1000),)).filter("kept")
    assert strict.count() == 0
