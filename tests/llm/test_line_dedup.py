"""Frequent lines against a plain count over all documents."""

from __future__ import annotations

from collections import defaultdict

from skyframe.llm.line_dedup import drop_frequent_lines

SPACE = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def by_definition(rows, least):
    documents = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            documents[key_of(line)].add(doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key_of(line) or len(documents[key_of(line)]) < least]
        result.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result, key=repr)


def check(documents, least):
    cleaned = drop_frequent_lines(documents, least).select("doc_id", "text", "n_lines", "n_dropped")
    expected = by_definition(documents.select("doc_id", "text").collect(), least)
    assert sorted(map(tuple, cleaned.collect()), key=repr) == expected
    return expected


def test_documents_match_the_plain_count(corpus):
    assert sum(row[3] for row in check(corpus, 10)) > 0


def test_awkward_rows(awkward, no_documents):
    check(awkward, 2)
    check(awkward, 1)
    assert drop_frequent_lines(no_documents).count() == 0


def test_other_columns_stay(awkward):
    cleaned = drop_frequent_lines(awkward)
    assert set(cleaned.columns) == {*awkward.columns, "n_dropped"}
    same = [c for c in awkward.columns if c not in ("text", "n_lines")]
    assert cleaned.select(same).exceptAll(awkward.select(same)).count() == 0


def test_repeats_within_one_document_count_once(spark):
    rows = [(1, "menu\nmenu\nmenu"), (2, "MENU \nbody")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.text for r in drop_frequent_lines(documents, 3).collect()} == {r[1] for r in rows}
    assert {r.text for r in drop_frequent_lines(documents, 2).collect()} == {"", "body"}


def test_copies_can_be_spared(spark):
    rows = [(i, "menu\nbody") for i in range(5)] + [(5, "menu\nother"), (6, "Menu"), (None, "menu\nbody")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.text for r in drop_frequent_lines(documents, 3).collect()} == {"", "other"}
    spared = drop_frequent_lines(documents, 3, spare_copies=True).collect()
    assert {(r.text, r.n_dropped) for r in spared} == {("body", 1), ("other", 1), ("Menu", 0)}
    assert len(spared) == len(rows)
