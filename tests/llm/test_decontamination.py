"""Benchmark passages planted in other text are found, also with replaced words."""

from __future__ import annotations

import random

import pytest

from skyframe.llm.decontamination import STRETCH_WORDS, _stretches, benchmark_overlaps, drop_contaminated

SCHEMA = "doc_id long, text string"


def prose(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(count)]


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(3)
    items = [prose(rng, 30) for _ in range(8)] + [prose(rng, 9)]
    rows = [(100 + i, " ".join(prose(rng, 200))) for i in range(20)]
    found = set()
    for i, item in enumerate(items):
        changed = item.copy()
        if len(item) > 20:
            changed[7] = changed[19] = "replaced"
        rows.append((i, " ".join(prose(rng, 50) + changed + prose(rng, 50)).upper()))
        found.add((i, i))
    rows.append((50, " ".join(items[0][12:] + prose(rng, 30))))  # only the end of an item
    rows.append((51, ", ".join(prose(rng, 30) + items[1][:18])))  # only its beginning
    found |= {(50, 0), (51, 1)}
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, ""), (92, "too short"), (None, "x")]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(benchmark, "item_id long, text string"), found


def test_planted_passages_are_found(planted):
    documents, benchmark, expected = planted
    found = benchmark_overlaps(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    places = {r.doc_id: r.start_word for r in found}
    assert places[0] == 50 and places[50] == -12 and places[51] == 30


def test_short_items_bear_replaced_words(spark):
    rng = random.Random(5)
    cases = [(8, [0]), (9, [4]), (11, [5]), (14, [4, 9]), (15, [3, 7, 11]), (7, []), (2, []), (1, [])]
    cases += [(7, [3]), (8, [2, 5]), (3, [0])]  # too much is replaced in these
    items = [prose(rng, length) for length, _ in cases]
    rows = []
    for i, (item, (_, places)) in enumerate(zip(items, cases)):
        changed = ["replaced" if at in places else word for at, word in enumerate(item)]
        rows.append((i, " ".join(prose(rng, 40) + changed + (prose(rng, 40) if i % 2 else []))))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(i, i, 40) for i in range(8)}


def test_blocks_of_the_benchmark_find_the_same(planted):
    documents, benchmark, _ = planted
    whole, parts = (benchmark_overlaps(documents, benchmark, block_bytes=b) for b in (1 << 20, 500))
    assert sorted(whole.collect()) == sorted(parts.collect())


def test_clean_documents_stay(planted):
    documents, benchmark, expected = planted
    kept = {r.doc_id for r in drop_contaminated(documents, benchmark).collect()}
    assert kept == {r.doc_id for r in documents.collect()} - {doc_id for doc_id, _ in expected}


def test_awkward_rows(awkward, no_documents):
    benchmark = awkward.selectExpr("doc_id as item_id", "text")
    assert benchmark_overlaps(no_documents, benchmark).count() == 0
    assert benchmark_overlaps(awkward, benchmark.filter("false")).count() == 0
    short = benchmark.filter("item_id = 9")
    assert {r.doc_id for r in benchmark_overlaps(awkward, short).collect()} == {9}
    assert drop_contaminated(awkward, short).count() == awkward.count() - 1


def test_items_are_found_anywhere_in_a_long_text(spark):
    rng = random.Random(11)
    item = prose(rng, 40)
    filler = prose(rng, 7 * STRETCH_WORDS)
    places = [0, STRETCH_WORDS - 41, STRETCH_WORDS - 20, STRETCH_WORDS - 1, STRETCH_WORDS, 3 * STRETCH_WORDS + 500, len(filler)]
    rows = [(i, " ".join(filler[:at] + item + filler[at:])) for i, at in enumerate(places)]
    found = benchmark_overlaps(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.start_word, r.score) for r in found.collect()} == {(i, at, 40) for i, at in enumerate(places)}


def test_no_row_holds_a_whole_long_text(spark):
    text = "Some words, " * (5 * STRETCH_WORDS)
    rows = _stretches(spark.createDataFrame([(1, text), (2, None), (3, "?!")], SCHEMA), STRETCH_WORDS, 30).orderBy("_from").collect()
    assert [r._from for r in rows] == [i * STRETCH_WORDS for i in range(10)]
    assert {len(r._words) for r in rows} == {STRETCH_WORDS + 30, STRETCH_WORDS}


def test_hits_in_a_long_text_do_not_carry_it(spark):
    """A phrase of the items occurs throughout the text; hits that each held all of its words would not fit into memory."""
    rng = random.Random(12)
    text = " ".join("as well as the " + word for word in prose(rng, 30_000))
    benchmark = [(i, "as well as the " + " ".join(prose(rng, 8))) for i in range(3)]
    found = benchmark_overlaps(spark.createDataFrame([(1, text)], SCHEMA), spark.createDataFrame(benchmark, "item_id long, text string"))
    assert found.count() == 0


def test_texts_stay_in_place_when_leaks_are_dropped(planted):
    documents, benchmark, expected = planted
    kept = drop_contaminated(documents, benchmark)
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in documents.collect()} - {doc for doc, _ in expected}
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
