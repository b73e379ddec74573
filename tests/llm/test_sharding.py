"""Slots, shards and map versions."""

from __future__ import annotations

from collections import defaultdict

from skyframe.llm.sharding import first_map, load_map, rebalance, save_map, shard_documents
from skyframe.session import work_dir


def by_shard(placed):
    shards = defaultdict(list)
    for row in placed.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return shards


def test_every_document_has_a_place(spark, corpus):
    placed = shard_documents(corpus, 4, work_dir(spark, "test_slots"))
    shards = by_shard(placed)
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    assert len(sizes) == 4 and max(sizes) <= 1.1 * min(sizes)
    assert sorted(r.doc_id for rows in shards.values() for r in rows) == sorted(r.doc_id for r in corpus.select("doc_id").collect())


def test_awkward_rows(spark, awkward, no_documents):
    shards = by_shard(shard_documents(awkward, 3, work_dir(spark, "test_slots")))
    expected = sorted(len((r.text or "").encode()) + 8 for r in awkward.collect())
    assert sorted(r.size for rows in shards.values() for r in rows) == expected
    assert shard_documents(no_documents, 3, work_dir(spark, "test_slots")).count() == 0


def test_rebalancing_moves_few_slots():
    sizes = [100 + i % 37 for i in range(1000)]
    before = first_map(sizes, 8)
    after = rebalance(before, sizes, 9)
    moved = [s for s in range(1000) if before.shards[s] != after.shards[s]]
    loads = [sum(size for size, shard in zip(sizes, after.shards) if shard == n) for n in range(9)]
    assert max(loads) <= 1.02 * sum(sizes) / 9 + 137
    assert len(moved) <= 1000 / 9 * 1.1 and {after.shards[s] for s in moved} == {8}
    fewer = rebalance(after, sizes, 7)
    assert set(fewer.shards) == set(range(7)) and fewer.version == 3


def test_versions_are_kept(spark):
    path = work_dir(spark, "test_slots")
    first = first_map([5, 4, 3, 2, 1], 2)
    second = rebalance(first, [5, 4, 3, 2, 1], 3)
    save_map(spark, first, path)
    save_map(spark, second, path)
    assert load_map(spark, path) == second and load_map(spark, path, 1) == first
