"""The keyed order is a permutation, and the shards give back every id."""

from __future__ import annotations

import os
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
import pytest

from skyframe.llm.training_order import shuffled_slots, write_training_order, written_sequences
from skyframe.session import work_dir


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 1000, 4097])
def test_every_slot_once(count):
    slots = shuffled_slots(np.arange(count), count, key=9)
    assert sorted(slots) == list(range(count))
    if count > 60:
        assert (slots != shuffled_slots(np.arange(count), count, key=10)).mean() > 0.9


def check(spark, documents, tokenizers_dir):
    from tokenizers import Tokenizer

    path, target = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), work_dir(spark, "test_order")
    stored = work_dir(spark, "test_order_texts")
    documents.write.parquet(stored)
    n = write_training_order(spark.read.parquet(stored), path, 50256, target, size=32, shard_sequences=10)
    rows = written_sequences(spark, target, size=32, shard_sequences=10).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(n))
    for row in rows[:: max(1, n // 20)]:  # a sequence can be read by its place alone
        with open(unquote(urlparse(row.path).path), "rb") as file:
            file.seek(row.first_byte)
            assert file.read(len(row.ids)) == row.ids
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = Counter(i for r in documents.collect() for i in tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    found = Counter(i for r in rows for i in np.frombuffer(r.ids, "<u2").tolist())
    expected.pop(50256, 0), found.pop(50256, 0)
    assert found == expected and all(len(r.ids) == 64 for r in rows)
    return n


def test_all_ids_are_written(spark, corpus, awkward, tokenizers_dir):
    assert check(spark, corpus, tokenizers_dir) > 100
    check(spark, awkward, tokenizers_dir)


def test_no_documents(spark, no_documents, tokenizers_dir):
    assert check(spark, no_documents, tokenizers_dir) == 0
