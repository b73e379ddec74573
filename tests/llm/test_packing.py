"""Packed sequences: every id in one place, full sequences and an even mixture."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from skyframe.llm.packing import Schedule, pack_documents


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "word_bpe_49k.json")


def ids_by_text(documents, path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]) for r in documents.collect()]


def check(documents, path, **options):
    size = options.get("size", 2048)
    pieces = pack_documents(documents, path, 1, **options).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece.ids, "<u4")
        assert len(ids) == piece.length > 0
        sequences[piece.sequence_id].append((piece.offset, len(ids)))
        texts[piece.doc_id, piece.doc_tokens].append((piece.start, ids.tolist()))
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == size or number == len(sequences) - 1 and at < size
    return texts, pieces


def test_documents_come_back(corpus, path):
    texts, _ = check(corpus, path)
    rebuilt = sorted((doc_id, [i for _, ids in sorted(parts) for i in ids]) for (doc_id, _), parts in texts.items())
    assert rebuilt == sorted(ids_by_text(corpus, path))


def test_awkward_rows(awkward, no_documents, path):
    _, pieces = check(awkward, path, size=64, window=512, quantum=16)
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in ids_by_text(awkward, path))
    assert pack_documents(no_documents, path, 1).count() == 0


def test_many_sources_share_queues(corpus, path):
    check(corpus, path, max_queues=3)


def test_targets_hold_in_every_window():
    totals, shares = np.array([50_000, 90_000, 700]), np.array([0.5, 0.3, 0.2])
    schedule = Schedule(totals, shares, window=1000, quantum=10)
    served = schedule.served(np.arange(schedule.n_windows + 1))
    assert served[-1].tolist() == totals.tolist()
    first = np.diff(served, axis=0)[:3]  # before the third source is empty
    assert (abs(first - 1000 * shares) <= 10).all()
    later = np.diff(served, axis=0)[10:60]
    assert (abs(later[:, :2] - [625, 375]) <= 10).all()
    queue = np.repeat([0, 1, 2], totals // 10)
    starts = np.concatenate([np.arange(0, t, 10) for t in totals])
    assert sorted(schedule.places(queue, starts)) == list(range(0, totals.sum(), 10))
