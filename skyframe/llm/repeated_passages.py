"""Removing passages that occur more than once, in one document or across documents.

Fixed-block anchors: each text is cut into non-overlapping blocks of words,
which form the index, and every rolling window of a block's length probes it.
With blocks of half the passage length, any two equal passages hold a block of
one that some window of the other hits.  Around the hits, whole passages are
then compared, and those that meet or overlap merge into maximal repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyframe.llm.arrays import window_hashes, window_starts, word_hashes
from skyframe.llm.shared_keys import KEYS, bucketed, distinct, judged, lookup, received, rows_by_part
from skyframe.session import ship_package

_ANCHOR = np.uint8(4)  # beside a count of 1 or 2 in the lower bits

RESULT = "doc_id long, text string, n_words long, n_removed long"


def _counted(keys: np.ndarray, anchors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys marked with their count, up to 2, and whether one of them is an anchor."""
    marks = np.ones(len(keys), dtype=np.uint64)
    if anchors is not None:
        marks += anchors.astype(np.uint64) << np.uint64(32)
    keys, marks = distinct(keys, marks, np.add)
    repeats = np.minimum(marks & np.uint64(0xFFFFFFFF), 2).astype(np.uint8)
    return keys, repeats | np.where(marks >> np.uint64(32) > 0, _ANCHOR, np.uint8(0))


def _occurrences(marks: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return np.add.reduceat((marks & np.uint8(3)).astype(np.int64), groups)


def _hits(marks: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Keys of an anchor block that a window elsewhere repeats."""
    return ((_occurrences(marks, groups) > 1) & (np.bitwise_or.reduceat(marks, groups) >= _ANCHOR)).astype(np.uint8)


def _repeats(marks: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return (_occurrences(marks, groups) > 1).astype(np.uint8)


def _covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``width`` words at one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(documents: DataFrame, width: int = 35) -> DataFrame:
    """Each document without the words of passages that occur again somewhere.

    A word goes when it lies in a window of ``width`` consecutive words whose
    sequence also starts at another place, in the same document or another.
    Every copy goes, judged on the input.  Words are runs of characters other
    than ASCII white space, compared unchanged.  Returns ``doc_id``, ``text``
    (the kept words joined by one space), ``n_words`` and ``n_removed``.  Null
    and empty texts have no words and come out empty; repeated rows count as
    further documents.

    Passages are compared as 64-bit hashes, and only near an anchor hit.
    """
    ship_package(documents.sparkSession)
    block = (width + 1) // 2
    texts, n_parts, bits = bucketed(documents.select("doc_id", "text"))
    short = np.uint64(64 - bits)

    def block_keys(words: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = window_starts(n_words, block)
        return starts, window_hashes(words, starts, block) >> short

    def send_blocks(table: pa.Table) -> pa.Table:
        words, n_words = word_hashes(table["text"])
        starts, keys = block_keys(words, n_words)
        first_word = np.repeat(np.cumsum(n_words) - n_words, n_words)[starts]
        keys, marks = _counted(keys, (starts - first_word) % block == 0)
        return rows_by_part(table["bucket"][0].as_py(), keys, marks, bits, n_parts)

    def candidates(texts: pa.ChunkedArray, hits: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages around a hit: where they start and their hashes; words per text."""
        words, n_words = word_hashes(texts)
        starts, keys = block_keys(words, n_words)
        hit = np.zeros(len(words) + 1, dtype=np.int64)
        hit[starts[lookup(keys, *received(hits)) > 0] + 1] = 1
        hits_before = np.cumsum(hit)
        passages = window_starts(n_words, width)
        passages = passages[hits_before[passages + width - block + 1] > hits_before[passages]]
        return passages, window_hashes(words, passages, width), n_words

    def send_passages(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not table.num_rows or not hits.num_rows:
            return rows_by_part(0, np.zeros(0, np.uint64), np.zeros(0, np.uint8), 64, 1)
        _, keys, _ = candidates(table["text"], hits)
        return rows_by_part(table["bucket"][0].as_py(), *_counted(keys), 64, n_parts)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        if found.num_rows:
            words, n_words = word_hashes(table["text"])
            starts = window_starts(n_words, width)
            repeated = lookup(window_hashes(words, starts, width), *received(found)) > 0
            gone = _covered(starts[repeated], width, len(words))
        else:
            gone = np.zeros(0, dtype=bool)
        texts, counts, removed, at = [], [], [], 0
        for text in table["text"]:
            own = (text.as_py() or "").encode().split()
            lost = gone[at : at + len(own)]
            at += len(own)
            counts.append(len(own))
            removed.append(int(lost.sum()))
            texts.append(b" ".join(compress(own, ~lost) if removed[-1] else own).decode())
        return pa.table({"doc_id": table["doc_id"], "text": texts, "n_words": counts, "n_removed": removed})

    by_bucket = texts.groupBy("bucket")
    hits = judged(by_bucket.applyInArrow(send_blocks, KEYS), _hits)
    passages = by_bucket.cogroup(hits.groupBy("bucket")).applyInArrow(send_passages, KEYS)
    return by_bucket.cogroup(judged(passages, _repeats).groupBy("bucket")).applyInArrow(remove, RESULT)
