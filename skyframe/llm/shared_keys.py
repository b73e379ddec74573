"""Finding out which of a text collection's hashed keys occur elsewhere.

Word windows outnumber documents by hundreds, too many for a Spark row each.
So documents are dealt into buckets, and each bucket sends its distinct keys
as packed, sorted arrays: one row per bucket and key range, and never more rows
than keys.  The tasks of a key range judge each key over all buckets and send
back the keys that matter.  Sorted keys travel as differences, a few bytes each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text that one task holds at a time; a longer text is in a bucket by itself or with few others.
BUCKET_BYTES = 4 << 20

KEYS = "bucket int, part int, keys binary, marks binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("marks", pa.binary())])


def pack(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys as differences, byte plane by byte plane, without the planes that are all zero."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = max(1, (int(steps.max()).bit_length() + 7) // 8) if len(steps) else 1
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :planes].T.tobytes()


def unpack(packed: bytes, count: int) -> np.ndarray:
    """The ``count`` keys that :func:`pack` packed."""
    steps = np.zeros((count, 8), dtype=np.uint8)
    if count:
        planes = np.frombuffer(packed, dtype=np.uint8).reshape(-1, count)
        steps[:, : len(planes)] = planes.T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def bucketed(documents: DataFrame, *carried: str) -> tuple[DataFrame, int, int]:
    """``doc_id``, ``text``, the ``carried`` columns and a ``bucket``; the number of buckets; the bits a key needs.

    Buckets hold about ``BUCKET_BYTES`` of text, less where the collection is
    too small to keep all cores busy.  Keys get enough bits that about one in fifty
    meets another by chance, at any size.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(4 * documents.sparkSession.sparkContext.defaultParallelism, math.ceil(size / BUCKET_BYTES))
    bits = min(64, 6 + math.ceil(math.log2(size / 4 + 2)))
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_buckets)).cast("int").alias("bucket")
    return documents.select("doc_id", "text", *carried, bucket), n_buckets, bits


def rows_by_part(bucket: int, keys: np.ndarray, marks: np.ndarray, bits: int, n_parts: int) -> pa.Table:
    """Distinct ascending ``keys`` below ``2 ** bits``, cut into ``n_parts`` ranges."""
    bounds = np.array([(i << bits) // n_parts for i in range(1, n_parts)], dtype=np.uint64)
    cuts = [0, *np.searchsorted(keys, bounds), len(keys)]
    rows = [
        (part, pack(keys[a:b]), marks[a:b].tobytes()) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a
    ]
    return pa.table(
        [[bucket] * len(rows), [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows]], schema=_SCHEMA
    )


def distinct(keys: np.ndarray, marks: np.ndarray, merge: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct ``keys`` with the merged marks of each."""
    if not len(keys):
        return keys, marks
    order = np.argsort(keys, kind="stable")
    keys, marks = keys[order], marks[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], merge.reduceat(marks, first)


def judged(sent: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """For each bucket, its keys that matter in the whole collection.

    ``judge(marks, group_starts)`` sees the marks of all buckets, grouped by
    key, and returns a ``uint8`` per key; keys with 0 are not sent back.
    """

    def judge_part(table: pa.Table) -> pa.Table:
        buckets = table["bucket"].to_numpy()
        marks = [np.frombuffer(m.as_buffer(), dtype=np.uint8) for m in table["marks"]]
        sizes = np.array([len(m) for m in marks])
        keys = np.concatenate([unpack(k.as_py(), n) for k, n in zip(table["keys"], sizes)])
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        verdicts = judge(np.concatenate(marks)[order], np.flatnonzero(new))
        values = np.empty(len(keys), dtype=np.uint8)
        values[order] = verdicts[np.cumsum(new) - 1]
        rows = []
        part = table["part"][0].as_py()
        for bucket, end, size in zip(buckets, np.cumsum(sizes), sizes):
            own = slice(end - size, end)
            matter = values[own] > 0
            if matter.any():
                rows.append((bucket, part, pack(keys[own][matter]), values[own][matter].tobytes()))
        return pa.table([[r[i] for r in rows] for i in range(4)], schema=_SCHEMA)

    return sent.groupBy("part").applyInArrow(judge_part, KEYS)


def received(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A bucket's keys that matter, ascending, with their values."""
    table = table.sort_by("part")
    values = [np.frombuffer(m.as_buffer(), dtype=np.uint8) for m in table["marks"]]
    keys = [unpack(k.as_py(), len(v)) for k, v in zip(table["keys"], values)]
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.uint8), *values])


def lookup(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key among the ascending ``known`` ones, 0 for the others."""
    if not len(known):
        return np.zeros(len(keys), np.uint8)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], np.uint8(0))
