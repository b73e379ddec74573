"""Packing documents into full training sequences at a controlled mixture of sources.

Each source is a queue of tokens.  Deficit round-robin serves the queues in
quanta: in every window of tokens a queue earns its share, is served as many
whole quanta as it has earned, and keeps the rest as a deficit for the next
window.  What a queue has been served by the end of any window has a closed
form, so every task can place its own documents, and deficits carry over
between windows and partitions without any task seeing a whole queue.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.llm.arrays import slices
from skyframe.llm.tokens import token_ids
from skyframe.session import ship_package, work_dir
from skyframe.sources.store import write_and_read

PIECES = (
    "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Schedule:
    """When each queue's tokens are served.

    ``totals`` are the queues' tokens, ``shares`` what each earns per unit of
    time; once a queue is empty, the others go on at the same proportions.
    """

    totals: np.ndarray
    shares: np.ndarray
    window: int
    quantum: int

    def __post_init__(self):
        ends = np.sort(np.append(0.0, self.totals / self.shares))
        object.__setattr__(self, "_times", ends)
        object.__setattr__(self, "_earned", np.minimum(self.totals, np.outer(ends, self.shares)).sum(axis=1))
        object.__setattr__(self, "n_windows", int(-(-self.totals.sum() // self.window)))

    def served(self, windows: np.ndarray) -> np.ndarray:
        """Tokens of each queue served before each of ``windows``; one row per window."""
        times = np.interp(windows * float(self.window), self._earned, self._times)
        earned = np.outer(times, self.shares)
        whole = (earned // self.quantum).astype(np.int64) * self.quantum
        done = (earned >= self.totals) | (windows >= self.n_windows)[:, None]
        return np.where(done, self.totals, np.minimum(whole, self.totals))

    def window_of(self, queue: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The window that serves the quantum at ``start`` of each queue."""
        due = np.minimum(start + self.quantum, self.totals[queue]) / self.shares[queue]
        guess = (np.interp(due, self._times, self._earned) // self.window).astype(np.int64)
        result = np.full(len(queue), -1, dtype=np.int64)
        for near in (0, -1, 1, -2, 2):  # rounding can move the guess to a neighbour
            window = np.clip(guess + near, 0, self.n_windows - 1)
            known, row = np.unique(window, return_inverse=True)
            before, after = self.served(known), self.served(known + 1)
            fits = (before[row, queue] <= start) & (start < after[row, queue]) & (result < 0)
            result[fits] = window[fits]
        if (result < 0).any():
            raise ArithmeticError("a quantum has no window")
        return result

    def places(self, queue: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Where the quantum at ``start`` of each queue begins in the packed stream."""
        known, row = np.unique(self.window_of(queue, start), return_inverse=True)
        before = self.served(known)
        grown = self.served(known + 1) - before
        begins = before.sum(axis=1)[:, None] + np.cumsum(grown, axis=1) - grown
        return begins[row, queue] + start - before[row, queue]


def _cut(starts: np.ndarray, ends: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each stretch cut at the multiples of ``step``: its number, and the pieces' starts and ends."""
    pieces = (ends - 1) // step - starts // step + 1
    owner = np.repeat(np.arange(len(starts)), pieces)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = (starts[owner] // step + number) * step
    return owner, np.maximum(cuts, starts[owner]), np.minimum(cuts + step, ends[owner])


def _joined(owner: np.ndarray, place: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """Which pieces begin anew; the others go on where the piece before them ends."""
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + length[:-1]) | (place[1:] % size == 0)
    return new


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    size: int = 2048,
    targets: dict[str, float] | None = None,
    window: int = 64 * 2048,
    quantum: int = 1024,
    max_queues: int = 1000,
) -> DataFrame:
    """One row per piece of a document in a sequence of ``size`` tokens.

    Every document becomes its ids, then ``end_id``; null and empty texts are
    just ``end_id``.  Each id lies in exactly one piece, and all sequences but
    the last are full.  ``source`` names the queue (null is one of its own);
    ``targets`` gives the proportions of the mixture, by default those of the
    corpus, so that all queues last to the end.  Sources it leaves out get the
    smallest target named.  Beyond ``max_queues`` sources, sources share queues
    by hash.  Repeated rows are packed as often as they occur, and an empty
    table gives no rows.

    Columns: ``doc_id``, ``source``, ``start`` and ``length`` in the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids`` as
    little-endian 32-bit numbers.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def tokenize(batches):
        tokenizer = token_ids(tokenizer_path)
        kind = "<u2" if max(tokenizer.tokenizer.get_vocab_size(), end_id) < 1 << 16 else "<u4"
        for batch in batches:
            ids, sizes = [], []
            for piece in slices(batch["text"]):
                found, lengths = tokenizer(piece)
                ids.append(np.insert(found, np.cumsum(lengths), end_id).astype(kind))
                sizes.append(lengths + 1)
            if not ids:
                continue
            ids, sizes = np.concatenate(ids), np.concatenate(sizes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "n": sizes,
                    "ids": _binaries(ids, sizes),
                }
            )

    tokenized = write_and_read(
        documents.select("doc_id", "source", "text")
        .mapInArrow(tokenize, "doc_id long, source string, n long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()),
        work_dir(spark, "token_ids"),
    )

    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    if targets is None and tokenized.select("source").distinct().limit(max_queues + 1).count() > max_queues:
        name = F.pmod(F.xxhash64("source"), F.lit(max_queues)).cast("string")
    # The upper bits of a row's number are the task that wrote it: short stretches of a queue.
    queued = tokenized.withColumn("queue", name).withColumn("stretch", F.shiftright("row", 33))
    stretches = queued.groupBy("queue", "stretch").agg(F.sum("n").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = stretches.withColumn("begin", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).drop("tokens")
    totals = {row.queue: row.tokens for row in stretches.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    names = sorted(totals)
    if not names:
        return spark.createDataFrame([], PIECES)
    tokens = np.array([totals[n] for n in names], dtype=np.int64)
    if targets is None:
        shares = tokens / tokens.sum()
    else:
        shares = np.array([targets.get(n[1:], min(targets.values())) for n in names], dtype=float)
    schedule = Schedule(tokens, shares, window, quantum)
    number_of = {n: i for i, n in enumerate(names)}

    def place(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            queue = np.array([number_of[q] for q in batch["queue"].to_pylist()])
            begin, n = batch["begin"].to_numpy(), batch["n"].to_numpy()
            owner, a, b = _cut(begin, begin + n, quantum)
            at = schedule.places(queue[owner], a // quantum * quantum) + a % quantum
            part, x, y = _cut(at, at + b - a, size)
            owner, start, length = owner[part], (a - begin[owner])[part] + x - at[part], y - x
            new = np.flatnonzero(_joined(owner, x, length, size))
            owner, start, x = owner[new], start[new], x[new]
            length = np.add.reduceat(length, new)
            width = len(batch["ids"][0].as_py()) // int(n[0])
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype=f"<u{width}").astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(owner)),
                    "source": batch["source"].take(pa.array(owner)),
                    "start": start,
                    "length": length,
                    "doc_tokens": n[owner],
                    "sequence_id": x // size,
                    "offset": x % size,
                    "ids": _binaries(ids, length),
                }
            )

    within = Window.partitionBy("queue", "stretch").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        queued.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0)))
        .join(begins, ["queue", "stretch"])
        .select("doc_id", "source", "queue", "n", (F.col("begin") + F.col("before")).alias("begin"), "ids")
    )
    return placed.mapInArrow(place, PIECES)


def _binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """``values`` cut into one binary value for each length."""
    offsets = np.append(0, np.cumsum(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])
