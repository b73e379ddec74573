"""Writing token ids in training order, as shards that can be read from any position.

A keyed permutation gives every sequence its slot in the shuffled order without
sorting random numbers and without a table: a Feistel network permutes the next
power of four, and cycle-walking applies it again until the slot lies within
the number of sequences.  Shards are consecutive ranges of slots, written as
rows of equal length, so slot ``s`` starts at a byte that follows from ``s``.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.llm.arrays import mixed, slices
from skyframe.llm.tokens import token_ids
from skyframe.session import ship_package


def shuffled_slots(index: np.ndarray, count: int, key: int, rounds: int = 4) -> np.ndarray:
    """The slot of each ``index`` below ``count``: a permutation that ``key`` chooses."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mixed(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key))
    slots = index.astype(np.uint64)
    outside = np.ones(len(slots), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mixed(right ^ round_key) & mask)
        slots[outside] = left << half | right
        outside = slots >= np.uint64(count)
    return slots.astype(np.int64)


def _sequences(batches, tokenizer_path: str, end_id: int, size: int):
    """The ids of one task's texts in a row, ``end_id`` after each, in blocks of whole sequences."""
    tokenizer = token_ids(tokenizer_path)
    left = np.zeros(0, np.uint32)
    for batch in batches:
        for piece in slices(batch["text"]):
            ids, lengths = tokenizer(piece)
            left = np.concatenate([left, np.insert(ids, np.cumsum(lengths), end_id)])
            whole = len(left) // size * size
            yield left[:whole].reshape(-1, size)
            left = left[whole:]
    if len(left):
        yield np.append(left, np.full(-len(left) % size, end_id, np.uint32)).reshape(-1, size)


def write_training_order(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    target: str,
    size: int = 1024,
    key: int = 1,
    shard_sequences: int = 4096,
) -> int:
    """Write all ``text`` as shuffled sequences of ``size`` ids to the new folder ``target``.

    Returns the number of sequences.  Files sort by name in training order and
    hold ``shard_sequences`` sequences each, the last one fewer.  A sequence is
    ``size`` little-endian ids and one 0, of 16 bits each, or 32 for
    vocabularies that need them.  Null and empty texts add just ``end_id``; the
    last sequence of each task is filled up with it.  An empty table writes
    no sequence.

    ``documents`` must come from files, so that both passes over it see the
    same rows in each task; if they don't, the job fails instead of writing
    wrong slots.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("text")

    def count(batches):
        total = sum(len(block) for block in _sequences(batches, tokenizer_path, end_id, size))
        yield pa.record_batch({"task": [TaskContext.get().partitionId()], "n": [total]})

    counts = dict(texts.mapInArrow(count, "task long, n long").collect())
    first, n_sequences = {}, 0
    for task in sorted(counts):
        first[task] = n_sequences
        n_sequences += counts[task]

    def place(batches):
        task = TaskContext.get().partitionId()
        width = 2 if max(token_ids(tokenizer_path).tokenizer.get_vocab_size(), end_id) < 1 << 16 else 4
        done = 0
        for block in _sequences(batches, tokenizer_path, end_id, size):
            slots = shuffled_slots(first[task] + done + np.arange(len(block)), n_sequences, key)
            done += len(block)
            raw = block.astype(f"<u{width}")
            # The writer ends each row with two zero bytes; wider ids bring two more.
            padded = np.concatenate([raw.view(np.uint8), np.zeros((len(block), width - 2), np.uint8)], axis=1)
            yield pa.record_batch({"slot": slots, "ids": pa.array([row.tobytes() for row in padded], pa.binary())})
        if done != counts[task]:
            raise RuntimeError("the documents changed between counting and writing")

    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    (
        texts.mapInArrow(place, "slot long, ids binary")
        .repartitionById(max(1, -(-n_sequences // shard_sequences)), shard)
        .sortWithinPartitions("slot")
        .select(F.col("ids").cast("string"))
        .write.option("lineSep", "\0\0")
        .text(target)
    )
    return n_sequences


def written_sequences(
    spark, target: str, size: int = 1024, shard_sequences: int = 4096, width: int = 2, with_ids: bool = True
) -> DataFrame:
    """One row per sequence in the shards at ``target``: its slot, file, first byte, checksum and, if asked, ids."""
    ship_package(spark)
    stride = (size + 1) * width

    def split(batches):
        for batch in batches:
            for path, shard, content in zip(*(batch[c] for c in ("path", "shard", "content"))):
                rows = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, stride)[:, :-width]
                for begin in range(0, len(rows), 256):
                    block = [row.tobytes() for row in rows[begin : begin + 256]]
                    at = begin + np.arange(len(block))
                    columns = {
                        "slot": shard.as_py() * shard_sequences + at,
                        "path": pa.repeat(path, len(block)),
                        "first_byte": at * stride,
                        "ids_crc32": [zlib.crc32(row) for row in block],
                    }
                    yield pa.record_batch(columns | ({"ids": pa.array(block, pa.binary())} if with_ids else {}))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(target)
    shards = files.select("path", F.regexp_extract("path", r"/part-(\d+)", 1).cast("long").alias("shard"), "content")
    schema = "slot long, path string, first_byte long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return shards.mapInArrow(split, schema)
