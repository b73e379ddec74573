"""Assigning records to shards through a fixed number of virtual slots.

A record hashes to one of a few thousand slots and never leaves it.  Only the
slot-to-shard map changes: it is built from the bytes in each slot, stored
under a version, and edited slot by slot when shards are added or sizes drift.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """``shards[slot]`` is the shard of each slot in this version of the map."""

    version: int
    n_shards: int
    shards: tuple[int, ...]


def slot_of(*keys: str, n_slots: int = N_SLOTS) -> Column:
    """The virtual slot of a record, from a hash of its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_slots)).cast("int")


def slot_sizes(records: DataFrame, n_slots: int = N_SLOTS) -> list[int]:
    """Bytes per slot, from columns ``_slot`` and ``size``; ``n_slots`` numbers at most reach the driver."""
    sizes = [0] * n_slots
    for slot, size in records.groupBy("_slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    return sizes


def first_map(sizes: list[int], n_shards: int) -> SlotMap:
    """Version 1: the largest slot left goes to the shard with the fewest bytes."""
    shards = [0] * len(sizes)
    loads = [(0, shard) for shard in range(n_shards)]
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(loads)
        shards[slot] = shard
        heapq.heappush(loads, (load + sizes[slot], shard))
    return SlotMap(1, n_shards, tuple(shards))


def rebalance(current: SlotMap, sizes: list[int], n_shards: int, tolerance: float = 0.02) -> SlotMap:
    """The next version for ``n_shards`` shards, moving few slots.

    Slots of removed shards move first.  Then slots leave shards above the mean
    by more than ``tolerance`` for the smallest shard, as long as that evens
    out the two; every other slot stays where it is.
    """
    shards = list(current.shards)
    held: list[list[int]] = [[] for _ in range(n_shards)]
    homeless = []
    for slot in sorted(range(len(shards)), key=lambda s: (sizes[s], s)):
        (held[shards[slot]] if shards[slot] < n_shards else homeless).append(slot)
    loads = [sum(sizes[s] for s in slots) for slots in held]

    def move(slot: int, shard: int) -> None:
        shards[slot] = shard
        held[shard].append(slot)
        loads[shard] += sizes[slot]

    for slot in reversed(homeless):
        move(slot, min(range(n_shards), key=lambda s: (loads[s], s)))
    limit = (1 + tolerance) * sum(loads) / n_shards
    for shard in sorted(range(n_shards), key=lambda s: -loads[s]):
        for slot in sorted(held[shard], key=lambda s: (-sizes[s], s)):
            target = min(range(n_shards), key=lambda s: (loads[s], s))
            if loads[shard] <= limit:
                break
            if sizes[slot] and loads[target] + sizes[slot] < loads[shard]:
                held[shard].remove(slot)
                loads[shard] -= sizes[slot]
                move(slot, target)
    return SlotMap(current.version + 1, n_shards, tuple(shards))


def save_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Add this version to the map table at ``path``; an existing version is never replaced."""
    rows = [(slot, shard, slot_map.n_shards) for slot, shard in enumerate(slot_map.shards)]
    table = spark.createDataFrame(rows, "slot int, shard int, n_shards int")
    table.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={slot_map.version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """A stored version of the map, the newest one by default."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    rows = table.filter(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))


def assign_shards(records: DataFrame, slot_map: SlotMap, order: list[str]) -> DataFrame:
    """``records`` (with ``_slot``) plus ``shard`` and ``slot``, the gapless position in the shard.

    Positions are counted within each virtual slot and shifted by the records
    in the earlier slots of the same shard, so no task sorts a whole shard.
    """
    spark = records.sparkSession
    counts = dict(records.groupBy("_slot").count().collect())
    filled = [0] * slot_map.n_shards
    starts = []
    for virtual, shard in enumerate(slot_map.shards):
        starts.append((virtual, shard, filled[shard]))
        filled[shard] += counts.get(virtual, 0)
    placed = spark.createDataFrame(starts, "_slot int, shard int, _start long")
    # One row per virtual slot, so the size of this broadcast is fixed.
    numbered = records.selectExpr("*", f"row_number() over (partition by _slot order by {', '.join(order)}) - 1 as _rank")
    return (
        numbered.join(F.broadcast(placed), "_slot")
        .withColumn("slot", F.col("_start") + F.col("_rank"))
        .drop("_slot", "_start", "_rank")
    )


def shard_documents(documents: DataFrame, n_shards: int, map_path: str, n_slots: int = N_SLOTS) -> DataFrame:
    """One row per document with its size, checksum, ``shard`` and position in the shard.

    The size is the text's UTF-8 bytes plus 8; null text counts as empty.
    Shards come out near equal in bytes.  The hash takes the id and the text,
    so rows that repeat an id or a text still spread; full copies of a row
    share a slot.  The map is stored as version 1 at ``map_path``.  An empty
    table gives an empty result and a map for it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = documents.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of("doc_id", "text", n_slots=n_slots).alias("_slot"),
    )
    slot_map = first_map(slot_sizes(records, n_slots), n_shards)
    save_map(documents.sparkSession, slot_map, map_path)
    return assign_shards(records, slot_map, ["doc_id", "text_crc32"])
