"""Linking documents whose word shingles are nearly the same sets.

Shingles get one global order, rarest first.  A pair of similar documents must
share a shingle early in that order, which gives the candidates.  The order is
cut into fragments; the overlap of a pair is counted in each fragment by
itself and summed, so no task needs a whole set of a large group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.llm.arrays import mixed, sums_between, window_starts, word_hashes
from skyframe.llm.shared_keys import KEYS, bucketed, judged, lookup, received, rows_by_part
from skyframe.operators.components import connected_components
from skyframe.session import cut_lineage, ship_package, work_dir
from skyframe.sources.store import write_and_read

FRAGMENTS = 4

#: 64-bit words of a set's sketch.
SKETCH = [f"sketch_{i}" for i in range(4)]


def _level(count: np.ndarray) -> np.ndarray:
    """Document counts on a scale of 1 to 127: exact to 32, then in steps of a quarter doubling."""
    rough = 32 + 4 * np.log2(np.maximum(count, 32) / 32)
    return np.minimum(np.where(count <= 32, count, rough), 127).astype(np.uint8)


def _count(level: np.ndarray) -> np.ndarray:
    return np.where(level <= 32, level, 32 * 2.0 ** ((level.astype(float) - 32) / 4))


def _shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct (shingle, text number) pairs, ordered by shingle; the number of texts."""
    words, n_words = word_hashes(texts, lower=True)
    ends = np.cumsum(n_words)
    few = (n_words > 0) & (n_words < width)
    starts = np.concatenate([window_starts(n_words, width), (ends - n_words)[few]])
    stops = np.concatenate([starts[: len(starts) - few.sum()] + width, ends[few]])
    keys = sums_between(words, starts, stops)
    owner = np.searchsorted(ends, starts, side="right").astype(np.uint16 if len(ends) < 65536 else np.int64)
    by_owner = np.argsort(owner, kind="stable")
    keys, owner = keys[by_owner], owner[by_owner]
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    if len(keys):
        new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))
        keys, owner = keys[new], owner[new]
    return keys, owner, len(n_words)


def _shared_by(marks: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """How many documents have each shingle, as a level; 0 for a single one."""
    total = np.add.reduceat(_count(marks), groups)
    return np.where(total > 1, _level(total), 0).astype(np.uint8)


def _sketches(tokens: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, in hashed places, whether an odd number of its tokens fell there.

    Two sets differ in at least as many tokens as their sketches in bits.
    """
    places = 64 * len(SKETCH)
    place = (mixed(tokens.view(np.uint64)) % np.uint64(places)).astype(np.int64)
    fallen = np.bincount(owner * places + place, minlength=n_texts * places)
    return np.packbits((fallen & 1).astype(np.uint8)).view(np.int64).reshape(n_texts, len(SKETCH))


def _needed(a: Column, b: Column, percent: int) -> Column:
    """The least overlap of sets of ``a`` and ``b`` shingles that makes the pair similar."""
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent) - F.lit(1e-9)).cast("int")


def _similar(pairs: DataFrame, sets: DataFrame, cuts: list[int], percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose overlaps, summed over the fragments, suffice."""
    bounds = [None, *cuts, None]

    def within(low: int | None, high: int | None) -> Column:
        def inside(token: Column) -> Column:
            above = F.lit(True) if low is None else token >= low
            return above if high is None else above & (token < high)

        return F.filter("tokens", inside)

    fragments = sets.select(
        "node", "n", F.posexplode(F.array(*[within(*b) for b in zip(bounds, bounds[1:])])).alias("fragment", "part")
    )

    def side(name: str) -> DataFrame:
        return fragments.select(
            F.col("node").alias(name), "fragment", F.col("part").alias(f"part_{name}"), F.col("n").alias(f"n_{name}")
        )

    joined = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])
    overlaps = joined.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("overlap"))
    summed = overlaps.groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("overlap"))
    enough = (100 + percent) * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b"))
    return summed.filter(enough).select("a", "b")


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    A document's set holds its distinct shingles of ``width`` words, A-Z in
    lower case; a shorter text is one shingle.  Two documents link when their
    intersection is at least ``percent`` % of their union, and ``component_id``
    is the smallest ``doc_id`` reachable by links.  Null and blank texts have
    no shingles and link with nothing.  Repeated rows link with each other.

    Documents with equal sets are one node.  Each node is first compared with
    one leader that it shares most rare shingles with.  Other candidate pairs
    are compared only where the two are not joined yet and their sketches do not
    rule them out, so a group of copies costs one comparison per member, not one
    per pair.  Sets and shingles are
    compared as hashes of 56 bits or more.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts, n_parts, bits = bucketed(documents.select("doc_id", "text"))
    short = np.uint64(64 - bits)

    def send(table: pa.Table) -> pa.Table:
        keys, _, _ = _shingles(table["text"], width)
        keys = keys >> short
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        counts = np.diff(np.append(first, len(keys)))
        return rows_by_part(table["bucket"][0].as_py(), keys[first], _level(counts), bits, n_parts)

    def ordered_sets(texts: pa.ChunkedArray, found: pa.Table):
        """Per text: node, size, its shared shingles, how many they are, and their sketch."""
        keys, owner, n_texts = _shingles(texts, width)
        levels = lookup(keys >> short, *received(found)) if found.num_rows else np.zeros(len(keys), np.uint8)
        sizes = np.bincount(owner, minlength=n_texts)
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(sizes)
        sums = np.append(np.uint64(0), np.cumsum(mixed(keys[order]), dtype=np.uint64))
        nodes = mixed(sums[ends] - sums[ends - sizes]).view(np.int64)
        tokens = (levels.astype(np.int64) << 56) | (keys >> np.uint64(8)).astype(np.int64)
        shared = order[levels[order] > 0]
        sketches = _sketches(tokens[shared], owner[shared].astype(np.int64), n_texts)
        return nodes, sizes, tokens[shared], np.bincount(owner[shared], minlength=n_texts), sketches

    def describe(table: pa.Table, found: pa.Table) -> pa.Table:
        """Every document's node; the shingles of one document per node that can have a partner."""
        nodes, sizes, tokens, n_shared, sketches = ordered_sets(table["text"], found)
        able = (sizes > 0) & (100 * n_shared >= percent * sizes)
        first = np.zeros(len(nodes), dtype=bool)
        first[np.unique(nodes, return_index=True)[1]] = True
        ends = np.cumsum(n_shared)
        sets = [
            np.sort(tokens[end - count : end]) if spelled else None
            for end, count, spelled in zip(ends, n_shared, able & first)
        ]
        columns = {"doc_id": table["doc_id"], "bucket": table["bucket"], "node": nodes, "n": sizes.astype(np.int32)}
        columns |= dict(zip(SKETCH, sketches.T.copy()))
        return pa.table(columns | {"tokens": pa.array(sets, pa.list_(pa.int64()))})

    by_bucket = texts.groupBy("bucket")
    levels = judged(by_bucket.applyInArrow(send, KEYS), _shared_by)
    described = write_and_read(
        by_bucket.cogroup(levels.groupBy("bucket")).applyInArrow(
            describe,
            f"doc_id long, bucket int, node long, n int, {' long, '.join(SKETCH)} long, tokens array<long>",
        ),
        work_dir(spark, "shingle_sets"),
    )
    # Copies in several buckets each spelled out their set; the first bucket's counts.  The
    # repeated nodes are written, so that Spark knows their size when it picks the join.
    spelled = described.filter("tokens is not null")
    repeated = write_and_read(
        spelled.groupBy("node").agg(F.min("bucket").alias("kept"), F.count("*").alias("times")).filter("times > 1").drop("times"),
        work_dir(spark, "repeated_sets"),
    )
    sets = spelled.join(repeated, "node", "left").filter("kept is null or kept = bucket").select("node", "n", *SKETCH, "tokens")

    # Where fragments end: typical quartiles of a set in the global order.
    quartiles = [F.percentile(F.get("tokens", (F.size("tokens") * i / FRAGMENTS).cast("int")), 0.5) for i in range(1, FRAGMENTS)]
    cuts = sorted({int(cut) for cut in sets.agg(*quartiles).first() if cut is not None})

    # Shingles that occur once come first in the order; the others follow from position ``alone``.
    alone = F.col("n") - F.size("tokens")
    early = F.col("n") - F.ceil(F.lit(percent) * F.col("n") / 100 - F.lit(1e-9)).cast("int") + 1 - alone
    postings = (
        sets.filter(early > 0)
        .select("node", "n", *SKETCH, alone.alias("alone"), F.posexplode(F.slice("tokens", 1, early)).alias("at", "token"))
        .withColumn("at", F.col("at") + F.col("alone"))
    )
    leaders = (
        postings.groupBy("token")
        .agg(F.min(F.struct((F.col("alone") / F.col("n")).alias("odd"), "node")).alias("first"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
        .select("token", F.col("first.node").alias("leader"))
    )
    led = (
        postings.join(leaders, "token").filter("node != leader").groupBy("node", "leader").count()
        .groupBy("node").agg(F.max(F.struct("count", "leader")).alias("best"))
        .select(F.col("best.leader").alias("a"), F.col("node").alias("b"))
    )
    led = write_and_read(led, work_dir(spark, "leaders"))
    links = cut_lineage(_similar(led, sets, cuts, percent))

    joined = links.select(F.col("b").alias("node"), F.col("a").alias("group"))
    grouped = postings.join(joined, "node", "left").withColumn("group", F.coalesce("group", "node"))
    mixed_tokens = grouped.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high").select("token")
    open_postings = grouped.join(mixed_tokens, "token")
    left, right = (open_postings.select("token", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "n", "alone", "at", "group", *SKETCH)]) for s in "ab")
    needed = _needed(F.col("n_a"), F.col("n_b"), percent)
    differing = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH)
    bearable = F.col("n_a") - F.col("alone_a") + F.col("n_b") - F.col("alone_b") - 2 * needed
    rest = (
        left.join(right, "token")
        .filter(
            (F.col("node_a") < F.col("node_b")) & (F.col("group_a") != F.col("group_b"))
            & (F.col("at_a") <= F.col("n_a") - needed) & (F.col("at_b") <= F.col("n_b") - needed)
            & (differing <= bearable)
        )
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )
    rest = write_and_read(rest, work_dir(spark, "open_pairs"))
    links = links.unionByName(_similar(rest, sets, cuts, percent))

    classes = described.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    first_ids = [classes.select(F.col("node").alias(c), F.col("least").alias(f"least_{c}")) for c in "ab"]
    edges = links.join(first_ids[0], "a").join(first_ids[1], "b").select("least_a", "least_b")
    components = connected_components(edges).withColumnRenamed("id", "least")
    resolved = classes.join(components, "least", "left").select("node", F.coalesce("component", "least").alias("component"))
    return described.join(resolved, "node", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )
