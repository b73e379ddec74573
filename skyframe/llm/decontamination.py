"""Finding benchmark passages in training text, tolerating replaced words.

Spaced seeds: a fixed mask picks some of the words in a short window and skips
the others, so a replaced word at a skipped position leaves the hash as it is.
Hashes of the benchmark meet the hashes of every window of the documents, and
each hit is verified by aligning the two texts word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.session import cut_lineage, work_dir
from skyframe.sources.store import write_and_read

#: One row per mask: 1 takes the word at that position, 0 skips it.
MASKS = ("11011011", "11101101")

#: Items under this many words are searched for by runs of up to three equal words, which every match of theirs has.
SHORT_WORDS = 16

#: Items under this many words must occur word by word.
EXACT_WORDS = 8

#: Benchmark text that is broadcast at a time; a larger benchmark is searched for in blocks of this size.
BLOCK_BYTES = 4 << 20

#: Words of a text that are searched at a time; more where items are long.
STRETCH_WORDS = 1024


def _lower(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def _words(lower: Column) -> Column:
    return F.array_remove(F.split(lower, "[^\\p{L}\\p{N}]+"), "")


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; no words for null text."""
    return _words(_lower(text))


def _stretches(documents: DataFrame, size: int, reach: int) -> DataFrame:
    """A row per ``size`` words of each text: ``doc_id``, the position ``_from`` of the first, and ``_words``.

    ``_words`` also has the ``reach`` words that follow, so that what begins in a stretch can be compared there.
    No row holds more words than that, however long the text is.
    """
    word = "(?:[\\p{L}\\p{N}]++[^\\p{L}\\p{N}]*+)"
    pattern = f"(?=({word}{{1,{size + reach}}}+)){word}{{1,{size}}}+"
    found = F.regexp_extract_all(_lower(F.col("text")), F.lit(pattern), F.lit(1))
    return documents.select("doc_id", F.posexplode(found).alias("_number", "_stretch")).select(
        "doc_id", (F.col("_number") * size).alias("_from"), _words(F.col("_stretch")).alias("_words")
    )


def _seeds(table: DataFrame, masks: dict[str, Column]) -> DataFrame:
    """A row per place ``_at`` in ``_words`` and mask, with the hash ``_seed`` of the words that the mask takes there.

    The hash is null where the window passes the end, or where the mask's condition does not hold.
    """
    at = F.col("_at")
    hashes = [
        F.when(
            applies & (at + len(mask) <= F.size("_words")),
            F.xxhash64(F.lit(int(mask, 2)), *[F.get("_words", at + i) for i, taken in enumerate(mask) if taken == "1"]),
        )
        for mask, applies in masks.items()
    ]
    places = table.withColumn("_at", F.explode(F.sequence(F.lit(0), F.size("_words") - 1)))
    return places.withColumn("_seed", F.explode(F.array(*hashes)))


def overlap_score(segment: Column, item: Column) -> Column:
    """Best score of a stretch of the aligned words: 1 for an equal pair, -1 for a different one."""
    zero = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def step(state: Column, value: Column) -> Column:
        run = F.greatest(F.lit(0), state["run"] + value)
        return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))

    points = F.zip_with(segment, item, lambda a, b: F.when(a == b, 1).otherwise(-1))
    return F.aggregate(points, zero, step, lambda state: state["best"])


def _aligned(stretches: DataFrame, size: int, items: DataFrame, masks: dict[int, tuple[str, ...]]) -> DataFrame:
    """Each hit's part of the document beside the item; a missing head is cut off both."""
    of_items = {mask: F.col("_run") == run for run, some in masks.items() for mask in some}
    seeds = _seeds(items, of_items).filter(F.col("_seed").isNotNull())
    seeds = seeds.select("_item", F.size("_words").alias("item_words"), F.col("_at").alias("_item_at"), "_seed").distinct()
    hits = _seeds(stretches, dict.fromkeys(of_items, F.lit(True))).join(F.broadcast(seeds), "_seed")
    start = F.col("_at") - F.col("_item_at")
    head = F.greatest(F.lit(0), -start)
    # What begins beyond the stretch is found in the next one.  Only the compared words go on from here.
    placed = hits.filter((start < size) & ((start >= 0) | (F.col("_from") == 0))).select(
        "doc_id",
        "_item",
        "item_words",
        (F.col("_from") + start).alias("start_word"),
        F.slice("_words", F.greatest(start, F.lit(0)) + 1, F.col("item_words") - head).alias("segment"),
    )
    cut = F.greatest(F.lit(0), -F.col("start_word"))
    return placed.join(F.broadcast(items.select("_item", "item_id", F.col("_words").alias("_whole"))), "_item").select(
        "doc_id", "item_id", "start_word", "item_words", "segment", F.slice("_whole", cut + 1, F.col("item_words") - cut).alias("item")
    )


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: int = 10,
    masks: tuple[str, ...] = MASKS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document and benchmark item whose texts overlap.

    Columns: ``doc_id``, ``item_id``, ``score`` (see :func:`overlap_score`),
    ``start_word`` (where the item would begin in the document; negative when
    its head is missing) and ``item_words``.  A pair is reported from a score
    of ``min_score``, or from what a shorter item scores with one in five of its
    words replaced.  Items under ``EXACT_WORDS`` words must occur unchanged.

    Texts are compared in lower case without punctuation.  Null and empty
    texts overlap with nothing.  Rows that
    share a ``doc_id`` are reported once, with their best overlap, and so are
    items that share an ``item_id``.

    The benchmark is broadcast in blocks of about ``block_bytes`` bytes of
    text, and each block is searched for in all documents.  Long documents are
    searched stretch by stretch, so memory does not depend on their length.
    """
    words = F.size("_words")
    run = F.when(words < max(SHORT_WORDS, *map(len, masks)), F.least(words, F.lit(3))).otherwise(0)
    listed = benchmark.select("item_id", normal_words(F.col("text")).alias("_words")).filter(words > 0).distinct()
    items = cut_lineage(listed.withColumn("_run", run).withColumn("_item", F.xxhash64("item_id", "_words")))
    kinds = items.groupBy("_run").agg(F.sum(F.octet_length(F.array_join("_words", " "))), F.max(words)).collect()
    searched = {length: ("1" * length,) if length else masks for length, _, _ in kinds} or {0: masks}
    n_blocks = max(1, -(-sum(size for _, size, _ in kinds) // block_bytes))
    reach = max((longest for _, _, longest in kinds), default=0)
    stretch = max(STRETCH_WORDS, 4 * reach)
    texts = _stretches(documents, stretch, reach)
    block = F.pmod(F.col("_item"), F.lit(n_blocks))
    blocks = [_aligned(texts, stretch, items.filter(block == n), searched) for n in range(n_blocks)]
    item_words = F.col("item_words")
    replaced = F.floor(item_words / 5)
    needed = F.when(item_words < EXACT_WORDS, item_words).otherwise(F.least(F.lit(min_score), item_words - 2 * replaced))
    scored = (
        reduce(DataFrame.unionByName, blocks)
        .withColumn("score", overlap_score(F.col("segment"), F.col("item")))
        .filter(F.col("score") >= needed)
    )
    best = F.max(F.struct("score", (-F.col("start_word")).alias("_before"), "item_words"))
    return (
        scored.groupBy("doc_id", "item_id")
        .agg(best.alias("_best"))
        .select("doc_id", "item_id", "_best.score", (-F.col("_best._before")).alias("start_word"), "_best.item_words")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_item_words: int = EXACT_WORDS, **options) -> DataFrame:
    """``documents`` without those that overlap a benchmark item; rows that share a ``doc_id`` go together.

    Items under ``min_item_words`` words drop nothing: an answer such as "4" occurs
    everywhere and proves no leak.
    """
    telling = benchmark.filter(F.size(normal_words(F.col("text"))) >= min_item_words)
    found = benchmark_overlaps(documents, telling, **options).select(F.col("doc_id").alias("_found")).distinct()
    # Written first, so that Spark knows how few they are and need not shuffle the texts to drop them.
    found = write_and_read(found, work_dir(documents.sparkSession, "contaminated"))
    return documents.join(found, documents["doc_id"].eqNullSafe(found["_found"]), "left_anti")
