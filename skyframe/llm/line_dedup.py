"""Dropping lines that many documents share, such as menus and licence notices."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.llm.text import stripped
from skyframe.session import work_dir
from skyframe.sources.store import write_and_read


def drop_frequent_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_key_chars: int = 1,
    spare_copies: bool = False,
    families: DataFrame | None = None,
) -> DataFrame:
    """``documents`` whose ``text`` lacks the lines found in ``min_documents`` documents or more.

    Lines are compared by key: ASCII white space stripped at both ends, A-Z in
    lower case.  Keys under ``min_key_chars`` characters are never dropped.
    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of
    those names.  A null or empty text counts as one empty line and comes out
    empty.  Rows that share a ``doc_id`` count as one document and lose the
    same keys; null ids count as one document too.

    With ``spare_copies`` a line counts once per distinct text, however many
    documents repeat that text, and a text that would lose all its lines stays
    whole.  So a later step can still keep one of each group of copies.  With
    ``families`` (``doc_id`` and ``family``, which near copies have in common), a line counts once per family instead.

    Keys are compared as 64-bit hashes.  Line positions and hashes are written
    once; the text itself moves only in the last join, by ``doc_id``.
    """
    spark = documents.sparkSession
    lower = F.translate(F.coalesce(F.col("text"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    keys = F.transform(
        F.split(lower, "\n"),
        lambda line: F.when(F.length(stripped(line)) >= max(1, min_key_chars), F.xxhash64(stripped(line))),
    )
    # Rows of one doc_id are told apart by the hash of their text.
    row = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text_hash")]
    lines = write_and_read(
        documents.select(*row, F.posexplode(keys).alias("_pos", "_key")).filter(F.col("_key").isNotNull()),
        work_dir(spark, "line_keys"),
    )
    # A null id must count as a document, which count(distinct) alone would skip.
    counted, found = F.struct("_text_hash" if spare_copies else "_id"), lines
    if families is not None:
        named = families.select(F.col("doc_id").alias("_id"), F.col("family").alias("_family"))
        counted, found = F.struct("_family"), lines.select("_id", "_key").join(named, "_id")
    frequent = (
        found.groupBy("_key")
        .agg(F.count_distinct(counted).alias("_documents"))
        .filter(F.col("_documents") >= min_documents)
        .select("_key")
    )
    dropped = (
        lines.join(frequent, "_key")
        .groupBy("_id", "_text_hash")
        .agg(F.collect_set("_pos").alias("_dropped"))
    )
    # The caller's columns travel as one, so that no name of theirs can clash.
    others = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    texts = documents.select(F.struct(*others).alias("_row"), F.xxhash64("text").alias("_hash"))
    joined = texts.join(
        dropped, F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash")), "left"
    ).withColumn("_lines", F.split(F.coalesce("_row.text", F.lit("")), "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    text = F.when(F.col("_dropped").isNull(), F.coalesce("_row.text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    )
    results = F.struct(
        text.alias("text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    # Filters that follow must not be moved below the generator, where each would split the text anew.
    cleaned = joined.select("_row", F.explode(F.array(results)).alias("_new"))
    if spare_copies:
        emptied = (F.col("_new.n_dropped") > 0) & (F.length(stripped(F.col("_new.text"))) == 0)
        whole = F.struct(F.col("_row.text").alias("text"), "_new.n_lines", F.lit(0).cast("long").alias("n_dropped"))
        cleaned = cleaned.select("_row", F.when(emptied, whole).otherwise(F.col("_new")).alias("_new"))
    return cleaned.select(
        *[F.col("_new.text") if c == "text" else F.col("_row").getField(c).alias(c) for c in others],
        "_new.n_lines",
        "_new.n_dropped",
    )
