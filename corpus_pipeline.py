"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the one
before it kept; :func:`run` writes each result and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.decontamination import drop_contaminated
from skyframe.llm.language_id import MAX_BITS, UNDETERMINED, identify_languages, train_language_model
from skyframe.llm.line_dedup import drop_frequent_lines
from skyframe.llm.packing import pack_documents
from skyframe.llm.shingle_join import similar_documents
from skyframe.session import work_dir
from skyframe.sources.store import write_and_read
from skyframe.sources.tables import read_table

#: How many bits a text may cost beyond evenly likely letters before it counts as no language.
SPARE_BITS = 256


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language; texts without letters and streams of random characters go.

    Languages are learned from the table's own labels.  Without any labelled
    text, every document with a letter stays; an empty table stays empty.
    """
    if docs.filter("text is not null and lang is not null").isEmpty():
        return docs.filter(F.col("text").rlike("\\p{L}"))
    # The other columns travel as one, so that none can clash with those that are added.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    found = identify_languages(docs.select("text", others), train_language_model(docs))
    excess = (F.col("bits_per_byte") - MAX_BITS) * F.octet_length("text")
    return found.filter((F.col("lang_pred") != UNDETERMINED) & (excess <= SPARE_BITS)).select("text", "doc.*").select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without the lines found in many groups of near copies.

    A line counts once per group, so that near copies do not take each other's text before the next stage keeps one.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", others)
    families = similar_documents(rows.select("doc_id", "text")).select("doc_id", F.col("component_id").alias("family"))
    cleaned = drop_frequent_lines(rows, spare_copies=True, families=families).select("text", "doc.*")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every group of near copies: the one with the smallest id.

    Rows with a null id take part like all others; one of them stays only
    where no row of its group has an id.  Rows that share an id are judged
    each by its own text.
    """
    # Written once, so that every later read sees the same row numbers.
    rows = write_and_read(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("mark"), F.struct(*docs.columns).alias("doc")
        ),
        work_dir(spark, "numbered_rows"),
    )
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark", "row")
    first = groups.join(rows.select("row", "mark", "doc.doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; rows with a null or shared id are judged each by its own text."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct(*docs.columns).alias("doc"))
    return drop_contaminated(rows, read_table(spark, tables_dir, "benchmark")).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The kept documents as pieces of full training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language identification", keep_languages),
    ("line deduplication", drop_common_lines),
    ("near-copy groups", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``; every stage's result stays in the session's work folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_read(stage(spark, docs, tables_dir), work_dir(spark, "corpus"))
    return docs
