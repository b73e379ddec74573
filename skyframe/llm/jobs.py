"""The operators applied to a folder of tables: ``documents`` and, where needed, ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.decontamination import benchmark_overlaps
from skyframe.llm.divergence import source_divergence
from skyframe.llm.language_id import identify_languages, train_language_model
from skyframe.llm.line_dedup import drop_frequent_lines
from skyframe.llm.packing import pack_documents
from skyframe.llm.quality_rules import judge_quality
from skyframe.llm.repeated_passages import remove_repeated_passages
from skyframe.llm.sharding import shard_documents
from skyframe.llm.shingle_join import similar_documents
from skyframe.llm.token_counts import count_tokens
from skyframe.llm.toxicity import score_toxicity, train_toxicity_model
from skyframe.llm.training_order import write_training_order, written_sequences
from skyframe.session import work_dir
from skyframe.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the passage and how well it matches."""
    return benchmark_overlaps(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def frequent_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of what is left."""
    cleaned = drop_frequent_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    placed = shard_documents(
        read_table(spark, tables_dir, "documents"), 24, work_dir(spark, "slot_map")
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ, and each source's most telling terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts, the rules it failed and whether it is kept."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules",
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it had and lost to repeated passages, and a digest of what is left."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest id."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def _learnable() -> Column:
    """Whether a document may be learned from; the others test the model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a model that learned from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(documents.filter(_learnable()))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (~_learnable()).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def toxic_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """How likely every document is toxic, by models that learned from two thirds of the labels."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # Labels grow with the corpus, so they meet the texts in a shuffle at every size and are never broadcast.
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(_learnable()).distinct()
    model = train_toxicity_model(documents.filter(_learnable()).join(labels.hint("merge"), "doc_id"))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        (~_learnable()).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "text_ratio",
        "stretch_ratio",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    documents = read_table(spark, tables_dir, "documents")
    pieces = pack_documents(documents, _tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    documents = read_table(spark, tables_dir, "documents")
    counted = count_tokens(documents, _tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as shuffled binary shards and list every sequence in them."""
    target = work_dir(spark, "training_order")
    documents = read_table(spark, tables_dir, "documents")
    write_training_order(documents, _tokenizer("byte_bpe_50k.json"), 50256, target)
    return written_sequences(spark, target, with_ids=False)
