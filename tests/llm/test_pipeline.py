"""The whole corpus pipeline on planted cases."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from skyframe.session import work_dir


@pytest.fixture(scope="module")
def tables_dir(spark, corpus):
    """Made-up documents with a copy, a common line, a benchmark passage and random characters."""
    rng = random.Random(1)
    base = [r for r in corpus.filter("lang = 'en' and n_chars between 800 and 3000").orderBy("doc_id").collect()]
    rows = [(i, f"{r.text}\nHome - News - Our team", "en", r.source, 0) for i, r in enumerate(base[:30])]
    words = base[35].text.split()[:40]
    noise = "".join(rng.choice("bcdfghjklmnpqrstvwxzBCDFGHJKLMNPQRSTVWXZ0123456789") for _ in range(3000))
    rows += [(100, rows[3][1], "en", "web", 0), (101, f"{base[36].text} {' '.join(words)}", "en", "web", 0), (102, noise, None, "web", 0)]
    folder = work_dir(spark, "test_tables")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, " ".join(words))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, gone = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, tables_dir).cache()
        assert docs.columns == columns
        gone.append(before - {r.doc_id for r in docs.collect()})
    assert gone == [{102}, set(), gone[2], {101}] and 100 in gone[2]
    assert docs.filter("text like '%Our team%'").count() == 0


def test_one_of_many_copies_stays(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    alone = corpus_pipeline.drop_common_lines(spark, docs, tables_dir).filter("doc_id = 5").first()
    copied = spark.range(200, 230).withColumnRenamed("id", "doc_id").crossJoin(docs.filter("doc_id = 5").drop("doc_id"))
    cleaned = corpus_pipeline.drop_common_lines(spark, docs.unionByName(copied), tables_dir).cache()
    kept = corpus_pipeline.keep_one_of_each_group(spark, cleaned, tables_dir)
    assert kept.filter("doc_id = 5 or doc_id >= 200").collect() == [alone] and alone.n_chars > 500


def test_one_of_many_near_copies_stays_whole(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumns({"score": F.lit(7), "n_lines": F.lit("mine")})
    text = docs.filter("doc_id = 5").first().text.replace("\nHome - News - Our team", "")
    near = docs.filter("doc_id = 5").drop("doc_id").crossJoin(spark.range(200, 212).withColumnRenamed("id", "doc_id"))
    near = near.withColumn("text", F.concat(F.lit(text + "\n"), F.lit("copy number "), F.col("doc_id").cast("string")))
    docs = docs.filter("doc_id != 5").unionByName(near)
    for stage in (corpus_pipeline.keep_languages, corpus_pipeline.drop_common_lines, corpus_pipeline.keep_one_of_each_group):
        docs = stage(spark, docs, tables_dir).cache()
    (kept,) = docs.filter("doc_id >= 200").collect()
    assert kept.text.endswith("\ncopy number 200") and len(kept.text) > 0.9 * len(text)
    assert {(r.score, r.n_lines) for r in docs.collect()} == {(7, "mine")}


def test_short_benchmark_items_drop_nothing(spark, tables_dir):
    folder = work_dir(spark, "test_tables")
    spark.createDataFrame([(0, "the"), (1, "4"), (2, "of the")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).count() == docs.count()


def test_run_packs_what_is_left(spark, tables_dir):
    packed = corpus_pipeline.run(spark, tables_dir)
    assert {100, 101, 102}.isdisjoint({r.doc_id for r in packed.select("doc_id").collect()})
    assert packed.filter("doc_id < 30").select("doc_id").distinct().count() > 15


@pytest.fixture(scope="module")
def plain(awkward):
    """The awkward rows with the columns of a documents table."""
    return awkward.selectExpr("doc_id", "text", "lang", "source", "cast(null as long) as n_chars")


def test_rows_without_an_id_of_their_own(spark, plain, tables_dir):
    kept = corpus_pipeline.keep_one_of_each_group(spark, plain, tables_dir).select("doc_id", "text").collect()
    once = {(r.doc_id, r.text) for r in plain.collect()} - {(5, "a B c D")}
    assert sorted(map(tuple, kept), key=repr) == sorted(once, key=repr)
    passage = spark.read.parquet(f"{tables_dir}/benchmark.parquet").first().text
    leaked = plain.filter("text = 'one'").selectExpr("cast(null as long) as doc_id", f"'{passage}' as text", "lang", "source", "n_chars")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, plain.unionByName(leaked), tables_dir)
    assert sorted(clean.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_awkward_rows(spark, plain, tables_dir):
    folder = work_dir(spark, "test_tables")
    plain.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{tables_dir}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0 and packed.filter("doc_id is null").count() == 1


def test_tables_without_labels(spark, plain, tables_dir):
    unlabelled = plain.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_languages(spark, unlabelled, tables_dir)
    expected = [r for r in unlabelled.collect() if any(c.isalpha() for c in r.text or "")]
    assert sorted(kept.collect(), key=repr) == sorted(expected, key=repr)
    folder = work_dir(spark, "test_tables")
    plain.filter("false").write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{tables_dir}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
