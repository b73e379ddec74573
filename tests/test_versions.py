"""The stored catalog: versions, bands, and updates that rewrite only what changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from skyframe.sources import versions


def test_versions_share_unchanged_parts(spark, tmp_path):
    target = str(tmp_path / "catalog")
    rows = spark.createDataFrame([(f"p{i}", "gr "[i % 3], i) for i in range(60)], "path string, filter string, n int")
    assert versions.write_version(rows, target) == 0
    one = rows.filter("path = 'p5'").select("filter", versions.path_bucket().alias("bucket"))
    part = rows.withColumn("bucket", versions.path_bucket()).join(one, ["filter", "bucket"], "left_semi").select(*rows.columns)
    assert versions.write_version(part.withColumn("n", F.col("n") + 100), target, one) == 1
    now = {tuple(r) for r in versions.read_version(spark, target, rows.schema).collect()}
    before = {tuple(r) for r in versions.read_version(spark, target, rows.schema, version=0).collect()}
    moved = {tuple(r) for r in part.collect()}
    assert before == {tuple(r) for r in rows.collect()} and ("p5", " ", 5) in moved
    assert now == (before - moved) | {(p, f, n + 100) for p, f, n in moved}
    assert versions.read_version(spark, target, rows.schema, bands=["g"]).count() == 20
    assert versions.write_version(part.filter("false"), target, one) == 2
    assert versions.read_version(spark, target, rows.schema).count() == 60 - len(moved)
    with pytest.raises(ValueError, match="no table"):
        versions.read_version(spark, str(tmp_path / "nothing"), rows.schema)
