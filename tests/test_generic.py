"""Generic per-file operators and strict field conversion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyframe.functions.columns import fields_to_double, split_fields
from skyframe.operators.archive import flat_map_images, map_images


def files_frame(spark):
    rows = [("/a/x.fits", bytearray(b"abc")), ("/a/y.fits", bytearray(b"")), ("/a/z.fits", bytearray(b"hello"))]
    return spark.createDataFrame(rows, "path string, content binary")


def test_map_images_one_row_per_file(spark):
    out = map_images(files_frame(spark), lambda path, data: {"path": path, "size": len(data)}, "path string, size int")
    assert sorted(tuple(r) for r in out.collect()) == [("/a/x.fits", 3), ("/a/y.fits", 0), ("/a/z.fits", 5)]


def test_flat_map_images_any_number_of_rows(spark):
    def letters(path, data):
        return [{"path": path, "byte": b} for b in bytes(data)]

    out = flat_map_images(files_frame(spark), letters, "path string, byte int")
    assert out.count() == 8
    assert out.filter(F.col("path") == "/a/y.fits").count() == 0


def test_fields_to_double(spark):
    df = spark.createDataFrame([("  1 2.5\t-3e2 ",)], "line string")
    row = df.select(fields_to_double(split_fields("line")).alias("v")).collect()[0]
    assert row.v == [1.0, 2.5, -300.0]
    bad = spark.createDataFrame([("1 nan",)], "line string")
    with pytest.raises(Exception, match="not a number"):
        bad.select(fields_to_double(split_fields("line"))).collect()


def test_numbers_are_written_as_plain_decimals(spark):
    from skyframe.functions.columns import float_text

    expected = {0.0005: "0.0005", -0.00001: "-0.00001", 240.0: "240.0", 0.0: "0.0", 1e7: "10000000.0", 2e-3: "0.002",
                214.86325: "214.86325", 0.1 + 0.2: "0.30000000000000004", -12.5: "-12.5", 1e300: "1.0E300"}
    rows = spark.createDataFrame([(v,) for v in [*expected, None]], "v double").select("v", float_text("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == {**expected, None: None}
