"""Rules the jobs promise: early rejection, failing samples, replacement by path."""

from __future__ import annotations

import os

import pytest

from skyframe.plans import archive, catalog


def test_unknown_measurement_fails_before_reading(spark, tmp_path):
    folder = str(tmp_path / "tables")
    spark.createDataFrame([("p", 1.0)], "path string, mag_iso double").write.parquet(
        os.path.join(folder, "detections.parquet")
    )
    with pytest.raises(ValueError, match="unknown catalog variables: FLUX_AUTO"):
        catalog.select_measurements(spark, folder, keys=("MAG_ISO", "FLUX_AUTO"))
    out = catalog.select_measurements(spark, folder, keys=("mag_iso",))
    assert out.columns == ["path", "mag_iso"]


def test_sample_larger_than_archive_fails(spark, data_root):
    with pytest.raises(ValueError, match="asked for 5000 image files but only"):
        archive.sample_images(spark, os.path.join(data_root, "sf0.01"), n=5000)
    sample = archive.sample_images(spark, os.path.join(data_root, "sf0.01"), n=5).collect()
    assert len(sample) == 5


def run_log(spark, folder, rows):
    """A made-up run log of ``(run_id, path, attempt, text)``, all successful."""
    values = ", ".join(f"({i}, '{path}', {attempt}, '{text}')" for i, path, attempt, text in rows)
    log = spark.sql(f"select * from values {values} as t(run_id, path, attempt, stdout)").selectExpr(
        "cast(run_id as bigint) run_id", "path", "attempt", "array('NUMBER', 'MAG_ISO') param_keys",
        "timestamp'2020-01-01' started_at", "timestamp'2020-01-01' finished_at", "timestamp'2020-01-01' logged_at",
        "0 exit_code", "stdout", "'' stderr",
    )
    log.write.parquet(os.path.join(folder, "detector_runs.parquet"))
    return folder
