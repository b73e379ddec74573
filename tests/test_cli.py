"""The command-line entry point."""

from __future__ import annotations

import os

from skyframe.__main__ import main


def test_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["pointing_cut_counts", os.path.join(data_root, "sf0.01"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["ra_deg", "dec_deg", "runid", "count"] and written.count() > 0


def test_explains_a_job(spark, data_root, capsys):
    assert main(["position_counts", os.path.join(data_root, "sf0.01"), "--explain"]) == 0
    assert "HashAggregate" in capsys.readouterr().out
