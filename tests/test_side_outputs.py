"""Quarantines and reports that jobs write beside their main table."""

from __future__ import annotations

import os

import duckdb
from tablecheck import assert_same_rows, tables

from skyframe.plans import archive, catalog


def test_materialized_catalog_reports_unmatched_detections(spark, data_root, tmp_path):
    tables_dir = tables(data_root, "odd")
    target = str(tmp_path / "catalog")
    table = catalog.materialize_catalog(spark, tables_dir, target=target)
    pointed = {r.path for r in archive.build_pointings(spark, tables_dir).collect()}
    detections = duckdb.sql(f"SELECT path FROM '{tables_dir}/detections.parquet'").fetchall()
    matched = [p for (p,) in detections if p in pointed]
    unmatched = [p for (p,) in detections if p not in pointed]
    assert table.count() == len(matched)
    report = spark.read.json(target + "_report").collect()[0]
    assert report.rows == len(unmatched) and report.paths == len(set(unmatched))
    assert_same_rows(table.collect(), catalog.attach_header(spark, tables_dir).collect())
