"""Streams stopped and restarted between deliveries end equal to the batch jobs."""

from __future__ import annotations

import os

import duckdb
from tablecheck import assert_same_rows, tables

from skyframe.operators.archive import DEFAULT_ROOT, newest_versions
from skyframe.plans import archive, frames
from skyframe.streaming import catalog, pointings


def deliver(tables_dir: str, table: str, order_by: str, out_dir: str, parts: int, descending: bool = False):
    """Split a table into ``parts`` Parquet files in arrival order; returns their paths."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    con.execute(
        f"CREATE TABLE t AS SELECT *, ntile({parts}) OVER (ORDER BY {order_by} {'DESC' if descending else ''}) AS part "
        f"FROM read_parquet('{tables_dir}/{table}.parquet')"
    )
    staged = []
    for part in range(1, parts + 1):
        path = os.path.join(out_dir, f"staged_{part}.parquet.tmp")
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM t WHERE part = {part}) TO '{path}' (FORMAT parquet)")
        staged.append(path)
    return staged


def publish(staged_path: str) -> None:
    os.replace(staged_path, staged_path[: -len(".tmp")].replace("staged_", "delivery_"))


def test_pointing_stream_with_restarts(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.01")
    source = str(tmp_path / "listing")
    target = str(tmp_path / "pointings")
    checkpoint = str(tmp_path / "checkpoint")
    staged = deliver(tables_dir, "fits_files", "modification_time", source, 3)
    for path in staged:
        publish(path)
        query = pointings.start(spark, source, target, checkpoint, file_glob="delivery_*.parquet")
        query.awaitTermination()
    again = pointings.start(spark, source, target, checkpoint, file_glob="delivery_*.parquet")
    again.awaitTermination()
    expected = archive.build_pointings(spark, tables_dir).collect()
    assert_same_rows(pointings.pointing_table(spark, target).collect(), expected)


def test_catalog_stream_equals_batch_catalog(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.01")
    source = str(tmp_path / "listing")
    target = str(tmp_path / "catalog")
    checkpoint = str(tmp_path / "checkpoint")
    for path in deliver(tables_dir, "fits_files", "modification_time", source, 2):
        publish(path)
        catalog.start(spark, source, target, checkpoint, file_glob="delivery_*.parquet").awaitTermination()
    expected = frames.build_catalog(spark, tables_dir).collect()
    assert_same_rows(catalog.catalog(spark, target).collect(), expected)


def deliver_where(tables_dir: str, table: str, first: str, out_dir: str):
    """Two deliveries: the rows matching ``first`` (an SQL condition), then all others."""
    os.makedirs(out_dir, exist_ok=True)
    con = duckdb.connect()
    source = f"read_parquet('{tables_dir}/{table}.parquet')"
    staged = []
    for part, condition in ((1, first), (2, f"NOT ({first})")):
        path = os.path.join(out_dir, f"staged_{part}.parquet.tmp")
        con.execute(f"COPY (SELECT * FROM {source} WHERE {condition}) TO '{path}' (FORMAT parquet)")
        staged.append(path)
    return staged


def test_catalog_stream_survives_a_delivery_without_images(spark, data_root, tmp_path):
    tables_dir = tables(data_root, "sf0.1")
    listing = str(tmp_path / "listing")
    for path in deliver_where(tables_dir, "fits_files", "path NOT LIKE '%.fits'", listing):
        publish(path)
        query = catalog.start(spark, listing, str(tmp_path / "c"), str(tmp_path / "cc"), "delivery_*.parquet")
        query.awaitTermination()
    expected = frames.build_catalog(spark, tables_dir).collect()
    assert_same_rows(catalog.catalog(spark, str(tmp_path / "c")).collect(), expected)


def listing_row(path: str, day: int, ra: float):
    """A made-up listing row: an image file that holds a primary header only."""
    import datetime as dt

    cards = ["SIMPLE  =                    T", f"RA_DEG  = {ra}", "DEC_DEG = 52.0", "FILTER  = 'g.MP9401'", "RUNID   = '05AL01'", "END"]
    content = "".join(card.ljust(80) for card in cards).ljust(2880).encode()
    return path, dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc), len(content), bytearray(content)


def test_newest_of_two_versions_in_one_batch_counts(spark, tmp_path):
    path = f"{DEFAULT_ROOT}/g/a.fits"
    old, new = listing_row(path, 1, 10.0), listing_row(path, 2, 20.0)
    for name, rows in (("old_first", [old, new]), ("new_first", [new, old, new])):
        batch = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
        assert [r.modification_time for r in newest_versions(batch).collect()] == [
            r.modification_time for r in batch.orderBy("modification_time", ascending=False).limit(1).collect()
        ]
        target = str(tmp_path / name)
        pointings.record_batch(batch, 0, target)
        assert [r.ra_deg for r in pointings.pointing_table(spark, target).collect()] == [20.0]


def stored_as_folder(spark, tables_dir: str, table: str, folder) -> str:
    """Write a table as a folder of three files; returns the folder of tables."""
    spark.read.parquet(f"{tables_dir}/{table}.parquet").repartition(3).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)
