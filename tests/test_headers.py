"""Pointing jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import os
import re

import duckdb
import pytest
from tablecheck import assert_same_rows, tables

from skyframe.plans import archive

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
CARD_VALUE = re.compile(r"^\s*'((?:[^']|'')*)'")
CANDIDATE = re.compile(r"^/archive/raw/[^/]+/[^/]+\.fits$")


def primary_header(content: bytes):
    """Keyword map of the first header, or None when no END card is present."""
    values = {}
    for start in range(0, len(content) - 79, 80):
        text = content[start : start + 80].decode("latin-1")
        if text.startswith("END     "):
            return values
        if text[8:10] != "= ":
            continue
        key = text[:8].strip()
        match = CARD_VALUE.match(text[10:])
        value = match.group(1).replace("''", "'").rstrip() if match else text[10:].split("/")[0].strip()
        values.setdefault(key, value)
    return None


def expected_pointings(tables_dir: str):
    rows, rejects = [], []
    files = duckdb.sql(f"SELECT path, content FROM '{tables_dir}/fits_files.parquet'").fetchall()
    for path, content in files:
        if not CANDIDATE.match(path):
            continue
        if not content:
            rejects.append((path, "empty"))
            continue
        header = primary_header(bytes(content))
        if header is None:
            rejects.append((path, "no_end"))
            continue
        missing = [k for k in ("RA_DEG", "DEC_DEG", "FILTER", "RUNID") if k not in header]
        if missing:
            rejects.append((path, f"missing_{missing[0]}"))
            continue
        ra, dec = (header[k].strip().replace("D", "E") for k in ("RA_DEG", "DEC_DEG"))
        if not (NUMBER.match(ra) and NUMBER.match(dec)):
            rejects.append((path, "bad_number"))
            continue
        if header["FILTER"].rstrip(" ") == "":
            rejects.append((path, "empty_filter"))
            continue
        rows.append((path, float(ra), float(dec), header["FILTER"][0], header["RUNID"]))
    return rows, rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_pointings_and_rejects(spark, data_root, folder):
    tables_dir = tables(data_root, folder)
    rows, rejects = expected_pointings(tables_dir)
    assert_same_rows(archive.build_pointings(spark, tables_dir).collect(), rows)
    assert_same_rows(archive.invalid_headers(spark, tables_dir).collect(), rejects)


def test_pointing_cut_is_strict(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    rows, _ = expected_pointings(tables_dir)
    assert any(r[1] == 240.0 for r in rows)
    expected = [r for r in rows if r[1] < 240.0]
    assert_same_rows(archive.pointing_cut(spark, tables_dir).collect(), expected)


def test_header_prefix_falls_back_to_whole_file(spark, tmp_path):
    from fitsbuild import card, primary

    from skyframe.operators import headers

    many = [card("HISTORY", f"line {i}") for i in range(400)]
    pointing = [card("RA_DEG", "1.5"), card("DEC_DEG", "2.5"), card("FILTER", "'g.x'"), card("RUNID", "7")]
    content = primary(many + pointing)
    df = spark.createDataFrame(
        [("/archive/raw/g/long.fits", len(content), bytearray(content))], "path string, length bigint, content binary"
    )
    got = headers.build_pointings(df).collect()
    assert [tuple(r) for r in got] == [("/archive/raw/g/long.fits", 1.5, 2.5, "g", "7")]


def test_sample_does_not_depend_on_partitioning(spark, data_root):
    from skyframe.operators.archive import sample_images, scan_images
    from skyframe.sources.tables import read_table

    images = scan_images(read_table(spark, os.path.join(data_root, "sf0.1"), "fits_files"))
    one = sorted(r.path for r in sample_images(images.coalesce(1), 18, 42).collect())
    many = sorted(r.path for r in sample_images(images.repartition(7), 18, 42).collect())
    assert one == many and len(one) == 18


def test_read_headers_operator_splits_readable_and_rejected(spark, data_root):
    from skyframe.operators import archive as archive_ops
    from skyframe.operators import headers
    from skyframe.sources.tables import read_table

    tables_dir = tables(data_root, "sf0.1")
    files = archive_ops.candidate_files(read_table(spark, tables_dir, "fits_files"))
    ok, bad = headers.read_headers(files)
    contents = duckdb.sql(f"SELECT path, content FROM '{tables_dir}/fits_files.parquet'").fetchall()
    expected_ok, expected_bad = {}, []
    for path, content in contents:
        if not CANDIDATE.match(path):
            continue
        header = primary_header(bytes(content)) if content else None
        if header is None:
            expected_bad.append((path, "empty" if not content else "no_end"))
        else:
            expected_ok[path] = header
    assert {r.path: dict(r.header) for r in ok.collect()} == expected_ok
    assert_same_rows(bad.collect(), expected_bad)


def test_pointing_analyses_against_python(spark, data_root):
    import math
    from collections import Counter, defaultdict

    tables_dir = tables(data_root, "sf0.1")
    rows, _ = expected_pointings(tables_dir)
    counts = Counter((ra, dec, runid) for _, ra, dec, _, runid in rows)
    assert_same_rows(archive.pointing_counts(spark, tables_dir).collect(), [(*k, n) for k, n in counts.items()])
    cells = Counter((math.floor(ra), math.floor(dec)) for _, ra, dec, _, _ in rows)
    assert_same_rows(archive.pointing_coverage(spark, tables_dir).collect(), [(*k, n) for k, n in cells.items()])
    groups = defaultdict(list)
    for _, ra, dec, band, runid in rows:
        groups[(runid, band)].append((ra, dec))
    expected = [(runid, band, len(v), len(set(v))) for (runid, band), v in groups.items()]
    assert_same_rows(archive.runs_per_band(spark, tables_dir).collect(), expected)
    mismatched = [(p, p.split("/")[3], band) for p, _, _, band, _ in rows if band != p.split("/")[3]]
    assert_same_rows(archive.band_directory_mismatch(spark, tables_dir).collect(), mismatched)


def test_keyword_inventory_against_python(spark, data_root):
    from collections import Counter

    tables_dir = tables(data_root, "sf0.1")
    contents = duckdb.sql(f"SELECT path, content FROM '{tables_dir}/fits_files.parquet'").fetchall()
    counts = Counter()
    for path, content in contents:
        if CANDIDATE.match(path) and content:
            header = primary_header(bytes(content))
            if header is not None:
                counts.update(k for k in header if k not in ("COMMENT", "HISTORY", ""))
    assert_same_rows(archive.header_keyword_inventory(spark, tables_dir).collect(), list(counts.items()))
