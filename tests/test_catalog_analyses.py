"""Catalog analyses that SQL cannot state exactly, against brute force in Python."""

from __future__ import annotations

import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from tablecheck import assert_same_rows, tables
from pyspark.sql import functions as F

from skyframe.operators import catalog as ops
from skyframe.operators.catalog import round_half_away
from skyframe.plans import archive, catalog


def detections(data_root, folder):
    return duckdb.sql(f"SELECT * FROM '{tables(data_root, folder)}/detections.parquet'").fetchall()


def exact_round(value, decimals):
    if value is None:
        return None
    q = Decimal(value).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP)
    return float(q)


def test_rounding_uses_exact_binary_value(spark):
    # Values whose shortest decimal form ends in a 5 at the fifth place.
    values = [0.00015, 214.86325, -1.00005, 0.03125, 2.5, -2.5, 1e-9, 123456.78905]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_half_away("v", 4).alias("r")).collect()]
    assert got == [exact_round(v, 4) for v in values]
    got0 = [r.r for r in df.select(round_half_away("v", 0).alias("r")).collect()]
    assert got0 == [exact_round(v, 0) for v in values]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rounded_position_counts(spark, data_root, folder):
    rows = detections(data_root, folder)
    counts = Counter((exact_round(r[9], 4), exact_round(r[10], 4)) for r in rows)
    expected = [(a, d, n) for (a, d), n in counts.items()]
    got = catalog.rounded_position_counts(spark, tables(data_root, folder)).collect()
    assert_same_rows(got, expected)


def test_pointing_preview_text(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    rows = sorted(archive.build_pointings(spark, tables_dir).collect(), key=lambda r: r.path.encode("utf-8"))[:10]
    got = archive.pointing_preview(spark, tables_dir).collect()[0]
    assert got.ra_list == ",".join(repr(r.ra_deg) for r in rows)
    assert got.dec_list == ",".join(repr(r.dec_deg) for r in rows)


def test_quantiles_within_rank_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    joined = catalog.attach_header(spark, tables_dir).filter(F.col("mag_iso") != 99).select("filter", "mag_iso")
    by_band = {}
    for r in joined.collect():
        by_band.setdefault(r.filter, []).append(r.mag_iso)
    result = catalog.band_magnitude_quantiles(spark, tables_dir).collect()
    assert {r.filter for r in result} == set(by_band)
    for r in result:
        values = by_band[r.filter]
        n = len(values)
        assert r.n == n
        for p, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            below = sum(v < q for v in values)
            at_or_below = sum(v <= q for v in values)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_positions_within_five_percent(spark, data_root, folder):
    rows = detections(data_root, folder)
    exact = len({(r[9], r[10]) for r in rows if r[9] is not None and r[10] is not None})
    got = catalog.approx_distinct_positions(spark, tables(data_root, folder)).collect()[0]
    assert got.rows == len(rows)
    assert abs(got.positions - exact) <= 0.05 * exact
    again = catalog.approx_distinct_positions(spark, tables(data_root, folder)).collect()[0]
    assert again.positions == got.positions


def sky_cell(ra, dec, size):
    """Declination band, and the step of right ascension in it."""
    import math

    band = math.floor(dec / size)
    return min(math.floor(ra % 360 / 360 * steps_around(band, size)), steps_around(band, size) - 1), band


def steps_around(band, size):
    import math

    return max(1, math.floor(360 * math.cos(math.radians(min(90, abs((band + 0.5) * size) + 2 * size))) / size))


def test_close_pairs_are_one_source_anywhere_on_the_sky(spark):
    """Pairs 0.8 arcseconds apart, placed in every direction around made-up positions."""
    import math
    import random

    rng = random.Random(4)
    places = [(rng.uniform(0, 360), rng.uniform(-89.9, 89.9)) for _ in range(300)]
    places += [(ra, 5.0 + i) for i, ra in enumerate([0.0, 1e-5, 359.99999, 360.0] * 10)] + [(215.0, 52.0), (10.0, 89.99)]
    rows, apart = [], 0.8 / 3600
    for ra, dec in places:
        angle = rng.uniform(0, 2 * math.pi)
        moved = (ra + apart * math.cos(angle) / math.cos(math.radians(dec))) % 360, dec + apart * math.sin(angle)
        rows += [(f"a{len(rows)}", ra, dec), (f"b{len(rows)}", *moved)]
    table = spark.createDataFrame(rows, "path string, alpha_sky double, delta_sky double")
    others = [F.lit(1.0).alias(c) for c in ops.CATALOG_COLUMNS if c not in table.columns]
    sources = ops.source_association(table.select("*", *others)).collect()
    assert len(sources) == len(places) and {r.detections for r in sources} == {2}


def test_faint_source_beside_a_brighter_one_in_its_cell(spark):
    """Two made-up stars in opposite corners of one cell, each seen in 50 images."""
    size, band = 1 / 3600, 36_000
    step = 360 / steps_around(band, size)
    rows = [(f"image{i}", number, 15.0 + 5 * number, (7 + at) * step, (band + at) * size) for i in range(50) for number, at in ((0, 0.05), (1, 0.95))]
    rows.append(("image0", 2, 20.0, float("nan"), 3.0))
    table = spark.createDataFrame(rows, "path string, number int, mag_iso double, alpha_sky double, delta_sky double")
    others = [F.lit(1.0).alias(c) for c in ops.CATALOG_COLUMNS if c not in table.columns]
    sources = ops.source_association(table.select("*", *others)).collect()
    assert sorted((r.source_number, r.detections, r.exposures) for r in sources) == [(0, 50, 50), (1, 50, 50), (2, 1, 1)]


def test_source_repeatability_against_python(spark, data_root):
    import math

    tables_dir = os.path.join(data_root, "sf0.1")
    bands = {r.path: r.filter for r in archive.build_pointings(spark, tables_dir).collect()}
    cell = 1.0 / 3600.0
    groups = {}
    for r in {(r[0], r[1], r[2]): r for r in detections(data_root, "sf0.1")}.values():
        path, mag, ra, dec = r[0], r[4], r[9], r[10]
        if mag == 99 or ra is None or dec is None or path not in bands:
            continue
        key = (bands[path], *sky_cell(ra, dec, cell))
        groups.setdefault(key, []).append((path, mag))
    expected = []
    for (band, rc, dc), members in groups.items():
        mags = [m for _, m in members]
        mean = sum(mags) / len(mags)
        scatter = math.sqrt(max(sum(m * m for m in mags) / len(mags) - mean * mean, 0.0))
        expected.append((band, rc, dc, len({p for p, _ in members}), len(mags), mean, scatter))
    got = catalog.source_repeatability(spark, tables_dir).collect()
    assert len(got) == len(expected)
    by_key = {(r[0], r[1], r[2]): r for r in expected}
    for row in got:
        e = by_key[(row.filter, row.ra_cell, row.dec_cell)]
        assert (row.exposures, row.detections) == (e[3], e[4])
        assert row.mean_mag == pytest.approx(e[5]) and row.mag_scatter == pytest.approx(e[6], abs=1e-6)
    assert any(row.exposures > 1 for row in got)


def test_exposure_depth_against_python(spark, data_root):
    tables_dir = tables(data_root, "odd")
    pointings = {r.path: (r.filter, r.runid) for r in archive.build_pointings(spark, tables_dir).collect()}
    per_path = {}
    for r in {(r[0], r[1], r[2]): r for r in detections(data_root, "odd")}.values():
        path, mag, magerr = r[0], r[4], r[12]
        if path not in pointings:
            continue
        entry = per_path.setdefault(path, [0, 0, None])
        entry[0] += 1
        if mag != 99 and magerr <= 1.0857 / 10:
            entry[1] += 1
            entry[2] = mag if entry[2] is None else max(entry[2], mag)
    expected = [(p, *pointings[p], n, m, d) for p, (n, m, d) in per_path.items()]
    assert_same_rows(catalog.exposure_depth(spark, tables_dir).collect(), expected)


def association_by_definition(rows, radius_arcsec=1.0):
    """Cell leaders, elected again among those left, and nearest-brightest assignment, written out in plain Python."""
    import math

    r = radius_arcsec / 3600.0
    seen = {}
    for row in rows:
        path, number, ext, mag, ra, dec = row[0], row[1], row[2], row[4], row[9], row[10]
        if ra is not None and dec is not None:
            seen[(path, ext, number)] = (ra, dec, mag)
    groups, unmet = {}, seen
    while unmet:
        cells = {}
        for key, (ra, dec, mag) in unmet.items():
            cells.setdefault(sky_cell(ra, dec, r), []).append((mag, *key))
        leaders = {min(members)[1:] for members in cells.values()}

        def brightest(key):
            """The brightest leader within the radius, by its own position."""
            ra, dec, _ = seen[key]
            near = []
            for band in range(math.floor(dec / r) - 1, math.floor(dec / r) + 2):
                for lead in by_band.get(band, ()):
                    lra, ldec, lmag = seen[lead]
                    gap = abs((ra - lra + 180) % 360 - 180)
                    if math.hypot(gap * math.cos(math.radians(dec)), dec - ldec) <= r:
                        near.append(((lmag, *lead), lead))
            return min(near)[1] if near else None

        for _ in range(2):  # first among the leaders themselves: those that join another lead nobody
            by_band = {}
            for lead in leaders:
                by_band.setdefault(math.floor(seen[lead][1] / r), []).append(lead)
            leaders = {lead for lead in leaders if brightest(lead) == lead}
        left = {}
        for key, (_, _, mag) in unmet.items():
            if (lead := brightest(key)) is None:
                left[key] = seen[key]
            else:
                groups.setdefault(lead, []).append((key[0], mag))
        unmet = left
    out = []
    for source, members in groups.items():
        mags = [m for _, m in members if m != 99]
        mean = sum(mags) / len(mags) if mags else None
        scatter = math.sqrt(sum((m - mean) ** 2 for m in mags) / len(mags)) if mags else None
        ra, dec, _ = seen[source]
        exposures = len({p for p, _ in members})
        out.append((source[0], source[1], source[2], ra, dec, len(members), exposures, mean, scatter))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_source_association_against_python(spark, data_root, folder):
    expected = association_by_definition(detections(data_root, folder))
    got = catalog.source_association(spark, tables(data_root, folder)).collect()
    assert len(got) == len(expected)
    by_key = {(e[0], e[1], e[2]): e for e in expected}
    for row in got:
        e = by_key[(row.source_path, row.source_ext_number, row.source_number)]
        assert (row.detections, row.exposures) == (e[5], e[6])
        assert row.ra == e[3] and row.dec == e[4]
        if e[7] is None:
            assert row.mean_mag is None
        else:
            assert row.mean_mag == pytest.approx(e[7]) and row.mag_scatter == pytest.approx(e[8], abs=1e-9)
