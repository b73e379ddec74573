"""Colours between bands and matches on a frame, against plain comparisons of all pairs."""

from __future__ import annotations

import math
import random

from skyframe.functions.wcs import WCS_STRUCT, pixel_to_sky, sky_to_pixel
from skyframe.operators import matching
from skyframe.sources.tables import MEASUREMENTS

# Made-up detections around right ascension 0, near a pole, and with missing positions.
COLUMNS = "path string, " + ", ".join(f"{name} double" for name in MEASUREMENTS)


def detection(path, number, ra, dec, mag=-5.0, flux=100.0):
    values = dict.fromkeys(MEASUREMENTS, 0.0) | {
        "number": float(number), "ext_number": 1.0, "alpha_sky": ra, "delta_sky": dec, "mag_iso": mag, "flux_iso": flux
    }
    return (path, *values.values())


def apart(a, b):
    """Great-circle distance in arcseconds, from unit vectors."""
    va, vb = (
        (math.cos(math.radians(d)) * math.cos(math.radians(r)), math.cos(math.radians(d)) * math.sin(math.radians(r)), math.sin(math.radians(d)))
        for r, d in (a, b)
    )
    return math.degrees(2 * math.asin(math.dist(va, vb) / 2)) * 3600


def test_colours_take_the_nearest_detection(spark):
    rng = random.Random(3)
    centres = [(0.0, 10.0), (359.9999, -45.0), (120.0, 89.999), (200.0, 0.0)]
    places = [((ra + rng.gauss(0, 4e-4)) % 360, min(90.0, dec + rng.gauss(0, 2e-4))) for ra, dec in centres for _ in range(40)]
    rows = [detection("gr"[i % 2], i, *place, mag=-i / 10) for i, place in enumerate(places)]
    extra = [detection("g", 900, None, 1.0), detection("r", 901, *places[0], mag=99.0), rows[1], rows[2]]
    catalog = spark.createDataFrame(rows + extra, COLUMNS)
    pointings = spark.createDataFrame([("g", "g"), ("r", "r")], "path string, filter string")
    expected = {}
    for i in range(0, len(places), 2):
        distance, j = min((apart(places[i], places[j]), j) for j in range(1, len(places), 2))
        if distance <= 1:
            expected[i] = (j, round(distance, 5), round((j - i) / 10, 9))
    found = matching.band_colours(catalog, pointings).collect()
    assert {int(r.number): (int(r.r_number), round(r.separation, 5), round(r.colour, 9)) for r in found} == expected
    assert len(expected) > 20 and len(found) == len(expected)
    assert matching.band_colours(catalog.filter("false"), pointings).count() == 0


def test_objects_match_on_the_pixel_grid(spark):
    wcs = ("RA---TAN", "DEC--TAN", 359.9999, 60.0, 50.0, 50.0, -5e-5, 1e-6, 1e-6, 5e-5)
    frames = spark.createDataFrame([("a", 1, wcs)], f"path string, ext_number int, wcs {WCS_STRUCT}")
    pixels = spark.createDataFrame([(1, 10.0, 10.0), (2, 12.5, 10.0), (3, 40.0, 70.0), (4, 43.5, 70.0)], "n int, x double, y double")
    sky = pixels.crossJoin(frames).select("n", "x", "y", *[c.alias(n) for c, n in zip(pixel_to_sky("x", "y", "wcs"), ("ra", "dec"))], "wcs")
    back = sky.select("x", "y", *sky_to_pixel(sky.ra, sky.dec, "wcs")).collect()
    assert all(math.isclose(r[0], r[2], abs_tol=1e-6) and math.isclose(r[1], r[3], abs_tol=1e-6) for r in back)
    at = {r.n: (r.ra, r.dec) for r in sky.collect()}
    delivered = spark.createDataFrame([detection("a", 1, *at[1]), detection("a", 3, *at[3]), detection("a", 9, None, None)], COLUMNS)
    objects = spark.createDataFrame([detection("a", n, *at[n], flux=50.0) for n in (2, 4)], COLUMNS)
    pointings = spark.createDataFrame([("a", "r")], "path string, filter string")
    matches = matching.match_to_objects(delivered, objects, frames, pointings)
    got = {r.number: (r.object_number, r.distance and round(r.distance, 2), r.flux_ratio) for r in matches.collect()}
    assert got == {1.0: (2.0, 2.5, 0.5), 3.0: (None, None, None)}
    summary = matching.completeness(matches).first()
    assert (summary.detections, summary.matched, summary.median_flux_ratio) == (2, 0.5, 0.5)


def test_every_source_holds_its_leader(spark):
    from skyframe.operators.catalog import source_association

    # A made-up chain, each detection 0.7 arcseconds from the next and fainter than it.
    rows = [detection(f"p{i}", 1, 10.0, i * 0.7 / 3600, mag=-10.0 + i) for i in range(12)]
    sources = source_association(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sum(s.detections for s in sources) == 12
    leaders = sorted(int(s.source_path[1:]) for s in sources)
    assert leaders[0] == 0 and all(b - a >= 2 for a, b in zip(leaders, leaders[1:]))  # none is within another's reach
