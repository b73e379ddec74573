"""Stacked exposures and light curves on made-up frames with one bright pixel."""

from __future__ import annotations

import numpy as np
import pytest
from fitsbuild import card, image_hdu, primary

from skyframe.operators import exposures, frames


def frame(level: float, star: float, shift: int = 0, size: int = 40) -> bytes:
    """A primary header and one image of ``size`` pixels: flat sky and a star at pixel (21, 21), moved with its WCS."""
    image = np.full((size, size), level)
    image[20, 20 + shift] += star
    image[0, 0] = np.nan
    values = {"CTYPE1": "'RA---TAN'", "CTYPE2": "'DEC--TAN'", "CRVAL1": 0.001, "CRVAL2": 30.0, "CRPIX1": 20.5 + shift, "CRPIX2": 20.5}
    values |= {"CD1_1": 5e-5, "CD2_2": 5e-5, "GAIN": 2.0}
    return primary([]) + image_hdu(image, -32, [card(key, str(value)) for key, value in values.items()])


@pytest.fixture(scope="module")
def files(spark):
    rows = [("a", frame(100.0, 50.0)), ("b", frame(300.0, 70.0, shift=3)), ("c", frame(10.0, 1.0)), ("cut", frame(5.0, 1.0)[:6000])]
    return spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in rows], "path string, length long, content binary")


def test_stack_averages_sky_cells(spark, files):
    rows = [(p, 0.001, 30.0, "r", run) for p, run in (("a", "1"), ("b", "2"), ("c", "STACK"), ("cut", "3"))]
    pointings = spark.createDataFrame(rows, "path string, ra_deg double, dec_deg double, filter string, runid string")
    tiles = {(r.tile_x, r.tile_y): r for r in exposures.stack_exposures(files, pointings).collect()}
    assert set(tiles) == {(x, y) for x in (-1, 0) for y in (-1, 0)}
    tile = tiles[0, 0]
    assert (tile.ra_deg, tile.dec_deg, tile.filter, tile.exposures) == (0.001, 30.0, "r", 2)
    assert tile.pixels[0] == pytest.approx(60.0) and tile.pixels[1] == pytest.approx(0.0) and tile.pixels[63] is None


def test_light_curves_measure_the_same_place(spark, files):
    place = (float(0.001 + 0.5 * 5e-5 / np.cos(np.radians(30))), 30.0 + 0.5 * 5e-5)
    columns = "source_path string, source_ext double, source_number double, ra double, dec double"
    sources = spark.createDataFrame([("s", 1.0, 7.0, *place)], columns)
    dated = spark.createDataFrame([("a", "r", "2015"), ("b", "g", None), ("cut", "r", "x")], "path string, filter string, date_obs string")
    got = {r.path: r for r in exposures.light_curves(sources, files, dated, radius=2.1).collect()}
    assert {p: (r.area, round(r.flux, 3), r.filter, r.date_obs) for p, r in got.items()} == {"a": (13, 50.0, "r", "2015"), "b": (13, 70.0, "g", None)}
    assert got["a"].fluxerr == pytest.approx(5.0)  # a flat sky has no noise, so only photons count


def test_extensions_are_cut_out_whole(spark, files):
    rows = frames.image_extensions(files, with_headers=True).collect()
    assert sorted((r.path, r.ext_number, r.reason) for r in rows if r.ext_number) == [("a", 1, None), ("b", 1, None), ("c", 1, None), ("cut", 1, "truncated")]
    assert sum(r.ext_number == 0 for r in rows) == 4
    assert sorted((r.path, r.reason) for r in frames.unreadable_frames(files).collect()) == [("cut", "truncated")]
