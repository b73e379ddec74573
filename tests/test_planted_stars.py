"""The detection chain on synthetic frames with planted stars of known position and flux."""

from __future__ import annotations

import numpy as np
from fitsbuild import card, image_hdu, primary

from skyframe.operators import frames, measurement


def planted_frame(seed: int, width=200, height=150, stars=25, noise=10.0):
    """A made-up exposure: sky with a gradient, Gaussian noise and round stars."""
    rng = np.random.default_rng(seed)
    ys, xs = np.mgrid[1 : height + 1, 1 : width + 1]
    image = 1000.0 + 0.3 * xs + rng.normal(0.0, noise, (height, width))
    # A close pair whose isophotes merge, so only deblending separates them.
    truth = [(40.0, 40.0, 3000.0), (46.5, 41.0, 2000.0)]
    while len(truth) < stars + 2:
        x, y = rng.uniform(8, width - 8), rng.uniform(8, height - 8)
        if all(np.hypot(x - tx, y - ty) > 12 for tx, ty, _ in truth):
            truth.append((x, y, rng.uniform(150, 4000)))
    for x, y, amp in truth:
        image += amp * np.exp(-((xs - x) ** 2 + (ys - y) ** 2) / (2 * 1.5**2))
    return np.round(image), truth


def test_close_pair_is_one_segment_without_deblending(spark):
    image, _ = planted_frame(1)
    cards = [card("RA_DEG", "10.0"), card("DEC_DEG", "20.0"), card("FILTER", "'r.x'"), card("RUNID", "'T'")]
    data = primary(cards) + image_hdu(image, 16, bzero=32768)
    files = spark.createDataFrame([("/archive/raw/r/t.fits", bytearray(data))], "path string, content binary")
    objects = measurement.measure_objects(frames.object_pixels(files, deblend=False, mesh=64))
    near = [r for r in objects.select("peak.x", "peak.y").collect() if np.hypot(r.x - 43, r.y - 40.5) < 6]
    assert len(near) == 1


def test_planted_stars_are_found(spark):
    ext1, truth1 = planted_frame(1)
    ext2, truth2 = planted_frame(2)
    cards = [card("RA_DEG", "10.0"), card("DEC_DEG", "20.0"), card("FILTER", "'r.x'"), card("RUNID", "'T'")]
    data = primary(cards) + image_hdu(ext1, 16, bzero=32768) + image_hdu(ext2, 16, bzero=32768)
    files = spark.createDataFrame([("/archive/raw/r/t.fits", bytearray(data))], "path string, content binary")
    pixels = frames.object_pixels(files, deblend=True, mesh=64)
    objects = measurement.clean_sources(measurement.measure_objects(pixels))
    found = {1: [], 2: []}
    for r in objects.select("ext_number", "peak.x", "peak.y").collect():
        found[r.ext_number].append((r.x, r.y))
    for ext, truth in ((1, truth1), (2, truth2)):
        peaks = np.array(found[ext], dtype=float)
        assert peaks.size
        matched_truth = sum(np.hypot(peaks[:, 0] - x, peaks[:, 1] - y).min() <= 2.0 for x, y, _ in truth)
        matched_found = sum(min(np.hypot(px - x, py - y) for x, y, _ in truth) <= 2.0 for px, py in peaks)
        assert matched_truth == len(truth), (ext, matched_truth, len(truth))
        pair = [p for p in found[ext] if np.hypot(p[0] - 43, p[1] - 40.5) < 6]
        assert len(pair) == 2
        assert matched_found >= 0.9 * len(peaks), (ext, matched_found, len(peaks))
