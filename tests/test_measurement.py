"""Measurement of one noise-free star, worked out by hand, through the Spark operators.

The star has the profile (1, 2, 4, 3, 1) in x times (1, 2, 4, 2, 1) in y,
amplitude 10, centred on pixel (9, 12), on a zero background, with noise 3 and
threshold 4.5.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyframe.functions.wcs import pixel_to_sky
from skyframe.operators import kernels, measurement

WX = {-2: 1, -1: 2, 0: 4, 1: 3, 2: 1}
WY = {-2: 1, -1: 2, 0: 4, 1: 2, 2: 1}


def star_image(width=40, height=40, cx=9, cy=12, amp=10.0):
    image = np.zeros((height, width))
    for dy, wy in WY.items():
        for dx, wx in WX.items():
            image[cy + dy - 1, cx + dx - 1] = amp * wx * wy
    return image


def object_frame(spark, gain, crval=(210.0, -20.0), crpix=(32.5, 32.5)):
    image = star_image()
    filtered = kernels.filter_image(image)
    ys, xs = np.nonzero(filtered > 4.5)
    labels, keep = kernels.segment(xs + 1, ys + 1, 40)
    wcs = {
        "ctype1": "RA---TAN", "ctype2": "DEC--TAN", "crval1": crval[0], "crval2": crval[1],
        "crpix1": crpix[0], "crpix2": crpix[1], "cd11": -0.001, "cd12": 0.0, "cd21": 0.0, "cd22": 0.001,
    }
    residual = image[ys, xs]
    peaks = kernels.peak_flags(labels, residual, xs + 1, ys + 1)
    numbers = [wcs[k] for k in ("crval1", "crval2", "crpix1", "crpix2", "cd11", "cd12", "cd21", "cd22")]
    rows = [
        ("img", 1, int(labels[i]), int(xs[i] + 1), int(ys[i] + 1), float(residual[i]),
         float(filtered[ys[i], xs[i]]), 3.0, 4.5, gain, bool(peaks[i]), True, *numbers, None)
        for i in range(xs.size) if keep[i]
    ]
    from skyframe.operators.frames import SCHEMAS

    return spark.createDataFrame(rows, SCHEMAS["objects"])


def measured(spark, gain=None):
    objects = measurement.number_sources(measurement.measure_objects(object_frame(spark, gain)))
    extra = objects.select("label", "area", "peak", "bary_x", "bary_y")
    return measurement.catalog_columns(objects).join(extra, "label")


def test_worked_example_without_gain(spark):
    row = measured(spark).collect()[0]
    assert row["area"] == 37
    assert (row["peak"]["x"], row["peak"]["y"]) == (9, 12)
    assert row["bary_x"] == pytest.approx(100 / 11, abs=1e-6)
    assert row["bary_y"] == pytest.approx(12.0)
    assert row["flux_iso"] == pytest.approx(1100.0)
    assert row["mag_iso"] == pytest.approx(-7.603482, abs=1e-6)
    assert row["fluxerr_iso"] == pytest.approx(18.248288, abs=1e-6)
    assert row["magerr_iso"] == pytest.approx(0.018011, abs=1e-6)
    assert row["flux_isocor"] == pytest.approx(1154.120296, abs=1e-6)
    assert row["mag_isocor"] == pytest.approx(-7.655628, abs=1e-6)
    assert row["number"] == 1
    assert row["xpeak_world"] == pytest.approx(210.02501143, abs=1e-8)
    assert row["ypeak_world"] == pytest.approx(-20.02049824, abs=1e-8)
    assert row["alpha_sky"] == pytest.approx(210.02491468, abs=1e-8)
    assert row["delta_sky"] == pytest.approx(-20.02049826, abs=1e-8)


def test_flux_error_with_gain(spark):
    assert measured(spark, gain=2.0).collect()[0]["fluxerr_iso"] == pytest.approx(29.715316, abs=1e-6)


def test_pixel_to_sky_wraps_right_ascension(spark):
    wcs = F.struct(
        F.lit("RA---TAN").alias("ctype1"), F.lit("DEC--TAN").alias("ctype2"), F.lit(0.0).alias("crval1"),
        F.lit(50.0).alias("crval2"), F.lit(32.5).alias("crpix1"), F.lit(32.5).alias("crpix2"),
        F.lit(-0.001).alias("cd11"), F.lit(0.0).alias("cd12"), F.lit(0.0).alias("cd21"), F.lit(0.001).alias("cd22"),
    )
    ra, dec = pixel_to_sky(F.lit(54.0), F.lit(52.0), wcs)
    row = spark.range(1).select(ra.alias("ra"), dec.alias("dec")).collect()[0]
    assert row["ra"] == pytest.approx(359.96653837, abs=1e-8)
    assert row["dec"] == pytest.approx(50.01949519, abs=1e-8)


def test_other_projection_gives_null_coordinates(spark):
    wcs = F.struct(
        F.lit("RA---SIN").alias("ctype1"), F.lit("DEC--SIN").alias("ctype2"), F.lit(0.0).alias("crval1"),
        F.lit(50.0).alias("crval2"), F.lit(32.5).alias("crpix1"), F.lit(32.5).alias("crpix2"),
        F.lit(-0.001).alias("cd11"), F.lit(0.0).alias("cd12"), F.lit(0.0).alias("cd21"), F.lit(0.001).alias("cd22"),
    )
    ra, dec = pixel_to_sky(F.lit(1.0), F.lit(1.0), wcs)
    row = spark.range(1).select(ra.alias("ra"), dec.alias("dec")).collect()[0]
    assert row["ra"] is None and row["dec"] is None


def test_zero_flux_gives_magnitude_99(spark):
    df = spark.createDataFrame([(0.0, 5.0), (-3.0, 5.0)], "flux double, err double")
    out = df.select(
        measurement.magnitude_expr("flux").alias("m"), measurement.magnitude_error_expr("err", "flux").alias("e")
    ).collect()
    assert all(r["m"] == 99.0 and r["e"] == 99.0 for r in out)
