"""Properties over generated inputs: labelling, rounding, and independence from partitioning."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from test_kernels import flood_fill_labels

from skyframe.operators import kernels
from skyframe.operators.catalog import round_half_away
from skyframe.operators.frames import threshold_pixels
from skyframe.sources.tables import read_table


@settings(max_examples=60, deadline=None)
@given(arrays(np.bool_, st.tuples(st.integers(1, 12), st.integers(1, 12))))
def test_labels_equal_flood_fill(mask):
    ys, xs = np.nonzero(mask)
    if xs.size == 0:
        return
    got = kernels.label_pixels(xs + 1, ys + 1, mask.shape[1])
    assert np.array_equal(got, flood_fill_labels(mask)[ys, xs])


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False), min_size=1, max_size=30
    ),
    st.integers(0, 6),
)
def test_rounding_matches_decimal(spark, values, decimals):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_half_away("v", decimals).alias("r")).collect()]
    step = Decimal(1).scaleb(-decimals)
    expected = [float(Decimal(v).quantize(step, rounding=ROUND_HALF_UP)) for v in values]
    assert got == expected


def test_detection_does_not_depend_on_partitioning(spark, data_root):
    files = read_table(spark, os.path.join(data_root, "sf0.01"), "fits_files")
    one = threshold_pixels(files.coalesce(1)).select("path", "ext_number", "x", "y", "filtered")
    many = threshold_pixels(files.repartition(5, "path")).select("path", "ext_number", "x", "y", "filtered")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def masked_clip(values):
    """Clipping by boolean masks, the direct reading of the definition (stopping
    rather than emptying the set when the deviation underflows to zero)."""
    current = np.asarray(values, dtype=np.float64)
    first = current.std()
    while True:
        median = np.median(current)
        sigma = current.std()
        keep = np.abs(current - median) <= 3.0 * sigma
        if keep.all() or not keep.any():
            break
        current = current[keep]
    sigma = current.std()
    mean = current.mean()
    level = mean if sigma > 0.8 * first else 2.5 * np.median(current) - 1.5 * mean
    return level, sigma


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(-50, 50), min_size=1, max_size=300),
    st.lists(st.integers(200, 5000), max_size=10),
)
def test_sorted_clipping_equals_masked_clipping(sky, outliers):
    values = np.array(sky + outliers, dtype=np.float64)
    level, sigma = kernels.clipped_background(values)
    expected_level, expected_sigma = masked_clip(values)
    assert np.isclose(level, expected_level, rtol=1e-12, atol=1e-9)
    assert np.isclose(sigma, expected_sigma, rtol=1e-12, atol=1e-9)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.floats(-1e4, 1e4, allow_nan=False, allow_infinity=False), min_size=1, max_size=300))
def test_sorted_clipping_equals_masked_clipping_on_floats(values):
    level, sigma = kernels.clipped_background(np.array(values))
    expected_level, expected_sigma = masked_clip(np.array(values))
    assert np.isclose(level, expected_level, rtol=1e-9, atol=1e-9)
    assert np.isclose(sigma, expected_sigma, rtol=1e-9, atol=1e-9)


def direct_filter(image):
    """The detection kernel applied term by term, masked pixels and the outside as zero."""
    kernel = np.array([[1.0, 2.0, 1.0], [2.0, 4.0, 2.0], [1.0, 2.0, 1.0]]) / 16.0
    data = np.nan_to_num(image, nan=0.0)
    height, width = data.shape
    padded = np.pad(data, 1)
    out = np.zeros_like(data)
    for dy in range(3):
        for dx in range(3):
            out += kernel[dy, dx] * padded[dy : dy + height, dx : dx + width]
    return out


@settings(max_examples=100, deadline=None)
@given(
    arrays(
        np.float64,
        st.tuples(st.integers(1, 9), st.integers(1, 9)),
        elements=st.one_of(st.floats(-1e4, 1e4, allow_nan=False), st.just(np.nan)),
    )
)
def test_separable_filter_equals_direct_sum(image):
    assert np.allclose(kernels.filter_image(image), direct_filter(image), rtol=1e-12, atol=1e-9)
