"""Removal of detections explained by a brighter neighbour's wings."""

from __future__ import annotations

from skyframe.operators.measurement import clean_sources

COLUMNS = (
    "path string, ext_number int, label bigint, bary_x double, bary_y double, peak_filtered double, "
    "mean_filtered double, threshold double, w double, wxx double, wyy double, wxy double"
)


def obj(label, x, y, peak, mean, var=4.0, frame=1):
    # Second moments of a unit-weight object with the given variance per axis.
    return ("img", frame, label, x, y, peak, mean, 10.0, 1.0, var + x * x, var + y * y, x * y)


def test_marginal_detection_in_a_wing_is_dropped(spark):
    rows = [obj(1, 20.0, 20.0, 1000.0, 400.0), obj(2, 26.0, 20.0, 16.0, 15.0)]
    kept = {r.label for r in clean_sources(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert kept == {1}


def test_same_detection_alone_is_kept(spark):
    rows = [obj(2, 26.0, 20.0, 16.0, 15.0), obj(1, 20.0, 20.0, 1000.0, 400.0, frame=2)]
    kept = {(r.ext_number, r.label) for r in clean_sources(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert kept == {(1, 2), (2, 1)}


def test_bright_neighbours_far_away_do_not_explain(spark):
    rows = [obj(1, 20.0, 20.0, 1000.0, 400.0), obj(2, 60.0, 20.0, 16.0, 15.0)]
    kept = {r.label for r in clean_sources(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert kept == {1, 2}
