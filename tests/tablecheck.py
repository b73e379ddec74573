"""Finding the table folders and comparing rows with expected ones."""

from __future__ import annotations

import math
import os

import pytest


def tables(data_root: str, folder: str) -> str:
    """A table folder below the test data root; the test is skipped when it is absent."""
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables under {data_root}")
    return path


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df_rows):
    return sorted((tuple(_norm(v) for v in r) for r in df_rows), key=_sort_key)


def assert_same_rows(actual, expected, rel=1e-9):
    """Compare two row multisets, floats to a relative tolerance."""
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)
