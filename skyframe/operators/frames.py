"""Image-frame operators: decode FITS image extensions and run pixel kernels on them.

Pixel work happens in Arrow stages (``mapInArrow``) that hold one frame at a
time: a frame is decoded from the file bytes, passed through the kernels of
:mod:`skyframe.operators.kernels`, and only what the caller asked for leaves
the task - per-frame statistics, mesh cells, or the sparse rows of detected
pixels.  Whole pixel arrays are returned only by the operators whose result
is an image (``read_frames``, ``filter_frames``, ``subtract_background``).

Every stage accepts either the archive listing (``path, content``) or a
``read_frames`` result (``path, ext_number, width, height, pixels``), so the
operators compose, while the jobs use the file form to decode each frame once.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyframe.functions.wcs import WCS_FIELDS, WCS_STRUCT
from skyframe.operators import kernels
from skyframe.session import bound_arrow_batches, ship_package
from skyframe.sources.fits import decode_image, frame_wcs, header_values, read_header, to_number, walk_hdus

KEY_DDL = "path string, ext_number int"

SCHEMAS = {
    "frames": KEY_DDL
    + ", width int, height int, bitpix int, gain double, pixels array<double>, "
    + f"wcs {WCS_STRUCT}, reason string",
    "inventory": KEY_DDL
    + f", width int, height int, bitpix int, gain double, ctype1 string, complete boolean, wcs {WCS_STRUCT}",
    "stats": KEY_DDL + ", valid bigint, masked bigint, min double, max double, mean double, sum double",
    "cells": KEY_DDL + ", cell_x int, cell_y int, level double, rms double",
    "filtered": KEY_DDL + ", filtered array<double>",
    "residual": KEY_DDL + ", width int, height int, residual array<double>, rms double",
    "pixels": KEY_DDL + ", x int, y int, residual double, filtered double, rms double, threshold double",
    "objects": KEY_DDL
    + ", label bigint, x int, y int, residual double, filtered double, rms double, threshold double, "
    + "gain double, is_peak boolean, tan boolean, "
    + ", ".join(f"{name} double" for name in WCS_FIELDS[2:])
    + ", header_json string",
}


def _ddl_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL schema string."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names


_EXTENSION = pa.schema([("path", pa.string()), ("ext_number", pa.int32()), ("reason", pa.string()), ("unit", pa.binary())])

SCHEMA_OBJECT_COLUMNS = _ddl_names(SCHEMAS["objects"])


def _struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(_struct(ddl))


def spread(df: DataFrame) -> DataFrame:
    """Spread few partitions of whole files over the cluster's cores, for stages that need whole files."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _masked_list(values: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(values, dtype=np.float64).ravel()
    data = pa.array(flat, type=pa.float64(), mask=np.isnan(flat))
    return pa.ListArray.from_arrays(pa.array([0, flat.size], pa.int32()), data)


def _wcs_value(values: dict[str, str]) -> dict:
    wcs = frame_wcs(values)
    return {k: (None if wcs[k] is None else (wcs[k] if k.startswith("ctype") else float(wcs[k]))) for k in WCS_FIELDS}


class _Frame:
    """One image extension handed to an emitter."""

    __slots__ = ("path", "ext", "width", "height", "bitpix", "gain", "wcs", "complete", "image")

    def __init__(self, path, ext, width, height, bitpix, gain, wcs, complete, image):
        self.path, self.ext = path, ext
        self.width, self.height, self.bitpix = width, height, bitpix
        self.gain, self.wcs, self.complete, self.image = gain, wcs, complete, image


class _Header:
    """The primary header of one file: its keyword map (first card wins)."""

    __slots__ = ("path", "values")

    def __init__(self, path, values):
        self.path, self.values = path, values


def _frames_of_files(batch, decode: bool, with_header: bool = False):
    """Yield ``_Frame`` objects, ``(path, ext, reason)`` problems and, when asked,
    one ``_Header`` per file whose primary header has an ``END`` card."""
    paths = batch.column("path").to_pylist()
    contents = batch.column("content")
    for i, path in enumerate(paths):
        cell = contents[i]
        buf = memoryview(cell.as_buffer()) if cell.is_valid else memoryview(b"")
        if with_header:
            cards, data_start = read_header(buf, 0)
            if data_start is not None:
                yield _Header(path, header_values(cards))
        ext = 0
        for hdu in walk_hdus(buf):
            if isinstance(hdu, str):
                yield (path, None, hdu)
                break
            if not hdu.is_image:
                continue
            ext += 1
            if decode and not hdu.complete:
                yield (path, ext, "truncated")
                continue
            yield _decoded(path, ext, buf, hdu, decode)


def _extension(path, number=None, reason=None, unit=None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([v], f.type) for v, f in zip((path, number, reason, unit), _EXTENSION)], schema=_EXTENSION
    )


def image_extensions(files: DataFrame, with_headers: bool = False) -> DataFrame:
    """Every complete 2-D image extension of ``files``, still encoded, as a row of its own.

    ``unit`` holds the extension's header and data, cut out by their place in the file; only
    headers are parsed.  Headers without ``END`` and data cut short have a
    ``reason`` instead.  With ``with_headers`` each primary header is a row too, numbered 0.
    So the extensions of one large file can go to many tasks.
    """
    ship_package(files.sparkSession)
    bound_arrow_batches(files.sparkSession)

    def cut(batches):
        for batch in batches:
            for path, cell in zip(batch.column("path").to_pylist(), batch.column("content")):
                buf = memoryview(cell.as_buffer()) if cell.is_valid else memoryview(b"")
                if with_headers:
                    end = read_header(buf, 0)[1]
                    if end is not None:
                        yield _extension(path, 0, None, buf[:end])
                ext = 0
                for hdu in walk_hdus(buf):
                    if isinstance(hdu, str):
                        yield _extension(path, None, hdu)
                    elif hdu.is_image:
                        ext += 1
                        unit = buf[hdu.header_start : hdu.data_start + hdu.data_bytes]
                        yield _extension(path, ext, None, unit) if hdu.complete else _extension(path, ext, "truncated")

    return files.select("path", "content").mapInArrow(cut, "path string, ext_number int, reason string, unit binary")


def _frames_of_extensions(batch):
    """Yield what :func:`_frames_of_files` does, from the rows of :func:`image_extensions`."""
    for path, ext, reason, unit in zip(*[batch.column(name) for name in _EXTENSION.names]):
        path, ext, reason = path.as_py(), ext.as_py(), reason.as_py()
        if reason:
            yield (path, ext, reason)
            continue
        buf = memoryview(unit.as_buffer())
        if ext == 0:
            yield _Header(path, header_values(read_header(buf, 0)[0]))
        else:
            yield _decoded(path, ext, buf, next(walk_hdus(buf)))


def _decoded(path: str, ext: int, buf, hdu, decode: bool = True) -> _Frame:
    width, height = hdu.naxis
    image = decode_image(buf, hdu) if decode and hdu.complete else None
    gain = to_number(hdu.values.get("GAIN"))
    return _Frame(path, ext, width, height, hdu.bitpix, gain, _wcs_value(hdu.values), hdu.complete, image)


def _frames_of_frames(batch, decode: bool):
    """Yield ``_Frame`` objects from ``read_frames`` rows."""
    names = batch.schema.names
    cols = {n: batch.column(n) for n in names}
    for i in range(batch.num_rows):
        width = cols["width"][i].as_py()
        height = cols["height"][i].as_py()
        pixels = cols["pixels"][i]
        image = None
        if decode and pixels.is_valid:
            image = pixels.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(height, width)
        yield _Frame(
            cols["path"][i].as_py(),
            cols["ext_number"][i].as_py(),
            width,
            height,
            cols["bitpix"][i].as_py() if "bitpix" in cols else None,
            cols["gain"][i].as_py() if "gain" in cols else None,
            cols["wcs"][i].as_py() if "wcs" in cols else None,
            True,
            image,
        )


def _run_stage(df: DataFrame, emit, ddl: str, decode: bool = True, problems=None, header=None) -> DataFrame:
    """Apply ``emit(frame) -> dict of columns`` to every frame of ``df`` in an Arrow stage.

    ``problems(path, ext, reason)`` turns a cut or unreadable HDU into rows and
    ``header(item)`` a file's primary header; either may be omitted.
    """
    spark = df.sparkSession
    ship_package(spark)
    bound_arrow_batches(spark)
    schema = _arrow_schema(ddl)
    from_files = "content" in df.columns
    cores = spark.sparkContext.defaultParallelism
    # Few partitions of files leave cores idle, so their extensions are dealt out one by one.
    apart = from_files and decode and df.rdd.getNumPartitions() < cores
    if apart:
        source = image_extensions(df, header is not None).repartition(4 * cores)
    elif from_files:
        source = df.select("path", "content")
    else:
        frame_columns = ("path", "ext_number", "width", "height", "bitpix", "gain", "pixels", "wcs")
        source = df.select(*[c for c in frame_columns if c in df.columns])

    def run(batches):
        for batch in batches:
            if apart:
                items = _frames_of_extensions(batch)
            elif from_files:
                items = _frames_of_files(batch, decode, header is not None)
            else:
                items = _frames_of_frames(batch, decode)
            for item in items:
                if isinstance(item, tuple):
                    columns = problems(*item) if problems else None
                elif isinstance(item, _Header):
                    columns = header(item)
                else:
                    columns = emit(item)
                if columns is None:
                    continue
                arrays = [_as_arrow(columns[f.name], f.type) for f in schema]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return source.mapInArrow(run, ddl)


class _Repeated:
    """One value repeated ``n`` times, built as an Arrow array without a Python list."""

    __slots__ = ("value", "n")

    def __init__(self, value, n):
        self.value, self.n = value, n


def _as_arrow(values, arrow_type) -> pa.Array:
    if isinstance(values, pa.Array):
        return values
    if isinstance(values, _Repeated):
        return pa.repeat(pa.scalar(values.value, type=arrow_type), values.n)
    return pa.array(values, type=arrow_type)


def _repeat(value, n):
    return _Repeated(value, n)


# --- operators --------------------------------------------------------------


def read_frames(df: DataFrame) -> DataFrame:
    """Every complete 2-D image extension with its pixels (x fastest, masked as null).

    Also returns rows with a ``reason`` (``truncated`` or ``no_end``) for data
    cut short and headers without ``END``; callers quarantine those.
    """

    def emit(frame: _Frame):
        return {
            "path": [frame.path],
            "ext_number": [frame.ext],
            "width": [frame.width],
            "height": [frame.height],
            "bitpix": [frame.bitpix],
            "gain": [frame.gain],
            "pixels": _masked_list(frame.image),
            "wcs": [frame.wcs],
            "reason": [None],
        }

    def problem(path, ext, reason):
        return {
            "path": [path], "ext_number": [ext], "width": [None], "height": [None], "bitpix": [None],
            "gain": [None], "pixels": pa.array([None], pa.list_(pa.float64())), "wcs": [None], "reason": [reason],
        }

    return _run_stage(df, emit, SCHEMAS["frames"], problems=problem)


def unreadable_frames(files: DataFrame) -> DataFrame:
    """``path, ext_number, reason`` of data cut short (``truncated``) and headers without ``END`` (``no_end``).

    Found from the headers alone; no pixel is decoded.
    """

    def emit(frame: _Frame):
        return None if frame.complete else problem(frame.path, frame.ext, "truncated")

    def problem(path, ext, reason):
        return {"path": [path], "ext_number": [ext], "reason": [reason]}

    return _run_stage(files, emit, KEY_DDL + ", reason string", decode=False, problems=problem)


def frame_inventory(files: DataFrame) -> DataFrame:
    """Every 2-D image extension from headers alone: size, pixel type, gain, WCS, completeness."""

    def emit(frame: _Frame):
        return {
            "path": [frame.path], "ext_number": [frame.ext], "width": [frame.width], "height": [frame.height],
            "bitpix": [frame.bitpix], "gain": [frame.gain], "ctype1": [frame.wcs["ctype1"]],
            "complete": [frame.complete], "wcs": [frame.wcs],
        }

    return _run_stage(files, emit, SCHEMAS["inventory"], decode=False)


def frame_pixel_stats(df: DataFrame) -> DataFrame:
    """Valid and masked pixel counts, extremes, mean and sum of every frame."""

    def emit(frame: _Frame):
        values = frame.image.ravel()
        valid = values[~np.isnan(values)]
        n = int(valid.size)
        return {
            "path": [frame.path], "ext_number": [frame.ext], "valid": [n], "masked": [int(values.size - n)],
            "min": [float(valid.min()) if n else None], "max": [float(valid.max()) if n else None],
            "mean": [float(valid.mean()) if n else None], "sum": [float(valid.sum()) if n else None],
        }

    return _run_stage(df, emit, SCHEMAS["stats"])


def estimate_background(df: DataFrame, mesh: int = 64) -> DataFrame:
    """Clipped sky level and noise of every ``mesh`` by ``mesh`` cell of every frame."""

    def emit(frame: _Frame):
        cells = list(kernels.background_cells(frame.image, mesh))
        if not cells:
            return None
        cx, cy, level, rms = (list(c) for c in zip(*cells))
        n = len(cells)
        return {
            "path": _repeat(frame.path, n), "ext_number": _repeat(frame.ext, n), "cell_x": cx, "cell_y": cy,
            "level": level, "rms": rms,
        }

    return _run_stage(df, emit, SCHEMAS["cells"])


def subtract_background(df: DataFrame, mesh: int = 64, smooth: int = 3) -> DataFrame:
    """Residual images: each frame less its smoothed, interpolated background map."""

    def emit(frame: _Frame):
        background, rms = kernels.background_map(frame.image, mesh, smooth)
        return {
            "path": [frame.path], "ext_number": [frame.ext], "width": [frame.width], "height": [frame.height],
            "residual": _masked_list(frame.image - background), "rms": [None if np.isnan(rms) else rms],
        }

    return _run_stage(df, emit, SCHEMAS["residual"])


def filter_frames(df: DataFrame) -> DataFrame:
    """Every frame convolved with the 3 by 3 detection kernel (masked pixels count as zero)."""

    def emit(frame: _Frame):
        filtered = kernels.filter_image(frame.image)
        return {"path": [frame.path], "ext_number": [frame.ext], "filtered": _masked_list(filtered)}

    return _run_stage(df, emit, SCHEMAS["filtered"])


def threshold_pixels(df: DataFrame, nsigma: float = 1.5) -> DataFrame:
    """Pixels whose filtered background-subtracted value exceeds ``nsigma`` times the frame noise."""

    def emit(frame: _Frame):
        found = kernels.threshold_frame(frame.image, nsigma)
        if found is None or found[0].size == 0:
            return None
        x, y, residual, filtered, rms, threshold = found
        n = x.size
        return {
            "path": _repeat(frame.path, n), "ext_number": _repeat(frame.ext, n), "x": x.astype(np.int32),
            "y": y.astype(np.int32), "residual": residual, "filtered": filtered, "rms": np.full(n, rms),
            "threshold": np.full(n, threshold),
        }

    return _run_stage(df, emit, SCHEMAS["pixels"])


def object_pixels(
    df: DataFrame,
    nsigma: float = 1.5,
    min_area: int = 5,
    deblend: bool = False,
    levels: int = 32,
    contrast: float = 0.005,
    mesh: int | None = None,
    with_headers: bool = False,
) -> DataFrame:
    """Pixels of the detected objects of every frame, labelled, with the frame's noise, gain and WCS.

    Thresholding, 8-connected segmentation (objects of at least ``min_area``
    pixels) and, when asked, deblending all run on the frame while it is in
    memory, so only object pixels leave the task.  With ``mesh`` the
    background is the smoothed mesh map instead of one level per frame.  Each
    object's peak pixel is
    flagged here and the WCS travels as plain numbers, so that measuring
    the objects needs only fixed-width (hash) aggregates.

    With ``with_headers`` each file also gives one row with ``label`` -1 and
    its primary header as JSON in ``header_json``, so that a catalog job gets
    its pointings from the same single read of the files.
    """

    def emit(frame: _Frame):
        if mesh is None:
            found = kernels.threshold_frame(frame.image, nsigma)
        else:
            found = kernels.threshold_frame_local(frame.image, nsigma, mesh)
        if found is None or found[0].size == 0:
            return None
        x, y, residual, filtered, rms, threshold = found
        labels, keep = kernels.segment(x, y, frame.width, min_area)
        if not keep.any():
            return None
        x, y, residual, filtered, labels = x[keep], y[keep], residual[keep], filtered[keep], labels[keep]
        if deblend:
            labels = kernels.deblend(
                x, y, residual, filtered, labels, threshold, frame.width, levels, contrast, min_area
            )
        n = x.size
        wcs = frame.wcs
        columns = {
            "path": _repeat(frame.path, n), "ext_number": _repeat(frame.ext, n), "label": labels,
            "x": x.astype(np.int32), "y": y.astype(np.int32), "residual": residual, "filtered": filtered,
            "rms": np.full(n, rms), "threshold": np.full(n, threshold), "gain": _repeat(frame.gain, n),
            "is_peak": kernels.peak_flags(labels, residual, x, y),
            "tan": _repeat(wcs["ctype1"] == "RA---TAN" and wcs["ctype2"] == "DEC--TAN", n),
        }
        for name in WCS_FIELDS[2:]:
            columns[name] = _repeat(wcs[name], n)
        columns["header_json"] = _repeat(None, n)
        return columns

    def header(item: _Header):
        columns = {name: [None] for name in SCHEMA_OBJECT_COLUMNS}
        columns.update(path=[item.path], ext_number=[0], label=[-1], header_json=[json.dumps(item.values)])
        return columns

    return _run_stage(df, emit, SCHEMAS["objects"], header=header if with_headers else None)
