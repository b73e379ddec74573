"""Combining exposures: deeper images from many of them, and a source's brightness in each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.cells import in_reach, sky_band, sky_cell
from skyframe.functions.wcs import pixel_scale, pixel_to_sky, sky_to_pixel
from skyframe.operators import frames, kernels
from skyframe.operators.measurement import flux_error_expr
from skyframe.sources.fits import decode_image, to_number, walk_hdus


def _merged(tiles: pa.Table) -> dict:
    """The pixel sums and counts of one tile, added up over ``tiles``."""
    sums, counts = (sum(np.frombuffer(v.as_buffer(), dtype=kind) for v in tiles[name]) for name, kind in (("sums", "f8"), ("counts", "i8")))
    return {"sums": sums, "counts": counts}


def stack_exposures(files: DataFrame, pointings: DataFrame, cell: float = 0.00005, tile: int = 64) -> DataFrame:
    """One deep image per pointing and band, averaged over all its exposures and cut into square tiles.

    Frames with equal reference position and filter form a stack.  Each pixel, less
    its frame's sky level, falls into the cell of ``cell`` degrees under its centre; a cell's
    value is the mean of its pixels, null without any.  A tile has ``tile`` by ``tile`` cells.

    Every frame is reduced to sums per tile where it is decoded.  Tiles of a stack are
    added up in two steps, each over about the square root of its exposures, so a much observed field fits in memory.
    """

    def emit(frame):
        wcs = frame.wcs
        valid = ~np.isnan(frame.image)
        if not valid.any() or (wcs["ctype1"], wcs["ctype2"]) != ("RA---TAN", "DEC--TAN") or None in wcs.values():
            return None
        y, x = np.nonzero(valid)
        values = frame.image[valid]
        values = values - kernels.clipped_background(values)[0]
        dx, dy = x + 1 - wcs["crpix1"], y + 1 - wcs["crpix2"]
        i = np.floor((wcs["cd11"] * dx + wcs["cd12"] * dy) / cell).astype(np.int64)
        j = np.floor((wcs["cd21"] * dx + wcs["cd22"] * dy) / cell).astype(np.int64)
        tiles, of = np.unique(np.stack([i // tile, j // tile]), axis=1, return_inverse=True)
        size = tile * tile
        place = of.ravel() * size + j % tile * tile + i % tile
        n = tiles.shape[1]
        sums = np.bincount(place, values, n * size).reshape(n, size)
        counts = np.bincount(place, minlength=n * size).reshape(n, size)
        return {
            "path": frames._repeat(frame.path, n), "crval1": frames._repeat(wcs["crval1"], n), "crval2": frames._repeat(wcs["crval2"], n),
            "tile_x": tiles[0].astype(np.int32), "tile_y": tiles[1].astype(np.int32),
            "sums": [row.tobytes() for row in sums], "counts": [row.tobytes() for row in counts],
        }

    parts = frames._run_stage(files, emit, "path string, crval1 double, crval2 double, tile_x int, tile_y int, sums binary, counts binary")
    largest = pointings.groupBy("ra_deg", "dec_deg", "filter").count().agg(F.max("count")).first()[0] or 1
    groups = max(1, int(largest**0.5))
    kept = parts.join(pointings.filter("runid != 'STACK'").select("path", "filter"), "path")
    dealt = kept.withColumn("part", F.pmod(F.xxhash64("path"), F.lit(groups)))
    key = ["crval1", "crval2", "filter", "tile_x", "tile_y"]

    def own(tiles: pa.Table) -> dict:
        return {name: tiles[name][:1] for name in key}

    def add_parts(tiles: pa.Table) -> pa.Table:
        total = _merged(tiles)
        exposures = len(tiles["path"].unique())
        return pa.table({**own(tiles), "exposures": [exposures], **{name: [total[name].tobytes()] for name in total}}).select(order)

    def average(tiles: pa.Table) -> pa.Table:
        total = _merged(tiles)
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = total["sums"] / total["counts"]
        pixels = pa.array([pa.array(mean, mask=total["counts"] == 0)], pa.list_(pa.float64()))
        exposures = tiles["exposures"].to_numpy().sum()
        return pa.table({**own(tiles), "exposures": [exposures], "pixels": pixels})

    order = [*key, "exposures", "sums", "counts"]
    keys = "crval1 double, crval2 double, filter string, tile_x int, tile_y int, exposures long"
    merged = dealt.groupBy(*key, "part").applyInArrow(add_parts, f"{keys}, sums binary, counts binary")
    stacked = merged.groupBy(*key).applyInArrow(average, f"{keys}, pixels array<double>")
    return stacked.withColumnsRenamed({"crval1": "ra_deg", "crval2": "dec_deg"})


#: Sky cells in which sources and frames meet, in degrees.
MEETING_CELL = 0.05


def light_curves(sources: DataFrame, files: DataFrame, exposures: DataFrame, radius: float = 5.0) -> DataFrame:
    """The brightness of every source in every exposure that covers it, also where it was too faint to detect.

    ``sources`` has ``source_path, source_ext, source_number, ra, dec``; ``exposures`` the ``path, filter, date_obs`` of the
    files to measure.  The flux is the sum of the pixels within ``radius`` of the source's place,
    less the frame's sky level; ``area`` counts them.  Frames without a TAN projection are left out.

    Headers decide which sources meet which frames; then each frame is decoded once, beside its own list of places.
    """
    wanted = files.join(exposures.select("path"), "path", "left_semi")
    inventory = frames.frame_inventory(wanted).filter("complete")
    ra, dec = pixel_to_sky((F.col("width") + 1) / 2, (F.col("height") + 1) / 2, "wcs")
    half = F.hypot("width", "height") / 2 * pixel_scale("wcs") * 1.01
    centred = inventory.select("path", "ext_number", "width", "height", "wcs", ra.alias("c_ra"), dec.alias("c_dec"), half.alias("half"))
    covered = in_reach(centred.filter("c_ra is not null"), "c_ra", "c_dec", F.col("half"), MEETING_CELL)
    placed = sources.withColumn("cy", sky_band(F.col("dec"), MEETING_CELL)).withColumn("cx", sky_cell(F.col("ra"), F.col("cy"), MEETING_CELL))
    x, y = sky_to_pixel(F.col("ra"), F.col("dec"), "wcs")
    places = (
        placed.join(covered, ["cx", "cy"])
        .select("source_path", "source_ext", "source_number", "path", "ext_number", "width", "height", x.alias("px"), y.alias("py"))
        .filter("px >= 0.5 and px < width + 0.5 and py >= 0.5 and py < height + 0.5")
        .drop("width", "height")
    )

    def measure(units: pa.Table, own: pa.Table) -> pa.Table:
        if not units.num_rows or not own.num_rows:
            return schema.empty_table()
        buf = memoryview(units["unit"][0].as_buffer())
        hdu = next(walk_hdus(buf))
        image = decode_image(buf, hdu)
        valid = ~np.isnan(image)
        level, rms = kernels.clipped_background(image[valid]) if valid.any() else (0.0, 0.0)
        residual = np.where(valid, image - level, 0.0)
        area, flux = np.zeros(own.num_rows, np.int64), np.zeros(own.num_rows)
        reach = int(np.ceil(radius))
        for k, (px, py) in enumerate(zip(own["px"].to_numpy(), own["py"].to_numpy())):
            (x0, x1), (y0, y1) = ((max(0, int(c) - reach - 1), int(c) + reach + 1) for c in (px, py))
            window = np.s_[y0 : min(y1, image.shape[0]), x0 : min(x1, image.shape[1])]
            rows, columns = np.ogrid[window]
            inside = valid[window] & (np.hypot(columns + 1 - px, rows + 1 - py) <= radius)
            area[k], flux[k] = inside.sum(), residual[window][inside].sum()
        gain = to_number(hdu.values.get("GAIN"))
        n = own.num_rows
        measured = {"area": area, "flux": flux, "rms": np.full(n, rms), "gain": pa.array([gain] * n, pa.float64())}
        return pa.table({**{name: own[name] for name in schema.names[:5]}, **measured}, schema=schema)

    schema = pa.schema(
        [("source_path", pa.string()), ("source_ext", pa.float64()), ("source_number", pa.float64()), ("path", pa.string())]
        + [("ext_number", pa.int32()), ("area", pa.int64()), ("flux", pa.float64()), ("rms", pa.float64()), ("gain", pa.float64())]
    )
    units = frames.image_extensions(wanted).filter("reason is null")
    frame = ["path", "ext_number"]
    measured = units.groupBy(*frame).cogroup(places.groupBy(*frame)).applyInArrow(
        measure,
        "source_path string, source_ext double, source_number double, path string, ext_number int, "
        "area long, flux double, rms double, gain double",
    )
    fluxerr = flux_error_expr("area", "flux")
    return measured.filter("area > 0").join(exposures.select("path", "filter", "date_obs"), "path").select(
        "source_path", "source_ext", "source_number", "path", "ext_number", "filter", "date_obs", "area", "flux", fluxerr.alias("fluxerr")
    )
