"""Matching detections by position: between bands, and between two catalogs of the same frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.cells import in_reach, sky_band, sky_cell
from skyframe.functions.wcs import pixel_scale, separation, sky_to_pixel
from skyframe.operators.catalog import dedup_catalog

_IDENTITY = ("path", "ext_number", "number")


def band_colours(catalog: DataFrame, pointings: DataFrame, blue: str = "g", red: str = "r", radius_arcsec: float = 1.0) -> DataFrame:
    """The colour of every ``blue`` detection that has a ``red`` one within the radius, from the nearest.

    Copies of a detection count once, and so do detections at exactly the
    same place: only different positions are compared, each with those in the sky cells around it.
    Detections without a position or magnitude (99) are left out.  Ties go to the smallest path, extension and number.
    """
    size = radius_arcsec / 3600
    placed = dedup_catalog(catalog).filter("mag_iso != 99 and alpha_sky is not null and delta_sky is not null")
    placed = placed.join(pointings.select("path", "filter"), "path").select(
        "filter", *_IDENTITY, "mag_iso", F.col("alpha_sky").alias("ra"), F.col("delta_sky").alias("dec")
    )
    first = F.min(F.struct(*_IDENTITY, "mag_iso")).alias("match")
    reds = placed.filter(F.col("filter") == red).groupBy(F.col("ra").alias("r_ra"), F.col("dec").alias("r_dec")).agg(first)
    reds = reds.withColumn("cy", sky_band(F.col("r_dec"), size)).withColumn("cx", sky_cell(F.col("r_ra"), F.col("cy"), size))
    blues = placed.filter(F.col("filter") == blue)
    # A little farther than the radius, so that rounding loses no cell; the distance decides.
    offered = in_reach(blues.select("ra", "dec").distinct(), "ra", "dec", size * 1.001, size)
    apart = separation("ra", "dec", "r_ra", "r_dec") * 3600
    nearest = (
        offered.join(reds, ["cx", "cy"])
        .select("ra", "dec", F.struct(apart.alias("separation"), "match").alias("near"))
        .filter(F.col("near.separation") <= radius_arcsec)
        .groupBy("ra", "dec")
        .agg(F.min("near").alias("near"))
    )
    return blues.join(nearest, ["ra", "dec"]).select(
        *_IDENTITY,
        *[F.col(f"near.match.{name}").alias(f"r_{name}") for name in _IDENTITY],
        "near.separation",
        (F.col("mag_iso") - F.col("near.match.mag_iso")).alias("colour"),
    )


def match_to_objects(delivered: DataFrame, objects: DataFrame, frames: DataFrame, pointings: DataFrame, radius: float = 3.0) -> DataFrame:
    """Each delivered detection with the nearest of the ``objects`` found on the same frame, within ``radius`` pixels.

    ``frames`` gives each frame's ``wcs``.  Positions are compared on the frame's own pixel
    grid.  Detections without a match keep nulls.
    """
    wcs = frames.select("path", F.col("ext_number").cast("double").alias("ext_number"), "wcs")

    def on_grid(table: DataFrame, *columns) -> DataFrame:
        x, y = sky_to_pixel(F.col("alpha_sky"), F.col("delta_sky"), "wcs")
        keyed = table.withColumn("ext_number", F.col("ext_number").cast("double")).join(wcs, ["path", "ext_number"])
        cells = [F.floor(c / (1.01 * radius)).alias(name) for c, name in ((x, "cx"), (y, "cy"))]
        return keyed.select("path", "ext_number", *columns, "wcs", *cells)

    placed = dedup_catalog(delivered).filter("alpha_sky is not null and delta_sky is not null")
    placed = placed.join(pointings.select("path", "filter"), "path")
    found = on_grid(
        objects, F.col("number").alias("object_number"), F.col("flux_iso").alias("object_flux"),
        F.col("alpha_sky").alias("o_ra"), F.col("delta_sky").alias("o_dec"),
    ).drop("wcs")
    near = on_grid(placed, "number", "alpha_sky", "delta_sky")
    for cell in ("cx", "cy"):
        near = near.withColumn(cell, F.explode(F.array(*[F.col(cell) + step for step in (-1, 0, 1)])))
    distance = separation("alpha_sky", "delta_sky", "o_ra", "o_dec") / pixel_scale("wcs")
    nearest = (
        near.join(found, ["path", "ext_number", "cx", "cy"])
        .select(*_IDENTITY, F.struct(distance.alias("distance"), "object_number", "object_flux").alias("near"))
        .filter(F.col("near.distance") <= radius)
        .groupBy(*_IDENTITY)
        .agg(F.min("near").alias("near"))
    )
    ratio = F.when(F.col("flux_iso") > 0, F.col("near.object_flux") / F.col("flux_iso"))
    return placed.join(nearest, list(_IDENTITY), "left").select(
        *_IDENTITY, "filter", "mag_iso", "near.object_number", "near.distance", ratio.alias("flux_ratio")
    )


def completeness(matches: DataFrame) -> DataFrame:
    """Per band and magnitude: detections, the share that has a match, and the median flux ratio of those."""
    return matches.groupBy("filter", F.floor("mag_iso").alias("magnitude")).agg(
        F.count("*").alias("detections"),
        F.avg(F.col("object_number").isNotNull().cast("double")).alias("matched"),
        F.percentile_approx("flux_ratio", 0.5, 10_000).alias("median_flux_ratio"),
    )
