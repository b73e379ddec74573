"""Source measurement: from labelled object pixels to the catalog's twelve variables.

One ``groupBy`` over ``(path, ext_number, label)`` gathers every per-object
sum (area, flux, peak, weighted barycentre, second moments); it aggregates
partially per task, and an object's pixels come from one frame, so no group
outgrows a frame.  Photometry, numbering and pixel-to-sky conversion are then
Column expressions and one window per frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.functions.wcs import WCS_FIELDS, pixel_to_sky

OBJECT_KEY = ("path", "ext_number", "label")

# Magnitude given to objects without positive flux.
NO_MAGNITUDE = 99.0


def measure_objects(object_pixels: DataFrame) -> DataFrame:
    """Per-object sums: area, flux, peak, barycentre, moments, frame noise, gain and WCS.

    The peak is the pixel flagged ``is_peak`` (largest residual, ties to the
    lowest ``(y, x)``); the barycentre is weighted by ``max(residual, 0)`` and
    falls back to the peak when the weights sum to zero.  All aggregates have
    fixed-width buffers, so they run as hash aggregates, partial per task.
    """
    w = F.greatest(F.col("residual"), F.lit(0.0))
    x = F.col("x").cast("double")
    y = F.col("y").cast("double")
    peak = F.col("is_peak")
    # Header rows (label -1) keep their header text as a grouping key, which a
    # hash aggregate allows, so pixel and header rows share one aggregation.
    keys = [*OBJECT_KEY, *(["header_json"] if "header_json" in object_pixels.columns else [])]
    agg = object_pixels.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("area"),
        F.sum("residual").alias("flux_iso"),
        F.max(F.when(peak, F.col("x"))).alias("peak_x"),
        F.max(F.when(peak, F.col("y"))).alias("peak_y"),
        F.sum(w).alias("w"),
        F.sum(w * x).alias("wx"),
        F.sum(w * y).alias("wy"),
        F.sum(w * x * x).alias("wxx"),
        F.sum(w * y * y).alias("wyy"),
        F.sum(w * x * y).alias("wxy"),
        F.max("filtered").alias("peak_filtered"),
        F.avg("filtered").alias("mean_filtered"),
        F.max("rms").alias("rms"),
        F.max("threshold").alias("threshold"),
        F.max("gain").alias("gain"),
        F.max("tan").alias("tan"),
        *[F.max(name).alias(name) for name in WCS_FIELDS[2:]],
    )
    has_weight = F.col("w") > 0
    cx = F.when(has_weight, F.col("wx") / F.col("w")).otherwise(F.col("peak.x").cast("double"))
    cy = F.when(has_weight, F.col("wy") / F.col("w")).otherwise(F.col("peak.y").cast("double"))
    tan = F.col("tan")
    wcs = F.struct(
        F.when(tan, F.lit("RA---TAN")).alias("ctype1"),
        F.when(tan, F.lit("DEC--TAN")).alias("ctype2"),
        *[F.col(name) for name in WCS_FIELDS[2:]],
    )
    measured = agg.select(
        *keys,
        "area",
        "flux_iso",
        F.struct(F.col("peak_x").alias("x"), F.col("peak_y").alias("y")).alias("peak"),
        "w",
        "wx",
        "wy",
        "wxx",
        "wyy",
        "wxy",
        "peak_filtered",
        "mean_filtered",
        "rms",
        "threshold",
        "gain",
        wcs.alias("wcs"),
    )
    return measured.withColumn("bary_x", cx).withColumn("bary_y", cy)


def isophotal_flux(objects: DataFrame) -> DataFrame:
    """Area and isophotal flux (sum of residuals) of each object."""
    return objects.select(*OBJECT_KEY, F.col("area").cast("bigint"), "flux_iso")


def flux_error_expr(area="area", flux="flux_iso", rms="rms", gain="gain"):
    """``sqrt(A rms^2 + F / gain)``, without the photon term unless gain and F are positive."""
    background = F.col(area) * F.col(rms) * F.col(rms)
    photon = F.col(flux) / F.col(gain)
    with_photon = F.col(gain).isNotNull() & (F.col(gain) > 0) & (F.col(flux) > 0)
    return F.sqrt(F.when(with_photon, background + photon).otherwise(background))


def magnitude_expr(flux, zeropoint: float = 0.0):
    """``zeropoint - 2.5 log10(flux)`` for positive flux, else 99."""
    flux = F.col(flux) if isinstance(flux, str) else flux
    return F.when(flux > 0, F.lit(float(zeropoint)) - 2.5 * F.log10(flux)).otherwise(F.lit(NO_MAGNITUDE))


def magnitude_error_expr(fluxerr, flux):
    """``1.0857 fluxerr / flux`` for positive flux, else 99."""
    flux = F.col(flux) if isinstance(flux, str) else flux
    fluxerr = F.col(fluxerr) if isinstance(fluxerr, str) else fluxerr
    return F.when(flux > 0, 1.0857 * fluxerr / flux).otherwise(F.lit(NO_MAGNITUDE))


def corrected_flux_expr(area="area", flux="flux_iso", threshold="threshold"):
    """Flux corrected for light outside the isophote, for a Gaussian profile.

    ``u = A * threshold / F`` clamped to [0, 1] (0 when ``F <= 0``),
    ``eta = 1 - 0.1961 u - 0.7512 u^2``, corrected flux ``F / eta``.
    """
    f = F.col(flux)
    u = F.when(f > 0, F.least(F.greatest(F.col(area) * F.col(threshold) / f, F.lit(0.0)), F.lit(1.0))).otherwise(
        F.lit(0.0)
    )
    eta = 1 - 0.1961 * u - 0.7512 * u * u
    return f / eta


def flux_error(objects: DataFrame) -> DataFrame:
    """RMS error of each object's isophotal flux."""
    return objects.select(*OBJECT_KEY, flux_error_expr().alias("fluxerr_iso"))


def isophotal_magnitude(objects: DataFrame, zeropoint: float = 0.0) -> DataFrame:
    """Isophotal magnitude of each object (99 without positive flux)."""
    return objects.select(*OBJECT_KEY, magnitude_expr("flux_iso", zeropoint).alias("mag_iso"))


def magnitude_error(objects: DataFrame) -> DataFrame:
    """RMS error of each object's isophotal magnitude (99 without positive flux)."""
    return objects.select(*OBJECT_KEY, magnitude_error_expr(flux_error_expr(), "flux_iso").alias("magerr_iso"))


def corrected_photometry(objects: DataFrame, zeropoint: float = 0.0) -> DataFrame:
    """Flux and magnitude of each object corrected for light outside the isophote."""
    corrected = corrected_flux_expr()
    return objects.select(
        *OBJECT_KEY,
        corrected.alias("flux_isocor"),
        magnitude_expr(corrected, zeropoint).alias("mag_isocor"),
    )


def number_sources(objects: DataFrame) -> DataFrame:
    """Running number of each object within its extension, ordered by peak y then x."""
    frame = Window.partitionBy("path", "ext_number").orderBy(F.col("peak.y"), F.col("peak.x"), F.col("label"))
    return objects.withColumn("number", F.row_number().over(frame).cast("bigint"))


def peak_world(objects: DataFrame) -> DataFrame:
    """Right ascension and declination of each object's peak pixel (TAN frames only)."""
    ra, dec = pixel_to_sky(F.col("peak.x").cast("double"), F.col("peak.y").cast("double"), "wcs")
    return objects.select(*OBJECT_KEY, ra.alias("xpeak_world"), dec.alias("ypeak_world"))


def barycentre_sky(objects: DataFrame) -> DataFrame:
    """Right ascension and declination of each object's barycentre (TAN frames only)."""
    ra, dec = pixel_to_sky("bary_x", "bary_y", "wcs")
    return objects.select(*OBJECT_KEY, ra.alias("alpha_sky"), dec.alias("delta_sky"))


def catalog_columns(objects: DataFrame, zeropoint: float = 0.0) -> DataFrame:
    """The twelve catalog variables of numbered objects, plus ``path`` and ``label``."""
    fluxerr = flux_error_expr()
    corrected = corrected_flux_expr()
    peak_ra, peak_dec = pixel_to_sky(F.col("peak.x").cast("double"), F.col("peak.y").cast("double"), "wcs")
    bary_ra, bary_dec = pixel_to_sky("bary_x", "bary_y", "wcs")
    return objects.select(
        "path",
        "label",
        F.col("number").cast("bigint").alias("number"),
        F.col("ext_number").cast("bigint").alias("ext_number"),
        F.col("flux_iso"),
        magnitude_expr("flux_iso", zeropoint).alias("mag_iso"),
        corrected.alias("flux_isocor"),
        magnitude_expr(corrected, zeropoint).alias("mag_isocor"),
        peak_ra.alias("xpeak_world"),
        peak_dec.alias("ypeak_world"),
        bary_ra.alias("alpha_sky"),
        bary_dec.alias("delta_sky"),
        fluxerr.alias("fluxerr_iso"),
        magnitude_error_expr(fluxerr, "flux_iso").alias("magerr_iso"),
    )


def clean_sources(objects: DataFrame, radius: float = 32.0) -> DataFrame:
    """Drop objects explained by the wings of brighter neighbours within ``radius`` pixels.

    Each object is modelled as a Gaussian with its peak filtered value and
    second moments (plus 1/12 per axis).  Objects are placed in square grid
    cells of ``radius`` pixels per frame; a neighbour search joins each cell
    to its 3 by 3 block, so only nearby pairs meet.  An object is dropped when
    its mean filtered value, less the summed models of brighter neighbours at
    its barycentre, no longer exceeds the threshold.
    """
    cell = F.lit(float(radius))
    w = F.col("w")
    safe_w = F.when(w > 0, w)
    var_x = F.coalesce(F.col("wxx") / safe_w - F.col("bary_x") ** 2, F.lit(0.0)) + 1 / 12
    var_y = F.coalesce(F.col("wyy") / safe_w - F.col("bary_y") ** 2, F.lit(0.0)) + 1 / 12
    cov = F.coalesce(F.col("wxy") / safe_w - F.col("bary_x") * F.col("bary_y"), F.lit(0.0))
    models = objects.select(
        "path",
        "ext_number",
        F.col("label").alias("n_label"),
        F.col("bary_x").alias("n_x"),
        F.col("bary_y").alias("n_y"),
        F.col("peak_filtered").alias("n_peak"),
        var_x.alias("n_vx"),
        var_y.alias("n_vy"),
        cov.alias("n_cxy"),
        F.floor(F.col("bary_x") / cell).alias("cx"),
        F.floor(F.col("bary_y") / cell).alias("cy"),
    )
    steps = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in steps])
    targets = objects.select(
        "path",
        "ext_number",
        "label",
        "bary_x",
        "bary_y",
        "peak_filtered",
        "mean_filtered",
        "threshold",
        F.explode(offsets).alias("o"),
    ).select(
        "*",
        (F.floor(F.col("bary_x") / cell) + F.col("o.dx")).alias("cx"),
        (F.floor(F.col("bary_y") / cell) + F.col("o.dy")).alias("cy"),
    )
    pairs = targets.join(models, ["path", "ext_number", "cx", "cy"]).filter(
        (F.col("n_peak") > F.col("peak_filtered"))
        & (F.hypot(F.col("n_x") - F.col("bary_x"), F.col("n_y") - F.col("bary_y")) <= cell)
    )
    dx = F.col("bary_x") - F.col("n_x")
    dy = F.col("bary_y") - F.col("n_y")
    det = F.col("n_vx") * F.col("n_vy") - F.col("n_cxy") ** 2
    q = (F.col("n_vy") * dx * dx - 2 * F.col("n_cxy") * dx * dy + F.col("n_vx") * dy * dy) / det
    contribution = F.when(det > 0, F.col("n_peak") * F.exp(-0.5 * q)).otherwise(F.lit(0.0))
    wings = pairs.groupBy("path", "ext_number", "label").agg(
        F.sum(contribution).alias("wing"),
        F.max("mean_filtered").alias("mean_filtered"),
        F.max("threshold").alias("threshold"),
    )
    explained = wings.filter(F.col("mean_filtered") - F.col("wing") <= F.col("threshold")).select(*OBJECT_KEY)
    return objects.join(explained, list(OBJECT_KEY), "left_anti")
