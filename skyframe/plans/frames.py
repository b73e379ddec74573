"""Jobs over the image frames of the archive: inventory, statistics, detection and catalogs.

Every job decodes frames straight from the archive listing in one Arrow
stage, so each frame crosses to Python once per job and only the requested
result comes back.  Measurement after detection is native Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.wcs import pixel_to_sky
from skyframe.operators import archive, catalog, exposures, frames, headers, matching, measurement
from skyframe.plans.archive import SAMPLE_SEED, build_pointings
from skyframe.session import cut_lineage, work_dir
from skyframe.sources.store import write_and_read
from skyframe.sources.tables import MEASUREMENTS, read_table


def _files(spark: SparkSession, tables_dir: str, root: str = archive.DEFAULT_ROOT) -> DataFrame:
    return archive.candidate_files(read_table(spark, tables_dir, "fits_files"), root)


def frame_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image extension with its size, pixel type, gain and projection, from headers only."""
    inv = frames.frame_inventory(_files(spark, tables_dir))
    return inv.select("path", "ext_number", "width", "height", "bitpix", "gain", "ctype1", "complete")


def frame_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extreme sky coordinates of the four corner pixels of every TAN image extension."""
    inv = frames.frame_inventory(_files(spark, tables_dir))
    w = F.col("width").cast("double")
    h = F.col("height").cast("double")
    corners = [(F.lit(1.0), F.lit(1.0)), (w, F.lit(1.0)), (F.lit(1.0), h), (w, h)]
    skies = [pixel_to_sky(x, y, "wcs") for x, y in corners]
    ras = [ra for ra, _ in skies]
    decs = [dec for _, dec in skies]
    out = inv.select(
        "path",
        "ext_number",
        F.least(*ras).alias("ra_min"),
        F.greatest(*ras).alias("ra_max"),
        F.least(*decs).alias("dec_min"),
        F.greatest(*decs).alias("dec_max"),
    )
    return out.filter(F.col("ra_min").isNotNull())


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded pixels of every complete image extension.

    Truncated data and headers without ``END`` are set aside first, in a table of their own
    that takes a pass over the headers; pixels are decoded when the result is read.
    """
    files = _files(spark, tables_dir)
    write_and_read(frames.unreadable_frames(files), work_dir(spark, "unreadable_frames"))
    decoded = frames.read_frames(files).filter("reason is null")
    return decoded.select("path", "ext_number", "width", "height", "bitpix", "gain", "pixels")


def frame_pixel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and masked counts, extremes, mean and sum of every frame."""
    return frames.frame_pixel_stats(_files(spark, tables_dir))


def estimate_background(spark: SparkSession, tables_dir: str, mesh: int = 64) -> DataFrame:
    """Clipped sky level and noise of every mesh cell of every frame."""
    return frames.estimate_background(_files(spark, tables_dir), mesh)


def frame_background_summary(spark: SparkSession, tables_dir: str, mesh: int = 64) -> DataFrame:
    """Per frame, the spread of its mesh background: a quick check for gradients and bad frames.

    From the clipped cells of ``estimate_background``: the number of cells,
    the smallest, median and largest sky level, their spread (largest less
    smallest, large for frames with gradients or scattered light) and the
    median noise.  Cells are aggregated per frame, a group bounded by the
    frame's size.
    """
    cells = frames.estimate_background(_files(spark, tables_dir), mesh)
    summary = cells.groupBy("path", "ext_number").agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("level").alias("level_min"),
        F.median("level").alias("level_median"),
        F.max("level").alias("level_max"),
        F.median("rms").alias("rms_median"),
    )
    return summary.withColumn("level_spread", F.col("level_max") - F.col("level_min"))


def subtract_background(spark: SparkSession, tables_dir: str, mesh: int = 64, smooth: int = 3) -> DataFrame:
    """Residual images after subtracting each frame's smoothed background map."""
    return frames.subtract_background(_files(spark, tables_dir), mesh, smooth)


def filter_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame convolved with the detection kernel."""
    return frames.filter_frames(_files(spark, tables_dir))


def threshold_pixels(spark: SparkSession, tables_dir: str, nsigma: float = 1.5) -> DataFrame:
    """Pixels whose filtered residual exceeds ``nsigma`` times the frame noise."""
    return frames.threshold_pixels(_files(spark, tables_dir), nsigma)


def _object_pixels(spark: SparkSession, tables_dir: str, deblend: bool = False) -> DataFrame:
    return frames.object_pixels(_files(spark, tables_dir), deblend=deblend)


def segment_sources(spark: SparkSession, tables_dir: str, min_area: int = 5) -> DataFrame:
    """Detected pixels grouped into 8-connected objects of at least ``min_area`` pixels."""
    pixels = frames.object_pixels(_files(spark, tables_dir), min_area=min_area)
    return pixels.select("path", "ext_number", "label", "x", "y")


def deblend_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object pixels after multi-level deblending, with their new labels and residuals."""
    pixels = _object_pixels(spark, tables_dir, deblend=True)
    return pixels.select("path", "ext_number", "label", "x", "y", "residual")


def _objects(spark: SparkSession, tables_dir: str, deblend: bool = False) -> DataFrame:
    return measurement.measure_objects(_object_pixels(spark, tables_dir, deblend))


def clean_sources(spark: SparkSession, tables_dir: str, radius: float = 32.0) -> DataFrame:
    """Deblended objects that survive the removal of neighbours' wing artefacts."""
    objects = measurement.clean_sources(cut_lineage(_objects(spark, tables_dir, deblend=True)), radius)
    return objects.select(
        *measurement.OBJECT_KEY,
        F.col("area").cast("bigint"),
        "flux_iso",
        F.col("peak.x").alias("peak_x"),
        F.col("peak.y").alias("peak_y"),
    )


def number_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running number of every object within its image extension."""
    numbered = measurement.number_sources(_objects(spark, tables_dir))
    return numbered.select(*measurement.OBJECT_KEY, "number")


def isophotal_flux(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isophotal flux and area of every detected object."""
    return measurement.isophotal_flux(_objects(spark, tables_dir))


def flux_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMS error of every object's isophotal flux."""
    return measurement.flux_error(_objects(spark, tables_dir))


def isophotal_magnitude(spark: SparkSession, tables_dir: str, zeropoint: float = 0.0) -> DataFrame:
    """Isophotal magnitude of every object."""
    return measurement.isophotal_magnitude(_objects(spark, tables_dir), zeropoint)


def magnitude_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMS error of every object's isophotal magnitude."""
    return measurement.magnitude_error(_objects(spark, tables_dir))


def corrected_photometry(spark: SparkSession, tables_dir: str, zeropoint: float = 0.0) -> DataFrame:
    """Flux and magnitude corrected for light outside the isophote."""
    return measurement.corrected_photometry(_objects(spark, tables_dir), zeropoint)


def peak_world(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sky coordinates of every object's brightest pixel."""
    return measurement.peak_world(_objects(spark, tables_dir))


def barycentre_sky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sky coordinates of every object's light-weighted barycentre."""
    return measurement.barycentre_sky(_objects(spark, tables_dir))


CATALOG_OUTPUT = (
    "path",
    "ra_deg",
    "dec_deg",
    "filter",
    "runid",
    "number",
    "ext_number",
    "flux_iso",
    "mag_iso",
    "flux_isocor",
    "mag_isocor",
    "xpeak_world",
    "ypeak_world",
    "alpha_sky",
    "delta_sky",
    "fluxerr_iso",
    "magerr_iso",
)


def detect_catalog(
    files: DataFrame,
    deblend: bool,
    clean: bool,
    zeropoint: float = 0.0,
    mesh: int | None = None,
    header_keys: tuple[str, ...] = (),
) -> DataFrame:
    """The 16-column catalog of ``files``: detection, measurement, then the files' header values.

    One Arrow stage reads each file once: it gives the object pixels and, per
    file, the primary header.  The measured objects are checkpointed, and
    the pointing table is derived from the recorded headers with the same
    rules as ``build_pointings``, so the file bytes are not read a second
    time.  ``mesh`` selects the local (mesh) background; without it each
    frame has one clipped background level.  ``header_keys`` adds further
    primary-header keywords as text columns after the pointing values.
    """
    pixels = frames.object_pixels(files, deblend=deblend, mesh=mesh, with_headers=True)
    measured = cut_lineage(measurement.measure_objects(pixels))
    recorded = measured.filter(F.col("label") == -1).select(
        "path", F.lit("ok").alias("status"), F.from_json("header_json", "map<string,string>").alias("header")
    )
    pointing_rows = headers.pointing_rows(recorded, ("header",))
    extra = [F.try_element_at("header", F.lit(k)).alias(k.lower()) for k in header_keys]
    pointings = pointing_rows.filter(F.col("reason").isNull()).select(*headers.POINTING_COLUMNS, *extra)
    objects = measured.filter(F.col("label") >= 0).drop("header_json")
    if clean:
        objects = measurement.clean_sources(objects)
    numbered = measurement.number_sources(objects)
    measured_columns = measurement.catalog_columns(numbered, zeropoint)
    extra_names = [k.lower() for k in header_keys]
    columns = [*CATALOG_OUTPUT[:5], *extra_names, *CATALOG_OUTPUT[5:]]
    return measured_columns.join(pointings, "path", "inner").select(*columns)


def _write_catalog(spark: SparkSession, job: str, table: DataFrame) -> DataFrame:
    return write_and_read(table, work_dir(spark, job), ["filter"])


def catalog_without_deblending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16-column catalog straight from the frames, stopping before deblending and cleaning.

    Written as a table partitioned by band and returned read back.
    """
    table = detect_catalog(_files(spark, tables_dir), deblend=False, clean=False)
    return _write_catalog(spark, "catalog_without_deblending", table)


def build_catalog(
    spark: SparkSession,
    tables_dir: str,
    mesh: int = 64,
    keys: tuple[str, ...] | None = None,
    header_keys: tuple[str, ...] | None = None,
) -> DataFrame:
    """Detect, deblend, clean and measure every image extension; the 16-column catalog by band.

    The full pipeline: a smoothed mesh background (so sky gradients do not
    hide faint sources), the detection filter and threshold, segmentation,
    deblending, cleaning, photometry and astrometry, then header values.

    ``keys`` chooses and orders the measurements (names of the twelve catalog
    variables, any case; unknown names fail before any data is read) and
    ``header_keys`` adds further primary-header keywords as text columns
    after the pointing values.
    """
    chosen = _chosen_measurements(keys)
    extra = tuple(header_keys or ())
    table = detect_catalog(_files(spark, tables_dir), deblend=True, clean=True, mesh=mesh, header_keys=extra)
    table = table.select("path", "ra_deg", "dec_deg", "filter", "runid", *[k.lower() for k in extra], *chosen)
    return _write_catalog(spark, "build_catalog", table)


def _chosen_measurements(keys: tuple[str, ...] | None) -> list[str]:
    """Lower-case measurement columns in the order asked; unknown names raise at once."""
    if keys is None:
        return list(MEASUREMENTS)
    unknown = [k for k in keys if k.lower() not in MEASUREMENTS]
    if unknown:
        raise ValueError(f"unknown catalog variables: {', '.join(unknown)}")
    return [k.lower() for k in keys]


def sampled_catalog(
    spark: SparkSession, tables_dir: str, n: int = 18, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Catalog ``n`` sampled image files, sample a fraction of the sources, count exact positions."""
    files = _files(spark, tables_dir)
    sample = archive.require_rows(
        cut_lineage(archive.sample_images(files.select("path", "length"), n, seed)), n, "image files"
    )
    chosen = archive.restrict_to(files, sample, n)
    table = detect_catalog(chosen, deblend=True, clean=True, mesh=64)
    sampled = catalog.sample_sources(table, fraction, seed)
    return catalog.position_counts(sampled)


def stack_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A deeper image of every pointing and band, as sky tiles averaged over its exposures."""
    return exposures.stack_exposures(_files(spark, tables_dir), build_pointings(spark, tables_dir))


def light_curves(spark: SparkSession, tables_dir: str, radius: float = 5.0) -> DataFrame:
    """The brightness of every source of the stacked image in each single exposure that covers it."""
    files = _files(spark, tables_dir)
    rows = headers.pointing_rows(headers.primary_headers(files), ("header",)).filter("reason is null")
    observed = write_and_read(
        rows.select("path", "filter", "runid", F.try_element_at("header", F.lit("DATE-OBS")).alias("date_obs")),
        work_dir(spark, "observed"),
    )
    found = catalog.dedup_catalog(read_table(spark, tables_dir, "frame_detections"))
    sources = found.filter("alpha_sky is not null and delta_sky is not null").join(
        observed.filter("runid = 'STACK'").select("path"), "path", "left_semi"
    )
    sources = sources.select(
        F.col("path").alias("source_path"), F.col("ext_number").alias("source_ext"), F.col("number").alias("source_number"),
        F.col("alpha_sky").alias("ra"), F.col("delta_sky").alias("dec"),
    )
    return exposures.light_curves(sources, files, observed.filter("runid != 'STACK'"), radius)


def detection_vs_catalog(spark: SparkSession, tables_dir: str, radius: float = 3.0, target: str | None = None) -> DataFrame:
    """Every delivered detection with the object that :func:`build_catalog` finds in its place.

    Completeness and median flux ratio by band and magnitude are written beside the matches, below ``target``.
    """
    target = target or work_dir(spark, "detection_vs_catalog")
    inventory = frames.frame_inventory(_files(spark, tables_dir)).select("path", "ext_number", "wcs")
    matches = write_and_read(
        matching.match_to_objects(
            read_table(spark, tables_dir, "frame_detections"), build_catalog(spark, tables_dir), inventory, build_pointings(spark, tables_dir), radius
        ),
        f"{target}/matches",
    )
    matching.completeness(matches).write.mode("errorifexists").parquet(f"{target}/completeness")
    return matches
