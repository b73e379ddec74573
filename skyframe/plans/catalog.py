"""Jobs over the stored source catalog, alone or with the archive's pointings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.operators import catalog, matching, zero_points
from skyframe.operators.runs import chosen_runs, unique_run_metadata
from skyframe.plans.archive import build_pointings
from skyframe.session import work_dir
from skyframe.sources.store import write_and_read
from skyframe.sources.tables import read_table

DEFAULT_MEASUREMENT_KEYS = ("MAG_ISO", "MAGERR_ISO", "ALPHA_SKY", "DELTA_SKY")


def _detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "detections")


def _pointings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written pointing table: its file size, not an estimate, decides join strategies."""
    return build_pointings(spark, tables_dir)


def select_measurements(
    spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = DEFAULT_MEASUREMENT_KEYS
) -> DataFrame:
    """Chosen catalog variables in the order given; unknown names fail before any read."""
    return catalog.select_measurements(_detections(spark, tables_dir), list(keys))


def sky_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barycentre sky positions of every detection."""
    return catalog.sky_positions(_detections(spark, tables_dir))


def quality_cut(
    spark: SparkSession, tables_dir: str, max_magerr: float = 0.1, max_fluxerr: float = 2000.0
) -> DataFrame:
    """Well-measured detections: both errors strictly below their limits."""
    return catalog.quality_cut(_detections(spark, tables_dir), max_magerr, max_fluxerr)


def sample_sources(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample of about ``fraction`` of the detections."""
    return catalog.sample_sources(_detections(spark, tables_dir), fraction, seed)


def take_sources(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable exact-size sample of ``n`` catalog rows."""
    return catalog.take_sources(_detections(spark, tables_dir), n, seed)


def position_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per exact barycentre position."""
    return catalog.position_counts(_detections(spark, tables_dir))


def top_position_counts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most repeated exact positions."""
    return catalog.top_position_counts(position_counts(spark, tables_dir), n)


def source_density(spark: SparkSession, tables_dir: str, cell_deg: float = 0.05) -> DataFrame:
    """Detections per square sky cell."""
    return catalog.source_density(_detections(spark, tables_dir), cell_deg)


def error_diagram(spark: SparkSession, tables_dir: str, flux_bin: float = 100.0, mag_bin: float = 0.005) -> DataFrame:
    """Flux error against magnitude error of well-measured detections, gridded."""
    return catalog.error_diagram(_detections(spark, tables_dir), flux_bin, mag_bin)


def detections_per_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct objects per image extension."""
    return catalog.detections_per_image(_detections(spark, tables_dir))


def dedup_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog without repeated rows."""
    return catalog.dedup_catalog(_detections(spark, tables_dir))


def duplicate_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections stored more than once."""
    return catalog.duplicate_detections(_detections(spark, tables_dir))


def orphan_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog paths that are no longer in the archive listing."""
    return catalog.orphan_detections(_detections(spark, tables_dir), read_table(spark, tables_dir, "fits_files"))


def attach_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detection with its image's pointing, band and run."""
    return catalog.attach_header(_detections(spark, tables_dir), _pointings(spark, tables_dir))


def materialize_catalog(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store the catalog with header values as a table partitioned by band; return it read back.

    Detections whose path has no pointing are counted in the job's report, a
    one-row JSON table written to ``<target>_report`` with the number of such
    rows and paths.
    """
    target = target or work_dir(spark, "materialize_catalog")
    detections = _detections(spark, tables_dir)
    pointings = _pointings(spark, tables_dir)
    joined = catalog.attach_header(detections, pointings)
    table = write_and_read(joined, target, ["filter"])
    unmatched = (
        detections.groupBy("path").agg(F.count(F.lit(1)).alias("rows")).join(pointings, "path", "left_anti")
    ).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("paths"))
    report = unmatched.withColumn("table", F.lit(target))
    report.coalesce(1).write.mode("errorifexists").json(target.rstrip("/") + "_report")
    return table


def detections_per_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections and images per band."""
    return catalog.detections_per_band(_detections(spark, tables_dir), _pointings(spark, tables_dir))


def detections_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections, images and bands per observing run."""
    return catalog.detections_per_run(_detections(spark, tables_dir), _pointings(spark, tables_dir))


def magnitude_counts(spark: SparkSession, tables_dir: str, bin_width: float = 0.5) -> DataFrame:
    """Detections per band and half-magnitude bin."""
    return catalog.magnitude_counts(_detections(spark, tables_dir), _pointings(spark, tables_dir), bin_width)


def band_magnitude_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate magnitude quantiles per band."""
    return catalog.band_magnitude_quantiles(_detections(spark, tables_dir), _pointings(spark, tables_dir))


def approx_distinct_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and an estimate of distinct positions."""
    return catalog.approx_distinct_positions(_detections(spark, tables_dir))


def rounded_position_counts(spark: SparkSession, tables_dir: str, decimals: int = 4) -> DataFrame:
    """Detections per position rounded to ``decimals`` places."""
    return catalog.rounded_position_counts(_detections(spark, tables_dir), decimals)


def images_without_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid image files with neither catalog rows nor a successful detector run."""
    runs = unique_run_metadata(read_table(spark, tables_dir, "detector_runs"))
    succeeded = chosen_runs(runs)
    return catalog.images_without_detections(_pointings(spark, tables_dir), _detections(spark, tables_dir), succeeded)


def source_repeatability(spark: SparkSession, tables_dir: str, cell_arcsec: float = 1.0) -> DataFrame:
    """Per band and small sky cell: exposures, detections, mean magnitude and its scatter."""
    return catalog.source_repeatability(_detections(spark, tables_dir), _pointings(spark, tables_dir), cell_arcsec)


def exposure_depth(spark: SparkSession, tables_dir: str, snr: float = 10.0) -> DataFrame:
    """Per image: band, run, detections, detections at S/N 10 or better, faintest such magnitude."""
    return catalog.exposure_depth(_detections(spark, tables_dir), _pointings(spark, tables_dir), snr)


def source_association(spark: SparkSession, tables_dir: str, radius_arcsec: float = 1.0) -> DataFrame:
    """Repeated detections of the same sky source grouped, with exposures and magnitude scatter."""
    return catalog.source_association(_detections(spark, tables_dir), radius_arcsec)


def band_colours(spark: SparkSession, tables_dir: str, radius_arcsec: float = 1.0) -> DataFrame:
    """The g - r colour of every g detection with an r detection close to it."""
    return matching.band_colours(_detections(spark, tables_dir), _pointings(spark, tables_dir), radius_arcsec=radius_arcsec)


def relative_zero_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exposure's zero point on one magnitude scale per band, from the sources that exposures share."""
    return zero_points.relative_zero_points(_detections(spark, tables_dir), _pointings(spark, tables_dir))


# --- DuckDB SQL stating what the catalog jobs return, over the same tables -----

_DETECTION_HASH = (
    "md5('42:' || path || ':' || CAST(CAST(ext_number AS BIGINT) AS VARCHAR) || ':' "
    "|| CAST(CAST(number AS BIGINT) AS VARCHAR))"
)

_DETECTION_COLUMNS = (
    "path, number, ext_number, flux_iso, mag_iso, flux_isocor, mag_isocor, "
    "xpeak_world, ypeak_world, alpha_sky, delta_sky, fluxerr_iso, magerr_iso"
)

SELECTED_MEASUREMENTS_SQL = "SELECT path, mag_iso, magerr_iso, alpha_sky, delta_sky FROM detections"

SKY_POSITIONS_SQL = "SELECT alpha_sky, delta_sky FROM detections"

WELL_MEASURED_DETECTIONS_SQL = """
SELECT fluxerr_iso, magerr_iso, mag_iso FROM detections
WHERE magerr_iso < 0.1 AND fluxerr_iso < 2000
"""

SAMPLED_SOURCES_SQL = f"""
SELECT path, ext_number, number, alpha_sky, delta_sky FROM detections
WHERE ('0x' || substr({_DETECTION_HASH}, 1, 8))::BIGINT < CAST(round(0.1 * 4294967296) AS BIGINT)
"""

FIRST_SOURCES_BY_HASH_SQL = f"""
SELECT {_DETECTION_COLUMNS} FROM detections
ORDER BY {_DETECTION_HASH}, path, ext_number, number LIMIT 10
"""

POSITION_COUNTS_SQL = """
SELECT alpha_sky, delta_sky, count(*) AS count FROM detections GROUP BY alpha_sky, delta_sky
"""

TOP_POSITION_COUNTS_SQL = """
SELECT alpha_sky, delta_sky, count(*) AS count FROM detections GROUP BY alpha_sky, delta_sky
ORDER BY count DESC, alpha_sky ASC NULLS LAST, delta_sky ASC NULLS LAST LIMIT 100
"""

SOURCE_DENSITY_SQL = """
SELECT CAST(floor(alpha_sky / 0.05) AS BIGINT) AS ra_cell, CAST(floor(delta_sky / 0.05) AS BIGINT) AS dec_cell,
       count(*) AS sources
FROM detections WHERE alpha_sky IS NOT NULL AND delta_sky IS NOT NULL
GROUP BY 1, 2
"""

ERROR_DIAGRAM_SQL = """
SELECT CAST(floor(fluxerr_iso / 100.0) AS BIGINT) AS flux_cell, CAST(floor(magerr_iso / 0.005) AS BIGINT) AS mag_cell,
       count(*) AS sources, avg(abs(mag_iso)) AS mean_abs_mag
FROM detections WHERE magerr_iso < 0.1 AND fluxerr_iso < 2000
GROUP BY 1, 2
"""

DETECTIONS_PER_IMAGE_SQL = """
SELECT path, ext_number, count(*) AS rows, count(DISTINCT number) AS objects
FROM detections GROUP BY path, ext_number
"""

DISTINCT_DETECTIONS_SQL = f"SELECT DISTINCT {_DETECTION_COLUMNS} FROM detections"

DUPLICATE_DETECTIONS_SQL = """
SELECT path, ext_number, number, count(*) AS copies FROM detections
GROUP BY path, ext_number, number HAVING count(*) > 1
"""

ORPHAN_DETECTIONS_SQL = """
SELECT path, count(*) AS rows FROM detections
WHERE path NOT IN (SELECT path FROM fits_files) GROUP BY path
"""

