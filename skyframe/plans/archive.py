"""Jobs over the archive listing and its primary headers.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the archive
tables, and returns a DataFrame.  Jobs with a quarantine write their accepted
rows and rejects below the session's checkpoint folder and return the accepted
rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.operators import archive, headers, pointings
from skyframe.session import cut_lineage, work_dir
from skyframe.sources.store import write_with_quarantine
from skyframe.sources.tables import read_table

SAMPLE_SEED = 42


def _candidates(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    return archive.candidate_files(read_table(spark, tables_dir, "fits_files"), root)


def _pointings(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    return headers.build_pointings(_candidates(spark, tables_dir, root))


def scan_images(spark: SparkSession, tables_dir: str, root: str = archive.DEFAULT_ROOT) -> DataFrame:
    """List the image files below the band directories with their sizes."""
    return archive.scan_images(read_table(spark, tables_dir, "fits_files"), root)


def sample_images(
    spark: SparkSession, tables_dir: str, n: int = 18, seed: int = SAMPLE_SEED, root: str = archive.DEFAULT_ROOT
) -> DataFrame:
    """Pick exactly ``n`` image files repeatably, before any file is opened; fail if too few."""
    images = scan_images(spark, tables_dir, root)
    sample = cut_lineage(archive.sample_images(images, n, seed))
    return archive.require_rows(sample, n, "image files")


def read_headers(spark: SparkSession, tables_dir: str, root: str = archive.DEFAULT_ROOT) -> DataFrame:
    """Primary header of every image file as a keyword map; empty and END-less files quarantined."""
    parsed = headers.primary_headers(_candidates(spark, tables_dir, root))
    rows = parsed.select(
        "path", "header", F.when(F.col("status") != "ok", F.col("status")).alias("reason")
    )
    accepted, _ = write_with_quarantine(rows, work_dir(spark, "read_headers"))
    return accepted.select("path", "header")


DEFAULT_SELECTED_KEYS = ("RA_DEG", "DEC_DEG", "FILTER", "RUNID", "EXPTIME", "OBJECT")


def select_header_keys(
    spark: SparkSession,
    tables_dir: str,
    keys: tuple[str, ...] = DEFAULT_SELECTED_KEYS,
    root: str = archive.DEFAULT_ROOT,
) -> DataFrame:
    """Chosen header keywords in the order asked; files missing one are quarantined."""
    parsed = headers.primary_headers(_candidates(spark, tables_dir, root))
    readable = parsed.filter(F.col("status") == "ok").select("path", "header")
    rows = headers.select_header_keys(readable, list(keys))
    accepted, _ = write_with_quarantine(rows, work_dir(spark, "select_header_keys"))
    return accepted.select("path", *[k.lower() for k in keys])


def build_pointings(spark: SparkSession, tables_dir: str, root: str = archive.DEFAULT_ROOT) -> DataFrame:
    """The pointing table of the whole archive, with unreadable headers quarantined.

    One pass over the files writes the table and its quarantine together.
    """
    rows = headers.pointing_rows(headers.primary_headers(_candidates(spark, tables_dir, root)))
    accepted, _ = write_with_quarantine(rows, work_dir(spark, "build_pointings"))
    return accepted.select(*headers.POINTING_COLUMNS)


def sampled_pointings(
    spark: SparkSession,
    tables_dir: str,
    n: int = 2800,
    seed: int = SAMPLE_SEED,
    root: str = archive.DEFAULT_ROOT,
) -> DataFrame:
    """Pointings of an exact-size repeatable sample of files; only sampled headers are read."""
    files = read_table(spark, tables_dir, "fits_files")
    images = archive.scan_images(files, root)
    sample = archive.require_rows(cut_lineage(archive.sample_images(images, n, seed)), n, "image files")
    chosen = archive.restrict_to(archive.candidate_files(files, root), sample, n)
    rows = headers.pointing_rows(headers.primary_headers(chosen))
    accepted, _ = write_with_quarantine(rows, work_dir(spark, "sampled_pointings"))
    return accepted.select(*headers.POINTING_COLUMNS)


def invalid_headers(spark: SparkSession, tables_dir: str, root: str = archive.DEFAULT_ROOT) -> DataFrame:
    """Image files whose primary header cannot give a pointing, with the first reason."""
    return headers.invalid_headers(_candidates(spark, tables_dir, root))


def header_keyword_inventory(spark: SparkSession, tables_dir: str, root: str = archive.DEFAULT_ROOT) -> DataFrame:
    """How many files carry each primary-header keyword."""
    return headers.header_keyword_inventory(headers.primary_headers(_candidates(spark, tables_dir, root)))


def band_directory_mismatch(spark: SparkSession, tables_dir: str, root: str = archive.DEFAULT_ROOT) -> DataFrame:
    """Files filed under a band directory that disagrees with their header's band."""
    return pointings.band_directory_mismatch(_pointings(spark, tables_dir, root), root)


def pointing_cut(spark: SparkSession, tables_dir: str, max_ra: float = 240.0) -> DataFrame:
    """Pointings with right ascension strictly below ``max_ra``."""
    return pointings.pointing_cut(_pointings(spark, tables_dir, archive.DEFAULT_ROOT), max_ra)


def pointing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures per exact pointing and observing run."""
    return pointings.pointing_counts(_pointings(spark, tables_dir, archive.DEFAULT_ROOT))


def top_pointing_counts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most observed pointing and run combinations."""
    counts = pointing_counts(spark, tables_dir)
    return pointings.top_counts(counts, ["ra_deg", "dec_deg", "runid"], n)


def pointing_coverage(spark: SparkSession, tables_dir: str, cell_deg: float = 1.0) -> DataFrame:
    """Exposures per square sky cell."""
    return pointings.pointing_coverage(_pointings(spark, tables_dir, archive.DEFAULT_ROOT), cell_deg)


def pointing_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` right ascensions and declinations by path, as two comma-joined strings."""
    return pointings.pointing_preview(_pointings(spark, tables_dir, archive.DEFAULT_ROOT), n)


def pointing_cut_counts(spark: SparkSession, tables_dir: str, max_ra: float = 240.0) -> DataFrame:
    """Exposures per pointing and run, for pointings below ``max_ra``."""
    return pointings.pointing_counts(pointing_cut(spark, tables_dir, max_ra))


def runs_per_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposures and distinct pointings of each observing run in each band."""
    return pointings.runs_per_band(_pointings(spark, tables_dir, archive.DEFAULT_ROOT))


# --- DuckDB SQL stating what the listing jobs return, over the same tables ------

IMAGE_FILES_SQL = r"""
SELECT path, length FROM fits_files
WHERE regexp_full_match(path, '/archive/raw/[^/]+/[^/]+\.fits')
"""
