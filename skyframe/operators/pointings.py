"""Analyses of the pointing table (one row per exposure file)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.columns import float_text
from skyframe.operators.archive import DEFAULT_ROOT, band_directory


def pointing_cut(pointings: DataFrame, max_ra: float = 240.0) -> DataFrame:
    """Pointings with ``ra_deg`` strictly below ``max_ra``."""
    return pointings.filter(F.col("ra_deg") < F.lit(float(max_ra)))


def pointing_counts(pointings: DataFrame) -> DataFrame:
    """Exposures per exact ``(ra_deg, dec_deg, runid)``."""
    return pointings.groupBy("ra_deg", "dec_deg", "runid").agg(F.count(F.lit(1)).alias("count"))


def top_counts(counts: DataFrame, keys: list[str], n: int = 100) -> DataFrame:
    """The ``n`` largest counts, ties broken by the keys ascending (nulls last).

    A top-k: each partition keeps its best ``n`` rows before a single merge.
    """
    order = [F.col("count").desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return counts.orderBy(*order).limit(n)


def sky_cells(ra, dec, cell_deg: float):
    """Integer cell indices of a square grid in (ra, dec), without cos(dec) correction."""
    return (
        F.floor(F.col(ra) / F.lit(float(cell_deg))).cast("bigint"),
        F.floor(F.col(dec) / F.lit(float(cell_deg))).cast("bigint"),
    )


def pointing_coverage(pointings: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Exposures per square sky cell of ``cell_deg`` degrees."""
    ra_cell, dec_cell = sky_cells("ra_deg", "dec_deg", cell_deg)
    return (
        pointings.select(ra_cell.alias("ra_cell"), dec_cell.alias("dec_cell"))
        .groupBy("ra_cell", "dec_cell")
        .agg(F.count(F.lit(1)).alias("exposures"))
    )


def pointing_preview(pointings: DataFrame, n: int = 10) -> DataFrame:
    """One row: the first ``n`` right ascensions and declinations by path, comma-joined.

    Paths order by their UTF-8 bytes.  Only ``n`` rows reach the final
    single-group aggregate.
    """
    first = pointings.select("path", "ra_deg", "dec_deg").orderBy("path").limit(n)
    ordered = F.sort_array(F.collect_list(F.struct("path", "ra_deg", "dec_deg")))
    return first.agg(ordered.alias("rows")).select(
        F.array_join(F.transform("rows", lambda r: float_text(r["ra_deg"])), ",").alias("ra_list"),
        F.array_join(F.transform("rows", lambda r: float_text(r["dec_deg"])), ",").alias("dec_list"),
    )


def runs_per_band(pointings: DataFrame) -> DataFrame:
    """Per ``(runid, filter)``: exposures and distinct ``(ra_deg, dec_deg)`` pointings."""
    return pointings.groupBy("runid", "filter").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.count_distinct(F.struct("ra_deg", "dec_deg")).alias("pointings"),
    )


def band_directory_mismatch(pointings: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Files whose band directory differs from the band in their header (case-sensitive)."""
    with_dir = pointings.select("path", band_directory("path", root).alias("dir"), "filter")
    return with_dir.filter(~F.col("filter").eqNullSafe(F.col("dir")))
