"""Readers for the archive tables and the names of their columns.

The archive is described by three Parquet tables in one folder:

- ``fits_files``: the file listing, one row per file with its bytes
  (``path, modification_time, length, content``), as a binary-file read gives.
- ``detector_runs``: one row per run of the external detector, with its text
  output (``stdout``) and diagnostics.
- ``detections``: a catalog assembled earlier, one row per detection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The twelve catalog variables the detector is asked for, in output order.
CATALOG_VARIABLES = (
    "NUMBER",
    "EXT_NUMBER",
    "FLUX_ISO",
    "MAG_ISO",
    "FLUX_ISOCOR",
    "MAG_ISOCOR",
    "XPEAK_WORLD",
    "YPEAK_WORLD",
    "ALPHA_SKY",
    "DELTA_SKY",
    "FLUXERR_ISO",
    "MAGERR_ISO",
)

MEASUREMENTS = tuple(v.lower() for v in CATALOG_VARIABLES)

# Header keywords of the pointing table, in column order.
POINTING_KEYS = ("RA_DEG", "DEC_DEG", "FILTER", "RUNID")


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One archive table; columns are pruned by whatever the caller selects."""
    return spark.read.parquet(table_path(tables_dir, name))
