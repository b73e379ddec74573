"""ASCII catalogs read straight from text files, one file per image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.operators.runs import read_catalog_text
from skyframe.sources.tables import CATALOG_VARIABLES, MEASUREMENTS


def read_catalog_files(
    spark: SparkSession, pattern: str, keys: tuple[str, ...] = CATALOG_VARIABLES
) -> DataFrame:
    """``path, line_no`` and the twelve variables of every data line of the matching files.

    Field k of a line holds ``keys[k]``; comment and blank lines are skipped
    and a line with the wrong field count or a non-numeric field fails the
    job, naming its file and line.  Each file is read whole (one row per
    file), so line numbers are exact and the files' lines stay together.
    """
    text = spark.read.text(pattern, wholetext=True)
    runs = text.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("run_id"),
        F.col("_metadata.file_path").alias("path"),
        F.array(*[F.lit(k) for k in keys]).alias("param_keys"),
        F.lit(0).alias("exit_code"),
        F.col("value").alias("stdout"),
    )
    parsed = read_catalog_text(runs)
    return parsed.select("path", "line_no", *MEASUREMENTS)
