"""Keep the detection catalog up to date as new exposures appear in the archive listing.

Each micro-batch of listing rows is run through the full detection chain
(decode, local background, threshold, segmentation, deblending, cleaning,
measurement, header values).  The batch records the catalog rows of its files
and the version (modification time) of every file it saw.  Reading the
catalog keeps the rows of each path's newest version, so a rewritten file
replaces its earlier rows, also when the new version has no detections.
Detection works frame by frame, so the table equals a batch catalog of every
file's newest version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.operators import archive
from skyframe.plans.frames import CATALOG_OUTPUT, detect_catalog
from skyframe.sources.tables import MEASUREMENTS
from skyframe.streaming.record import read_batches, stream_files, write_batch

VERSIONS_DDL = "path string, modification_time timestamp"
ROWS_DDL = (
    "path string, ra_deg double, dec_deg double, filter string, runid string, number bigint, ext_number bigint, "
    + ", ".join(f"{m} double" for m in MEASUREMENTS if m not in ("number", "ext_number"))
)


def record_batch(
    batch: DataFrame, batch_id: int, target: str, root: str = archive.DEFAULT_ROOT, mesh: int = 64
) -> None:
    """Detect and record one micro-batch of listing rows, the newest version of each path."""
    files = archive.candidate_files(batch, root)
    rows = detect_catalog(archive.newest_versions(files), deblend=True, clean=True, mesh=mesh)
    write_batch(rows, os.path.join(target, "rows"), batch_id)
    versions = files.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    write_batch(versions, os.path.join(target, "versions"), batch_id)


def start(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    root: str = archive.DEFAULT_ROOT,
    files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the stream from the listing files in ``source_dir``; returns the StreamingQuery."""
    stream = stream_files(spark, source_dir, file_glob, files_per_trigger)

    def record(batch: DataFrame, batch_id: int) -> None:
        record_batch(batch, batch_id, target, root)

    writer = stream.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def catalog(spark: SparkSession, target: str) -> DataFrame:
    """The catalog table as of the batches processed so far."""
    versions = read_batches(spark, os.path.join(target, "versions"), VERSIONS_DDL)
    newest = versions.groupBy("path").agg(F.max_by("batch", F.struct("modification_time", "batch")).alias("batch"))
    rows = read_batches(spark, os.path.join(target, "rows"), ROWS_DDL)
    return rows.join(newest, ["path", "batch"], "left_semi").select(*CATALOG_OUTPUT)
