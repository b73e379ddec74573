"""Keep the pointing table up to date as new files appear in the archive listing.

The listing arrives as Parquet files in a folder (one file per delivery).
Each micro-batch parses the primary headers of its files (natively, reading
only header bytes) and records the results with each file's modification
time.  Reading the table picks every path's most recent version, so each path
appears at most once, and with the stream's checkpoint a stop and restart
lose or repeat nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.operators import archive, headers
from skyframe.streaming.record import read_batches, stream_files, write_batch

QUARANTINE_COLUMNS = ["path", "reason"]
ENTRY_DDL = (
    "path string, ra_deg double, dec_deg double, filter string, runid string, reason string, modification_time timestamp"
)


def record_batch(batch: DataFrame, batch_id: int, target: str, root: str = archive.DEFAULT_ROOT) -> None:
    """Parse and record one micro-batch of listing rows."""
    files = archive.candidate_files(batch, root)
    parsed = headers.pointing_rows(headers.primary_headers(files, carried=("modification_time",)), ("modification_time",))
    write_batch(parsed, os.path.join(target, "entries"), batch_id)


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
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _entries(spark: SparkSession, target: str) -> DataFrame:
    """Each path's entry from its most recent version: a pointing, or the reason why there is none."""
    entries = read_batches(spark, os.path.join(target, "entries"), ENTRY_DDL)
    entry = F.struct("ra_deg", "dec_deg", "filter", "runid", "reason")
    newest = F.max_by(entry, F.struct("modification_time", "batch"))
    return entries.groupBy("path").agg(newest.alias("newest")).select("path", "newest.*")


def pointing_table(spark: SparkSession, target: str) -> DataFrame:
    """The pointing table as of the batches processed so far, one row per path."""
    return _entries(spark, target).filter(F.col("reason").isNull()).select(*headers.POINTING_COLUMNS)


def quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Files whose latest version could not give a pointing, with the reason."""
    return _entries(spark, target).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
