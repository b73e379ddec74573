"""Writing job outputs: accepted rows and their quarantine in one pass.

Outputs go to folders that must not exist yet (jobs pass a fresh folder of
their own); an existing folder makes the write fail rather than be replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_with_quarantine(df: DataFrame, path: str, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, split by whether ``reason`` is null, and read both parts back.

    The table at ``path`` is partitioned by ``outcome`` (``accepted`` or
    ``quarantined``), so one scan of the input feeds both outputs and each part
    is read back by partition pruning.  Rejected rows keep their reason.
    """
    out = df.withColumn(
        "outcome", F.when(F.col(reason).isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    )
    out.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    table = df.sparkSession.read.schema(out.schema).parquet(path)
    accepted = table.filter(F.col("outcome") == "accepted").drop("outcome")
    quarantined = table.filter(F.col("outcome") == "quarantined").drop("outcome")
    return accepted, quarantined


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written table in ``df``'s column order."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
