"""A stored catalog with versions, of which an update rewrites only the parts that change.

The table lies in one folder.  ``data`` holds the rows, by write, band and a bucket of the image's path;
``versions`` lists, for every version, which parts make it up.  A version's list is
written last, so a stopped update leaves the table as it was, and earlier
versions stay readable.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Buckets of image paths in each band.
BUCKETS = 64

_PARTS = "version long, write string, filter string, bucket int"


def path_bucket(path="path"):
    """The bucket that holds an image's rows."""
    return F.pmod(F.xxhash64(path), F.lit(BUCKETS)).cast("int")


def stored_parts(spark: SparkSession, target: str, version: int | None = None) -> DataFrame | None:
    """The parts of a version, by default the newest; ``None`` where nothing is stored yet."""
    try:
        versions = spark.read.schema(_PARTS).parquet(os.path.join(target, "versions"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == version)


def read_version(
    spark: SparkSession, target: str, schema: StructType, version: int | None = None, bands: list[str] | None = None
) -> DataFrame:
    """The rows of a version with the columns of ``schema``; with ``bands``, only theirs is read."""
    parts = stored_parts(spark, target, version)
    if parts is None:
        raise ValueError(f"no table is stored at {target}")
    # At most one row per band and bucket, whatever the size of the table.
    live = [row for row in parts.collect() if row.write is not None and (bands is None or row.filter in bands)]
    if not live:
        return spark.createDataFrame([], schema)
    buckets: dict[tuple[str, str], list[int]] = {}
    for row in live:
        buckets.setdefault((row.write, row.filter), []).append(row.bucket)
    data = os.path.join(target, "data")
    stored = StructType([f for f in schema if f.name != "filter"]).add("write", "string").add("filter", "string").add("bucket", "integer")
    table = spark.read.schema(stored).option("basePath", data).parquet(*sorted({f"{data}/write={row.write}" for row in live}))
    chosen = [(F.col("write") == w) & (F.col("filter") == f) & F.col("bucket").isin(b) for (w, f), b in buckets.items()]
    return table.filter(reduce(lambda a, b: a | b, chosen)).select(*schema.names)


def write_version(rows: DataFrame, target: str, changed: DataFrame | None = None) -> int:
    """Store a new version and return its number.

    ``rows`` has ``path`` and ``filter``.  With ``changed`` (``filter``, ``bucket``), it holds the new content of
    just those parts, and all others stay as they are.
    """
    spark = rows.sparkSession
    before = stored_parts(spark, target)
    kept = [] if before is None or changed is None else before.join(changed, ["filter", "bucket"], "left_anti").collect()
    number = 0 if before is None else before.first().version + 1
    write = uuid.uuid4().hex
    data = os.path.join(target, "data")
    placed = rows.withColumn("bucket", path_bucket()).repartition("filter", "bucket")
    placed.write.mode("errorifexists").partitionBy("filter", "bucket").parquet(f"{data}/write={write}")
    try:
        schema = StructType().add("path", "string").add("filter", "string").add("bucket", "integer")
        written = spark.read.schema(schema).parquet(f"{data}/write={write}").select("filter", "bucket").distinct().collect()
    except AnalysisException:  # no rows, so no files
        written = []
    parts = [(number, row.write, row.filter, row.bucket) for row in kept if row.write is not None]
    parts += [(number, write, row.filter, row.bucket) for row in written]
    listed = spark.createDataFrame(parts or [(number, None, None, None)], _PARTS).coalesce(1)
    listed.write.mode("append").parquet(os.path.join(target, "versions"))
    return number
