"""Archive listing operators: pick the image files and sample them repeatably."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.columns import sample_hash

# Where raw exposures live: one directory per band below this root.
DEFAULT_ROOT = "/archive/raw"

# Largest sample kept on the broadcast side of a join (about 100 bytes a path,
# so a few megabytes); beyond it a shuffle join runs.
BROADCAST_SAMPLE_ROWS = 100_000


def image_path_pattern(root: str = DEFAULT_ROOT) -> str:
    """Regex for ``<root>/<dir>/<name>.fits``: one directory level, case-sensitive suffix."""
    return "^" + re.escape(root.rstrip("/")) + r"/[^/]+/[^/]+\.fits\z"


def candidate_files(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Rows of the listing that are image files in a band directory below ``root``.

    The filter touches only ``path``, so it runs before any content is read.
    """
    return files.filter(F.col("path").rlike(image_path_pattern(root)))


def newest_versions(files: DataFrame) -> DataFrame:
    """One row per path: a row with its latest ``modification_time``.

    Ties go to the largest content checksum, so the choice does not depend on
    row order.  Older versions leave before exact copies are dropped.
    """
    marked = files.withColumn("_version", F.struct("modification_time", F.xxhash64("content").alias("sum")))
    newest = marked.groupBy("path").agg(F.max("_version").alias("_newest"))
    kept = marked.join(newest, "path").filter(F.col("_version").eqNullSafe(F.col("_newest")))
    return kept.drop("_version", "_newest").dropDuplicates(["path"])


def scan_images(files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """``path, length`` of every image file; the file bytes are never read."""
    return candidate_files(files.select("path", "length"), root)


def band_directory(path_col="path", root: str = DEFAULT_ROOT):
    """The directory name directly below ``root``."""
    prefix = re.escape(root.rstrip("/")) + "/([^/]+)/"
    col = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.regexp_extract(col, "^" + prefix, 1)


def sample_images(images: DataFrame, n: int, seed: int) -> DataFrame:
    """The ``n`` files whose md5 of ``'<seed>:<path>'`` sorts smallest.

    A top-k over a hash: each partition keeps its own ``n`` best before one
    merge, so no full sort happens.  The result depends only on the set of
    paths.  Callers check the size (see :func:`require_rows`).
    """
    hashed = images.withColumn("_hash", sample_hash(seed, "path"))
    return hashed.orderBy("_hash", "path").limit(n).drop("_hash")


def require_rows(df: DataFrame, n: int, what: str) -> DataFrame:
    """Fail unless ``df`` has at least ``n`` rows; ``df`` should be small and materialised."""
    found = df.count()
    if found < n:
        raise ValueError(f"asked for {n} {what} but only {found} exist")
    return df


def restrict_to(files: DataFrame, chosen: DataFrame, bound: int) -> DataFrame:
    """Rows of ``files`` whose path is in ``chosen`` (at most ``bound`` rows).

    The chosen side is broadcast only when its proven bound is small enough.
    """
    keys = chosen.select("path")
    if bound <= BROADCAST_SAMPLE_ROWS:
        keys = F.broadcast(keys)
    return files.join(keys, "path", "left_semi")


def map_images(files: DataFrame, fn, schema: str) -> DataFrame:
    """One output row per file: ``fn(path, data) -> dict`` run on the executors.

    ``data`` is a read-only buffer of the file's bytes; the dict's keys are the
    columns of ``schema`` (a DDL string).
    """
    return flat_map_images(files, lambda path, data: [fn(path, data)], schema)


def flat_map_images(files: DataFrame, fn, schema: str) -> DataFrame:
    """Zero or more output rows per file: ``fn(path, data) -> iterable of dicts``.

    A table function over image files, as an Arrow stage that holds one file's
    bytes at a time.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    from skyframe.operators.frames import spread
    from skyframe.session import bound_arrow_batches, ship_package

    ship_package(files.sparkSession)
    bound_arrow_batches(files.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for path, cell in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = memoryview(cell.as_buffer()) if cell.is_valid else memoryview(b"")
                rows = list(fn(path, data))
                arrays = [pa.array([row.get(f.name) for row in rows], f.type) for f in arrow_schema]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return spread(files.select("path", "content")).mapInArrow(run, schema)
