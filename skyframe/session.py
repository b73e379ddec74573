"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables (quarantines, catalogs, stream sinks) put them below the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage visible to every executor.  The folder is read from the session; only
a local session without one gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# Caps on the Arrow batches that carry raw files and frames to Python workers.
MAX_BATCH_BYTES = 64 * 1024 * 1024
MAX_BATCH_RECORDS = 64


# Settings the pixel jobs rely on: Arrow batches bounded in bytes so that one
# batch of raw files never holds more than a few files in Python memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(MAX_BATCH_RECORDS),
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES),
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "skyframe", **conf) -> SparkSession:
    """Return a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def bound_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch limits to the caps when they are larger.

    A batch of raw files otherwise defaults to 10,000 rows of any size, which
    for image files means gigabytes per batch on both sides of the worker.
    """
    for key, cap in (
        ("spark.sql.execution.arrow.maxBytesPerBatch", MAX_BATCH_BYTES),
        ("spark.sql.execution.arrow.maxRecordsPerBatch", MAX_BATCH_RECORDS),
    ):
        current = spark.conf.get(key, None)
        if current is None or int(current) > cap:
            spark.conf.set(key, str(cap))


def local_path(uri: str) -> str | None:
    """The filesystem path of a ``file:`` URI or plain path; ``None`` for other schemes."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return parsed.path or uri
    return None


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Operators that run Python on the executors call this before building their
    stage.  In a local session the package is zipped once per SparkContext
    into the checkpoint folder and added with ``addPyFile``.  A cluster
    deployment installs the package on the executors or submits it with
    ``--py-files``, so nothing is shipped there.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    root = local_path(checkpoint_root(spark))
    if root is None:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.join(root, "skyframe", "package", uuid.uuid4().hex)
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "skyframe.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder_name, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder_name, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    archive.write(full, rel)
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the session's checkpoint folder.  When none is set and the session is
    local, a fresh scratch folder is created and registered; a cluster session
    without one is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="skyframe-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage so that "
        "written tables and checkpoints survive the loss of an executor"
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "skyframe", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint survives executor loss, unlike a cached or locally
    checkpointed frame.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
