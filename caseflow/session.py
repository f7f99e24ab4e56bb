"""Session construction and the shared working folder for materialised state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job in this package is written against. The session time zone
# is pinned so that nothing depends on the machine's zone; all request times are
# handled as TIMESTAMP_NTZ anyway, which no session zone shifts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # coalesce shuffle partitions toward ~256 MB each rather than keeping every
    # partition of spark.sql.shuffle.partitions busy with a few rows
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # noting the Python line of every column expression, for error messages, doubles
    # the time that it takes to describe a report
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "caseflow",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    On a cluster, leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local session may leave both unset; a fresh
    folder is then created and registered. On a cluster that is an error, since
    executors do not see the driver's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="caseflow-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables.

    Each call gets its own folder, so repeated runs never see each other's
    state unless the caller passes a folder explicitly.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Reliably checkpoint ``df`` (cutting its lineage), computing it once.

    An eager checkpoint of an unpersisted DataFrame runs its plan twice (once
    for the job, once for the checkpoint write), so the rows are persisted for
    the duration of the checkpoint and released afterwards.
    """
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``caseflow`` importable by Python workers (``addPyFile`` of a zip).

    Jobs whose Python code runs on executors (the paged data source, the name
    normalisation UDF) need the package there. It is zipped once per
    application into a staging file that Spark itself serves to every
    executor; with ``--py-files`` on spark-submit this is already done.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="caseflow-package-")
    archive = os.path.join(staging, "caseflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    out.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can inspect a local folder."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


__all__ = ["DEFAULT_CONF", "build_session", "checkpoint_root", "run_folder", "materialize", "ship_package",
           "local_path"]
