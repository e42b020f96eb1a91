"""Session construction and the shared work folder.

Jobs that persist intermediate tables, models or streaming progress write
below the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage; it is set by whoever launches the job.  Only a local
session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs here: adaptive execution re-plans joins and
# splits skewed partitions at run time, and coalesces small shuffle outputs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared work folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the session is local, a new private folder is
    created and registered as the context's checkpoint directory, so later
    sessions of the same application find the same folder; a cluster
    session without the setting is an error, since a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared work folder for one run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
