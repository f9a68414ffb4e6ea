"""Where jobs put the folders they own when the caller gives no location.

Outputs, quarantine tables, staging folders and streaming checkpoints must live
on storage every executor and a restarted driver can reach.  The folder the
cluster names in ``spark.checkpoint.dir`` is such a place, so default
locations are derived from it; a job never falls back to a machine-local
temporary folder on a cluster.  Only a session running in local mode, where
the driver's disk is the whole cluster, gets a fresh folder of its own when
none is configured.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names, the same for every session, so that jobs
    resume after a restart of the driver."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstat-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location all executors can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder, e.g. ``work_path(spark, "reports", "sales")``."""
    return "/".join([shared_root(spark), "shelfstat", *parts])


def source_key(path: str) -> str:
    """A short stable name for an input location, so that outputs and streaming
    checkpoints of runs over different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
