"""Where jobs keep their working data.

Stores, exports and stream checkpoints live under the shared folder the cluster
names in ``spark.checkpoint.dir``, so every executor sees them and a lost
executor's work can be redone. Only a local-mode session without that setting
gets a fresh private folder (as in tests); a cluster without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="panelcast-")
    sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder name for one run of ``job`` under the shared folder; the first write creates it."""
    base = shared_dir(spark)
    return f"{base}/panelcast/{job}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The POSIX path of a local-file URI, or None for remote file systems."""
    if path.startswith("file:"):
        return path.removeprefix("file:")
    if "://" in path:
        return None
    return path
