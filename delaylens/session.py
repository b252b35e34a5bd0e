"""Session helpers: building a session and locating the shared work folder.

Jobs that persist tables or stream checkpoints write below one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir``, which
every executor can reach; it is read from the session, never guessed.  Only a
local-mode session without that setting (tests, a laptop) gets a fresh
private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "delaylens", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for.

    Without ``master`` the submitted one holds, or all local cores if none was.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local-mode
    session without it gets one private folder per application, registered as
    its checkpoint directory; a cluster session without it is an error,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="delaylens-")
    sc.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    _LOCAL_FALLBACK[app] = folder
    return folder


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output location of one job below the shared folder.

    With ``source`` (the input folder) the location is also keyed by a short
    digest of it, so runs over different inputs never share tables, while a
    rerun over the same input finds and replaces its own.
    """
    parts = [shared_dir(spark), "delaylens", job]
    if source is not None:
        parts.append(hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12])
    return "/".join(parts)
