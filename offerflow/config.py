"""Session settings and the shared folder where jobs keep their outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Session time zone is pinned so that
# timestamps never shift dates; adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed partitions.
# Landed pages are expensive to parse per byte, so input splits are kept
# at 64 MB for parallelism.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "offerflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with the job settings applied. On a cluster leave ``master``
    unset so that spark-submit decides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in JOB_SETTINGS.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``
    or the context's checkpoint directory). When none is set, as in local
    runs and tests, a fresh local folder is made and registered."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local context (Spark Connect)
        sc = None
    if sc is not None:
        d = sc.getCheckpointDir() or d
    if not d:
        if not spark.conf.get("spark.master", "local").startswith("local") or spark.conf.get("spark.master", "").startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        d = tempfile.mkdtemp(prefix="offerflow-")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/offerflow/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
