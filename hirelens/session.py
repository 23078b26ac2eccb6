"""Spark session helpers and the shared working folder.

Jobs that persist intermediate tables (the star schema, stage outputs,
streaming checkpoints) write them below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so the
tables survive the loss of any executor. Only a local session without that
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "hirelens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps epoch-to-date conversion independent of the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(_DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only when
    the session has none and runs in local mode."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for this cluster"
        )
    private = tempfile.mkdtemp(prefix="hirelens-run-")
    spark.conf.set("spark.checkpoint.dir", private)
    sc.setCheckpointDir(private)
    return private


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint root>/hirelens``."""
    return "/".join([checkpoint_root(spark), "hirelens", *parts])


def fresh_run_id() -> str:
    """A unique name for one run's output version."""
    return uuid.uuid4().hex[:16]


def path_fingerprint(path: str) -> str:
    """A short stable token for an input folder, used to key stored outputs."""
    import hashlib

    key = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(key.rstrip("/").encode("utf-8")).hexdigest()[:12]
