"""Session settings and shared storage locations.

Locations for warehouse output and checkpoints come from the session, so that
on a cluster they resolve to the shared file system the cluster is configured
with, never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: exact ANSI arithmetic (overflow and division by
# zero are errors), UTC for timestamps, and adaptive execution for runtime
# partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "loanbook", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse location (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_location(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the warehouse location for one run's output."""
    return f"{warehouse_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set under the warehouse only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
