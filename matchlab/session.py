"""Spark session helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every matchlab job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, and UTC keeps timestamps unambiguous.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchlab",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with matchlab's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Path under the cluster's shared checkpoint folder.

    Jobs that cut lineage or keep state write below ``spark.checkpoint.dir``,
    which a cluster points at shared storage. On a cluster the setting must be
    present; only a local session may fall back to a scratch folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session has no shared storage; a fresh scratch
        # folder stands in for it.
        base = tempfile.mkdtemp(prefix="matchlab-")
        spark.conf.set("spark.checkpoint.dir", base)
    return os.path.join(base, *parts) if parts else base


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the context so ``checkpoint()`` works."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base
