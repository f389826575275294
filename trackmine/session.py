"""Session and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "trackmine", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """A folder every executor can reach: spark.checkpoint.dir, or one in the warehouse."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    return value.rstrip("/") if value else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_stages"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, for one job's intermediate tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; set ``default`` only when none is configured."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        os.makedirs(default, exist_ok=True)
        spark.conf.set(CHECKPOINT_KEY, default)
        value = default
    spark.sparkContext.setCheckpointDir(value)
    return value
