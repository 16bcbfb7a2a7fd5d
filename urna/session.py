"""Session settings and shared storage locations.

Jobs never pick machine-local folders: stored outputs and lineage cuts live
under the cluster's ``spark.checkpoint.dir``.  Only when that setting is
absent (a laptop or a test) is a folder under the warehouse used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Small delivered files still split into row-group sized tasks instead of one task per file.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
}


def build_session(master: str | None = None, app: str = "urna", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (AQE, UTC, dynamic overwrite)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if it was unset."""
    sc = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    d = sc.getCheckpointDir()
    if d:
        # Spark adds one folder per application under the folder it was given.
        return d.rstrip("/").rsplit("/", 1)[0]
    conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_urna_checkpoints"
    sc.setCheckpointDir(conf)
    return conf.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs store their tables unless a path is given: ``urna.output.dir`` or the checkpoint folder."""
    d = spark.conf.get("urna.output.dir", None)
    if d:
        return d.rstrip("/")
    return checkpoint_root(spark) + "/urna-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def run_token() -> str:
    """A fresh name fragment for staging folders of this run."""
    return uuid.uuid4().hex[:12]
