"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Processing time stamped by the replay runners (the ``run_*`` functions), so that a
# rerun over the same tables gives identical output.  Production callers pass their
# own ``now`` to the underlying builders.
REPLAY_TIME = datetime(2024, 5, 1, 0, 0, 0, tzinfo=timezone.utc)


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Feed times are zoneless UTC text and all calendar fields are UTC, so the
    session time zone must be UTC.  Adaptive execution re-plans joins and
    partition counts from runtime statistics (broadcasting a side only when its
    measured size is under the threshold, splitting skewed shuffle partitions).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "riverlake") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's session."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and output tables below it so that a lost executor
    never loses a result.  Only when the setting is absent and Spark runs in
    local mode is a private folder created and registered.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="riverlake-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
