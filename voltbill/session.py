"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job in this package is planned for: adaptive execution
# re-plans joins and partition counts from real sizes, splits skewed join
# partitions (one subscriber may hold a large share of all readings), and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let a join on (batch, source, subscriber_id) reuse data already
    # clustered by file (batch, source) instead of shuffling it again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "voltbill",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always
    used when present.  Only when it is unset (a local session) is a fresh
    folder created and registered, so that every later call agrees; on a cluster,
    whose machines do not share local folders, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="voltbill-work-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    else:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the work root for one staged table."""
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage so that later steps reuse the result instead of
    recomputing it, and so that a lost executor does not force the whole
    upstream plan to run again.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Used for dimension tables (one price set, tariff plans) whose size is
    bounded by the calendar or by a catalogue, never for fact tables.  Above
    the bound the plain frame is returned and Spark shuffles both sides.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
