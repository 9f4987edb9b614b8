"""Session helpers: time zone pinning and the shared storage root for written layers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.eventlake.storageRoot"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamps display as the UTC instants they are.

    Every expression in this package computes days and texts from epoch arithmetic, so results do
    not depend on the zone; this only affects how timestamps are shown and collected.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:  # the key is unknown to the SQL conf in some deployments
        value = None
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their layers and checkpoints under.

    Order of preference: an explicit ``spark.eventlake.storageRoot``; the cluster's
    ``spark.checkpoint.dir``; otherwise a folder under the SQL warehouse, which then also becomes
    the checkpoint directory (only when none was configured).
    """
    explicit = spark.conf.get(_ROOT_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/eventlake"
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{storage_root(spark)}/checkpoints")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the storage root for one job run's tables."""
    return f"{storage_root(spark)}/{name}/{uuid.uuid4().hex}"
