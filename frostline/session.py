"""Session construction and the shared folders a job may write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.frostline.warehouse"


def build_session(master: str | None = None, app_name: str = "frostline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way every job here expects.

    Time zone is pinned to UTC (all stored times are UTC), adaptive execution
    is on so joins against small dimensions become broadcasts only after their
    real size has been measured, and skewed sort-merge joins are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Folder that holds the tables jobs write (snapshots, logs, outboxes).

    ``spark.frostline.warehouse`` wins; otherwise Spark's own warehouse folder.
    """
    path = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder and return it.

    The cluster's ``spark.checkpoint.dir`` is used when set; only when it is
    unset does the session get a folder inside the shared warehouse.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path
