"""Where jobs write: versioned snapshots and append-only tables under the warehouse.

Updated tables are never written over the path being read.  Each job run gets
a new folder named by its start time and a random suffix; a small commit log
(an append-only Parquet table of table name, version and path) says which
snapshot is current, and a reader takes the newest committed one.  Several
tables written by one job are committed by a single append, so they become
visible together.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.session import warehouse_dir
from frostline.sources.tables import read_if_written

COMMITS = "_commits"


def new_version() -> str:
    """A sortable, unique version name for one job run."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Snapshots and append-only tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{warehouse_dir(spark)}/frostline").rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, tables) -> "Warehouse":
        """The warehouse area that holds outputs derived from the tables in folder ``tables``."""
        import hashlib
        tag = hashlib.sha1(str(tables).rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{warehouse_dir(spark)}/frostline/source={tag}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def write_snapshot(self, name: str, df: DataFrame, version: str) -> str:
        """Write ``df`` as a new, not yet visible, version of table ``name``."""
        target = self.path(name, f"version={version}")
        df.write.mode("errorifexists").parquet(target)
        return target

    def commit(self, versions: dict[str, str]) -> None:
        """Make the given table versions current together (one append to the commit log)."""
        rows = [(name, version, self.path(name, f"version={version}"), dt.datetime.now(dt.timezone.utc))
                for name, version in versions.items()]
        log = self.spark.createDataFrame(rows, "table_name string, version string, path string, committed_at timestamp")
        self.append(COMMITS, log.coalesce(1))

    def publish(self, tables: dict[str, DataFrame]) -> str:
        """Write several tables as new snapshots and commit them atomically."""
        version = new_version()
        for name, df in tables.items():
            self.write_snapshot(name, df, version)
        self.commit({name: version for name in tables})
        return version

    def current_path(self, name: str) -> str | None:
        """Path of the newest committed snapshot of ``name``, or None."""
        log = self.read_log(COMMITS)
        if log is None:
            return None
        row = (log.filter(F.col("table_name") == name)
               .agg(F.max_by("path", "version").alias("p")).first())
        return row.p if row else None

    def read_current(self, name: str, fallback: DataFrame | None = None) -> DataFrame | None:
        path = self.current_path(name)
        if path is None:
            return fallback
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a log. Each append has a folder of its own, so that jobs can write at the same time."""
        df.write.parquet(self.path(name, f"append={new_version()}"))

    def read_log(self, name: str) -> DataFrame | None:
        """All rows appended to the log ``name``, or None when there are none yet."""
        log = read_if_written(self.spark, self.path(name))
        return None if log is None else log.drop("append")

    def run_folder(self, name: str) -> str:
        """A fresh folder for one run of a job (streams, checkpoints, outputs)."""
        return self.path(name, f"run={new_version()}")
