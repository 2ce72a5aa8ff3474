"""Session settings and table access shared by every job.

All times in the change log are UTC. Jobs call :func:`use_utc` so that date
truncation, ``dayofmonth`` and text timestamps without a zone are evaluated in
UTC whatever the cluster default is.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Reporting date of the shipped tables: the log runs up to this instant.
DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)


def use_utc(spark: SparkSession) -> None:
    """Evaluate session-zone dependent expressions in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


# Work folders handed out by shared_work_dir in this process.
_CREATED_WORK_DIRS: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None)


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate tables, under the shared checkpoint folder.

    The checkpoint folder named by the cluster (``spark.checkpoint.dir``) is
    shared by all executors, so tables written there survive the loss of any
    executor. In local mode without that setting a private folder is created
    and registered as the session's checkpoint folder; on a cluster the
    setting is required.
    """
    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="supplyledger-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    path = f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _CREATED_WORK_DIRS.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this application created with :func:`shared_work_dir`.

    Only folders handed out by :func:`shared_work_dir` in this process are
    accepted, so a path taken from an argument, a setting or the data is
    never removed.
    """
    if path not in _CREATED_WORK_DIRS:
        raise ValueError(f"not a work folder of this application: {path}")
    _CREATED_WORK_DIRS.discard(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def as_utc(ts: datetime) -> datetime:
    """A timezone-aware UTC datetime (naive input is taken as UTC)."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)
