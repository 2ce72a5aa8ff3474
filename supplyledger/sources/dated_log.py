"""A change log of dated folders, from which old dates leave without a rewrite.

Every landed batch is written to folders of its own, one per table and ingest
date, and a short published list names the folders that make up the log.
Landing adds to the list and retention takes from it, so both cost what they
add or remove, whatever the size of the log. Readers follow the list: they see
a change whole or not at all, and a reader that began before a change finishes
on the folders it started with. Folders that left the list stay on disk until
the storage's own clean-up rule removes them. One job may change a log at a time.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyledger.operators.current_state import LOG_COLUMNS
from supplyledger.session import as_utc, use_utc
from supplyledger.sources.landing import LOG_SCHEMA, append_change_log
from supplyledger.sources.publish import publish_table, published_path

FOLDER_LIST = "log_folders"


def log_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders that make up the log under ``root``: one per batch, table and ingest date."""
    path = published_path(spark, root, FOLDER_LIST)
    return [] if path is None else sorted(r["folder"] for r in spark.read.parquet(path).collect())


def read_dated_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log under ``root``; empty before anything has landed."""
    return _read(spark, root, log_folders(spark, root))


def append_dated_log(log_rows: DataFrame, root: str) -> None:
    """Add rows to the log under ``root``, which begins with the first of them."""
    spark = log_rows.sparkSession
    use_utc(spark)
    _publish(spark, root, log_folders(spark, root) + _write(log_rows, root))


def expire_dates(spark: SparkSession, root: str, as_of: datetime, days: int = 90) -> None:
    """Take rows ingested over ``days`` before ``as_of``, or at no known time, out of the log.

    Older dates leave the list of folders unread. Only the date on which the limit falls is
    written anew, unless the limit is its midnight. ``days = 0`` disables expiry.
    """
    if days == 0:
        return
    use_utc(spark)
    limit = as_utc(as_of) - timedelta(days=days)
    dates = {folder: _ingest_date(folder) for folder in log_folders(spark, root)}
    kept = [folder for folder, day in dates.items() if day and day > limit.date()]
    split = [folder for folder, day in dates.items() if day == limit.date()]
    if split and limit.time() != time():
        split = _write(_read(spark, root, split).where(F.col("_ingested_at") >= F.lit(limit)), root)
    _publish(spark, root, kept + split)


def _ingest_date(folder: str) -> date | None:
    value = folder.rsplit("ingest_date=", 1)[1]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(value)


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], LOG_SCHEMA)
    reader = spark.read.schema(f"{LOG_SCHEMA}, log string, ingest_date date").option("basePath", f"{root}/batches")
    return reader.parquet(*folders).select(*LOG_COLUMNS)


def _write(log_rows: DataFrame, root: str) -> list[str]:
    """Write rows to new folders and return these."""
    path = f"{root}/batches/batch=b{uuid4().hex}"
    append_change_log(log_rows, path)
    files = log_rows.sparkSession.read.schema(LOG_SCHEMA).parquet(path).inputFiles()
    return sorted({unquote(file).rsplit("/", 1)[0] for file in files})


def _publish(spark: SparkSession, root: str, folders: list[str]) -> None:
    publish_table(spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1), root, FOLDER_LIST)
