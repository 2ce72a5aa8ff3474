"""Publishing tables whole, checked before they replace the served version.

Plain Parquet cannot be overwritten while it is read, and a half-written
folder must never be served. Each publication therefore writes a new version
folder ``<root>/<name>/v=<version>``, runs the table's checks on the written
data, and only then appends a pointer row to ``<root>/_published``. Readers
follow the newest pointer; a failed check leaves the previous version served.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

Check = Callable[[DataFrame], DataFrame]


def _pointers(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/_published")
    except AnalysisException:
        return None


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the served version of ``name``, or None if never published."""
    pointers = _pointers(spark, root)
    if pointers is None:
        return None
    row = pointers.where(F.col("name") == name).orderBy(F.col("version").desc()).select("path").first()
    return row["path"] if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = published_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"{name} has not been published under {root}")
    return spark.read.parquet(path)


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    sort_by: Sequence[str] = (),
    checks: Sequence[Check] = (),
    version: str | None = None,
    partition_by: Sequence[str] = (),
) -> tuple[bool, str]:
    """Write ``df`` as a new version of ``name``; serve it only if every check passes.

    Rows are sorted within partitions by ``sort_by`` (the report's common
    filters), so Parquet row-group statistics let readers skip data. Returns
    ``(published, path)``.
    """
    spark = df.sparkSession
    version = version or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root}/{name}/v={version}"
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    written = spark.read.parquet(path)
    for check in checks:
        if not check(written).isEmpty():
            return False, path
    pointer = spark.createDataFrame([(name, version, path)], "name string, version string, path string")
    pointer.write.mode("append").parquet(f"{root}/_published")
    return True, path
