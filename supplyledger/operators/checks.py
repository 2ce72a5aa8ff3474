"""Data checks. A check returns its offending rows; no rows means it passes.

All checks are distributed aggregates or anti joins; none brings data to the
driver. Reconciliation compares row counts and an order-free checksum of the
keys: the sum of a 64-bit hash per key, computed as a decimal so that it
cannot overflow whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Values outside ``values`` with their counts; NULL passes; matching is exact."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with that ``field``."""
    parents = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def key_checksum(key: Column) -> Column:
    """Order-free checksum of a key column: the exact sum of ``xxhash64`` per key."""
    return F.sum(F.xxhash64(key).cast("decimal(38,0)"))


def reconcile(
    source: DataFrame,
    target: DataFrame,
    source_pk: Column,
    target_pk: Column,
    tolerance_rows: int = 0,
) -> DataFrame:
    """Compare two tables by row count and key checksum.

    Returns one row ``(metric, source_value, target_value, delta)`` per
    failing metric: ``row_count`` when the counts differ by more than
    ``tolerance_rows`` (delta is target minus source) and, only when the
    tolerance is 0, ``pk_hash`` when the key checksums differ (delta 0).
    Values are decimal text.
    """
    s = source.agg(F.count(F.lit(1)).alias("n"), key_checksum(source_pk).alias("h"))
    t = target.agg(F.count(F.lit(1)).alias("n"), key_checksum(target_pk).alias("h"))
    src_n, src_h = s.select("n").scalar(), s.select("h").scalar()
    tgt_n, tgt_h = t.select("n").scalar(), t.select("h").scalar()
    spark = source.sparkSession
    one = spark.range(1)
    counts = one.select(
        F.lit("row_count").alias("metric"),
        src_n.cast("string").alias("source_value"),
        tgt_n.cast("string").alias("target_value"),
        (tgt_n - src_n).cast("bigint").alias("delta"),
    ).where(F.abs(F.col("delta")) > F.lit(tolerance_rows))
    if tolerance_rows > 0:
        return counts
    hashes = one.select(
        F.lit("pk_hash").alias("metric"),
        F.coalesce(src_h, F.lit(0)).cast("string").alias("source_value"),
        F.coalesce(tgt_h, F.lit(0)).cast("string").alias("target_value"),
        F.lit(0).cast("bigint").alias("delta"),
    ).where(F.col("source_value") != F.col("target_value"))
    return counts.unionByName(hashes)
