"""Monitoring queries over the change log and capture heartbeats.

Expected-table lists are small configuration (one row per captured table)
and are joined to distributed aggregates of the log, so every table appears
in the result even when it has no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyledger.session import as_utc


def _expected(spark: SparkSession, topics: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in topics], "topic string")


def freshness(change_log: DataFrame, topics: Sequence[str], as_of: datetime, max_age_minutes: int = 60) -> DataFrame:
    """Per expected topic, the last ingest time and FRESH or STALE.

    Exactly on the threshold is FRESH; a topic without rows is STALE. The
    result is for reporting only and never stops a build.
    """
    threshold = as_utc(as_of) - timedelta(minutes=max_age_minutes)
    last = change_log.groupBy(F.col("_topic").alias("topic")).agg(F.max("_ingested_at").alias("last_ingested_at"))
    return _expected(change_log.sparkSession, topics).join(last, "topic", "left").select(
        "topic",
        "last_ingested_at",
        F.when(F.col("last_ingested_at") >= F.lit(threshold), F.lit("FRESH")).otherwise(F.lit("STALE")).alias("status"),
    )


def ingestion_audit(change_log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Row count per expected log (PASS, or WARN when empty) and an overall row.

    The overall row ``ALL`` fails only when every expected log is empty.
    """
    counts = change_log.groupBy(F.col("_topic").alias("topic")).agg(F.count(F.lit(1)).alias("row_count"))
    per_topic = _expected(change_log.sparkSession, topics).join(counts, "topic", "left").select(
        "topic", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
    per_topic = per_topic.withColumn(
        "status", F.when(F.col("row_count") > 0, F.lit("PASS")).otherwise(F.lit("WARN"))
    )
    overall = per_topic.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("ALL").alias("topic"),
        "row_count",
        F.when(F.col("row_count") > 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )
    return per_topic.unionByName(overall)


def ingest_lag(change_log: DataFrame, topics: Sequence[str], late_after_hours: int = 24) -> DataFrame:
    """Per expected topic, how long its changes took from commit to landing.

    The lag of an event is ``_ingested_at``, truncated to the millisecond,
    minus its commit time ``ts_ms``, in milliseconds. ``late_events`` counts events whose lag exceeds
    ``late_after_hours``; ``max_lag_ms`` is the largest lag (NULL without
    timed events) and ``late_share`` the late fraction of the timed events
    (NULL without any). Replays count as the events they are. This sizes the
    replay window of incremental runs and shows whether retention by ingest
    time can expire changes that are still arriving late.
    """
    threshold_ms = late_after_hours * 3_600_000
    lag = F.unix_millis(F.col("_ingested_at")) - F.col("ts_ms")
    per_topic = change_log.groupBy(F.col("_topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(lag).alias("_timed"),
        F.count_if(lag > F.lit(threshold_ms)).alias("late_events"),
        F.max(lag).alias("max_lag_ms"),
    )
    out = _expected(change_log.sparkSession, topics).join(per_topic, "topic", "left")
    return out.select(
        "topic",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("late_events"), F.lit(0)).cast("bigint").alias("late_events"),
        F.col("max_lag_ms").cast("bigint").alias("max_lag_ms"),
        F.try_divide(F.col("late_events").cast("double"), F.col("_timed").cast("double")).alias("late_share"),
    )


def operation_counts(change_log: DataFrame, ts_ms: int | None = None) -> DataFrame:
    """Events per table and operation; with ``ts_ms``, only events of that commit time."""
    rows = change_log if ts_ms is None else change_log.where(F.col("ts_ms") == F.lit(ts_ms))
    return rows.groupBy("_topic", "op").agg(F.count(F.lit(1)).alias("events"))


def change_history(change_log: DataFrame, topic: str, field: str, value: str, n: int = 3) -> DataFrame:
    """The ``n`` newest events of the entity whose ``after`` (else ``before``) field equals ``value``."""
    path = f"$.{field}"
    picked = F.coalesce(F.get_json_object(F.col("after"), path), F.get_json_object(F.col("before"), path))
    return (
        change_log.where((F.col("_topic") == topic) & (picked == F.lit(value)))
        .orderBy(F.col("ts_ms").desc(), F.col("_ingested_at").desc())
        .limit(n)
        .select("op", "ts_ms", "_ingested_at", "after")
    )


def heartbeat_status(heartbeats: DataFrame, as_of: datetime, seconds: int = 300) -> DataFrame:
    """Per connector: ADVANCING, STUCK, or NOT_STARTED while a snapshot runs.

    Over the heartbeats of the last ``seconds`` before ``as_of``: any running
    snapshot, or no log position at all, is NOT_STARTED; a position that
    moved is ADVANCING; otherwise, and without heartbeats in the window,
    STUCK. Duplicate beats do not change any of these aggregates.
    """
    end = as_utc(as_of)
    start = end - timedelta(seconds=seconds)
    in_window = (F.col("emitted_at") >= F.lit(start)) & (F.col("emitted_at") < F.lit(end))
    lsn = F.when(in_window, F.col("source_lsn"))
    agg = heartbeats.groupBy("connector").agg(
        F.max("emitted_at").alias("last_heartbeat_at"),
        F.count_if(in_window).alias("_beats"),
        F.count_if(in_window & F.col("snapshot_running")).alias("_snapshots"),
        F.count(lsn).alias("_positions"),
        F.max(lsn).alias("_max_lsn"),
        F.min(lsn).alias("_min_lsn"),
    )
    status = (
        F.when(F.col("_beats") == 0, F.lit("STUCK"))
        .when((F.col("_snapshots") > 0) | (F.col("_positions") == 0), F.lit("NOT_STARTED"))
        .when(F.col("_max_lsn") > F.col("_min_lsn"), F.lit("ADVANCING"))
        .otherwise(F.lit("STUCK"))
    )
    return agg.select("connector", "last_heartbeat_at", status.alias("status"))


def table_audit(tables: Mapping[str, DataFrame], label: str = "mart") -> DataFrame:
    """Row count per table; any empty table is a FAIL."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("row_count") > 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def payload_fields(change_log: DataFrame) -> DataFrame:
    """Which fields the row images of each topic carry, in which JSON types, how often and since when.

    Images are read as they are, without a declared schema, so new and renamed fields
    show up. Rows whose ``after`` is not a JSON object are left out.
    """
    image = F.try_parse_json("after")
    rows = change_log.select("_topic", "ts_ms", image.alias("_image")).where(
        F.schema_of_variant("_image").startswith("OBJECT<"))
    totals = rows.groupBy("_topic").agg(F.count(F.lit(1)).alias("topic_events"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    json_type = (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
        .when(kind == "OBJECT", "object").when(kind == "ARRAY", "array").otherwise("number")
    )
    fields = rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col("_image").outer()))
    profile = fields.groupBy("_topic", F.col("key").alias("field"), json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("events"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    return profile.join(totals, "_topic").select(
        "_topic", "field", "json_type", "events", "topic_events", "first_ts_ms", "last_ts_ms")
