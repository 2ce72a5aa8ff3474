"""Retention and compaction of the change log.

Events expire when they were *ingested* more than ``days`` before ``as_of``,
whatever their commit time. ``days = 0`` disables expiry. Expiry alone can
delete a key's only event, making an unchanged row vanish from current state;
``keep_latest=True`` spares every key's winning event (a delete included) so
that current state is unchanged by retention.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyledger.functions.payload import blank_to_null, long_or_zero, uuid_text
from supplyledger.operators.current_state import LOG_COLUMNS, is_delete, winner_order
from supplyledger.plans.staging import STAGING_SPECS, StagingSpec
from supplyledger.session import as_utc


def _key_text(spec: StagingSpec) -> Column:
    parts = []
    for field in spec.key_fields.values():
        path = f"$.{field}"
        parts.append(uuid_text(F.coalesce(
            blank_to_null(F.get_json_object(F.col("after"), path)),
            blank_to_null(F.get_json_object(F.col("before"), path)),
        )))
    complete = parts[0].isNotNull()
    for p in parts[1:]:
        complete = complete & p.isNotNull()
    return F.when(complete, F.concat_ws(":", *parts))


def event_key(specs: dict[str, StagingSpec] | None = None) -> Column:
    """Each event's current-state key as text, by the rule of its topic's table; NULL otherwise."""
    expr = None
    for spec in (specs or STAGING_SPECS).values():
        branch = F.col("_topic") == spec.topic
        expr = F.when(branch, _key_text(spec)) if expr is None else expr.when(branch, _key_text(spec))
    return expr


def event_version(specs: dict[str, StagingSpec] | None = None) -> Column:
    """The event's version on versioned tables (a delete counts as 0); 0 elsewhere."""
    expr = F.lit(0).cast("bigint")
    for spec in (specs or STAGING_SPECS).values():
        if spec.version_field:
            version = F.when(is_delete(), F.lit(0).cast("bigint")).otherwise(
                long_or_zero(F.get_json_object(F.col("after"), f"$.{spec.version_field}"))
            )
            expr = F.when(F.col("_topic") == spec.topic, version).otherwise(expr)
    return expr


def expire_change_log(
    change_log: DataFrame,
    as_of: datetime,
    days: int = 90,
    keep_latest: bool = False,
) -> DataFrame:
    """The log rows that survive retention (duplicates kept, columns unchanged).

    With ``keep_latest`` the winner of every key is found with a
    ``row_number() == 1`` window, which Spark plans as a group limit before
    and after the shuffle, so a key shared by a large share of all events is
    cut to one row per map task before it moves. The spared winners that are
    older than the cutoff are then added to the recent rows; no row of the
    log is shuffled for any other reason.
    """
    log = change_log.select(*LOG_COLUMNS)
    if days == 0:
        return log
    cutoff = as_utc(as_of) - timedelta(days=days)
    # Plain comparisons, so the cutoff reaches the Parquet scan as a pushed filter.
    recent = F.col("_ingested_at") >= F.lit(cutoff)
    if not keep_latest:
        return log.where(recent)
    older = (F.col("_ingested_at") < F.lit(cutoff)) | F.col("_ingested_at").isNull()
    keyed = log.withColumn("_key", event_key()).where(F.col("_key").isNotNull())
    w = Window.partitionBy("_topic", "_key").orderBy(event_version().desc(), *winner_order())
    winners = keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    spared = winners.where(older).select(*LOG_COLUMNS)
    return log.where(recent).unionByName(spared)


def compact_change_log(change_log: DataFrame) -> DataFrame:
    """The log with one row for each event, as it landed last.

    Replays and repeated imports leave rows that differ in ``_ingested_at`` alone. Current
    state already ranks the last of them first, so no table built from the log changes.
    """
    same = [c for c in LOG_COLUMNS if c != "_ingested_at"]
    return change_log.groupBy(*same).agg(F.max("_ingested_at").alias("_ingested_at")).select(*LOG_COLUMNS)
