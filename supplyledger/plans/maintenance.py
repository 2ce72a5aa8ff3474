"""Initial loads, backfills, re-snapshots, reconciliation with the source, and the scheduled full refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyledger.operators.checks import key_checksum, reconcile
from supplyledger.operators.current_state import LOG_COLUMNS, with_event_keys
from supplyledger.plans import marts as M
from supplyledger.plans.context import MART_NAMES, ReportingContext
from supplyledger.plans.monitoring import freshness
from supplyledger.plans.quality import table_checks
from supplyledger.plans.staging import STAGING_SPECS, StagingSpec, all_winners, build_staging, captured_topics
from supplyledger.session import as_utc
from supplyledger.sources.landing import append_change_log, read_change_log
from supplyledger.sources.snapshots import EDGE_SPACE, export_snapshot, import_snapshot, read_export

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- source snapshots as events


def source_events(
    source_rows: DataFrame,
    source_table: str,
    ts_ms: int,
    ingested_at: datetime | None = None,
    topic_prefix: str = "lmis",
) -> DataFrame:
    """Snapshot-read events (``op = 'r'``) for every row of one source table."""
    schema, table = source_table.split(".", 1)
    stamp = F.lit(as_utc(ingested_at)) if ingested_at is not None else F.current_timestamp()
    source = F.to_json(F.struct(
        F.lit("snapshot").alias("connector"), F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        F.lit("true").alias("snapshot"), F.lit(schema).alias("schema"), F.lit(table).alias("table"),
    ))
    return source_rows.where(F.col("source_table") == source_table).select(
        F.lit(f"{topic_prefix}.{source_table}").alias("_topic"),
        stamp.alias("_ingested_at"),
        F.lit("r").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        F.lit("").alias("before"),
        F.col("row_json").alias("after"),
        source.alias("source"),
        F.lit("").alias("transaction"),
    )


def delete_events(keys: DataFrame, spec: StagingSpec, ts_ms: int, ingested_at: datetime | None = None) -> DataFrame:
    """Delete events carrying only the key in ``before``, for the given key rows."""
    stamp = F.lit(as_utc(ingested_at)) if ingested_at is not None else F.current_timestamp()
    before = F.to_json(F.struct(*[F.col(c).alias(f) for c, f in spec.key_fields.items()]))
    source = F.to_json(F.struct(F.lit("snapshot").alias("connector"), F.lit(ts_ms).cast("bigint").alias("ts_ms"),
                                F.lit("true").alias("snapshot")))
    return keys.select(
        F.lit(spec.topic).alias("_topic"),
        stamp.alias("_ingested_at"),
        F.lit("d").alias("op"),
        F.lit(ts_ms).cast("bigint").alias("ts_ms"),
        before.alias("before"),
        F.lit(None).cast("string").alias("after"),
        source.alias("source"),
        F.lit(None).cast("string").alias("transaction"),
    )


def spec_for_source_table(source_table: str) -> StagingSpec:
    schema, table = source_table.split(".", 1)
    for spec in STAGING_SPECS.values():
        if spec.schema == schema and spec.table == table:
            return spec
    raise KeyError(source_table)


def backfill_events(source_rows: DataFrame, source_tables: Sequence[str], ts_ms: int,
                    ingested_at: datetime | None = None) -> DataFrame:
    """Snapshot reads of every row of ``source_tables``, to append to the log.

    Per key the newer of snapshot and captured change wins, by the usual
    ranking: a change with a greater commit time beats the snapshot.
    """
    return reduce(DataFrame.unionByName, (source_events(source_rows, t, ts_ms, ingested_at) for t in source_tables))


def backfill(change_log: DataFrame, source_rows: DataFrame, source_tables: Sequence[str], ts_ms: int,
             ingested_at: datetime | None = None) -> DataFrame:
    """The log followed by a snapshot of ``source_tables`` (see :func:`backfill_events`)."""
    log = change_log.select(*LOG_COLUMNS)
    return log.unionByName(backfill_events(source_rows, source_tables, ts_ms, ingested_at)) if source_tables else log


def source_key(spec: StagingSpec, source_rows: DataFrame, source_table: str) -> DataFrame:
    """Key columns of a source table's rows, read from ``row_json`` by the staging key rule."""
    events = source_rows.where(F.col("source_table") == source_table).select(
        F.col("row_json").alias("after"), F.lit(None).cast("string").alias("before")
    )
    return with_event_keys(events, spec.key_fields).select(*spec.keys)


def resnapshot_events(
    change_log: DataFrame,
    source_rows: DataFrame,
    source_tables: Sequence[str] | None,
    ts_ms: int,
    mode: str = "incremental",
    emit_deletes: bool = False,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Events that re-baseline the log from the live source after a capture gap.

    ``mode``: ``incremental`` re-snapshots ``source_tables``; ``auto`` the
    captured tables that have no event in the log yet; ``reset`` every
    captured table. Every source row becomes a snapshot read; with
    ``emit_deletes`` every key in current state but absent from the source
    gets a delete at the same commit time, so rows deleted during the gap
    disappear instead of surviving.
    """
    all_tables = [f"{s.schema}.{s.table}" for s in STAGING_SPECS.values()]
    if mode == "reset":
        tables = all_tables
    elif mode == "auto":
        present = {r["_topic"] for r in change_log.select("_topic").distinct().collect()}
        tables = [t for t in all_tables if spec_for_source_table(t).topic not in present]
    elif mode == "incremental":
        tables = list(source_tables or [])
    else:
        raise ValueError(f"unknown mode {mode!r}")
    if not tables:
        return change_log.select(*LOG_COLUMNS).limit(0)
    out = backfill_events(source_rows, tables, ts_ms, ingested_at)
    if emit_deletes:
        for table in tables:
            spec = spec_for_source_table(table)
            current = build_staging(change_log, spec).select(*spec.keys)
            lost = current.join(source_key(spec, source_rows, table), spec.keys, "left_anti")
            out = out.unionByName(delete_events(lost, spec, ts_ms, ingested_at))
    return out


def resnapshot(change_log: DataFrame, *args, **kwargs) -> DataFrame:
    """The log followed by the events of :func:`resnapshot_events`, which takes the same arguments."""
    return change_log.select(*LOG_COLUMNS).unionByName(resnapshot_events(change_log, *args, **kwargs))


def reconcile_with_source(
    stg: Mapping[str, DataFrame],
    source_rows: DataFrame,
    source_tables: Sequence[str],
) -> DataFrame:
    """Row-count and key-checksum mismatches between staging tables and their live source.

    The target key is rendered like the source's primary key: lower-case
    UUID text, composite parts joined by ``:``.
    """
    source = (
        source_rows.where(F.col("source_table").isin(list(source_tables)))
        .groupBy(F.col("source_table").alias("table_name"))
        .agg(F.count(F.lit(1)).alias("_source_n"), key_checksum(F.lower(F.trim(F.col("pk")))).alias("_source_h"))
    )

    def target(table: str) -> DataFrame:
        spec = spec_for_source_table(table)
        pk = F.concat_ws(":", *[F.col(k) for k in spec.keys])
        return stg[spec.name].agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("_target_n"),
                                  key_checksum(pk).alias("_target_h"))

    both = reduce(DataFrame.unionByName, map(target, source_tables)).join(source, "table_name", "left")

    def metric(name: str, column: str, delta: Column) -> Column:
        values = [F.coalesce(F.col(f"_{side}_{column}"), F.lit(0)) for side in ("source", "target")]
        return F.struct(F.lit(name).alias("metric"), values[0].cast("string").alias("source_value"),
                        values[1].cast("string").alias("target_value"), delta.cast("bigint").alias("delta"))

    delta = F.col("_target_n") - F.coalesce(F.col("_source_n"), F.lit(0))
    metrics = F.explode(F.array(metric("row_count", "n", delta), metric("pk_hash", "h", F.lit(0))))
    return both.select("table_name", metrics.alias("m")).select("table_name", "m.*").where(
        F.col("source_value") != F.col("target_value")
    )


def reconcile_line_items_tolerant(
    source_rows: DataFrame,
    stock_status: DataFrame,
    as_of: datetime,
    tolerance_rows: int = 10_000,
) -> DataFrame:
    """Windowed source line items against the stock-status mart, by count within a tolerance.

    The source side is a join of source line items to source requisitions
    created in the three-year window.
    """
    from supplyledger.functions.payload import iso_timestamp_seconds, uuid_text

    reqs = source_rows.where(F.col("source_table") == "requisition.requisitions").select(
        uuid_text(F.get_json_object("row_json", "$.id")).alias("_req_id"),
        iso_timestamp_seconds(F.get_json_object("row_json", "$.createddate")).alias("_created"),
    ).where(F.col("_created") >= F.lit(M.window_cutoff(as_of)))
    lines = source_rows.where(F.col("source_table") == "requisition.requisition_line_items").select(
        uuid_text(F.get_json_object("row_json", "$.requisitionid")).alias("_li_req")
    )
    windowed = lines.join(reqs, F.col("_li_req") == F.col("_req_id"), "left_semi")
    return reconcile(windowed, stock_status, F.lit(""), F.lit(""), tolerance_rows=tolerance_rows)


# ---------------------------------------------------------------- setting up a deployment


def initial_load(source_rows: DataFrame, export_path: str, log_path: str, ts_ms: int, lsn: str) -> DataFrame:
    """Export a live source to a folder, import it from there into a change log, and build current state.

    The import reads nothing but the folder, as when a deployment is set up elsewhere,
    and refuses an export whose line counts differ from its manifest. Returns per table the rows exported, the
    events in the log and the rows of its staging table (NULL if it has none). Blank rows are not exported.
    """
    spark = source_rows.sparkSession
    tables = source_rows.select(F.col("source_table").alias("table_name")).distinct()
    filled = source_rows.where(F.regexp_replace("row_json", EDGE_SPACE, "") != "")
    export_snapshot(filled, export_path, ts_ms, lsn)
    lines, manifest = read_export(spark, export_path)
    append_change_log(import_snapshot(lines, manifest), log_path)
    landed = read_change_log(spark, log_path)
    name_of = F.substring_index("_topic", ".", -2)
    imported = landed.groupBy(name_of.alias("table_name")).agg(F.count(F.lit(1)).alias("imported_events"))
    current = all_winners(landed).groupBy(name_of.alias("table_name")).agg(F.count(F.lit(1)).alias("current_rows"))
    staged = F.col("table_name").isin([f"{s.schema}.{s.table}" for s in STAGING_SPECS.values()])
    return (
        tables.join(manifest.select("table_name", "rows"), "table_name", "left")
        .join(imported, "table_name", "left")
        .join(current, "table_name", "left")
        .select("table_name", F.coalesce("rows", F.lit(0)).alias("exported_rows"),
                F.coalesce("imported_events", F.lit(0)).alias("imported_events"),
                F.when(staged, F.coalesce("current_rows", F.lit(0))).alias("current_rows"))
    )


# ---------------------------------------------------------------- scheduled refresh

# Columns each mart is sorted by when published: its common report filters.
MART_SORT_KEYS = {
    "mart_facility_directory": ("parent_zone_name", "geographic_zone_name", "facility_name"),
    "mart_requisition_summary": ("created_date", "program_name"),
    "mart_stock_status": ("period_end_date", "program_name", "zone_name"),
    "mart_adjustments": ("status_change_date", "program_name", "zone_name"),
    "mart_reporting_status": ("period_end_date", "program_name", "zone_name"),
    "mart_non_reporting_facilities": ("period_end_date", "program_name", "zone_name"),
    "mart_logistics_summary": ("period_end_date", "product_name"),
    "mart_requisition_by_region": ("region", "program_name"),
    "mart_tracer_stock_status": ("period_end_date", "health_program", "zone_name"),
}


def refresh_reporting(
    spark: SparkSession,
    change_log: DataFrame,
    tracer_products: DataFrame,
    warehouse: str,
    as_of: datetime,
    version: str | None = None,
    context: ReportingContext | None = None,
) -> DataFrame:
    """The scheduled refresh: freshness, staging, marts, checks, publication.

    Stale topics are logged and do not stop the build. Each mart is written
    as a new version, checked, and served only if its checks pass; otherwise
    the previous version stays served. Returns ``(mart, rows, published)``.

    Pass ``context`` to reuse tables already built over the same log; a
    context created here is released at the end.
    """
    from supplyledger.sources.publish import publish_table

    stale = freshness(change_log, captured_topics(), as_of).where(F.col("status") == "STALE")
    for row in stale.select("topic").collect():
        log.warning("stale change log topic: %s", row["topic"])
    ctx = context or ReportingContext(spark, "", as_of, persist=True, change_log=change_log,
                                      tracer_products=tracer_products)
    ctx.build_all()
    results = []
    for name in MART_NAMES:
        ok, path = publish_table(ctx.mart(name), warehouse, name, MART_SORT_KEYS.get(name, ()),
                                 table_checks(name), version)
        if not ok:
            log.warning("checks failed, previous version of %s stays served", name)
        rows = spark.read.parquet(path).count()
        results.append((name, rows, ok))
    if context is None:
        ctx.release()
    return spark.createDataFrame(results, "mart string, rows bigint, published boolean")

