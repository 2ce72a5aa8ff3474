"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input Parquet
tables (``change_log.parquet``, ``tracer_products.parquet``, ...) and returns
a DataFrame. Reporting jobs use the reporting date :data:`DEFAULT_AS_OF` and
share one :class:`ReportingContext` per session and folder, so staging tables
and marts are built once and reused by every report.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyledger.operators.current_state import LOG_COLUMNS
from supplyledger.plans import maintenance as MT
from supplyledger.plans import marts as M
from supplyledger.plans import monitoring as MON
from supplyledger.plans import quality as Q
from supplyledger.plans import reports as R
from supplyledger.plans.context import MART_NAMES, shared_context
from supplyledger.plans.history import row_versions
from supplyledger.plans.incremental import ReportingStore
from supplyledger.plans.staging import STAGING_SPECS, build_staging, captured_topics
from supplyledger.session import DEFAULT_AS_OF, read_table, shared_work_dir, table_path, use_utc
from supplyledger.sources import landing as L
from supplyledger.sources import snapshots as SN
from supplyledger.sources.dated_log import append_dated_log, expire_dates, read_dated_log
from supplyledger.sources.lookups import load_tracer_products as _load_tracer_lookup
from supplyledger.sources.publish import publish_table, read_published
from supplyledger.sources.retention import compact_change_log as _compact
from supplyledger.streaming.landing import message_table, start_landing
from supplyledger.streaming.live_state import start_live_state

log = logging.getLogger(__name__)

# Dashboard selections used by the filtered stockout job: two programmes and
# two facility types, plus a health-programme selection that the stock-status
# dataset has no column for and therefore ignores.
STOCKOUT_SELECTIONS = {
    "program_name": ["Essential Medicines", "Family Planning"],
    "facility_type_name": ["Health Centre", "Dispensary"],
    "health_program": ["Malaria"],
}


# ---------------------------------------------------------------- staging


def _staging(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return shared_context(spark, tables_dir).staging(name)

    job.__name__ = name
    job.__doc__ = f"Current typed state of ``{name}`` rebuilt from the change log."
    return job


stg_facilities = _staging("stg_facilities")
stg_facility_types = _staging("stg_facility_types")
stg_geographic_zones = _staging("stg_geographic_zones")
stg_orderables = _staging("stg_orderables")
stg_processing_periods = _staging("stg_processing_periods")
stg_processing_schedules = _staging("stg_processing_schedules")
stg_programs = _staging("stg_programs")
stg_requisition_group_members = _staging("stg_requisition_group_members")
stg_requisition_group_program_schedules = _staging("stg_requisition_group_program_schedules")
stg_supported_programs = _staging("stg_supported_programs")
stg_requisitions = _staging("stg_requisitions")
stg_requisition_line_items = _staging("stg_requisition_line_items")
stg_status_changes = _staging("stg_status_changes")
stg_stock_adjustments = _staging("stg_stock_adjustments")
stg_stock_adjustment_reasons = _staging("stg_stock_adjustment_reasons")


# ---------------------------------------------------------------- marts


def _mart(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return shared_context(spark, tables_dir).mart(name)

    job.__name__ = name
    job.__doc__ = f"The ``{name}`` mart as of the reporting date."
    return job


mart_facility_directory = _mart("mart_facility_directory")
mart_requisition_summary = _mart("mart_requisition_summary")
mart_stock_status = _mart("mart_stock_status")
mart_adjustments = _mart("mart_adjustments")
mart_reporting_status = _mart("mart_reporting_status")
mart_non_reporting_facilities = _mart("mart_non_reporting_facilities")
mart_logistics_summary = _mart("mart_logistics_summary")
mart_requisition_by_region = _mart("mart_requisition_by_region")
mart_tracer_stock_status = _mart("mart_tracer_stock_status")


def requisition_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from first submission to the decisive status change, per program and month of submission."""
    ctx = shared_context(spark, tables_dir)
    return R.requisition_status_durations(ctx.mart("mart_requisition_summary"), ctx.staging("stg_status_changes"),
                                          M.latest_status_change(ctx.stg))


def reporting_obligations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which facility must report for which program and period."""
    ctx = shared_context(spark, tables_dir)
    return M.reporting_obligations(ctx.stg, ctx.as_of)


def latest_status_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requisition, its newest decisive status change."""
    return M.latest_status_change(shared_context(spark, tables_dir).stg)


def first_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest submission per facility, program and period."""
    ctx = shared_context(spark, tables_dir)
    return M.first_submission(ctx.stg, ctx.as_of)


# ---------------------------------------------------------------- reports


def _report(report, mart_name: str, filters=None):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        ctx = shared_context(spark, tables_dir)
        return report(ctx.mart(mart_name), ctx.as_of, filters)

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


adjustment_summary = _report(R.adjustment_summary, "mart_adjustments")
adjustments_by_reason = _report(R.adjustments_by_reason, "mart_adjustments")
mathematical_error_trends = _report(R.mathematical_error_trends, "mart_adjustments")
most_adjusted_reason = _report(R.most_adjusted_reason, "mart_adjustments")
top_adjustment_reasons = _report(R.top_adjustment_reasons, "mart_adjustments")
top_districts_with_adjustments = _report(R.top_districts_with_adjustments, "mart_adjustments")
adjustment_metrics_by_type_month = _report(R.adjustment_metrics_by_type_month, "mart_adjustments")

consumption_current_year = _report(R.consumption_current_year, "mart_stock_status")
consumption_last_year = _report(R.consumption_last_year, "mart_stock_status")
consumption_per_district = _report(R.consumption_per_district, "mart_stock_status")
consumption_trend = _report(R.consumption_trend, "mart_stock_status")
emergency_vs_regular_orders = _report(R.emergency_vs_regular_orders, "mart_stock_status")
estimated_order_value = _report(R.estimated_order_value, "mart_stock_status")
months_of_stock_over_time = _report(R.months_of_stock_over_time, "mart_stock_status")
most_consumed_products = _report(R.most_consumed_products, "mart_stock_status")
most_stocked_out_districts = _report(R.most_stocked_out_districts, "mart_stock_status")
most_stocked_out_facilities = _report(R.most_stocked_out_facilities, "mart_stock_status")
most_stocked_out_products = _report(R.most_stocked_out_products, "mart_stock_status")
order_timeliness = _report(R.order_timeliness, "mart_stock_status")
stock_status_distribution = _report(R.stock_status_distribution, "mart_stock_status")
stock_status_overview = _report(R.stock_status_overview, "mart_stock_status")
stockout_rate_over_time = _report(R.stockout_rate_over_time, "mart_stock_status")
total_cost_of_orders = _report(R.total_cost_of_orders, "mart_stock_status")
stock_metrics_by_program_month = _report(R.stock_metrics_by_program_month, "mart_stock_status")
stockout_streaks = _report(R.stockout_streaks, "mart_stock_status")
stock_balance_check = _report(R.stock_balance_check, "mart_stock_status")
dashboard_filter_options = _report(R.dashboard_filter_options, "mart_stock_status")
filtered_stockout_by_zone = _report(R.filtered_stockout_by_zone, "mart_stock_status", STOCKOUT_SELECTIONS)
product_consumption_matrix = _report(R.product_consumption_matrix, "mart_stock_status")
logistics_summary = _report(R.logistics_summary, "mart_logistics_summary")


def stockout_detail_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second page of stockout lines at facilities with "health" in their name."""
    return R.stockout_detail_page(shared_context(spark, tables_dir).mart("mart_stock_status"), "health", page=2)


def adjustment_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = shared_context(spark, tables_dir)
    return R.adjustment_total_check(ctx.mart("mart_stock_status"), ctx.mart("mart_adjustments"), ctx.as_of)


adjustment_total_check.__doc__ = R.adjustment_total_check.__doc__

annual_reporting_rate_by_program = _report(R.annual_reporting_rate_by_program, "mart_reporting_status")
expected_facilities = _report(R.expected_facilities, "mart_reporting_status")
indicator_summary_table = _report(R.indicator_summary_table, "mart_reporting_status")
national_reporting_rate_trend = _report(R.national_reporting_rate_trend, "mart_reporting_status")
reporting_rate_by_program = _report(R.reporting_rate_by_program, "mart_reporting_status")
reporting_rate_pie = _report(R.reporting_rate_pie, "mart_reporting_status")
reporting_rate_trend = _report(R.reporting_rate_trend, "mart_reporting_status")
reporting_rate_by_district_period = _report(R.reporting_rate_by_district_period, "mart_reporting_status")
reporting_timeliness_by_week = _report(R.reporting_timeliness_by_week, "mart_reporting_status")
timeliness_of_reports = _report(R.timeliness_of_reports, "mart_reporting_status")
reporting_metrics_by_year_region = _report(R.reporting_metrics_by_year_region, "mart_reporting_status")
non_reporting_facilities = _report(R.non_reporting_facilities, "mart_non_reporting_facilities")
missed_report_streaks = _report(R.missed_report_streaks, "mart_reporting_status")

facility_list = _report(R.facility_list, "mart_facility_directory")
requisitions_by_facility = _report(R.requisitions_by_facility, "mart_requisition_summary")
requisitions_by_status = _report(R.requisitions_by_status, "mart_requisition_summary")
requisitions_by_region = _report(R.requisitions_by_region, "mart_requisition_by_region")

tracer_district_stockout_treemap = _report(R.tracer_district_stockout_treemap, "mart_tracer_stock_status")
tracer_product_stockout_12mo = _report(R.tracer_product_stockout_12mo, "mart_tracer_stock_status")
tracer_program_inventory_snapshot = _report(R.tracer_program_inventory_snapshot, "mart_tracer_stock_status")
tracer_program_stockout_trend = _report(R.tracer_program_stockout_trend, "mart_tracer_stock_status")
tracer_programmatic_stockout_pivot = _report(R.tracer_programmatic_stockout_pivot, "mart_tracer_stock_status")
tracer_stock_levels_by_program = _report(R.tracer_stock_levels_by_program, "mart_tracer_stock_status")
tracer_stockout_by_district = _report(R.tracer_stockout_by_district, "mart_tracer_stock_status")
tracer_stockout_by_product = _report(R.tracer_stockout_by_product, "mart_tracer_stock_status")
tracer_stockout_by_program = _report(R.tracer_stockout_by_program, "mart_tracer_stock_status")
tracer_metrics_by_health_program = _report(R.tracer_metrics_by_health_program, "mart_tracer_stock_status")


# ---------------------------------------------------------------- landing and snapshots

# Export time of the shipped source snapshot: the reporting date, in ms.
EXPORT_TS_MS = 1782864000000
# Commit time of the requisition backfill snapshot (2026-06-26 00:00 UTC), in ms.
BACKFILL_TS_MS = 1782432000000


def _appended(rows: DataFrame) -> DataFrame:
    """Append rows to a change log in a fresh folder and read back what it holds.

    The input tables are never written to; a deployment passes its own log
    folder to :func:`supplyledger.sources.landing.append_change_log`.
    """
    path = shared_work_dir(rows.sparkSession, "log") + "/change_log"
    L.append_change_log(rows, path)
    return L.read_change_log(rows.sparkSession, path)


def land_change_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the broker messages of the captured tables in a change log and return the landed rows."""
    use_utc(spark)
    return _appended(L.land_messages(read_table(spark, tables_dir, "change_messages"), captured_topics()))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed messages of captured topics, counted by topic and reason."""
    use_utc(spark)
    return L.rejected_messages(read_table(spark, tables_dir, "change_messages"), captured_topics())


def land_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the message table as a stream into a fresh log folder and return the landed rows.

    The stream runs until it has consumed every available message
    (``availableNow``); its checkpoint makes a restart resume without loss or
    duplication.
    """
    use_utc(spark)
    work = shared_work_dir(spark, "landing")
    stream = message_table(spark, table_path(tables_dir, "change_messages"))
    query = start_landing(stream, captured_topics(), f"{work}/log", f"{work}/checkpoint")
    query.awaitTermination()
    return L.read_change_log(spark, f"{work}/log")


def import_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a snapshot read for every non-blank exported line, once the counts match the manifest."""
    use_utc(spark)
    return _appended(SN.import_snapshot(read_table(spark, tables_dir, "snapshot_lines"),
                                        read_table(spark, tables_dir, "snapshot_manifest")))


def export_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every source table as NDJSON into a fresh folder and return the manifest."""
    use_utc(spark)
    work = shared_work_dir(spark, "export")
    return SN.export_snapshot(read_table(spark, tables_dir, "source_rows"), work, EXPORT_TS_MS, lsn="0/0")


def expire_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the dates ingested over 90 days ago from the stored change log, and return what stays."""
    ctx, root = shared_context(spark, tables_dir), shared_work_dir(spark, "dated-log")
    append_dated_log(ctx.change_log, root)
    expire_dates(spark, root, ctx.as_of, days=90)
    return read_dated_log(spark, root)


def compact_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the change log anew without the copies of events, and return the new version."""
    root = shared_work_dir(spark, "compacted-log")
    L.replace_change_log(_compact(shared_context(spark, tables_dir).change_log), root)
    return L.current_change_log(spark, root)


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up an empty log from an export of the live source; rows exported, imported and current per table."""
    use_utc(spark)
    work = shared_work_dir(spark, "initial-load")
    return MT.initial_load(read_table(spark, tables_dir, "source_rows"), f"{work}/export", f"{work}/change_log",
                           EXPORT_TS_MS, lsn="0/0")


def live_requisition_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requisitions as the log left them, brought up to date by the stream of newer messages."""
    ctx, spec = shared_context(spark, tables_dir), STAGING_SPECS["stg_requisitions"]
    work = shared_work_dir(spark, "live-state")
    store = ReportingStore(spark, f"{work}/store", marts=())
    store.absorb(ctx.change_log.where(F.col("_topic") == spec.topic))
    stream = message_table(spark, table_path(tables_dir, "change_messages"))
    start_live_state(stream, store, [spec.topic], f"{work}/checkpoint").awaitTermination()
    return store.staging(spec.name).select("id", "status", "emergency", "facility_id", "program_id",
                                           "processing_period_id", "created_date", "modified_date", "_cdc_ts_ms", "_cdc_op")


def load_tracer_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the tracer lookup with its declared schema, check its code, and publish it for joins."""
    lookup = _load_tracer_lookup(spark, table_path(tables_dir, "tracer_products"))
    root = shared_work_dir(spark, "lookups")
    publish_table(lookup, root, "tracer_products", sort_by=["product_code"])
    return read_published(spark, root, "tracer_products")


# ---------------------------------------------------------------- maintenance


def refresh_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled refresh into a fresh warehouse folder: one row per mart with its row count."""
    use_utc(spark)
    lookup = _load_tracer_lookup(spark, table_path(tables_dir, "tracer_products"))
    summary = MT.refresh_reporting(spark, read_table(spark, tables_dir, "change_log"), lookup,
                                   shared_work_dir(spark, "warehouse"), DEFAULT_AS_OF)
    return summary.select("mart", "rows")


INCREMENTAL_SPLIT = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _refreshed_twice(spark: SparkSession, tables_dir: str, marts) -> tuple[ReportingStore, dict[str, int]]:
    """A store that took in the log up to the split and then the rest, and its marts' row counts in between."""
    ctx = shared_context(spark, tables_dir)
    lookup = _load_tracer_lookup(spark, table_path(tables_dir, "tracer_products"))
    store = ReportingStore(spark, shared_work_dir(spark, "reporting-store"), lookup, marts)
    store.refresh(ctx.change_log.where(F.col("_ingested_at") < F.lit(INCREMENTAL_SPLIT)), ctx.as_of)
    before = store.counts()
    store.refresh(ctx.change_log, ctx.as_of)
    return store, before


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of all marts after a refresh up to the split and after one with what has landed since."""
    store, before = _refreshed_twice(spark, tables_dir, MART_NAMES)
    after = store.counts()
    return spark.createDataFrame([(name, before.get(name, 0), after.get(name, 0)) for name in MART_NAMES],
                                 "mart string, rows_before bigint, rows_after bigint")


def incremental_line_item_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-item state built up to the split and then brought current incrementally."""
    state = _refreshed_twice(spark, tables_dir, ())[0].staging("stg_requisition_line_items")
    return state.select("id", "requisition_id", "orderable_id", "orderable_version_number", "stock_on_hand",
                        "total_consumed_quantity", "_cdc_ts_ms", "_cdc_ts", "_cdc_op")


def incremental_stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock-status mart built up to the split and then refreshed incrementally."""
    mart = _refreshed_twice(spark, tables_dir, ["mart_stock_status"])[0].mart("mart_stock_status")
    return mart.select("line_item_id", "requisition_id", "stock_on_hand", "months_of_stock", "combined_stockout",
                       "stock_status", "_cdc_ts")


def incremental_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adjustments mart built up to the split and then refreshed incrementally."""
    mart = _refreshed_twice(spark, tables_dir, ["mart_adjustments"])[0].mart("mart_adjustments")
    return mart.select("adjustment_id", "line_item_id", "requisition_id", "requisition_created_date",
                       "status_change_status", "status_change_date", "reason_id", "reason_name", "reason_type",
                       "adjustment_quantity", "signed_quantity", "_cdc_ts")


def _rebuilt(ctx, events: DataFrame, source: DataFrame, name: str) -> DataFrame:
    """Append events, rebuild a staging table from the whole log and report where it differs from the source."""
    spec = STAGING_SPECS[name]
    state = build_staging(ctx.change_log.select(*LOG_COLUMNS).unionByName(_appended(events)), spec)
    for row in MT.reconcile_with_source({name: state}, source, [f"{spec.schema}.{spec.table}"]).collect():
        log.warning("differs from its source after the rebuild: %s", row.asDict())
    return state


def backfill_from_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requisition state after appending a snapshot of the live source, reconciled with it."""
    ctx = shared_context(spark, tables_dir)
    source = read_table(spark, tables_dir, "source_rows")
    events = MT.backfill_events(source, ["requisition.requisitions"], BACKFILL_TS_MS)
    return _rebuilt(ctx, events, source, "stg_requisitions").select("id", "status")


def resnapshot_after_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility ids after re-baselining facilities from the source, deletes emitted."""
    ctx = shared_context(spark, tables_dir)
    source = read_table(spark, tables_dir, "source_rows")
    events = MT.resnapshot_events(ctx.change_log, source, ["referencedata.facilities"], EXPORT_TS_MS,
                                  mode="incremental", emit_deletes=True)
    return _rebuilt(ctx, events, source, "stg_facilities").select("id")


RECONCILED_TABLES = (
    "referencedata.facilities",
    "requisition.requisitions",
    "requisition.requisition_line_items",
    "requisition.stock_adjustments",
)


def reconcile_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and key-checksum mismatches of rebuilt tables against the live source."""
    ctx = shared_context(spark, tables_dir)
    return MT.reconcile_with_source(ctx.stg, read_table(spark, tables_dir, "source_rows"), RECONCILED_TABLES)


def reconcile_line_items_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed source line items against the stock-status mart, within 10,000 rows."""
    ctx = shared_context(spark, tables_dir)
    return MT.reconcile_line_items_tolerant(read_table(spark, tables_dir, "source_rows"),
                                            ctx.mart("mart_stock_status"), ctx.as_of)


# ---------------------------------------------------------------- quality and monitoring


def _all_tables(ctx) -> dict[str, DataFrame]:
    tables = {name: ctx.staging(name) for name in STAGING_SPECS}
    tables.update({name: ctx.mart(name) for name in MART_NAMES})
    return tables


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared check of staging tables and marts, one row each."""
    return Q.quality_suite(_all_tables(shared_context(spark, tables_dir)))


def staging_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and uniqueness failures of every staging table's key."""
    return Q.staging_key_checks(shared_context(spark, tables_dir).stg)


def relationship_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging foreign keys that point to no parent row."""
    return Q.relationship_checks(shared_context(spark, tables_dir).stg)


def accepted_value_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the accepted lists of status and classification columns."""
    return Q.accepted_value_checks(_all_tables(shared_context(spark, tables_dir)))


def freshness_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last ingest time and FRESH or STALE per captured table."""
    ctx = shared_context(spark, tables_dir)
    return MON.freshness(ctx.change_log, captured_topics(), ctx.as_of)


def ingestion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per captured table's log, with an overall row."""
    return MON.ingestion_audit(shared_context(spark, tables_dir).change_log, captured_topics())


def ingest_lag_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured table: events, those landed more than a day after commit, the largest lag."""
    return MON.ingest_lag(shared_context(spark, tables_dir).change_log, captured_topics(), late_after_hours=24)


def operation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per table and operation."""
    return MON.operation_counts(shared_context(spark, tables_dir).change_log)


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest events of the facility with code F0000005."""
    return MON.change_history(shared_context(spark, tables_dir).change_log, "lmis.referencedata.facilities",
                              "code", "F0000005", 3)


def facility_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each facility with its period of validity."""
    return row_versions(shared_context(spark, tables_dir).change_log, STAGING_SPECS["stg_facilities"],
                        ["code", "name", "active", "enabled", "geographic_zone_id", "type_id"])


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of each topic's row images, with their JSON types, counts and times."""
    return MON.payload_fields(shared_context(spark, tables_dir).change_log)


def heartbeat_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per connector: advancing, stuck, or not started, over the last five minutes."""
    use_utc(spark)
    return MON.heartbeat_status(read_table(spark, tables_dir, "connector_heartbeats"), DEFAULT_AS_OF, 300)


def mart_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count per mart; an empty mart fails."""
    ctx = shared_context(spark, tables_dir)
    return MON.table_audit({name: ctx.mart(name) for name in MART_NAMES}, label="mart")


def dataset_count_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count metric of the count-only datasets and total requisitions of the regional one."""
    ctx = shared_context(spark, tables_dir)
    parts = [
        ctx.mart(name).agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
            F.lit(name).alias("dataset"), F.lit("count").alias("metric"), "value")
        for name in ("mart_facility_directory", "mart_requisition_summary", "mart_non_reporting_facilities",
                     "mart_logistics_summary")
    ]
    parts.append(ctx.mart("mart_requisition_by_region").agg(
        F.coalesce(F.sum("requisition_count"), F.lit(0)).cast("bigint").alias("value")).select(
        F.lit("mart_requisition_by_region").alias("dataset"), F.lit("total_requisitions").alias("metric"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["DEFAULT_AS_OF", "LOG_COLUMNS", "STOCKOUT_SELECTIONS"]
